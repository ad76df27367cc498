"""Build telemetry queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tailrace.sources.inputs import InputTables
from tailrace.telemetry import durations, spans


def telemetry_slowest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models and checks of all logged builds, slowest first."""
    return durations.get_slowest_nodes(_read_run_spans(spark, data_dir))


def telemetry_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL statements of all logged builds, slowest first."""
    return durations.get_slowest_statements(_read_run_spans(spark, data_dir))


def telemetry_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged build with its time range, failure count and slowest model or check."""
    return durations.summarize_runs(_read_run_spans(spark, data_dir))


def approx_node_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p95 and p99 durations for each model and check."""
    return durations.compute_node_percentiles(_read_run_spans(spark, data_dir))


def span_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each span's ancestry to attribute it to the model or check that triggered it."""
    return spans.resolve_span_ancestry(_read_run_spans(spark, data_dir))


def statement_time_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SQL execution time by the model or check that triggered each statement."""
    return durations.statement_time_by_node(_read_run_spans(spark, data_dir))


def _read_run_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("run_spans")
