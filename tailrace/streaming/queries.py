"""Run each streaming job over all files in an input directory, writing to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tailrace.ingest.reservoir import WEEKLY_STATS, select_documented_columns
from tailrace.sources.inputs import InputTables
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming.jobs import STREAM_JOBS


def stream_ingest_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed responses and return the updated raw readings."""
    return _run_stream_job(
        spark, data_dir, "precipitation", copied=("precipitation", "areas_elspot")
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, no-data and failed responses per hour and price area."""
    return _run_stream_job(spark, data_dir, "fetch-health")


def stream_precipitation_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate weekly precipitation per area as readings arrive."""
    return _run_stream_job(spark, data_dir, "weekly-precipitation")


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reading per station and day, resolving duplicates, extra sensors and late data."""
    return _run_stream_job(spark, data_dir, "latest-readings")


def stream_merge_reservoir_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed pages and return the weekly reservoir stats."""
    merged_df = _run_stream_job(
        spark, data_dir, "reservoir-stats", copied=("reservoir_stats",)
    )
    return select_documented_columns(merged_df, WEEKLY_STATS, "loaded_at")


def stream_fill_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which an area's fill status changed."""
    return _run_stream_job(spark, data_dir, "status-changes")


def stream_unfinished_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged spans that crashed or are missing their start record."""
    return _run_stream_job(spark, data_dir, "unfinished-spans")


def _run_stream_job(
    spark: SparkSession, data_dir: str, job_name: str, copied: tuple[str, ...] = ()
) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return STREAM_JOBS[job_name].run(inputs, Warehouse.working_copy(inputs, *copied))
