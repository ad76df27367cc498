"""Filter span log records and reconstruct spans and their hierarchy."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, when

from tailrace.functions.conditions import all_not_null
from tailrace.operators.ancestry import resolve_ancestry

SPAN_START, SPAN_END = "SpanStart", "SpanEnd"
SPAN_KEY = ["trace_id", "span_id"]

# Span name prefixes for nodes (models and checks) and for SQL statements.
NODE_SPAN_PREFIX = "Node evaluated"
QUERY_SPAN_PREFIX = "Query executed"


def is_span_end() -> Column:
    return col("record_type") == SPAN_END


def is_node_end() -> Column:
    """Match the end records of models and checks, the only spans that log ``duration_ms``."""
    return is_span_end() & col("attributes.duration_ms").isNotNull()


def is_query_end() -> Column:
    return is_span_end() & col("span_name").startswith(QUERY_SPAN_PREFIX)


def filter_start_end_records(log_df: DataFrame) -> DataFrame:
    return log_df.filter(col("record_type").isin(SPAN_START, SPAN_END))


def group_by_span(log_df: DataFrame) -> GroupedData:
    return (
        filter_start_end_records(log_df)
        .filter(all_not_null(SPAN_KEY))
        .groupBy(*SPAN_KEY)
    )


def get_span_states(log_df: DataFrame) -> DataFrame:
    """Return one row per span, with ``state`` of ``no_end``, ``no_start`` or null if complete."""
    state = when(~bool_or(is_span_end()), "no_end").when(
        bool_and(is_span_end()), "no_start"
    )
    return group_by_span(log_df).agg(
        state.alias("state"),
        F.min("span_name").alias("span_name"),
        F.min("start_time_unix_nano").alias("started_at"),
    )


def resolve_span_ancestry(log_df: DataFrame) -> DataFrame:
    """Resolve each span's topmost ancestor and the nearest model or check at or above it."""
    spans_df = group_by_span(log_df).agg(
        F.min("parent_span_id").alias("parent"),
        bool_or(col("span_name").startswith(NODE_SPAN_PREFIX)).alias("is_marked"),
    )
    return resolve_ancestry(
        spans_df.withColumnRenamed("span_id", "id"), scope=["trace_id"]
    ).select(
        "trace_id",
        col("id").alias("span_id"),
        "state",
        col("top").alias("top_span_id"),
        col("depth").cast("int"),
        col("first_marked").alias("node_span_id"),
    )
