"""Build duration metrics by node (model or check), SQL statement and run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    struct,
    unix_millis,
    when,
)

from tailrace.functions.sketches import approx_quantiles
from tailrace.telemetry.spans import (
    NODE_SPAN_PREFIX,
    SPAN_KEY,
    group_by_span,
    is_span_end,
    is_node_end,
    is_query_end,
    resolve_span_ancestry,
    filter_start_end_records,
)


def get_slowest_nodes(log_df: DataFrame) -> DataFrame:
    """Return all completed models and checks, sorted by descending duration."""
    nodes_df = log_df.filter(is_node_end()).withColumn(
        "ms", col("attributes.duration_ms")
    )
    return _sort_by_duration_desc(nodes_df).select(
        "span_name",
        col("attributes.node_outcome").alias("outcome"),
        col("attributes.materialization").alias("mat"),
        "ms",
        "attributes.rows_affected",
    )


def get_slowest_statements(log_df: DataFrame) -> DataFrame:
    """Return all completed SQL statements, slowest first. Those missing a timestamp sort last."""
    statements_df = log_df.filter(is_query_end()).withColumn("ms", _elapsed_ms())
    return _sort_by_duration_desc(statements_df).select(
        col("span_name").alias("query"),
        col("attributes.query_outcome").alias("outcome"),
        "ms",
    )


def statement_time_by_node(log_df: DataFrame) -> DataFrame:
    """Aggregate SQL statement counts and durations per model or check, including retries.

    Statements that ran outside any node, or whose parent spans are missing, are grouped under a
    null ``node_name``.
    """
    statements_df = group_by_span(log_df.filter(is_query_end())).agg(
        F.max(_elapsed_ms()).alias("ms")
    )
    nodes_df = (
        group_by_span(log_df.filter(col("span_name").startswith(NODE_SPAN_PREFIX)))
        .agg(F.min("span_name").alias("node_name"))
        .withColumnRenamed("span_id", "node_span_id")
    )
    node_key = ["trace_id", "node_span_id"]
    return (
        statements_df.join(resolve_span_ancestry(log_df), SPAN_KEY)
        .groupBy(*node_key)
        .agg(
            count("*").alias("count"),
            F.sum("ms").alias("sum"),
            F.max("ms").alias("max"),
        )
        .join(nodes_df, node_key, "left")
        .groupBy("node_name")
        .agg(
            F.sum("count").alias("statements"),
            F.sum("sum").alias("total_ms"),
            F.max("max").alias("max_ms"),
        )
    )


def compute_node_percentiles(log_df: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 durations per model or check across all builds."""
    duration_col = "attributes.duration_ms"
    return (
        log_df.filter(is_node_end() & col("span_name").isNotNull())
        .groupBy("span_name")
        .agg(
            count("*").alias("executions"),
            *approx_quantiles(
                duration_col, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
            F.max(duration_col).alias("max_ms"),
        )
    )


def summarize_runs(log_df: DataFrame) -> DataFrame:
    """Return one row per build with its time range, node metrics and statement count.

    Duplicate log records are counted once.
    """
    span_name = col("span_name")
    node_ms = when(is_span_end(), col("attributes.duration_ms"))
    has_failed = is_node_end() & (col("attributes.node_outcome") == "error")
    # Bitwise NOT reverses the sort order of durations without the overflow risk of negation.
    slowest_sort_key = struct(bitwise_not(node_ms), span_name.isNull(), span_name)
    return (
        filter_start_end_records(log_df)
        .filter(col("trace_id").isNotNull())
        .distinct()
        .groupBy("trace_id")
        .agg(
            F.min("start_time_unix_nano").alias("started_at"),
            F.max("end_time_unix_nano").alias("ended_at"),
            count(node_ms).alias("node_count"),
            count_if(has_failed).alias("failed_nodes"),
            coalesce(F.sum(node_ms), lit(0)).alias("node_ms"),
            F.min(when(is_node_end(), slowest_sort_key))["span_name"].alias(
                "slowest_node"
            ),
            count_if(is_query_end()).alias("query_count"),
        )
    )


def _elapsed_ms() -> Column:
    """Return the span duration, truncating both timestamps to milliseconds before subtracting."""
    return unix_millis("end_time_unix_nano") - unix_millis("start_time_unix_nano")


def _sort_by_duration_desc(df: DataFrame) -> DataFrame:
    """Sort by descending duration, with nulls last.

    The span ID tiebreaker only prevents skew: without it, all rows with a common duration would
    be sorted by a single task.
    """
    return df.orderBy(desc_nulls_last("ms"), "span_id")
