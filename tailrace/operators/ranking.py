"""Skew-tolerant ranking and row selection that never sorts a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tailrace.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the ``rank`` column.

    Spark applies the limit in every task before the shuffle, so skewed keys stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def filter_near_max(df: DataFrame, column: str, within: int = 0) -> DataFrame:
    """Return the rows whose ``column`` is at most ``within`` below its global maximum."""
    threshold = F.max(column) - within if within else F.max(column)
    return df.filter(col(column) >= df.select(threshold).scalar())


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, into: str
) -> DataFrame:
    """Add a 1-based row number per group, for groups of any size. Keys must not be null.

    Range partitioning splits the groups into blocks, one or more per task. A row's number is its
    position within its block plus the row count of the group's preceding blocks.
    """
    id_columns = {
        "_block": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumns(id_columns | {"_all": lit(True)})
    )
    keys = keys or ["_all"]
    block_keys = [*keys, "_block"]
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets = (
        sorted_df.groupBy(*block_keys)
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(*block_keys, (cumulative_count - col("_last")).alias("_offset"))
    )
    row_number = col("_serial") + col("_offset")
    return sorted_df.join(offsets, block_keys).select(
        *df.columns, row_number.alias(into)
    )
