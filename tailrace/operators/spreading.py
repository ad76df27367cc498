"""Scale the shuffle partition count with input size to keep per-task memory bounded.

Spark sizes partitions by compressed shuffle bytes and never exceeds the session's configured count.
Time series compress so well that one such partition can take gigabytes to sort or aggregate.
"""

import math
from collections.abc import Sequence
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tailrace.session import apply_default_settings
from tailrace.sources.filesystem import StoragePath

# Roughly 300,000 weekly rows or 1.5 million daily readings in Parquet.
INPUT_BYTES_PER_TASK = 4 * 2**20

_MAX_TASKS = 200_000
_MAX_FILES_SAMPLED = 64


def estimate_partition_count(*dfs: DataFrame) -> int | None:
    """Estimate a partition count from input file sizes, without running a Spark job.

    Returns ``None`` to defer to Spark when there are no files or too little data to use every core.
    """
    spark = dfs[0].sparkSession
    files = sorted({file for df in dfs for file in df.inputFiles()})
    if not files:
        return None
    sampled_files = files[:: math.ceil(len(files) / _MAX_FILES_SAMPLED)]
    total_bytes = len(files) * fmean(
        StoragePath(spark, unquote(file)).size() for file in sampled_files
    )
    num_partitions = min(math.ceil(total_bytes / INPUT_BYTES_PER_TASK), _MAX_TASKS)
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def repartition_by_keys(
    df: DataFrame, *keys: str, beside: Sequence[DataFrame] = ()
) -> DataFrame:
    """Hash-partition by ``keys``, with enough partitions for ``df`` plus the ``beside`` tables."""
    num_partitions = estimate_partition_count(df, *beside)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def sort_by(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort like ``orderBy``, using the partition count from ``estimate_partition_count``."""
    if num_partitions := estimate_partition_count(df):
        return df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
            *order_by
        )
    return df.orderBy(*order_by)


def is_colocated_by_key(df: DataFrame, key: str) -> bool:
    """Return whether every scan of a stored table reads all rows of a key in a single task."""
    spark = df.sparkSession
    # Pin the minimum partition count so file splits don't change as executors are added or removed.
    parallelism = str(spark.sparkContext.defaultParallelism)
    apply_default_settings(spark, {"spark.sql.files.minPartitionNum": parallelism})
    key_splits = df.select(
        key, "_metadata.file_path", "_metadata.file_block_start"
    ).distinct()
    return key_splits.groupBy(key).count().filter(col("count") > 1).isEmpty()
