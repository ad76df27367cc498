"""Build a SparkSession with the settings that the jobs are tuned for.

Results do not depend on these settings; every job also runs on an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.app.name": "tailrace",
    "spark.ui.enabled": "false",
    # A build runs dozens of short jobs. These reduce per-job planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Station and area joins have no broadcast hints because both tables grow with the data. AQE
    # broadcasts a side that is small at runtime, and otherwise splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A reading takes only 2-3 bytes in Parquet, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # The same goes for small shuffles, whose rows may be written to a hundred output partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A response for one year is about 80 kB, so batches of 4,096 rows would use 300 MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

# Streams accept arbitrarily late data, so their state must be stored off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Let each task keep one writer open per output partition, up to this limit. By default Spark sorts
# rows by partition first, and they take about 40 times their Parquet size in that sort.
PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "200"}

# Rows take several times their Parquet size in a shuffle.
_INPUT_BYTES_PER_SHUFFLE_PARTITION = 32 * 2**20
_MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, preserving SQL settings from the caller or the cluster."""
    spark = SparkSession.builder.config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    ).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_SETTINGS.items():
        if not spark_conf.contains(name) and name not in (settings or {}):
            spark.conf.set(name, value)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each SQL setting unless it is already explicitly set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the shuffle partition count to the input size, unless it is set in the SparkConf."""
    setting = "spark.sql.shuffle.partitions"
    if not spark.sparkContext.getConf().contains(setting):
        num_partitions = min(
            input_bytes // _INPUT_BYTES_PER_SHUFFLE_PARTITION, _MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            setting, max(num_partitions, spark.sparkContext.defaultParallelism)
        )
