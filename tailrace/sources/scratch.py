"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tailrace.sources.filesystem import OwnedDirectory


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if root := configured_dir or spark.sparkContext.getCheckpointDir():
        return root
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that is removed when the application exits."""
    scratch_dir = OwnedDirectory(spark, get_scratch_root(spark), f"tailrace-{purpose}")
    scratch_dir.remove_at_exit()
    return scratch_dir.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating lineage.

    Unlike a checkpoint, Parquet supports column pruning on later reads and gives the planner
    accurate size statistics.
    """
    spark = rows.sparkSession
    return _materialize_to_parquet(spark, rows, create_scratch_dir(spark, "rows"))


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows``, read them back with the given session, and delete the files on exit."""
    scratch_dir = OwnedDirectory(spark, get_scratch_root(spark), "tailrace-rows")
    try:
        yield _materialize_to_parquet(spark, rows, scratch_dir.path)
    finally:
        scratch_dir.remove()


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, empty_dir: str
) -> DataFrame:
    rows.write.mode("append").parquet(empty_dir)
    return spark.read.schema(rows.schema).parquet(empty_dir)
