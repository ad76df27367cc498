"""Read input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tailrace.sources.filesystem import StoragePath
from tailrace.sources.schemas import TABLE_SCHEMAS

# Caps the micro-batch size, and thus how much data a restarted stream has to reprocess.
BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class InputTables:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def size_in_bytes(self, *tables: str) -> int:
        """Return the total size of the given tables (default: all). Missing tables count as 0."""
        names = ",".join(tables or TABLE_SCHEMAS)
        return StoragePath(self.spark, self.folder).size_of_matches(
            f"{{{names}}}.parquet"
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream.

        Micro-batches are limited to ``files_per_batch`` if given, otherwise to ``BYTES_PER_BATCH``.
        """
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table])
        if files_per_batch is None:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        else:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.path(table)
        if StoragePath(self.spark, path).is_file():
            # The file stream source accepts a directory or a glob, but not a single file path.
            path = f"{self.folder}/{{{table}.parquet}}"
        return reader.parquet(path)
