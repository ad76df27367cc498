"""Read and write CSV with options that let values round-trip unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tailrace.sources.filesystem import StoragePath

# RFC 4180 quoting, with Spark's default whitespace trimming disabled.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each file small enough for one task.
_ROWS_PER_FILE = 2_000_000

# Files left behind by a completed or interrupted export.
_EXPORT_FILE_GLOB = "{part-*.csv,_SUCCESS,_temporary,.*.crc}"


def write_csv(df: DataFrame, directory: str) -> None:
    """Write a directory of CSV files, overwriting any previous export.

    Raises ``FileExistsError`` if the path holds anything else, so a typo cannot cause data loss.
    """
    target = StoragePath(df.sparkSession, directory)
    unexpected_files = set(target.matching_names("*")) - set(
        target.matching_names(_EXPORT_FILE_GLOB)
    )
    if unexpected_files or target.is_file():
        raise FileExistsError(
            f"{directory} holds something other than an earlier CSV export"
        )
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
    writer.csv(directory, "overwrite")


def read_csv(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    """Read a ``write_csv`` export. Empty fields become "" in string columns and null in others."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True)
        .csv(directory, schema)
        .fillna("")
    )
