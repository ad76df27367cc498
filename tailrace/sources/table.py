"""Plain Parquet tables with crash-safe updates.

Parquet has no ``DELETE`` or ``MERGE``, and overwriting a directory with rows read from it loses
data if the job fails midway. ``rewrite`` therefore writes the new rows to a staging directory,
records them in a manifest once complete, and only then overwrites the table. After a failure,
reads use the staged copy and the next write completes the overwrite. Concurrent writers to a
table are not supported.
"""

import json
from collections.abc import Callable, Sequence
from datetime import date
from secrets import randbelow
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from tailrace.functions.dates import DateRange, Days
from tailrace.operators.joins import split_by_bloom_filter
from tailrace.operators.merge import union_all, align_column_types
from tailrace.sources.filesystem import StoragePath, OwnedDirectory

# A set of partitions, identified by their start dates; None means the whole table.
Periods = set[date] | None

# Records the order of staged rows when it matters, since a scan may read files in any order.
_POSITION_COLUMN = "_position"


class StagedWrite(NamedTuple):
    """Fully staged replacement data for a set of partitions, which may not be published yet."""

    folder: str
    periods: Periods
    schema: StructType


class Table:
    """An unpartitioned table. ``day`` is the date expression used by the date range methods."""

    def __init__(self, spark: SparkSession, path: str, day: Column | None = None):
        self.spark = spark
        self.path = path
        self.day = day
        # The leading dot hides the staging directory from readers of the parent directory.
        parent, separator, name = path.rpartition("/")
        self.staging = f"{parent}{separator}.{name}.staging"
        self._note = StoragePath(spark, f"{self.staging}/pending.json")
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return (
            StoragePath(self.spark, self.path).has_match("[!_.]*")
            or self.staged() is not None
        )

    def read(self, periods: Periods = None) -> DataFrame:
        if staged := self.staged():
            return self._scan(staged.schema, staged.folder).drop(_POSITION_COLUMN)
        return self._scan(self._schema, self.path)

    def column_types(self) -> dict[str, str]:
        """Return each column's data type, or an empty dict if the table does not exist."""
        return dict(self.read(periods=set()).dtypes) if self.exists() else {}

    def read_days(self, days: Days) -> DataFrame:
        return self.read(self.periods_in(days)).filter(days.contains(self.day))

    def periods_in(self, days: Days) -> Periods:
        """Return the partitions that cover ``days``."""
        return None

    def periods_of(self, df: DataFrame) -> Periods:
        """Return the partitions that the rows of ``df`` belong to."""
        return None

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to write fewer files per partition. A no-op for unpartitioned tables."""
        return df

    def overwrite(
        self, df: DataFrame, keep_order: bool = False, gather: bool = True
    ) -> None:
        """Overwrite the table, keeping the existing data until the new data is fully staged.

        With ``keep_order``, the files of an unpartitioned table preserve the input row order.
        ``gather=False`` skips the shuffle, so each task writes a file to every partition it touches.
        """
        self.recover()
        df = self.gathered(df) if gather else df
        if not self.exists():
            self._write(df, self.path, "overwrite")
            self._schema = df.schema
        elif keep_order:
            self._stage_and_publish(
                df.withColumn(_POSITION_COLUMN, monotonically_increasing_id())
            )
        else:
            self._stage_and_publish(df)

    def append(self, df: DataFrame) -> None:
        self.recover()
        self._write(self.gathered(df), self.path, "append")
        self._schema = df.schema

    def replace_days(
        self, batch_df: DataFrame, days: Days, scope_df: DataFrame | None = None
    ) -> None:
        """Replace the rows within ``days`` with ``batch_df``, creating the table if missing.

        If ``scope_df`` is given, only rows that match it on all of its columns are replaced.
        """
        if not self.exists() or self.read_days(days).isEmpty():
            # Fast path for daily loads. A retry after a partial append finds rows and rewrites them.
            self.append(batch_df)
            return

        def replace_rows(existing_df: DataFrame) -> DataFrame:
            dfs = [existing_df.filter(~days.contains(self.day)), batch_df]
            if scope_df is not None:
                in_range_df = existing_df.filter(days.contains(self.day))
                dfs.append(in_range_df.join(scope_df, scope_df.columns, "left_anti"))
            return union_all(dfs)

        self.rewrite(replace_rows, self.periods_in(days))

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        key: Sequence[str] = (),
    ) -> None:
        """Rewrite the partitions that ``batch_df`` touches with ``merge_fn(existing_df, batch_df)``.

        The table is created if missing. A batch with new columns or types rewrites every
        partition, to keep the schema consistent across files. Pass ``key`` only if ``merge_fn``
        leaves existing rows unchanged when their key is not in the batch; those skip the shuffle.
        """
        if not self.exists():
            self.overwrite(merge_fn(batch_df.limit(0), batch_df))
            return
        periods = self.periods_of(batch_df)
        if (
            periods is not None
            and not set(batch_df.dtypes) <= self.column_types().items()
        ):
            periods = None

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            existing_df = align_column_types(existing_df, batch_df)
            if not key:
                return merge_fn(existing_df, batch_df)
            candidates_df, unaffected_df = split_by_bloom_filter(
                existing_df, batch_df.select(*key)
            )
            return union_all(
                [self.gathered(merge_fn(candidates_df, batch_df)), unaffected_df]
            )

        self.rewrite(merge_batch, periods, gather=not key)

    def compact(self, days: DateRange, order: Sequence[str]) -> None:
        """Rewrite the partitions covering a date range into sorted, evenly sized files."""
        self.rewrite(lambda df: df, self.periods_in(days), order)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        periods: Periods = None,
        order: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        """Replace the rows in ``periods`` with the result of applying ``transform`` to them.

        Existing rows are read by partition, so a transform that preserves this distribution can
        skip the rebalance with ``gather=False``.
        """
        self.recover()
        if periods != set():
            df = transform(self.read(periods))
            df = self.gathered(df) if gather and not order else df
            self._stage_and_publish(df, periods, order)

    def recover(self) -> None:
        """Publish the pending staged write, if any."""
        if staged := self.staged():
            self._publish(staged)
            self._schema = StructType(
                [field for field in staged.schema if field.name != _POSITION_COLUMN]
            )
            self._note.write_text("")

    def staged(self) -> StagedWrite | None:
        """Return the pending write, or ``None`` if the manifest is missing, empty or incomplete."""
        try:
            manifest = json.loads(self._note.read_text() if self._note.exists() else "")
        except json.JSONDecodeError:
            return None
        return StagedWrite(
            f"{self.staging}/{manifest['folder']}",
            manifest["periods"] and set(map(date.fromisoformat, manifest["periods"])),
            StructType.fromJson(manifest["schema"]),
        )

    def _stage_and_publish(
        self, df: DataFrame, periods: Periods = None, order: Sequence[str] = ()
    ) -> None:
        staging_dir = OwnedDirectory(self.spark, self.staging, "rows")
        try:
            self._write(self._confined(df, periods), staging_dir.path, "append", order)
        except Exception:
            staging_dir.remove()
            raise
        manifest = {
            "folder": staging_dir.name,
            "periods": periods and sorted(map(str, periods)),
            "schema": df.schema.jsonValue(),
        }
        self._note.write_text(json.dumps(manifest))
        self.recover()
        staging_dir.remove()

    def _scan(self, schema: StructType | None, *paths: str) -> DataFrame:
        reader = self.spark.read
        return (reader.schema(schema) if schema else reader).parquet(*paths)

    def _write(
        self, df: DataFrame, path: str, mode: str, order: Sequence[str] = ()
    ) -> None:
        self._writer(df.orderBy(*order) if order else df).parquet(path, mode)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer with a random attempt ID, so that it commits only its own files.

        Appends share ``_temporary/<attempt id>``. With the default ID, retrying an interrupted
        append would commit the completed tasks of both runs.
        """
        return df.write.option(
            "mapreduce.job.application.attempt.id", 1 + randbelow(2**31 - 1)
        )

    def _confined(self, df: DataFrame, periods: Periods) -> DataFrame:
        return df

    def _publish(self, staged: StagedWrite) -> None:
        df = self._scan(staged.schema, staged.folder)
        if _POSITION_COLUMN in df.columns:
            df = df.orderBy(_POSITION_COLUMN).drop(_POSITION_COLUMN)
        self._write(df, self.path, "overwrite")
