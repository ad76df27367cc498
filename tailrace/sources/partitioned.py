"""Date-partitioned tables, where a load reads and rewrites only the affected partitions."""

from collections.abc import Sequence
from datetime import date, timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, coalesce, col, lit, trunc

from tailrace.functions.dates import Days
from tailrace.session import PARTITIONED_WRITE_SETTINGS, apply_default_settings
from tailrace.sources.filesystem import StoragePath
from tailrace.sources.table import Periods, StagedWrite, Table

# The partition for rows with a null date. It also preserves the schema of an empty table.
NULL_PARTITION_DATE = date(1970, 1, 1)


class Grain(Enum):
    """Partition granularity. A finer grain rewrites less data per load but creates more files."""

    YEAR = "year"
    MONTH = "month"
    WEEK = "week"
    DAY = "day"

    @property
    def column(self) -> str:
        return f"period_{self.value}"

    @property
    def coarser(self) -> "Grain":
        """The next coarser grain, capped at a year."""
        return {Grain.DAY: Grain.WEEK, Grain.WEEK: Grain.MONTH}.get(self, Grain.YEAR)

    def period_of(self, day: Column) -> Column:
        period_start = day if self is Grain.DAY else trunc(day, self.value)
        return coalesce(period_start, lit(NULL_PARTITION_DATE))

    def periods_in(self, days: Days) -> set[date]:
        if self is Grain.WEEK:
            return {day - timedelta(days=day.weekday()) for day in days.days()}
        start_fields = {"year": {"month": 1, "day": 1}, "month": {"day": 1}, "day": {}}[
            self.value
        ]
        return {day.replace(**start_fields) for day in days.days()}


class PartitionedTable(Table):
    """A ``Table`` partitioned by its ``day`` expression, truncated to ``grain``."""

    def __init__(self, spark: SparkSession, path: str, day: Column, grain: Grain):
        super().__init__(spark, path, day)
        self.grain = grain

    def read(self, periods: Periods = None) -> DataFrame:
        partition_col = col(self.grain.column)
        staged = self.staged()
        if periods is not None and not staged:
            return self._read_folders(periods)
        df = super().read()
        if (
            staged
            and staged.periods
            and (unstaged_periods := self._stored_periods() - staged.periods)
        ):
            df = df.unionByName(
                self._scan(staged.schema, self.path).filter(
                    partition_col.isin(unstaged_periods)
                )
            )
        if periods is not None:
            df = df.filter(partition_col.isin(periods))
        return df.drop(self.grain.column)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column: small partitions get one task, and large ones are split."""
        return (
            self._with_period(df)
            .hint("rebalance", self.grain.column)
            .drop(self.grain.column)
        )

    def overwrite(
        self, df: DataFrame, keep_order: bool = False, gather: bool = True
    ) -> None:
        super().overwrite(df, gather=gather)

    def periods_in(self, days: Days) -> Periods:
        return self.grain.periods_in(days)

    def periods_of(self, df: DataFrame) -> Periods:
        periods_df = df.select(self.grain.period_of(self.day)).distinct()
        return {period for (period,) in periods_df.collect()}

    def _read_folders(self, periods: set[date]) -> DataFrame:
        """Read the given partitions by path, to avoid listing the files of other partitions."""
        stored_periods = self._stored_periods()
        selected_periods = sorted(periods & stored_periods)
        paths = [
            f"{self.path}/{self.grain.column}={p}"
            for p in selected_periods or [max(stored_periods)]
        ]
        df = self._scan(self._schema, *paths)
        return df if selected_periods else df.limit(0)

    def _stored_periods(self) -> set[date]:
        dir_names = StoragePath(self.spark, self.path).matching_names(
            f"{self.grain.column}=*"
        )
        return {date.fromisoformat(name.partition("=")[2]) for name in dir_names}

    def _with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.grain.column, self.grain.period_of(self.day))

    def _write(
        self, df: DataFrame, path: str, mode: str, order: Sequence[str] = ()
    ) -> None:
        apply_default_settings(df.sparkSession, PARTITIONED_WRITE_SETTINGS)
        partition_col = self.grain.column
        output_df = self._with_period(df)
        output_df = output_df.orderBy(partition_col, *order) if order else output_df
        self._writer(output_df).option("partitionOverwriteMode", "static").parquet(
            path, mode, partition_col
        )
        if not StoragePath(self.spark, path).has_match(f"{partition_col}=*"):
            self._write_empty(df, path, NULL_PARTITION_DATE)

    def _write_empty(self, template_df: DataFrame, path: str, period: date) -> None:
        template_df.limit(0).write.parquet(
            f"{path}/{self.grain.column}={period}", "overwrite"
        )

    def _confined(self, df: DataFrame, periods: Periods) -> DataFrame:
        """Fail on any row outside ``periods``, as publishing it would overwrite its whole partition."""
        if periods is None:
            return df
        in_periods = self.grain.period_of(self.day).isin(periods)
        return df.filter(
            assert_true(in_periods, "Row outside the rewritten periods").isNull()
        )

    def _publish(self, staged: StagedWrite) -> None:
        apply_default_settings(self.spark, PARTITIONED_WRITE_SETTINGS)
        partition_col = self.grain.column
        df = self._scan(staged.schema, staged.folder)
        replaced_periods = self._stored_periods()
        if staged.periods:
            replaced_periods &= staged.periods
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", partition_col)
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        for period in replaced_periods - self.periods_of(df):
            self._write_empty(df.drop(partition_col), self.path, period)


def open_dated_table(
    spark: SparkSession, path: str, day: Column, grain: Grain | None
) -> Table:
    """Open the table at ``path`` with its existing partitioning. A new table uses ``grain``."""
    unpartitioned_table = Table(spark, path, day)
    if unpartitioned_table.exists():
        staged = unpartitioned_table.staged()
        table_dir = StoragePath(spark, staged.folder if staged else path)
        grain = next(
            (grain for grain in Grain if table_dir.has_match(f"{grain.column}=*")), None
        )
    return PartitionedTable(spark, path, day, grain) if grain else unpartitioned_table
