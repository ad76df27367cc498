"""Area and year filters shared by the report pages."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when


@dataclass(frozen=True)
class ReportSelection:
    """A filter on one area name (or all named areas) and an inclusive range of ISO years.

    A selection only filters rows; their averages and comparisons still reflect the full history.
    Set ``grouped_by_area`` if each area's rows are already in a single partition, so that
    ``series`` can skip the shuffle.
    """

    area_name: str | None = None
    from_year: int | None = None
    to_year: int | None = None
    grouped_by_area: bool = False

    def of_areas(self, df: DataFrame) -> DataFrame:
        name = col("area_name")
        return df.filter(
            name.isNotNull() if self.area_name is None else name == self.area_name
        )

    def has_year(self) -> Column:
        return self._within_years(col("iso_year"), start_of=lambda year: year)

    def has_day(self, date_column: str) -> Column:
        """Return the ``has_year`` filter as a plain date range, to allow predicate pushdown."""
        return self._within_years(
            col(date_column), lambda year: date.fromisocalendar(year, 1, 1)
        )

    def rows(self, df: DataFrame) -> DataFrame:
        return self.of_areas(df).filter(self.has_year())

    def series(
        self, df: DataFrame, order_by: list[str], *columns: Column | str
    ) -> DataFrame:
        """Return the selected rows as chart series, partitioned by area and sorted within each."""
        filtered_df = self.rows(df)
        partitioned_df = (
            filtered_df if self.grouped_by_area else filtered_df.repartition("el_area")
        )
        sorted_df = partitioned_df.sortWithinPartitions("el_area", *order_by)
        return sorted_df.select("el_area", "area_name", *columns)

    def summary(self, df: DataFrame, *aggregations: Column) -> DataFrame:
        """Aggregate per selected area name. Names with no rows in the year range get nulls."""
        masked_columns = {
            column: when(self.has_year(), col(column))
            for column in df.columns
            if column != "area_name"
        }
        masked_df = self.of_areas(df).withColumns(masked_columns)
        if self.area_name is None:
            return masked_df.groupBy("area_name").agg(*aggregations)
        return masked_df.select(lit(self.area_name).alias("area_name"), *aggregations)

    def _within_years(
        self, value: Column, start_of: Callable[[int], int | date]
    ) -> Column:
        condition = lit(True)
        if self.from_year is not None:
            condition &= value >= start_of(self.from_year)
        if self.to_year is not None:
            condition &= value < start_of(self.to_year + 1)
        return condition


def year_label() -> Column:
    """Cast ``iso_year`` to a string so that charts treat it as categorical, one series per year."""
    return col("iso_year").cast("string").alias("iso_year")
