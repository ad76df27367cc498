"""Declarative data quality checks. All checks on a table run in a single scan."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from tailrace.functions.conditions import any_of


@dataclass(frozen=True)
class Check(ABC):
    """A column check that fails for each value found in more than ``rows_allowed`` suspect rows."""

    column: str

    name: ClassVar[str]
    rows_allowed: ClassVar[int] = 0

    @abstractmethod
    def is_suspect(self) -> Column:
        """Return a predicate for the rows that count toward a failure."""

    def offending_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_suspect())


@dataclass(frozen=True)
class NotNull(Check):
    name = "not_null"

    def is_suspect(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Unique(Check):
    """Check that the column has no duplicate values. Nulls are ignored."""

    name = "unique"
    rows_allowed = 1

    def is_suspect(self) -> Column:
        return col(self.column).isNotNull()

    def offending_rows(self, df: DataFrame) -> DataFrame:
        counts = df.groupBy(self.column).agg(count("*").alias("_rows"))
        return df.join(counts.filter(col("_rows") > 1), self.column, "left_semi")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that the column contains only the given ``values``. Nulls are ignored."""

    values: tuple[str, ...]

    name = "accepted_values"

    def is_suspect(self) -> Column:
        return ~col(self.column).isin(*self.values)


def find_failing_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and failing value, with the number of rows that have that value."""
    check_results = [
        struct(
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            col(check.column).cast("string").alias("failing_value"),
            lit(check.rows_allowed).alias("rows_allowed"),
            check.is_suspect().alias("is_suspect"),
        )
        for check in checks
    ]
    return (
        df.filter(any_of(check.is_suspect() for check in checks))
        .select(inline(array(*check_results)))
        .filter("is_suspect")
        .groupBy("column_name", "check_name", "failing_value", "rows_allowed")
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > col("rows_allowed"))
        .drop("rows_allowed")
    )


def failure_weight() -> Column:
    """Return the failure count for a row of ``find_failing_values``.

    Not-null checks count one failure per null row; other checks count one per failing value.
    """
    return when(col("check_name") == NotNull.name, col("row_count")).otherwise(1)


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Make any action on ``df`` fail on a null in ``columns``, since Parquet would accept it."""
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"{name} must not be null"))
            for name in columns
        }
    )
