"""Window specs and run detection (gaps and islands) for time series.

Each window partition holds one series, already aggregated to at most one row per day. Partition
size is therefore bounded by the date range, regardless of how many raw rows the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, when

from tailrace.functions.dates import DAYS_IN_WEEK


def same_week_last_year_window(*keys: str) -> WindowSpec:
    """Return a window over the rows with the same ``iso_week`` in the previous ``iso_year``.

    The frame is empty after a missing year and usually for week 53. Unlike a self-join, it scans
    the series once and cannot cause row fan-out.
    """
    window = Window.partitionBy(*keys, "iso_week").orderBy(
        col("iso_year").cast("bigint")
    )
    return window.rangeBetween(-1, -1)


def year_to_date_window(*keys: str, then_by: Sequence[str] = ()) -> WindowSpec:
    """Return a cumulative window within each ``iso_year``, ordered by ``iso_week``."""
    window = Window.partitionBy(*keys, "iso_year").orderBy("iso_week", *then_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_rows_window(
    num_rows: int, keys: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    """Return a window of ``num_rows`` rows ending at the current row. Gaps widen its time span."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(1 - num_rows, Window.currentRow)
    )


def week_lag_window(num_weeks: int, keys: Sequence[str], date_col: str) -> WindowSpec:
    """Return a window over the rows dated exactly ``num_weeks`` weeks before the current row."""
    offset = -num_weeks * DAYS_IN_WEEK
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_col))
        .rangeBetween(offset, offset)
    )


def with_run_id(
    df: DataFrame, window: WindowSpec, continues_run: Column, into: str
) -> DataFrame:
    """Add a run ID that consecutive rows of a series share while ``continues_run`` is true."""
    flagged = df.withColumn(into, when(continues_run, 0).otherwise(1))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn(into, F.sum(into).over(cumulative_window))
