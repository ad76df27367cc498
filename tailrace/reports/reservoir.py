"""Datasets for the reservoir page: fill timeline, year-over-year comparison and KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tailrace.functions import exact
from tailrace.models.reservoir import BAND_COLUMNS
from tailrace.models.staging import PERCENT_PLACES
from tailrace.reports.selection import ReportSelection, year_label

LAST_ISO_WEEK = 53


def timeline(trends: DataFrame, selection: ReportSelection) -> DataFrame:
    """Return fill level by date, with historical bands, rolling average, changes and status."""
    return selection.series(
        trends,
        ["observation_date"],
        "observation_date",
        "fill_pct",
        *BAND_COLUMNS,
        "fill_pct_12w_avg",
        "fill_pct_prev_year",
        "fill_pct_change",
        "fill_pct_yoy_change",
        "fill_status",
    )


def year_overlay(trends: DataFrame, selection: ReportSelection) -> DataFrame:
    """Return fill level by ISO week, one series per year, excluding invalid weeks above 53."""
    return selection.series(
        trends.filter(col("iso_week") <= LAST_ISO_WEEK),
        ["iso_year", "iso_week", "observation_date"],
        "iso_week",
        year_label(),
        "observation_date",
        "fill_pct",
    )


def key_figures(trends: DataFrame, selection: ReportSelection) -> DataFrame:
    """Aggregate the minimum, maximum and mean fill level and the date range per area name."""
    return selection.summary(
        trends,
        F.min("fill_pct").alias("min_fill"),
        F.max("fill_pct").alias("max_fill"),
        exact.mean("fill_pct", PERCENT_PLACES, to=1).alias("avg_fill"),
        F.min("observation_date").alias("period_start"),
        F.max("observation_date").alias("period_end"),
    )
