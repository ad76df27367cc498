"""Datasets for the precipitation page: weekly timeline, year-over-year comparisons and KPIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tailrace.functions import exact
from tailrace.models.staging import MILLIMETRE_PLACES as PLACES
from tailrace.reports.selection import ReportSelection, year_label

WEEKLY = "weekly_precipitation_mm"
CUMULATIVE = "ytd_cumulative_precipitation_mm"


def timeline(trends: DataFrame, selection: ReportSelection) -> DataFrame:
    """Return weekly totals by date, with the rolling average, prior-year value and daily max."""
    return selection.series(
        trends,
        ["week_start_date"],
        "week_start_date",
        WEEKLY,
        "precip_12w_avg_mm",
        "precip_mm_prev_year",
        "precip_yoy_change_mm",
        "max_daily_precipitation_mm",
        "avg_rainy_days",
    )


def year_over_year(trends: DataFrame, selection: ReportSelection) -> DataFrame:
    """Return the year-over-year change per week, excluding weeks where it is null."""
    weeks_with_yoy = trends.filter(col("precip_yoy_change_mm").isNotNull())
    return selection.series(
        weeks_with_yoy, ["week_start_date"], "week_start_date", "precip_yoy_change_mm"
    )


def year_overlay(
    trends: DataFrame,
    selection: ReportSelection,
    measures: Sequence[str] = (WEEKLY, CUMULATIVE),
) -> DataFrame:
    """Return the given measures by ISO week, with one series per year."""
    return selection.series(
        trends, ["iso_year", "iso_week"], "iso_week", year_label(), *measures
    )


def key_figures(trends: DataFrame, selection: ReportSelection) -> DataFrame:
    """Aggregate the total, weekly and daily maximums, and weekly means per area name."""
    return selection.summary(
        trends,
        exact.total(WEEKLY, PLACES, to=0).alias("total_mm"),
        F.max(WEEKLY).alias("max_week_mm"),
        exact.mean(WEEKLY, PLACES).alias("avg_week_mm"),
        F.max("max_daily_precipitation_mm").alias("max_day_mm"),
        exact.mean("avg_rainy_days", PLACES).alias("avg_rainy_days_per_week"),
    )
