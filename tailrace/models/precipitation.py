"""Aggregate daily readings into weekly station totals, weekly area averages and trends.

Only the first step processes daily rows. It uses map-side aggregation and partitions by station
and week, so a large area cannot cause skew. Window functions run last, on one row per area and
week.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tailrace.functions import exact
from tailrace.functions.dates import iso_week_columns, iso_week_start
from tailrace.models.areas import with_area_name
from tailrace.models.staging import MILLIMETRE_PLACES as PLACES
from tailrace.operators.merge import union_all
from tailrace.operators.series import (
    same_week_last_year_window,
    trailing_rows_window,
    week_lag_window,
    year_to_date_window,
)
from tailrace.operators.spreading import repartition_by_keys

AREA_WEEK_KEY = ["el_area", "iso_year", "iso_week"]
STATION_WEEK_KEY = ["el_area", "station_id", "monday"]
MOVING_AVERAGE_WEEKS = 12


def to_partial_aggregates(readings: DataFrame) -> DataFrame:
    """Convert each verified reading to an unrounded partial aggregate for its station and week."""
    day = col("observation_date")
    precipitation_mm = col("precipitation_mm")
    millionths, remainder = exact.split_for_exact_sum("precipitation_mm")
    return readings.filter("is_verified").select(
        "el_area",
        "station_id",
        iso_week_start(day).alias("monday"),
        day.alias("week_start_date"),
        day.alias("week_end_date"),
        lit(1).alias("days_with_data"),
        (precipitation_mm > 0).cast("int").alias("rainy_days"),
        precipitation_mm.alias("greatest_mm"),
        millionths.alias("millionths"),
        remainder.alias("remainder"),
    )


def add_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates per station and week. The merge is associative and commutative."""
    additive_columns = ("days_with_data", "rainy_days", "millionths", "remainder")
    return tallies.groupBy(*STATION_WEEK_KEY).agg(
        F.min("week_start_date").alias("week_start_date"),
        F.max("week_end_date").alias("week_end_date"),
        F.max("greatest_mm").alias("greatest_mm"),
        *(F.sum(name).alias(name) for name in additive_columns),
    )


def finalize_station_weeks(tallies: DataFrame) -> DataFrame:
    """Convert merged partial aggregates to the published station-week schema."""
    sum_columns = ("millionths", "remainder")
    count_column = "days_with_data"
    return tallies.withColumns(iso_week_columns("monday")).select(
        "el_area",
        "station_id",
        "iso_year",
        "iso_week",
        "week_start_date",
        "week_end_date",
        count_column,
        exact.rounded_sum(*sum_columns, PLACES).alias("weekly_precipitation_mm"),
        exact.rounded_sum(*sum_columns, PLACES, divisor=count_column).alias(
            "avg_daily_precipitation_mm"
        ),
        exact.round_exact("greatest_mm", PLACES).alias("max_daily_precipitation_mm"),
        "rainy_days",
    )


def aggregate_station_weeks(readings: DataFrame) -> DataFrame:
    """Aggregate verified readings by station and ISO week.

    The start and end dates are those of the week's first and last reading. Duplicates and readings
    from additional sensors all count, so ``days_with_data`` can exceed seven.
    """
    return finalize_station_weeks(add_tallies(to_partial_aggregates(readings)))


def aggregate_area_weeks(station_weeks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Average station weeks by area, weighting stations equally, and add any ``extra_aggs``."""
    total_column = "weekly_precipitation_mm"
    return station_weeks.groupBy(*AREA_WEEK_KEY).agg(
        F.min("week_start_date").alias("week_start_date"),
        F.max("week_end_date").alias("week_end_date"),
        count("*").alias("station_count"),
        exact.mean(total_column, PLACES).alias(total_column),
        exact.mean("avg_daily_precipitation_mm", PLACES).alias(
            "avg_daily_precipitation_mm"
        ),
        F.max("max_daily_precipitation_mm").alias("max_daily_precipitation_mm"),
        exact.mean("rainy_days", PLACES).alias("avg_rainy_days"),
        F.min(total_column).alias("min_station_weekly_mm"),
        F.max(total_column).alias("max_station_weekly_mm"),
        exact.mean("days_with_data", PLACES).alias("avg_days_with_data"),
        *extra_aggs,
    )


def weekly_precipitation(readings: DataFrame) -> DataFrame:
    """Aggregate staged readings to one row per area and ISO week."""
    return aggregate_area_weeks(aggregate_station_weeks(readings))


def with_lagged_totals(
    df: DataFrame, weeks: DataFrame, lag_weeks: Mapping[str, int]
) -> DataFrame:
    """Add the area's weekly precipitation totals, lagged relative to ``observation_date``.

    ``lag_weeks`` maps each output column name to its lag in weeks. Both tables are unioned and
    partitioned by area, so any number of lags costs one shuffle.
    """
    totals = weeks.select(
        "el_area",
        iso_week_start("week_start_date").alias("_monday"),
        col("weekly_precipitation_mm").alias("_total"),
    )
    combined = union_all(
        [df.withColumn("_monday", iso_week_start("observation_date")), totals]
    )
    timeline = repartition_by_keys(combined, "el_area")
    lag_columns = (
        F.max("_total").over(week_lag_window(lag, ["el_area"], "_monday")).alias(name)
        for name, lag in lag_weeks.items()
    )
    return timeline.select(*df.columns, *lag_columns).filter(
        col("observation_date").isNotNull()
    )


def with_moving_average(weeks: DataFrame) -> DataFrame:
    window = trailing_rows_window(
        MOVING_AVERAGE_WEEKS, ["el_area"], ["iso_year", "iso_week"]
    )
    return weeks.withColumn(
        "precip_12w_avg_mm", exact.mean("weekly_precipitation_mm", PLACES, over=window)
    )


def with_year_to_date(weeks: DataFrame) -> DataFrame:
    ytd_total = exact.total(
        "weekly_precipitation_mm", PLACES, over=year_to_date_window("el_area")
    )
    return weeks.withColumn("ytd_cumulative_precipitation_mm", ytd_total)


def with_year_over_year(weeks: DataFrame) -> DataFrame:
    prev_year = F.max("weekly_precipitation_mm").over(
        same_week_last_year_window("el_area")
    )
    yoy_change = exact.exact_difference(
        "weekly_precipitation_mm", "precip_mm_prev_year", PLACES
    )
    return weeks.withColumn("precip_mm_prev_year", prev_year).withColumn(
        "precip_yoy_change_mm", yoy_change
    )


# Trends table columns: those passed through from the weekly area table, then the derived measures.
TREND_INPUT_COLUMNS = [
    *AREA_WEEK_KEY,
    "week_start_date",
    "week_end_date",
    "station_count",
    "weekly_precipitation_mm",
    "avg_daily_precipitation_mm",
    "max_daily_precipitation_mm",
    "avg_rainy_days",
    "avg_days_with_data",
]
TREND_MEASURE_COLUMNS = [
    "precip_mm_prev_year",
    "precip_yoy_change_mm",
    "ytd_cumulative_precipitation_mm",
    "precip_12w_avg_mm",
]


def precipitation_trends(weeks: DataFrame, areas: DataFrame) -> DataFrame:
    """Return weekly area rows with year-over-year, year-to-date and moving average measures."""
    # Compute the moving average first so the other two windows reuse its shuffle by area.
    trends = with_year_over_year(with_year_to_date(with_moving_average(weeks)))
    return with_area_name(
        trends.select(*TREND_INPUT_COLUMNS, *TREND_MEASURE_COLUMNS), areas
    )
