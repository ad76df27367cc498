"""Combine weekly reservoir changes and precipitation totals into one unranked event table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tailrace.models.areas import with_area_name
from tailrace.models.precipitation import AREA_WEEK_KEY
from tailrace.operators.merge import union_all

FILL_CHANGE_EVENT = "reservoir_fill_change"
PRECIPITATION_PEAK_EVENT = "precipitation_peak"


def build_fill_change_events(reservoir_weeks: DataFrame) -> DataFrame:
    """Return one event per reservoir week with a non-null fill change."""
    return reservoir_weeks.filter(col("fill_pct_change").isNotNull()).select(
        *AREA_WEEK_KEY,
        "observation_date",
        lit(FILL_CHANGE_EVENT).alias("change_type"),
        "fill_pct_change",
        "fill_pct",
    )


def build_precipitation_events(precipitation_weeks: DataFrame) -> DataFrame:
    """Return one event per area and week, including dry weeks, dated by its first reading."""
    return precipitation_weeks.select(
        *AREA_WEEK_KEY,
        col("week_start_date").alias("observation_date"),
        lit(PRECIPITATION_PEAK_EVENT).alias("change_type"),
        "weekly_precipitation_mm",
    )


def build_change_events(
    reservoir_weeks: DataFrame, precipitation_weeks: DataFrame
) -> DataFrame:
    """Union both event types. Measures that do not apply to an event's type are null."""
    return union_all(
        [
            build_fill_change_events(reservoir_weeks),
            build_precipitation_events(precipitation_weeks),
        ]
    )


def named_change_events(
    reservoir_weeks: DataFrame, precipitation_weeks: DataFrame, areas: DataFrame
) -> DataFrame:
    return with_area_name(
        build_change_events(reservoir_weeks, precipitation_weeks), areas
    )
