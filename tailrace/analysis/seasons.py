"""Seasonal bands and filling seasons, computed from the stored history.

Each band covers one series and week number (one or two values per year), so exact medians are
cheap.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, year

from tailrace.functions import exact
from tailrace.models.staging import MILLIMETRE_PLACES, PERCENT_PLACES
from tailrace.operators.ranking import first_per_group


def compute_fill_bands(weeks_with_bands: DataFrame) -> DataFrame:
    """Compute the fill band per area and ISO week, and its median's offset from the source median."""
    # Averaging the two middle values requires one extra decimal place.
    median_shift = exact.exact_difference(
        "median_fill_pct", "supplied_median_pct", PERCENT_PLACES + 1
    )
    return (
        weeks_with_bands.filter(col("fill_pct").isNotNull())
        .groupBy("el_area", "iso_week")
        .agg(
            count("*").alias("observations"),
            F.min("fill_pct").alias("min_fill_pct"),
            exact.median("fill_pct", PERCENT_PLACES).alias("median_fill_pct"),
            F.max("fill_pct").alias("max_fill_pct"),
            F.max("hist_median_fill_pct").alias("supplied_median_pct"),
        )
        .withColumn("median_shift", median_shift)
    )


def join_precipitation_bands(station_weeks: DataFrame) -> DataFrame:
    """Add the station's historical min, median and max for that ISO week to each station-week."""
    total_col = "weekly_precipitation_mm"
    band_window = Window.partitionBy("iso_week", "el_area", "station_id")
    return station_weeks.select(
        "el_area",
        "station_id",
        "iso_year",
        "iso_week",
        total_col,
        count("*").over(band_window).alias("years"),
        F.min(total_col).over(band_window).alias("hist_min_mm"),
        exact.median(total_col, MILLIMETRE_PLACES, over=band_window).alias(
            "hist_median_mm"
        ),
        F.max(total_col).over(band_window).alias("hist_max_mm"),
    ).withColumn(
        "mm_vs_median",
        exact.exact_difference(total_col, "hist_median_mm", MILLIMETRE_PLACES + 1),
    )


def filling_seasons(reservoir_weeks: DataFrame) -> DataFrame:
    """Return the largest trough-to-peak rise in fill per area and calendar year.

    Ties are broken by earliest peak date, then by earliest low date.
    """
    day = col("observation_date")
    fill = col("fill_pct")
    season_key = ["el_area", "calendar_year"]
    running_min = F.min(struct(fill, day)).over(
        Window.partitionBy(*season_key).orderBy(day)
    )
    rises = (
        reservoir_weeks.filter(fill.isNotNull())
        .withColumn("calendar_year", year(day))
        .withColumn("low", running_min)
        .select(
            *season_key,
            col("low.observation_date").alias("low_date"),
            col("low.fill_pct").alias("low_fill_pct"),
            day.alias("peak_date"),
            fill.alias("peak_fill_pct"),
            exact.exact_difference("fill_pct", "low.fill_pct", PERCENT_PLACES).alias(
                "rise"
            ),
        )
    )
    return first_per_group(
        rises.filter(col("rise") > 0), season_key, [desc("rise"), "peak_date"]
    )
