"""Approximate summaries of the full reading history, computed with mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    when,
    xxhash64,
    year,
)

from tailrace.functions.sketches import approx_quantiles

# 2**13 HyperLogLog buckets give a standard error of about one percent.
_LOG_BUCKETS = 13


def estimate_wet_day_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate quantiles of verified wet-day precipitation per area and calendar month."""
    value_col = "precipitation_mm"
    return (
        readings.filter(col("is_verified") & (col(value_col) > 0))
        .groupBy("el_area", month("observation_date").alias("month"))
        .agg(
            count("*").alias("wet_readings"),
            *approx_quantiles(
                value_col, {"p50_mm": 0.5, "p90_mm": 0.9, "p99_mm": 0.99}
            ),
            F.max(value_col).alias("max_mm"),
        )
    )


def estimate_network_coverage(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct stations and station-days by area-year, year and overall.

    Rollup totals merge the per-area HyperLogLog sketches, so the readings are scanned once and a
    station that changed area is not double-counted.
    """
    hashed_keys = {
        "stations": xxhash64("station_id"),
        "station_days": xxhash64("station_id", "observation_date"),
    }
    sketches = readings.groupBy(
        "el_area", year("observation_date").alias("calendar_year")
    ).agg(
        count("*").alias("readings"),
        *(
            hll_sketch_agg(key, _LOG_BUCKETS).alias(name)
            for name, key in hashed_keys.items()
        ),
    )
    rollup_level = (
        when(grouping("calendar_year") == 1, "all")
        .when(grouping("el_area") == 1, "year")
        .otherwise("area_year")
    )
    return (
        sketches.rollup("calendar_year", "el_area")
        .agg(
            rollup_level.alias("level"),
            F.sum("readings").alias("readings"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ),
        )
        .select("level", "el_area", "calendar_year", "readings", *hashed_keys)
    )
