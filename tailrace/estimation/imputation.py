"""Impute station-days without a verified value, plus held-out days for evaluation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    sqrt,
    trunc,
    when,
    xxhash64,
)

from tailrace.ingest.corrections import STATION_DAY_KEY
from tailrace.models.staging import VERIFIED_QUALITY_CODE
from tailrace.operators.spreading import repartition_by_keys
from tailrace.sources.scratch import materialize

HOLD_OUT_EVERY = 20

# Each station's mean is smoothed with this many pseudo-observations of a typical value, which
# stabilizes the mean for short histories and keeps it above zero.
_PRIOR_DAYS = 100
_PRIOR_MM = 4.0


def impute_readings(
    precipitation: DataFrame, hold_out_every: int = HOLD_OUT_EVERY
) -> DataFrame:
    """Estimate precipitation for every missing or held-out station-day.

    The estimate is the station's mean, scaled by that day's precipitation at the area's other
    stations relative to their own means. The ratios are averaged on a square-root scale so that
    one local downpour does not outweigh dry neighbours. If no other station reported, the estimate
    falls back to the minimum of the station's adjacent days. Held-out values never affect estimates.
    """
    station_days_df = materialize(_build_station_days(precipitation, hold_out_every))
    # Partitioning by month keeps a station's days contiguous, so they compress well in the shuffle.
    partition_keys = ["area", "month"]
    with_month_df = station_days_df.withColumn(
        "month", trunc("reference_time", "month")
    )
    is_usable = col("role").isNull()
    compact_df = with_month_df.withColumns(
        {name: when(~is_usable, col(name)) for name in ("station_id", "adjacent_mm")}
    )
    is_neighbour = is_usable & col("reference_time").isNotNull()
    sqrt_ratio = when(is_neighbour, sqrt(col("actual_mm") / col("usual_mm")))
    wetness_factor = (
        avg(sqrt_ratio).over(Window.partitionBy(*partition_keys, "reference_time")) ** 2
    )
    estimate = coalesce(wetness_factor * col("usual_mm"), "adjacent_mm", lit(0.0))
    return (
        repartition_by_keys(compact_df, *partition_keys)
        .withColumn("estimate", estimate)
        .filter(~is_usable)
        .select(
            *STATION_DAY_KEY,
            "role",
            "actual_mm",
            F.round("estimate", 3).alias("estimated_mm"),
        )
    )


def _build_station_days(precipitation: DataFrame, hold_out_every: int) -> DataFrame:
    """Return one row per station-day. Only rows with a null ``role`` are inputs to imputation."""
    reading = col("precipitation_mm")
    actual = col("actual_mm")
    is_verified = (col("quality_code") == VERIFIED_QUALITY_CODE) & reading.isNotNull()
    readings_df = precipitation.select(
        *STATION_DAY_KEY,
        # The area is only used for grouping, and a numeric type keeps this a hash aggregation.
        xxhash64("el_area").alias("area"),
        when(is_verified, greatest(reading, lit(0.0))).alias("actual_mm"),
    )
    # Duplicate station-days are rare, so one shuffle by station serves the groupBy and the windows.
    station_days_df = (
        repartition_by_keys(readings_df, "station_id")
        .groupBy(*STATION_DAY_KEY)
        .agg(F.min("area").alias("area"), avg(actual).alias("actual_mm"))
    )

    station_window = Window.partitionBy("station_id").orderBy("reference_time")
    running_count = count(actual).over(
        station_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    role = when(actual.isNull(), "missing").when(
        running_count % hold_out_every == 0, "holdout"
    )

    usable_mm = when(col("role").isNull(), actual)
    full_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    smoothed_total = (
        coalesce(F.sum(usable_mm).over(full_window), lit(0.0)) + _PRIOR_DAYS * _PRIOR_MM
    )
    return station_days_df.withColumn("role", role).withColumns(
        {
            "usual_mm": smoothed_total
            / (count(usable_mm).over(full_window) + _PRIOR_DAYS),
            "adjacent_mm": least(
                lag(usable_mm).over(station_window),
                lead(usable_mm).over(station_window),
            ),
        }
    )
