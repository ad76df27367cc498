"""Streaming jobs that update tables from the stored daily readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct

from tailrace.functions.dates import iso_week_start
from tailrace.models.precipitation import (
    add_tallies,
    aggregate_area_weeks,
    to_partial_aggregates,
    finalize_station_weeks,
)
from tailrace.models.staging import VERIFIED_QUALITY_CODE, stage_precipitation
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming.runner import (
    BATCH_ID_COLUMN,
    run_available_batches,
    merge_running_aggregates,
)

_READING_COLUMNS = ["precipitation_mm", "quality_code", "ingested_at"]


def update_weekly_precipitation(
    precipitation: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update and return weekly precipitation per area.

    Rounded means cannot be updated incrementally, so unrounded partial aggregates are also stored
    per station and week. A late reading is merged into its partial aggregate, and the weekly area
    aggregates in its partition are recomputed.
    """
    partials_table = warehouse.table(
        "live/station_week_tallies", col("monday"), weekly=True
    )
    weekly_table = warehouse.table(
        "live/precipitation_weekly", iso_week_start("week_start_date"), weekly=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        periods = merge_running_aggregates(
            partials_table, batch_df, batch_id, add_tallies
        )
        weekly_df = aggregate_area_weeks(
            finalize_station_weeks(partials_table.read(periods))
        )
        if periods is None:
            weekly_table.overwrite(weekly_df)
        else:
            weekly_table.rewrite(lambda _: weekly_df, periods)

    stream_df = to_partial_aggregates(stage_precipitation(precipitation))
    run_available_batches(stream_df, warehouse, "precipitation_weekly", process_batch)
    return weekly_table.read()


def update_latest_readings(precipitation: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update and return the current reading for each station and day."""
    latest_table = warehouse.table(
        "live/latest_readings", dated_by=col("reference_time")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_running_aggregates(
            latest_table, batch_df, batch_id, _deduplicate_readings
        )

    stream_df = precipitation.filter(col("precipitation_mm").isNotNull()).select(
        "station_id", "reference_time", *_READING_COLUMNS, lit(1).alias("readings_seen")
    )
    run_available_batches(stream_df, warehouse, "latest_readings", process_batch)
    return latest_table.read().drop(BATCH_ID_COLUMN)


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep one reading per station and day.

    Prefer verified readings, then the latest ingested, the highest value and the lowest quality code.
    """
    quality_code = col("quality_code")
    priority = struct(
        quality_code.eqNullSafe(VERIFIED_QUALITY_CODE),
        "ingested_at",
        "precipitation_mm",
        bitwise_not(quality_code),
        quality_code,
    )
    best_reading = F.max(priority)
    # Spark uses a sort aggregate here, and dates sort faster than IDs that share a prefix.
    return (
        readings.groupBy("reference_time", "station_id")
        .agg(
            *(best_reading[name].alias(name) for name in _READING_COLUMNS),
            F.sum("readings_seen").alias("seen")
        )
        .select(
            "station_id",
            "reference_time",
            *_READING_COLUMNS,
            col("seen").alias("readings_seen")
        )
    )
