"""Station audits: gaps in daily readings, attribute history and registry consistency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    make_date,
    sequence,
    struct,
)

from tailrace.ingest.catalog import CATALOG_POSITION_COLUMNS
from tailrace.operators.day_runs import (
    day_block,
    aggregate_day_bitmask,
    find_consecutive_day_runs,
)
from tailrace.operators.joins import broadcast_if_small
from tailrace.operators.ranking import first_per_group
from tailrace.sources.scratch import materialize


def find_gap_ranges(readings: DataFrame) -> DataFrame:
    """Return the missing date ranges between each station's first and last reading, for backfill."""
    masks = readings.groupBy("station_id", day_block("observation_date")).agg(
        aggregate_day_bitmask("observation_date").alias("mask")
    )
    next_run_start = lead("first_day").over(
        Window.partitionBy("station_id").orderBy("first_day")
    )
    return (
        find_consecutive_day_runs(masks, ["station_id"])
        .select(
            "station_id",
            date_add("last_day", 1).alias("gap_from"),
            next_run_start.alias("gap_to"),
        )
        .filter(col("gap_to").isNotNull())
        .withColumn("missing_days", datediff("gap_to", "gap_from"))
    )


def plan_gap_requests(gaps: DataFrame, registry: DataFrame) -> DataFrame:
    """Plan one request per registered station and calendar year, spanning all gaps in that year."""
    year = col("year")
    years = sequence(F.year("gap_from"), F.year(date_sub("gap_to", 1)))
    start = greatest("gap_from", make_date(year, lit(1), lit(1)))
    end = least("gap_to", make_date(year + 1, lit(1), lit(1)))
    return (
        gaps.join(registry, "station_id", "left_semi")
        .withColumn("year", explode(years))
        .groupBy("station_id", year)
        .agg(
            F.min(start).alias("chunk_from"),
            F.max(end).alias("chunk_to"),
            F.sum(datediff(end, start)).alias("missing_days"),
        )
        .drop("year")
    )


def build_attribute_history(precipitation: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name and area.

    Each day's attributes come from its most recently ingested row.
    """
    candidates = _find_candidate_change_days(precipitation)
    window = Window.partitionBy("station_id").orderBy("valid_from")
    attributes = struct("station_name", "el_area")
    return (
        candidates.withColumn(
            "is_unchanged", attributes.eqNullSafe(lag(attributes).over(window))
        )
        .filter(~col("is_unchanged"))
        .select(*candidates.columns, lead("valid_from").over(window).alias("valid_to"))
        .withColumn("is_current", col("valid_to").isNull())
    )


def audit_registry(
    registry: DataFrame, catalog_entries: DataFrame, readings: DataFrame
) -> DataFrame:
    """Join each registered station to its first catalog entry and its latest reading date."""
    catalog_stations = first_per_group(
        catalog_entries, ["id"], CATALOG_POSITION_COLUMNS
    ).select(
        col("id").alias("station_id"), "is_active", col("el_area").alias("catalog_area")
    )
    last_readings = readings.groupBy("station_id").agg(
        F.max("observation_date").alias("last_reading_date")
    )
    area_differs = coalesce(col("catalog_area") != col("el_area"), lit(False))
    return (
        registry.join(catalog_stations, "station_id", "left")
        .join(last_readings, "station_id", "left")
        .select(
            "station_id",
            "el_area",
            col("is_active").isNotNull().alias("in_catalog"),
            "is_active",
            "catalog_area",
            area_differs.alias("area_differs"),
            "last_reading_date",
        )
    )


def _find_candidate_change_days(precipitation: DataFrame) -> DataFrame:
    """Return the station-days on which the name or area may have changed, with those attributes.

    Changes are rare, so a block of days with a single name and area is collapsed to its first
    day. Only the remaining blocks are deduplicated at daily granularity.
    """
    block_key = ["station_id", "block"]
    readings = precipitation.select("*", day_block("reference_time"))
    blocks = materialize(
        readings.groupBy(*block_key, "station_name", "el_area")
        .agg(F.min("reference_time").alias("valid_from"))
        .groupBy(*block_key)
        .agg(
            (count("*") > 1).alias("is_mixed"),
            *(
                F.min(name).alias(name)
                for name in ("station_name", "el_area", "valid_from")
            ),
        )
    )
    mixed_block_days = (
        readings.join(
            broadcast_if_small(blocks.filter("is_mixed").select(*block_key)),
            block_key,
            "left_semi",
        )
        .groupBy("reference_time", "station_id")
        .agg(F.max(struct("ingested_at", "station_name", "el_area")).alias("latest"))
        .select("station_id", "latest.station_name", "latest.el_area", "reference_time")
    )
    return (
        blocks.filter(~col("is_mixed"))
        .drop("block", "is_mixed")
        .union(mixed_block_days)
    )
