"""Query entry points that run the audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tailrace.audits import readings, reservoir, stations
from tailrace.ingest.catalog import read_catalog
from tailrace.models import queries as models
from tailrace.sources.inputs import InputTables


def reservoir_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw reservoir rows with inconsistent dates, weeks, fill changes or energy values."""
    return reservoir.find_rule_violations(
        InputTables(spark, data_dir).read("reservoir_stats")
    )


def reservoir_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fill values that merging the landed pages would update in stored weeks."""
    inputs = InputTables(spark, data_dir)
    stats = inputs.read("reservoir_stats")
    pages = inputs.read("reservoir_responses")
    return reservoir.find_fill_revisions(stats, pages)


def reconcile_landed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days where the stored table differs from the latest landed responses."""
    inputs = InputTables(spark, data_dir)
    return readings.reconcile_readings(
        inputs.read("precipitation"), inputs.read("observation_responses")
    )


def weekly_coverage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage and completeness indicators for each area-week of precipitation."""
    registry = InputTables(spark, data_dir).read("station_registry")
    return readings.compute_coverage_flags(
        models.station_weekly(spark, data_dir), registry
    )


def reading_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion lag per area and month, to help size the reload lookback window."""
    return readings.compute_ingestion_lags(
        InputTables(spark, data_dir).read("precipitation")
    )


def audit_station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for registered stations that are closed, in the wrong area or not reporting."""
    inputs = InputTables(spark, data_dir)
    return stations.audit_registry(
        inputs.read("station_registry"),
        read_catalog(inputs.read("catalog_responses")).entries,
        models.stg_precipitation(spark, data_dir),
    )


def station_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges in each station's daily readings."""
    return stations.find_gap_ranges(models.stg_precipitation(spark, data_dir))


def plan_gap_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the station-year requests needed to backfill gaps for registered stations."""
    registry = InputTables(spark, data_dir).read("station_registry")
    return stations.plan_gap_requests(station_gap_ranges(spark, data_dir), registry)


def station_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 station dimension that tracks name and area changes."""
    return stations.build_attribute_history(
        InputTables(spark, data_dir).read("precipitation")
    )
