"""Precipitation reading audits: source reconciliation, weekly coverage and ingestion lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    trunc,
    when,
)

from tailrace.functions import exact
from tailrace.functions.dates import DAYS_IN_WEEK, utc_date
from tailrace.ingest import corrections
from tailrace.ingest.corrections import STATION_DAY_KEY
from tailrace.models.precipitation import AREA_WEEK_KEY, aggregate_area_weeks
from tailrace.models.staging import MILLIMETRE_PLACES
from tailrace.sources.scratch import materialize


def reconcile_readings(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Find station-days whose stored values or quality codes differ from the latest landed ones.

    Station-days are compared as multisets by counting each value on both sides, with no
    row-to-row matching.
    """
    compare_cols = [*STATION_DAY_KEY, "precipitation_mm", "quality_code"]
    accepted = materialize(
        corrections.accepted(corrections.validate_responses(responses))
    )
    request_coverage = corrections.build_request_coverage(accepted)
    latest_coverage = materialize(corrections.resolve_latest_coverage(request_coverage))
    landed = corrections.filter_latest_readings(accepted, latest_coverage)
    candidates, _ = corrections.split_by_coverage(stored, latest_coverage)
    covered = corrections.flag_covered_rows(candidates, latest_coverage).filter(
        "is_claimed"
    )
    combined = covered.select(*compare_cols, lit(True).alias("is_stored")).union(
        landed.select(*compare_cols, lit(False))
    )
    stored_rows = col("stored_rows")
    landed_rows = col("landed_rows")
    mismatch_type = (
        when(stored_rows == 0, "missing")
        .when(landed_rows == 0, "withdrawn")
        .otherwise("changed")
    )
    return (
        combined.groupBy(*compare_cols)
        .agg(
            count_if("is_stored").alias("stored"),
            count_if(~col("is_stored")).alias("landed"),
        )
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.sum("stored").alias("stored_rows"),
            F.sum("landed").alias("landed_rows"),
            bool_or(col("stored") != col("landed")).alias("differs"),
        )
        .filter("differs")
        .select(
            *STATION_DAY_KEY, stored_rows, landed_rows, mismatch_type.alias("verdict")
        )
    )


def compute_coverage_flags(station_weeks: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute non-reporting station count, completeness and inter-station spread per area-week.

    ``silent_stations`` is the registered count minus the reporting count, which avoids a cross
    join of stations and weeks.
    """
    registered = registry.select(
        "station_id", "el_area", lit(True).alias("is_registered")
    )
    area_weeks = aggregate_area_weeks(
        station_weeks.join(registered, ["station_id", "el_area"], "left"),
        count("is_registered").alias("reporting"),
    )
    registered_count = coalesce("count", lit(0))
    spread = exact.exact_difference(
        "max_station_weekly_mm", "min_station_weekly_mm", MILLIMETRE_PLACES
    )
    return area_weeks.join(
        registry.groupBy("el_area").count(), "el_area", "left"
    ).select(
        *AREA_WEEK_KEY,
        "station_count",
        "avg_days_with_data",
        registered_count.alias("registered_stations"),
        (registered_count - col("reporting")).alias("silent_stations"),
        (col("avg_days_with_data") < DAYS_IN_WEEK).alias("is_incomplete"),
        spread.alias("spread_mm"),
    )


def compute_ingestion_lags(precipitation: DataFrame) -> DataFrame:
    """Bucket readings by days between observation and ingestion, per area and observation month."""
    lag_days = datediff(utc_date("ingested_at"), "reference_time")
    return precipitation.groupBy(
        "el_area", trunc("reference_time", "month").alias("month")
    ).agg(
        count_if(lag_days <= 1).alias("by_next_day"),
        count_if(lag_days.between(2, DAYS_IN_WEEK)).alias("within_week"),
        count_if(lag_days > DAYS_IN_WEEK).alias("later"),
        count_if(lag_days.isNull()).alias("unstamped"),
        F.max(lag_days).alias("max_lag_days"),
    )
