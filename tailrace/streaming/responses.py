"""Streaming jobs that update tables from landed observation responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tailrace.concurrency import run_concurrently
from tailrace.functions.dates import utc_date, truncate_to_utc_hour
from tailrace.ingest import corrections
from tailrace.ingest.observations import FAILED, NO_DATA, OK, READING_COLUMNS, triage
from tailrace.ingest.registry import with_station_details
from tailrace.operators.merge import union_all
from tailrace.plans.refresh import rebuild_trends
from tailrace.sources.scratch import materialized
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming.runner import (
    BATCH_ID_COLUMN,
    run_available_batches,
    merge_running_aggregates,
)

_OUTCOMES = (OK, NO_DATA, FAILED)


def ingest_responses(
    responses: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge landed responses into the raw readings, rebuild the trends, and return the readings.

    The date range that each response covers is persisted, so a late-arriving older response never
    overwrites a newer one, even where the newer one retracted a reading.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table = warehouse.quarantine("responses", f"stream_{batch_id}")
        with materialized(warehouse.spark, batch_df) as validated_df:
            run_concurrently(
                warehouse.spark,
                lambda: quarantine_table.overwrite(
                    validated_df.filter(col("rejection").isNotNull())
                ),
                lambda: _overwrite_claimed_days(
                    corrections.accepted(validated_df), registry, warehouse
                ),
            )

    run_available_batches(
        corrections.validate_responses(responses),
        warehouse,
        "ingest_precipitation",
        process_batch,
    )
    rebuild_trends(warehouse)
    return warehouse.read("precipitation")


def update_fetch_health(
    responses: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update and return the response counts per hour, area and outcome."""
    health_table = warehouse.table("live/fetch_health", dated_by=utc_date("hour_start"))
    count_exprs = {"responses": lit(1)} | {
        f"{outcome}_count": (col("outcome") == outcome).cast("int")
        for outcome in _OUTCOMES
    }

    def sum_counts(df: DataFrame, group_col: str = "el_area") -> DataFrame:
        return df.groupBy("hour_start", group_col).agg(
            *(F.sum(name).alias(name) for name in count_exprs)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_running_aggregates(
            health_table,
            with_station_details(sum_counts(batch_df, "station_id"), registry),
            batch_id,
            sum_counts,
        )

    stream_df = triage(responses).withColumns(
        {"hour_start": truncate_to_utc_hour("fetched_at"), **count_exprs}
    )
    run_available_batches(
        stream_df.select("hour_start", "station_id", *count_exprs),
        warehouse,
        "fetch_health",
        process_batch,
    )
    return health_table.read().drop(BATCH_ID_COLUMN)


def _overwrite_claimed_days(
    readings_df: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the raw readings for the station days where this batch has the latest response.

    Only incoming rows and the existing rows they may replace are shuffled; the rest are copied.
    """
    table = warehouse.raw("precipitation")
    with materialized(
        warehouse.spark, _resolve_day_claims(readings_df, warehouse)
    ) as coverage_df:
        latest_df = with_station_details(
            corrections.filter_latest_readings(readings_df, coverage_df), registry
        )
        incoming_df = latest_df.select(
            *READING_COLUMNS, col("fetched_at").alias("ingested_at")
        )

        def replace_covered_rows(existing_df: DataFrame) -> DataFrame:
            candidates_df, unaffected_df = corrections.split_by_coverage(
                existing_df, coverage_df
            )
            retained_df = (
                corrections.flag_covered_rows(candidates_df, coverage_df)
                .filter("NOT is_claimed")
                .drop("is_claimed")
            )
            return union_all(
                [table.gathered(union_all([incoming_df, retained_df])), unaffected_df]
            )

        if table.exists():
            table.rewrite(
                replace_covered_rows,
                table.periods_of(corrections.get_covered_days(coverage_df)),
                gather=False,
            )
        else:
            table.overwrite(incoming_df)


def _resolve_day_claims(readings_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Record the date ranges that a batch covers, and return those where its response is the latest.

    A range is stored under every month it spans, so only those months can hold overlapping ranges.
    """
    coverage_table = warehouse.table("live/response_claims", dated_by=col("month"))
    coverage_df = corrections.build_request_coverage(readings_df)
    # A replayed batch appends duplicates, which does not change which response is the latest.
    coverage_table.append(coverage_df)
    batch_keys_df = readings_df.select("station_id", "response_id").distinct()
    candidates_df = coverage_table.read(coverage_table.periods_of(coverage_df)).join(
        batch_keys_df, "station_id", "left_semi"
    )
    return corrections.resolve_latest_coverage(candidates_df).join(
        batch_keys_df, "response_id", "left_semi"
    )
