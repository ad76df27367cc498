"""Load readings from single-day, multi-station API calls. Each day is loaded fully or not at all."""

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, date_add, explode, lit, when

from tailrace.functions.dates import DateSet
from tailrace.ingest.observations import (
    FAILED,
    READING_COLUMNS,
    parse_readings_and_failures,
    rejection,
)
from tailrace.ingest.recordings import recordings_to_responses
from tailrace.ingest.registry import with_station_details
from tailrace.ingest.responses import get_latest_attempts
from tailrace.sources.scratch import materialize
from tailrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_NAME = "daily_calls"


class DailyLoadResult(NamedTuple):
    day: date
    rows_inserted: int
    failed_calls: int


def load_days(
    calls: DataFrame, registry: DataFrame, warehouse: Warehouse, loaded_at: datetime
) -> list[DailyLoadResult]:
    """Overwrite the days of the raw table that the calls cover, and return a result for each day.

    For each day and registered station, the latest call that requested it is selected. A day is
    left unchanged if any selected call failed or none has an accepted reading. Failed calls are
    stored with their station IDs, and rejected readings are quarantined. The load is idempotent.
    """
    responses = recordings_to_responses(calls).filter(
        col("chunk_to") == date_add("chunk_from", 1)
    )
    validated_df = materialize(_validate_calls(responses, registry))
    rejection_reason = col("rejection")
    failed_count = count_if(rejection_reason == FAILED)
    inserted_count = when(
        failed_count == 0, count_if(rejection_reason.isNull())
    ).otherwise(0)
    results = sorted(
        map(
            DailyLoadResult._make,
            validated_df.groupBy("chunk_from")
            .agg(inserted_count, failed_count)
            .collect(),
        )
    )

    failures_df = validated_df.filter(rejection_reason == FAILED).select(
        "response_id", "reason", "message"
    )
    requests_df = responses.select(
        "response_id", col("chunk_from").alias("day"), "station_ids"
    )
    warehouse.failures(LOAD_NAME).overwrite(
        requests_df.join(failures_df, "response_id")
    )
    rejected_df = validated_df.filter(rejection_reason != FAILED).select(
        "response_id", *READING_COLUMNS, "rejection"
    )
    warehouse.quarantine("readings", LOAD_NAME).overwrite(rejected_df)

    days_to_load = DateSet(
        frozenset(result.day for result in results if result.rows_inserted)
    )
    if days_to_load.members:
        batch_df = validated_df.filter(
            rejection_reason.isNull() & days_to_load.contains(col("reference_time"))
        )
        output_df = batch_df.select(
            *READING_COLUMNS, lit(loaded_at).alias("ingested_at")
        )
        warehouse.raw("precipitation").replace_days(output_df, days_to_load)
    for result in results:
        level = logging.ERROR if result.failed_calls else logging.INFO
        log.log(level, "%s: %d readings written, %d calls failed", *result)
    return results


def _validate_calls(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Parse each selected call once into readings and failures, and add a ``rejection`` column."""
    station_requests_df = responses.withColumn("station_id", explode("station_ids"))
    latest_df = get_latest_attempts(station_requests_df, ["station_id", "chunk_from"])
    selected_calls_df = materialize(
        latest_df.join(registry, "station_id", "left_semi").select(
            "station_id", "response_id"
        )
    )
    selected_responses_df = responses.drop("station_ids").join(
        selected_calls_df.select("response_id").distinct(), "response_id", "left_semi"
    )
    readings_df = parse_readings_and_failures(selected_responses_df).join(
        selected_calls_df.withColumn("took_call", lit(True)),
        ["station_id", "response_id"],
        "left",
    )
    enriched_df = with_station_details(
        readings_df, registry.withColumn("is_listed", lit(True))
    )
    is_selected_or_unregistered = (
        col("took_call").isNotNull() | col("is_listed").isNull()
    )
    return enriched_df.withColumn("rejection", rejection(is_selected_or_unregistered))
