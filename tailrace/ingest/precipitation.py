"""Load a date range of landed readings into the raw table or a CSV export, all or nothing."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tailrace.functions.dates import DateRange
from tailrace.ingest.observations import (
    FAILED,
    READING_COLUMNS,
    parse_readings_and_failures,
    rejection,
)
from tailrace.ingest.price_areas import parse_area_codes
from tailrace.ingest.registry import filter_stations_by_area, with_station_details
from tailrace.ingest.requests import REQUEST_KEY, get_latest_responses
from tailrace.operators.checks import require_not_null
from tailrace.sources.csv import write_csv
from tailrace.sources.inputs import InputTables
from tailrace.sources.scratch import materialize
from tailrace.sources.table import Table
from tailrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ["station_id", "station_name", "el_area", "reference_time"]
EXPORT_NAME = "precipitation.csv"


@dataclass(frozen=True)
class Batch:
    """A load's latest responses, split into valid readings, rejected rows and failed requests."""

    readings: DataFrame
    rejected: DataFrame
    failures: DataFrame
    reading_count: int
    rejected_count: int
    failure_count: int

    @property
    def failed(self) -> bool:
        return self.failure_count > 0

    @property
    def rows_to_write(self) -> int:
        """Reading count, or 0 if any request failed: overwriting would drop that station's rows."""
        return 0 if self.failed else self.reading_count


def read_batch(
    responses: DataFrame, registry: DataFrame, days: DateRange, areas: str | None = None
) -> Batch:
    """Build a batch from the latest response to each request in a range, decoding each body once.

    A load of all stations keeps readings from unregistered stations. A load filtered by ``areas``
    rejects them, because a rerun would not overwrite them.
    """
    latest = get_latest_responses(
        responses, filter_stations_by_area(registry, areas), days
    )
    is_selected = (
        lit(True) if areas is None else col("el_area").isin(parse_area_codes(areas))
    )
    parsed = materialize(
        with_station_details(parse_readings_and_failures(latest), registry).withColumn(
            "rejection", rejection(is_selected)
        )
    )
    reason = col("rejection")
    conditions = is_valid, is_rejected, is_failure = (
        reason.isNull(),
        reason != FAILED,
        reason == FAILED,
    )
    failures = parsed.filter(is_failure).withColumn(
        "station_id", col("requested_station")
    )
    return Batch(
        parsed.filter(is_valid).select(*READING_COLUMNS),
        parsed.filter(is_rejected).select("response_id", *READING_COLUMNS, "rejection"),
        failures.select(*REQUEST_KEY, "response_id", "reason", "message"),
        *parsed.select(*map(count_if, conditions)).first(),
    )


def load_range(
    inputs: InputTables,
    warehouse: Warehouse,
    days: DateRange,
    loaded_at: datetime,
    areas: str | None = None,
) -> Batch:
    """Run ``load_responses`` on the responses and station registry in an input directory."""
    responses = inputs.read("observation_responses")
    registry = inputs.read("station_registry")
    return load_responses(responses, registry, warehouse, days, loaded_at, areas)


def load_responses(
    responses: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    days: DateRange,
    loaded_at: datetime,
    areas: str | None = None,
) -> Batch:
    """Overwrite a date range of the raw table with landed readings, creating the table if needed.

    If any request failed, only the failures are written. An empty batch deletes nothing. With
    ``areas``, only rows for registered stations in those areas are replaced. The load is
    idempotent.
    """
    batch = read_batch(responses, registry, days, areas)
    load_name = build_load_name(days, areas)
    store_failures(batch, warehouse.failures(load_name))
    if batch.failed:
        return batch
    warehouse.quarantine("readings", load_name).overwrite(batch.rejected)
    if batch.rows_to_write:
        readings = require_not_null(batch.readings, REQUIRED_COLUMNS)
        scope = (
            filter_stations_by_area(registry, areas).select("station_id")
            if areas
            else None
        )
        warehouse.raw("precipitation").replace_days(
            readings.withColumn("ingested_at", lit(loaded_at)), days, scope
        )
    warehouse.create_if_missing("precipitation")
    _log_load_summary(batch, days, warehouse.raw("precipitation").path)
    return batch


def export_range(
    inputs: InputTables, output_dir: str, days: DateRange, areas: str | None = None
) -> Batch:
    """Export the readings that ``load_range`` would load to CSV, overwriting any previous export.

    If any request failed, the failures are written to ``output_dir`` instead, using the warehouse
    layout.
    """
    target = f"{output_dir}/{EXPORT_NAME}"
    registry = inputs.read("station_registry")
    batch = read_batch(inputs.read("observation_responses"), registry, days, areas)
    store_failures(
        batch,
        Warehouse(inputs.spark, output_dir).failures(build_load_name(days, areas)),
    )
    if batch.rows_to_write:
        write_csv(batch.readings, target)
        _log_load_summary(batch, days, target)
    return batch


def build_load_name(days: DateRange, areas: str | None = None) -> str:
    return "_".join([str(days), *(parse_area_codes(areas) if areas else [])])


def store_failures(batch: Batch, table: Table) -> None:
    """Write the batch's failed requests, or clear those of a previous run if there are none."""
    if batch.failed or table.exists():
        table.overwrite(batch.failures)
    if batch.failed:
        log.error(
            "Nothing was loaded: %d requests failed, see %s",
            batch.failure_count,
            table.path,
        )


def _log_load_summary(batch: Batch, days: DateRange, target: str) -> None:
    counts = batch.rows_to_write, batch.rejected_count
    log.info(
        "Loaded %s into %s: %d readings written, %d rejected", days, target, *counts
    )
