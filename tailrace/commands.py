"""CLI commands. Each takes its options as keyword arguments and returns True on success."""

import os
from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from tailrace.audits.stations import find_gap_ranges, plan_gap_requests
from tailrace.functions.dates import DateRange
from tailrace.ingest import catalog, daily_calls, fetch, precipitation, reservoir
from tailrace.ingest.evolution import replay_loads
from tailrace.ingest.recordings import ReplayFetcher
from tailrace.ingest.registry import filter_stations_by_area
from tailrace.models.staging import stage_precipitation
from tailrace.plans import quality, refresh
from tailrace.plans.bootstrap import run_bootstrap
from tailrace.plans.build import Checks, build_models
from tailrace.plans.lineage import RAW_TABLES, load_models
from tailrace.query_index import discover_queries
from tailrace.reports import publish
from tailrace.reports.selection import ReportSelection
from tailrace.sources.http import HttpFetcher, http_transport
from tailrace.sources.inputs import InputTables
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming.jobs import STREAM_JOBS

CLIENT_ID_VARIABLE = "TAILRACE_CLIENT_ID"


def import_tables(inputs: InputTables, warehouse: Warehouse) -> bool:
    """Overwrite the warehouse's four raw tables with the tables in the input directory."""
    warehouse.import_tables(inputs, RAW_TABLES)
    return True


def fetch_observations(
    inputs: InputTables, url: str, days: DateRange, areas: str | None, resume: bool
) -> bool:
    """Fetch a date range from the weather API and land the responses in the input directory."""
    stations = filter_stations_by_area(inputs.read("station_registry"), areas)
    fetch.land_observations(
        stations, days, url, _create_weather_fetcher(), inputs, resume
    )
    return True


def fetch_days(inputs: InputTables, url: str, days: DateRange) -> bool:
    """Fetch each day in a date range for all stations, using batched multi-station requests."""
    for day in days.days():
        fetch.land_day(
            inputs.read("station_registry"), day, url, _create_weather_fetcher(), inputs
        )
    return True


def fetch_gaps(inputs: InputTables, warehouse: Warehouse, url: str) -> bool:
    """Fetch missing days for registered stations, to be loaded by the precipitation stream."""
    gaps = find_gap_ranges(stage_precipitation(warehouse.read("precipitation")))
    requests = plan_gap_requests(gaps, inputs.read("station_registry"))
    fetch.land_requests(requests, url, _create_weather_fetcher(), inputs)
    return True


def fetch_catalog(inputs: InputTables, url: str) -> bool:
    """Fetch the station catalog from the weather API and land it in the input directory."""
    fetch.land_catalog(url, _create_weather_fetcher(), inputs)
    return True


def fetch_reservoir(inputs: InputTables, resource: list[list[str]]) -> bool:
    """Fetch resources from the reservoir API and land them in the input directory."""
    fetch.land_resources(
        dict(resource), datetime.now(UTC), HttpFetcher(http_transport()), inputs
    )
    return True


def load_precipitation(
    inputs: InputTables, warehouse: Warehouse, days: DateRange, areas: str | None
) -> bool:
    """Load or reload a date range of landed readings, all or nothing."""
    return not precipitation.load_range(
        inputs, warehouse, days, datetime.now(UTC), areas
    ).failed


def load_days(inputs: InputTables, warehouse: Warehouse, days: DateRange) -> bool:
    """Load a date range from batched multi-station responses, all or nothing per day."""
    recordings = inputs.read("service_recordings").filter(
        days.contains(col("chunk_from"))
    )
    registry = inputs.read("station_registry")
    results = daily_calls.load_days(recordings, registry, warehouse, datetime.now(UTC))
    return not any(result.failed_calls for result in results)


def export_precipitation(
    inputs: InputTables, output: str, days: DateRange, areas: str | None
) -> bool:
    """Export a date range of landed readings to CSV."""
    return not precipitation.export_range(inputs, output, days, areas).failed


def compact(warehouse: Warehouse, days: DateRange) -> bool:
    """Compact a date range of raw readings, sorted by station to reduce aggregation shuffle size."""
    warehouse.raw("precipitation").compact(days, order=["station_id", "reference_time"])
    return True


def load_reservoir(
    inputs: InputTables, warehouse: Warehouse, pages_since: date | None
) -> bool:
    """Load the four landed reservoir resources and print the tables' row counts."""
    reservoir.load_resources(
        reservoir.read_landed_pages(inputs, pages_since), warehouse
    )
    counts = warehouse.row_counts(resource.name for resource in reservoir.RESOURCES)
    counts.show(truncate=False)
    return counts.filter("error is not null").isEmpty()


def replay_reservoir(
    inputs: InputTables, warehouse: Warehouse, pages_since: date | None
) -> bool:
    """Replay the landed reservoir loads sequentially and write a log of the schema after each."""
    schema_log = warehouse.table("changes/reservoir_columns")
    schema_log.overwrite(
        replay_loads(reservoir.read_landed_pages(inputs, pages_since), warehouse)
    )
    schema_log.read().filter("is_new").show(truncate=False)
    return True


def stations(
    inputs: InputTables, warehouse: Warehouse, areas: str | None, include_closed: bool
) -> bool:
    """Publish the landed station catalog and print station counts per area."""
    parsed_catalog = catalog.read_catalog(inputs.read("catalog_responses"))
    listing = catalog.publish_listing(
        parsed_catalog, warehouse, areas, active_only=not include_closed
    )
    catalog.count_by_area(listing).orderBy("is_total", "el_area").show()
    if parsed_catalog.failed:
        print(
            "The failed pages are listed in",
            warehouse.table(catalog.FAILED_PAGES_TABLE).path,
        )
    return not parsed_catalog.failed


def bootstrap(
    inputs: InputTables,
    warehouse: Warehouse,
    run_date: date | None,
    service_url: str | None,
) -> bool:
    """Initialize a new warehouse: backfill all history, then build, validate and export."""
    now = datetime.now(UTC)
    fetcher = (
        _create_weather_fetcher()
        if service_url
        else ReplayFetcher(inputs.read("service_recordings"))
    )
    result = run_bootstrap(
        inputs, fetcher, warehouse, run_date or now.date(), now, service_url or ""
    )
    return not result.batch.failed


def build(warehouse: Warehouse, checks: str) -> bool:
    """Build all models from the warehouse's raw tables."""
    results = build_models(warehouse, warehouse, Checks(checks), count_rows=True)
    for result in results:
        print(result.model.name, result.status, result.row_count)
    return all(result.status == "passed" for result in results)


def check(warehouse: Warehouse) -> bool:
    """Run the data quality checks and store the failing rows."""
    return quality.report(
        quality.store_failures(load_models(warehouse, warehouse), warehouse)
    )


def daily(
    inputs: InputTables,
    warehouse: Warehouse,
    run_date: date | None,
    pages_since: date | None,
) -> bool:
    """Load the reservoir resources and yesterday's readings, then rebuild and check all models."""
    now = datetime.now(UTC)
    result = refresh.run_daily(
        inputs, warehouse, run_date or now.date(), now, pages_since
    )
    return not result.batch.failed


def refresh_trends(warehouse: Warehouse, days: DateRange) -> bool:
    """Update the stored precipitation trends after a date range has been reloaded."""
    refresh.refresh_trends(warehouse, days).groupBy("change_kind").count().show()
    return True


def extracts(warehouse: Warehouse, output: str) -> bool:
    """Write the four sorted mart extracts."""
    destination = Warehouse(warehouse.spark, output)
    publish.write_extracts(load_models(warehouse, warehouse), destination).show()
    return True


def pages(
    warehouse: Warehouse,
    output: str,
    area_name: str | None,
    from_year: int | None,
    to_year: int | None,
) -> bool:
    """Write the datasets for the four report pages."""
    destination = Warehouse(warehouse.spark, output)
    selection = ReportSelection(area_name, from_year, to_year)
    marts_exist = all(
        warehouse.mart(extract.mart).exists() for extract in publish.EXTRACTS
    )
    publish.write_pages(
        load_models(warehouse, warehouse), destination, selection, marts_exist
    ).show(100)
    return True


def stream(
    job: str, inputs: InputTables, warehouse: Warehouse, files_per_batch: int | None
) -> bool:
    """Run a streaming job on the files that have landed since its last run."""
    STREAM_JOBS[job].run(inputs, warehouse, files_per_batch)
    return True


def query(name: str, inputs: InputTables, save: str | None) -> bool:
    """Run a predefined query, and show its first rows or save the full result as Parquet."""
    df = discover_queries()[name](inputs.spark, inputs.folder)
    if save:
        df.write.parquet(save)
    else:
        df.show()
    return True


def _create_weather_fetcher() -> HttpFetcher:
    return HttpFetcher(http_transport(os.environ.get(CLIENT_ID_VARIABLE)))
