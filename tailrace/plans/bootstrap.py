"""Bootstrap an empty warehouse, from the initial load to the extracts for the report site."""

from datetime import date, datetime

from tailrace import defaults
from tailrace.functions.dates import DateRange
from tailrace.ingest.fetch import FetchClient, land_observations
from tailrace.ingest.precipitation import load_responses
from tailrace.ingest.reservoir import read_landed_pages, load_resources
from tailrace.plans.build import Checks, build_models
from tailrace.plans.lineage import read_stored_marts
from tailrace.plans.refresh import RunResult
from tailrace.reports.publish import write_extracts
from tailrace.sources.inputs import InputTables
from tailrace.sources.warehouse import Warehouse


def run_bootstrap(
    inputs: InputTables,
    client: FetchClient,
    warehouse: Warehouse,
    run_date: date,
    loaded_at: datetime,
    service_url: str = "",
    first_day: date = defaults.HISTORY.start,
) -> RunResult:
    """Load the reservoir pages, backfill all readings, then build, check and export the models.

    Responses are landed in the warehouse before loading, so an interrupted run can be restarted
    and fetches only what is missing. A request that still fails after retries aborts the run before
    any readings are loaded. Failed checks are reported but do not stop the run.
    """
    load_resources(read_landed_pages(inputs), warehouse)

    registry = inputs.read("station_registry")
    date_range = DateRange(first_day, run_date)
    landing = InputTables(warehouse.spark, f"{warehouse.root}/landed")
    land_observations(
        registry,
        date_range,
        service_url,
        client,
        landing,
        resume=True,
        runs=defaults.FETCH_RUNS,
    )
    responses = landing.read("observation_responses")
    batch = load_responses(responses, registry, warehouse, date_range, loaded_at)
    if batch.failed:
        return RunResult(batch, models=[])

    build_results = build_models(warehouse, warehouse, Checks.REPORT)
    write_extracts(read_stored_marts(warehouse), warehouse)
    return RunResult(batch, build_results)
