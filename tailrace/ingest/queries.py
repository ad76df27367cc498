"""Queries that run the ingest jobs and their individual steps on a directory of input tables.

Queries that write use a working copy and return the data read back from it, so the input
directory is never modified. To load into your own warehouse, call the underlying jobs directly.
"""

from contextlib import suppress
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, size, struct

from tailrace import defaults
from tailrace.concurrency import map_concurrently
from tailrace.functions.dates import DateRange
from tailrace.functions.naming import quoted
from tailrace.ingest import (
    catalog,
    inference,
    observations,
    precipitation,
    requests,
    reservoir,
)
from tailrace.ingest.daily_calls import load_days
from tailrace.ingest.evolution import replay_loads
from tailrace.ingest.fetch import land_observations
from tailrace.ingest.recordings import ReplayFetcher
from tailrace.ingest.registry import (
    EmptyStationSelectionError,
    filter_stations_by_area,
    with_station_details,
)
from tailrace.operators.merge import union_all
from tailrace.sources.csv import read_csv
from tailrace.sources.inputs import InputTables
from tailrace.sources.literals import create_literal_df
from tailrace.sources.schemas import TABLE_SCHEMAS
from tailrace.sources.scratch import materialize, create_scratch_dir
from tailrace.sources.warehouse import Warehouse

_RESERVOIR_TABLES = ("reservoir_stats", "reservoir_min_max_median", "areas_elspot")
_CELL_SCHEMA = """
    resource string, response_id bigint, record_index int,
    column_name string, data_type string, value string
"""


def select_stations(
    spark: SparkSession, data_dir: str, areas: str = defaults.RELOADED_AREAS
) -> DataFrame:
    """Return the registered stations in the given price areas."""
    return filter_stations_by_area(
        InputTables(spark, data_dir).read("station_registry"), areas
    )


def lookup_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings with each station's current name and area from the registry."""
    inputs = InputTables(spark, data_dir)
    stored = inputs.read("precipitation")
    return with_station_details(stored, inputs.read("station_registry")).select(
        *stored.columns
    )


def plan_backfill(
    spark: SparkSession, data_dir: str, days: DateRange = defaults.PLANNED_BACKFILL
) -> DataFrame:
    """Split a date range into calendar-year requests for every registered station."""
    return requests.plan_requests(
        InputTables(spark, data_dir).read("station_registry"), days
    )


def fetch_observations(
    spark: SparkSession, data_dir: str, days: DateRange = defaults.PLANNED_BACKFILL
) -> DataFrame:
    """Run a backfill fetch against the recorded calls and return every landed response."""
    inputs = InputTables(spark, data_dir)
    landing = InputTables(spark, create_scratch_dir(spark, "landing"))
    stations = inputs.read("station_registry")
    fetcher = ReplayFetcher(inputs.read("service_recordings"))
    land_observations(stations, days, "", fetcher, landing, runs=defaults.FETCH_RUNS)
    return landing.read("observation_responses")


def triage_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed observation response as ok, no data or failed, with the reason."""
    triaged = observations.triage(
        InputTables(spark, data_dir).read("observation_responses")
    )
    return triaged.select(
        "response_id", *requests.REQUEST_KEY, "outcome", "reason", "message"
    )


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily readings from all ok responses, including superseded ones."""
    return observations.flatten(
        *_read_responses_and_registry(InputTables(spark, data_dir))
    )


def scan_observations(
    spark: SparkSession, data_dir: str, days: DateRange = defaults.RELOAD
) -> DataFrame:
    """Preview a load by returning the readings from the latest responses for a date range."""
    inputs = InputTables(spark, data_dir)
    return precipitation.read_batch(
        *_read_responses_and_registry(inputs), days
    ).readings


def resume_stopped_ingest(
    spark: SparkSession, data_dir: str, days: DateRange = defaults.INTERRUPTED_RELOAD
) -> DataFrame:
    """Store and return the pending (missing or failed) requests of an interrupted load."""
    inputs = InputTables(spark, data_dir)
    pending_table = Warehouse.working_copy(inputs).table(f"work_lists/{days}")
    pending_table.overwrite(
        requests.find_pending_requests(*_read_responses_and_registry(inputs), days)
    )
    return pending_table.read()


def ingest_precipitation_range(
    spark: SparkSession, data_dir: str, days: DateRange = defaults.RELOAD
) -> DataFrame:
    """Reload a date range for all stations and return the raw table."""
    return ingest_precipitation_areas(spark, data_dir, days, areas=None)


def ingest_precipitation_daily(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Load the day before ``run_date`` and return the raw table."""
    return ingest_precipitation_range(spark, data_dir, DateRange.day_before(run_date))


def ingest_precipitation_areas(
    spark: SparkSession,
    data_dir: str,
    days: DateRange = defaults.RELOAD,
    areas: str | None = defaults.RELOADED_AREAS,
) -> DataFrame:
    """Reload a date range for the stations in the given areas and return the raw table."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.working_copy(inputs, "precipitation")
    with suppress(EmptyStationSelectionError):
        precipitation.load_range(inputs, warehouse, days, defaults.LOAD_TIME, areas)
    return warehouse.read("precipitation")


def ingest_failure_gate(
    spark: SparkSession, data_dir: str, days: DateRange = defaults.INTERRUPTED_RELOAD
) -> DataFrame:
    """Return the failed requests that block a reload, with the unchanged table's row count."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.working_copy(inputs, "precipitation")
    failures = precipitation.load_range(
        inputs, warehouse, days, defaults.LOAD_TIME
    ).failures
    row_count = warehouse.read("precipitation").count()
    return failures.withColumn("table_rows", lit(row_count).cast("bigint"))


def backfill_precipitation_history(
    spark: SparkSession, data_dir: str, days: DateRange = defaults.HISTORY
) -> DataFrame:
    """Backfill a new raw table from the responses to station-year requests and return it."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.working_copy(inputs)
    if precipitation.load_range(inputs, warehouse, days, defaults.LOAD_TIME).failed:
        return create_literal_df(spark, [], TABLE_SCHEMAS["precipitation"])
    return warehouse.read("precipitation")


def ingest_multi_station_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every day covered by the multi-station calls and return the raw table."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.working_copy(inputs, "precipitation")
    calls = inputs.read("service_recordings")
    registry = inputs.read("station_registry")
    load_days(calls, registry, warehouse, defaults.LOAD_TIME)
    return warehouse.read("precipitation")


def export_precipitation_csv(
    spark: SparkSession, data_dir: str, days: DateRange = defaults.HISTORY
) -> DataFrame:
    """Export a backfill to CSV and read it back. The result is empty if any request failed."""
    export_dir = create_scratch_dir(spark, "export")
    batch = precipitation.export_range(InputTables(spark, data_dir), export_dir, days)
    if not batch.rows_to_write:
        return batch.readings.limit(0)
    return read_csv(
        spark, f"{export_dir}/{precipitation.EXPORT_NAME}", batch.readings.schema
    )


def scan_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station catalog entry with its price area, including inactive stations."""
    return _read_catalog(spark, data_dir).entries.select(*catalog.LISTING_COLUMNS)


def discover_stations(
    spark: SparkSession,
    data_dir: str,
    areas: str | None = None,
    active_only: bool = True,
) -> DataFrame:
    """Publish and return the listing of catalog stations with their price areas."""
    warehouse = Warehouse.working_copy(InputTables(spark, data_dir))
    return catalog.publish_listing(
        _read_catalog(spark, data_dir), warehouse, areas, active_only
    )


def list_stations_by_area(
    spark: SparkSession, data_dir: str, areas: str = defaults.LISTED_AREAS
) -> DataFrame:
    """Return the active and inactive catalog stations in the given areas, ranked by name."""
    entries = catalog.filter_entries(
        _read_catalog(spark, data_dir).entries, areas, active_only=False
    )
    return catalog.rank_by_name(entries).select(
        "el_area", "position", "id", "name", "county", "municipality", "is_active"
    )


def station_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active catalog stations per area and in total."""
    entries = _read_catalog(spark, data_dir).entries
    return catalog.count_by_area(
        catalog.filter_entries(entries, areas=None, active_only=True)
    )


def map_county_to_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every county spelling in the catalog's history to its price area."""
    return catalog.count_county_spellings(
        InputTables(spark, data_dir).read("catalog_responses")
    )


def infer_resource_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of each reservoir resource with their column names and inferred types."""
    return inference.describe_fields(
        InputTables(spark, data_dir).read("reservoir_responses")
    )


def scan_json_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each landed resource to a table with an inferred schema and read it back unpivoted."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.working_copy(inputs)
    records = materialize(
        inference.parse_untyped_records(inputs.read("reservoir_responses"))
    )

    def write_and_unpivot(resource: str) -> DataFrame:
        table = warehouse.table(f"inferred/resource-{quote(resource, safe='')}")
        resource_records = records.filter(col("resource") == resource).drop("resource")
        table.overwrite(inference.pivot_fields(resource_records))
        return _unpivot_records(table.read()).withColumn("resource", lit(resource))

    non_empty_resources = (
        records.filter(size("fields") > 0).select("resource").distinct()
    )
    dfs = map_concurrently(
        spark,
        write_and_unpivot,
        [row.resource for row in non_empty_resources.collect()],
    )
    return union_all([create_literal_df(spark, [], _CELL_SCHEMA), *dfs])


def merge_reservoir_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed records into the weekly reservoir table and return it."""
    return _load_and_read_resource(spark, data_dir, reservoir.WEEKLY_STATS)


def merge_reservoir_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed records into the seasonal bands table and return it."""
    return _load_and_read_resource(spark, data_dir, reservoir.BANDS)


def replace_latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of the latest published week with the most recent load and return it."""
    return _load_and_read_resource(spark, data_dir, reservoir.LATEST_WEEK)


def unnest_area_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest the latest area load into child tables and return their union."""
    warehouse = _load_resource(spark, data_dir, reservoir.AREAS)
    names = [f"{reservoir.AREAS.name}_{name}" for name in reservoir.AREA_LISTS]
    return union_all(
        warehouse.read(name).select(lit(name).alias("child_table"), "*")
        for name in names
    )


def ingest_reservoir_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed pages and return the row counts of the four reservoir tables."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.working_copy(inputs, *_RESERVOIR_TABLES)
    reservoir.load_resources(inputs.read("reservoir_responses"), warehouse)
    return warehouse.row_counts(resource.name for resource in reservoir.RESOURCES)


def ingest_new_source_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay scheduled loads in order and list the merged reservoir tables' columns after each."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.working_copy(inputs, *_RESERVOIR_TABLES)
    return replay_loads(inputs.read("reservoir_responses"), warehouse)


def _read_responses_and_registry(inputs: InputTables) -> tuple[DataFrame, DataFrame]:
    return inputs.read("observation_responses"), inputs.read("station_registry")


def _read_catalog(spark: SparkSession, data_dir: str) -> catalog.Catalog:
    return catalog.read_catalog(InputTables(spark, data_dir).read("catalog_responses"))


def _load_resource(
    spark: SparkSession, data_dir: str, resource: reservoir.Resource
) -> Warehouse:
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.working_copy(
        inputs, *([resource.name] if resource.is_merged else [])
    )
    reservoir.load_resource(inputs.read("reservoir_responses"), resource, warehouse)
    return warehouse


def _load_and_read_resource(
    spark: SparkSession, data_dir: str, resource: reservoir.Resource
) -> DataFrame:
    df = _load_resource(spark, data_dir, resource).read(resource.name)
    return reservoir.select_documented_columns(df, resource)


def _unpivot_records(records: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null value, cast to string so any schemas can be unioned."""
    cells = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            col(quoted(name)).cast("string").alias("value"),
        )
        for name, data_type in records.drop(*inference.RECORD_ID_COLUMNS).dtypes
    ]
    return records.select(*inference.RECORD_ID_COLUMNS, inline(array(*cells))).dropna()
