"""Entry points that run builds, checks and refreshes from an input directory into a working copy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tailrace import defaults
from tailrace.functions.dates import DateRange
from tailrace.ingest.precipitation import load_range
from tailrace.ingest.price_areas import PRICE_AREAS
from tailrace.ingest.recordings import ReplayFetcher
from tailrace.models import queries as models
from tailrace.models.precipitation import AREA_WEEK_KEY, TREND_MEASURE_COLUMNS
from tailrace.operators.checks import AcceptedValues, NotNull, Unique
from tailrace.plans import bootstrap, quality, refresh
from tailrace.plans.build import Checks, build_models
from tailrace.plans.lineage import RAW_TABLES, load_models
from tailrace.reports.publish import BIGGEST_CHANGES
from tailrace.sources.inputs import InputTables
from tailrace.sources.literals import create_literal_df
from tailrace.sources.warehouse import Warehouse

_EVENT_SCHEMA = """
    el_area string, area_name string, iso_year int, iso_week int, observation_date date,
    change_type string, fill_pct_change double, fill_pct double, weekly_precipitation_mm double
"""


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models without checks and return each model's published row count."""
    inputs = InputTables(spark, data_dir)
    results = build_models(inputs, Warehouse.working_copy(inputs), count_rows=True)
    return create_literal_df(
        spark,
        [
            (r.model.name, r.model.layer, r.model.materialization, r.row_count)
            for r in results
        ],
        "model string, layer string, materialization string, row_count bigint",
    )


def build_marts_with_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, skipping those downstream of a failed check, and return their statuses."""
    inputs = InputTables(spark, data_dir)
    results = build_models(
        inputs, Warehouse.working_copy(inputs), Checks.GATE, count_rows=True
    )
    return create_literal_df(
        spark,
        [(r.model.name, r.status, r.failed_checks, r.row_count) for r in results],
        "model string, status string, failed_checks bigint, row_count bigint",
    )


def run_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each declared check."""
    results = quality.run_checks(load_models(InputTables(spark, data_dir)))
    quality.report(results)
    return create_literal_df(
        spark,
        [
            (r.model, r.check.column, r.check.name, r.failures, r.passed)
            for r in results
        ],
        "model string, column_name string, check_name string, failures bigint, passed boolean",
    )


def check_failure_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the declared checks, and store the failing rows."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.working_copy(inputs)
    quality.store_failures(load_models(inputs), warehouse)
    return warehouse.table(quality.DETAILS_TABLE).read()


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged reservoir rows with a null ``observation_date``."""
    return NotNull("observation_date").offending_rows(
        models.stg_reservoir_stats(spark, data_dir)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and areas of stations with a duplicate ``station_id``."""
    return Unique("station_id").offending_rows(models.int_stations(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged reservoir rows whose ``el_area`` is not one of the five price areas."""
    staged = models.stg_reservoir_stats(spark, data_dir)
    return AcceptedValues("el_area", PRICE_AREAS).offending_rows(staged)


def bootstrap_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Bootstrap from recorded responses and return the event extract (empty if a request failed)."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.working_copy(inputs)
    client = ReplayFetcher(inputs.read("service_recordings"))
    if bootstrap.run_bootstrap(
        inputs, client, warehouse, run_date, defaults.LOAD_TIME
    ).batch.failed:
        return create_literal_df(spark, [], _EVENT_SCHEMA)
    return BIGGEST_CHANGES.table(warehouse).read()


def daily_refresh(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Run the full daily pipeline and return the event table (empty if a load failed)."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.working_copy(inputs, *RAW_TABLES)
    if refresh.run_daily(inputs, warehouse, run_date, defaults.LOAD_TIME).batch.failed:
        return create_literal_df(spark, [], _EVENT_SCHEMA)
    return warehouse.mart("rpt_biggest_changes").read()


def refresh_trends_after_reload(
    spark: SparkSession, data_dir: str, date_range: DateRange = defaults.RELOAD
) -> DataFrame:
    """Reload a date range and return the resulting changes to the stored precipitation trends."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.working_copy(inputs, "precipitation", "areas_elspot")
    refresh.rebuild_trends(warehouse)
    load_range(inputs, warehouse, date_range, defaults.LOAD_TIME)
    return refresh.refresh_trends(warehouse, date_range).select(
        *AREA_WEEK_KEY, "change_kind", "weekly_precipitation_mm", *TREND_MEASURE_COLUMNS
    )
