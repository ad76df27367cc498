from pathlib import Path

import pytest

from tailrace import defaults
from tailrace.ingest.precipitation import load_range
from tailrace.plans import quality, refresh
from tailrace.plans.build import Checks, build_models
from tailrace.plans.lineage import MODELS, RAW_TABLES, STAGES, load_models
from tests.builders import (
    make_reservoir_band,
    land,
    write_input_tables,
    listed_area,
    make_observation,
    page,
    make_reading,
    make_reservoir_week,
    make_observation_response,
)
from tests.compare import assert_matches_sql, bag


@pytest.fixture
def clean_inputs(inputs):
    write_input_tables(
        inputs,
        precipitation=[make_reading("A", "2024-01-01", 1.0)],
        station_registry=[("A", "Station A", "NO1")],
        reservoir_stats=[make_reservoir_week("2024-01-01", 0.5)],
        reservoir_min_max_median=[make_reservoir_band(1, 0.2, 0.5, 0.8)],
        areas_elspot=[listed_area(1, "East.")],
    )
    return inputs


def test_models_depend_only_on_earlier_stages():
    available = set(RAW_TABLES)
    for stage in STAGES:
        assert all(set(model.reads) <= available for model in stage)
        available |= {model.name for model in stage}
    assert (len(MODELS), sum(len(model.checks) for model in MODELS)) == (13, 19)


def test_failed_check_preserves_previous_versions_of_downstream_models(
    spark, clean_inputs, warehouse
):
    assert {o.status for o in build_models(clean_inputs, warehouse, Checks.GATE)} == {
        "passed"
    }

    land(
        clean_inputs,
        "reservoir_stats",
        [make_reservoir_week("2024-01-01", 0.5, area=6)],
    )
    land(clean_inputs, "precipitation", [make_reading("A", "2024-02-01", 1.0)])
    outcomes = build_models(clean_inputs, warehouse, Checks.GATE)

    assert {o.model.name: o.status for o in outcomes if o.status != "passed"} == {
        "stg_reservoir_stats": "failed",
        "int_reservoir_enriched": "skipped",
        "fct_reservoir_weekly": "skipped",
        "rpt_reservoir_trends": "skipped",
        "rpt_biggest_changes": "skipped",
    }
    assert spark.table("staging__stg_reservoir_stats").count() == 2
    assert warehouse.mart("fct_reservoir_weekly").read().count() == 1
    assert warehouse.mart("rpt_precipitation_trends").read().count() == 2
    assert not spark.catalog.isCached("intermediate__int_precipitation_weekly")


def test_failing_rows_are_stored_until_check_passes(clean_inputs, warehouse):
    clean_models = {"int_stations": load_models(clean_inputs)["int_stations"]}
    land(
        clean_inputs,
        "precipitation",
        [make_reading("A", "2024-02-01", 1.0, station_name="Renamed")],
    )
    failing_models = {"int_stations": load_models(clean_inputs)["int_stations"]}
    failures_table = warehouse.table("checks/int_stations/station_id_unique")

    assert not quality.report(quality.store_failures(failing_models, warehouse))
    assert set(bag(failures_table.read(), "station_name")) == {
        ("Station A",),
        ("Renamed",),
    }
    assert quality.report(quality.store_failures(clean_models, warehouse))
    assert failures_table.read().isEmpty()


def test_failed_request_aborts_daily_run_before_build(clean_inputs, warehouse):
    land(
        clean_inputs,
        "observation_responses",
        [make_observation_response("A", "2025-12-31/2026-01-01", "")],
    )
    run = refresh.run_daily(
        clean_inputs, warehouse, defaults.RUN_DATE, defaults.LOAD_TIME
    )
    assert run.batch.failed and not run.models
    assert not warehouse.mart("dim_el_area").exists()


def test_failed_reservoir_load_leaves_readings_unchanged(
    clean_inputs, yearly_warehouse
):
    response = make_observation_response(
        "A", "2025-12-31/2026-01-01", [make_observation("A", "2025-12-31", 1.0)]
    )
    land(clean_inputs, "observation_responses", [response])
    warehouse = yearly_warehouse()
    yearly_warehouse().import_tables(clean_inputs, RAW_TABLES)
    for file in Path(warehouse.raw("reservoir_stats").path).rglob("*.parquet"):
        file.write_text("corrupted on purpose")
    with pytest.raises(Exception, match="reservoir_stats"):
        refresh.run_daily(
            clean_inputs, warehouse, defaults.RUN_DATE, defaults.LOAD_TIME
        )
    assert bag(warehouse.read("precipitation")) == bag(
        clean_inputs.read("precipitation")
    )


def test_daily_run_evolves_schema_and_logs_retained_area_table(
    clean_inputs, warehouse, caplog
):
    record = {"dato_Id": "2024-01-08", "omrType": "EL", "omrnr": 1, "nyttFelt": 3}
    resources = ["reservoir_stats", "reservoir_stats_latest_week"]
    pages = [
        *(page(name, [record]) for name in resources),
        page("areas", "cut short on purpose"),
    ]
    land(clean_inputs, "reservoir_responses", pages)
    warehouse.import_tables(clean_inputs, RAW_TABLES)
    refresh.run_daily(clean_inputs, warehouse, defaults.RUN_DATE, defaults.LOAD_TIME)
    assert all((3,) in bag(warehouse.read(name), "nytt_felt") for name in resources)
    assert bag(warehouse.mart("rpt_biggest_changes").read(), "area_name") == {
        ("East",): 1
    }
    assert "keeping areas_elspot" in caplog.text


def test_build_with_missing_raw_table_publishes_nothing(clean_inputs, warehouse):
    warehouse.import_tables(clean_inputs, RAW_TABLES[1:])
    with pytest.raises(FileNotFoundError, match="raw/precipitation"):
        build_models(warehouse, warehouse)
    assert not Path(warehouse.root, "marts").exists()


def test_daily_run_is_idempotent_on_partitioned_warehouse(
    awkward_inputs, yearly_warehouse
):
    yearly_warehouse().import_tables(awkward_inputs, RAW_TABLES)
    for _ in range(2):
        warehouse = yearly_warehouse()
        refresh.run_daily(
            awkward_inputs, warehouse, defaults.RUN_DATE, defaults.LOAD_TIME
        )
        events_df = warehouse.mart("rpt_biggest_changes").read()
        assert_matches_sql(events_df, "daily_refresh", awkward_inputs.folder)
    assert not warehouse.quarantine("stg_reservoir_stats", "build").read().isEmpty()


def test_incremental_trends_refresh_matches_full_rebuild(
    awkward_inputs, yearly_warehouse
):
    warehouse = yearly_warehouse()
    warehouse.import_tables(awkward_inputs, ["precipitation", "areas_elspot"])
    refresh.rebuild_trends(warehouse)
    load_range(awkward_inputs, warehouse, defaults.RELOAD, defaults.LOAD_TIME)

    assert not refresh.refresh_trends(warehouse, defaults.RELOAD).isEmpty()
    assert refresh.refresh_trends(warehouse, defaults.RELOAD).isEmpty()
    refreshed_rows = bag(warehouse.mart(refresh.TRENDS_TABLE).read())
    refresh.rebuild_trends(warehouse)
    assert refreshed_rows == bag(warehouse.mart(refresh.TRENDS_TABLE).read())
