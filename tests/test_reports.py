from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tailrace.crosscheck import build_expected_sql
from tailrace.plans.build import build_models
from tailrace.plans.lineage import read_stored_marts
from tailrace.query_index import discover_queries
from tailrace.reports import publish, queries, reservoir
from tailrace.reports.selection import ReportSelection
from tailrace.sources.warehouse import Warehouse
from tests.builders import write_input_tables, make_reading
from tests.compare import bag, database


@pytest.fixture(scope="module")
def marts(awkward_inputs):
    warehouse = Warehouse.working_copy(awkward_inputs)
    build_models(awkward_inputs, warehouse)
    return read_stored_marts(warehouse)


def test_later_week_start_excludes_other_areas_except_on_status_board(spark, inputs):
    monday_reading = make_reading("A", "2024-01-01", 1)
    tuesday_reading = make_reading("B", "2024-01-02", 1, el_area="NO2")
    write_input_tables(inputs, precipitation=[monday_reading, tuesday_reading])
    assert bag(queries.latest_precipitation(spark, inputs.folder), "el_area") == {
        ("NO2",): 1
    }
    assert queries.area_status_board(spark, inputs.folder).count() == 2


def test_reversed_year_range_returns_empty_timeline_and_null_kpis(marts):
    trends_df = marts["rpt_reservoir_trends"]
    selection = ReportSelection("A", 2024, 2019)
    assert reservoir.timeline(trends_df, selection).isEmpty()
    assert reservoir.key_figures(trends_df, selection).collect() == [("A", *[None] * 5)]


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("latest_reservoir", lambda row: row.el_area),
        ("fill_overview", lambda row: row.observation_date),
        ("area_change_timeline", lambda row: row.observation_date),
        ("precipitation_overview", lambda row: row.week_start_date),
        ("year_options", lambda row: -int(row.iso_year)),
        ("telemetry_slowest", lambda row: -row.ms),
        ("telemetry_queries", lambda row: (row.ms is None, -(row.ms or 0))),
    ],
)
def test_query_results_are_sorted(spark, awkward_inputs, name, key):
    sort_keys = list(
        map(key, discover_queries()[name](spark, awkward_inputs.folder).collect())
    )
    assert sort_keys and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("reservoir_timeline", ["observation_date"]),
        ("fill_with_precipitation", ["observation_date"]),
        ("precipitation_timeline", ["week_start_date"]),
        ("precipitation_year_overlay", ["iso_year", "iso_week"]),
    ],
)
def test_rows_are_contiguous_and_sorted_per_area(spark, awkward_inputs, name, order):
    rows = (
        discover_queries()[name](spark, awkward_inputs.folder)
        .select("el_area", *order)
        .collect()
    )
    area_groups = [
        list(group) for _, group in groupby(rows, key=lambda row: row.el_area)
    ]
    assert len(area_groups) == len({row.el_area for row in rows}) > 1
    assert all(group == sorted(group) for group in area_groups)


@pytest.mark.parametrize("runs", [1, 2])
def test_extracts_are_globally_sorted_across_files(marts, warehouse, set_conf, runs):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for _ in range(runs):
        publish.write_extracts(marts, warehouse)
    files = sorted(Path(warehouse.root, "extracts/biggest_changes").glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [(row["el_area"], row["observation_date"]) for row in rows]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)


def test_all_page_datasets_are_written_with_expected_row_counts(
    marts, warehouse, awkward_inputs
):
    manifest_rows = publish.write_pages(
        marts, warehouse, queries.ALL_AREAS_SELECTION
    ).collect()
    row_counts = {f"{row.page}/{row.data_set}": row.row_count for row in manifest_rows}
    query_by_dataset = {
        "overview/latest_reservoir": "latest_reservoir",
        "overview/cumulative_precipitation": "precip_cumulative_all",
        "reservoir/timeline": "reservoir_timeline",
        "reservoir/key_figures": "reservoir_kpis",
        "precipitation/year_over_year": "precip_yoy_series",
        "precipitation/weekly_overlay": "precipitation_year_overlay",
        "changes/top_fill_changes": "top_reservoir_changes",
        "changes/top_precipitation_weeks": "top_precipitation_weeks",
    }
    assert len(row_counts) == 25 and all(row_counts.values())
    for dataset, query_name in query_by_dataset.items():
        expected = (
            database(awkward_inputs.folder)
            .execute(build_expected_sql(query_name))
            .fetchall()
        )
        assert row_counts[dataset] == len(expected)
