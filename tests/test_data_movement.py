"""Test that unnecessary shuffles are avoided and that partition counts scale with input size."""

import re
from itertools import groupby

import pytest

from tailrace.functions.dates import DateRange
from tailrace.ingest import corrections
from tailrace.operators.merge import upsert_by_key
from tailrace.operators.spreading import is_colocated_by_key
from tailrace.query_index import discover_queries
from tailrace.reports import publish
from tailrace.sources.partitioned import PartitionedTable
from tailrace.streaming.jobs import STREAM_JOBS
from tests.builders import (
    day,
    make_df,
    write_input_tables,
    make_observation,
    make_reading,
    make_reservoir_week,
    make_observation_response,
)
from tests.compare import bag


@pytest.fixture
def gathered(monkeypatch) -> dict[str, int]:
    """Track the number of rows shuffled when writing to each partitioned table."""
    counts = {}
    original_gathered = PartitionedTable.gathered

    def count_shuffled_rows(table, df):
        table_name = table.path.rpartition("/")[2]
        counts[table_name] = counts.get(table_name, 0) + df.count()
        return original_gathered(table, df)

    monkeypatch.setattr(PartitionedTable, "gathered", count_shuffled_rows)
    return counts


@pytest.fixture
def large_plan(spark, awkward_inputs, monkeypatch, capsys, set_conf):
    """Return a helper that explains a query as if its input were large and checks results match."""

    def explain(query_name: str, materializing_module: str | None = None) -> str:
        query = discover_queries()[query_name]
        expected = bag(query(spark, awkward_inputs.folder))
        bytes_per_task = (
            min(map(awkward_inputs.size_in_bytes, ["precipitation", "reservoir_stats"]))
            // 9
        )
        monkeypatch.setattr(
            "tailrace.operators.spreading.INPUT_BYTES_PER_TASK", bytes_per_task
        )
        set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert bag(query(spark, awkward_inputs.folder)) == expected
        if materializing_module:
            monkeypatch.setattr(f"{materializing_module}.materialize", lambda df: df)
        query(spark, awkward_inputs.folder).explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_partition_counts(plan: str) -> list[int]:
    return [
        int(count) for count in re.findall(r"Exchange \w+\(.*, (\d+)\), [A-Z]", plan)
    ]


def collect_area_runs(series_df) -> list[list]:
    runs = [
        list(run) for _, run in groupby(series_df.collect(), lambda row: row.el_area)
    ]
    return sorted(runs, key=lambda run: run[0].el_area)


def test_correction_shuffles_only_affected_station_month(inputs, warehouse, gathered):
    days = DateRange.parse("2024-01-30/2024-02-03").days()
    existing_readings = [
        make_reading(station, reading_date, 1.0)
        for station in "ABC"
        for reading_date in days
    ]
    correction = make_observation_response(
        "A", "2024-01-31/2024-02-01", [make_observation("A", "2024-01-31", 2.0)]
    )
    write_input_tables(
        inputs, precipitation=existing_readings, observation_responses=[correction]
    )
    warehouse.import_tables(inputs, ["precipitation", "areas_elspot"])
    result_df = STREAM_JOBS["precipitation"].run(inputs, warehouse)
    assert bag(result_df, "precipitation_mm") == {(1.0,): 11, (2.0,): 1}
    assert gathered["precipitation"] == 2


def test_latest_coverage_resolves_to_one_row_per_response_and_month(spark):
    observations = [make_observation("A", "2024-01-31", 1.0)]
    older_response = make_observation_response(
        "A", "2024-01-01/2024-03-01", observations, response_id=1
    )
    newer_response = make_observation_response(
        "A", "2024-01-31/2024-02-02", observations, response_id=2
    )
    validated_df = corrections.validate_responses(
        make_df(spark, "observation_responses", [older_response, newer_response])
    )
    coverage_df = corrections.build_request_coverage(corrections.accepted(validated_df))
    latest_coverage_df = corrections.resolve_latest_coverage(
        coverage_df.union(coverage_df)
    )
    assert bag(latest_coverage_df, "month", "response_id", "days") == {
        (day("2024-01-01"), 1, 2**30 - 1): 1,
        (day("2024-01-01"), 2, 2**30): 1,
        (day("2024-02-01"), 2, 1): 1,
        (day("2024-02-01"), 1, 2**29 - 2): 1,
    }


def test_merge_shuffles_only_rows_with_upserted_keys(
    spark, inputs, warehouse, gathered
):
    write_input_tables(
        inputs,
        reservoir_stats=[make_reservoir_week("2024-01-01", 0.5, n) for n in range(20)],
    )
    warehouse.import_tables(inputs, ["reservoir_stats"])
    updates = [make_reservoir_week("2024-01-01", 0.7, n) for n in (3, 99)]
    table = warehouse.raw("reservoir_stats")
    merge_key = ["dato_id", "omr_type", "omrnr"]
    table.merge(
        make_df(spark, "reservoir_stats", updates),
        lambda *dfs: upsert_by_key(*dfs, merge_key),
        merge_key,
    )
    assert bag(table.read(), "fyllingsgrad") == {(0.5,): 19, (0.7,): 2}
    assert gathered == {"reservoir_stats": 2}


def test_imputation_uses_two_shuffles_that_scale_with_input(large_plan):
    partition_counts = get_shuffle_partition_counts(
        large_plan("impute_missing_readings", "tailrace.estimation.imputation")
    )
    assert len(partition_counts) == 2 and min(partition_counts) > 8


def test_reservoir_weeks_use_one_shuffle_that_scales_with_input(large_plan):
    plan_above_scan, _, scans = large_plan("rpt_reservoir_trends").partition("FileScan")
    assert "dato_id" in scans.splitlines()[0]
    (num_partitions,) = get_shuffle_partition_counts(plan_above_scan)
    assert num_partitions > 8


def test_extract_sort_partitions_scale_with_input(spark, awkward_inputs, large_plan):
    partition_counts = get_shuffle_partition_counts(
        large_plan("extract_reservoir_trends").partition("FileScan")[0]
    )
    assert len(partition_counts) == 2 and min(partition_counts) > 8
    rows = discover_queries()["extract_reservoir_trends"](
        spark, awkward_inputs.folder
    ).collect()
    sort_keys = [(row.el_area, row.observation_date) for row in rows]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_series_from_materialized_marts_are_not_shuffled(
    spark, awkward_inputs, monkeypatch, capsys
):
    series_dfs = {}
    shuffled_dfs = {}
    original_page_data = publish.page_data

    def capture_series(marts, selection, *args):
        shuffled_dfs.update(original_page_data(marts, selection))
        for name, df in original_page_data(marts, selection, *args).items():
            if re.search("timeline|overlay|year_over_year", name):
                series_dfs[name] = df
        return series_dfs

    monkeypatch.setattr(publish, "page_data", capture_series)
    assert (
        discover_queries()["publish_report_pages"](spark, awkward_inputs.folder).count()
        == 7
    )
    for name, df in series_dfs.items():
        df.explain()
        assert "Exchange" not in capsys.readouterr().out
        assert collect_area_runs(df) == collect_area_runs(shuffled_dfs[name])


def test_area_split_across_files_is_not_colocated(spark, warehouse):
    table = warehouse.mart("weeks")
    df = make_df(spark, "el_area string", [("NO1",), ("NO2",)])
    table.append(df)
    assert is_colocated_by_key(table.read(), "el_area")
    table.append(df.limit(1))
    assert not is_colocated_by_key(table.read(), "el_area")


def test_forecast_window_partitions_scale_with_input(large_plan):
    plan = large_plan("forecast_reservoir_fill", "tailrace.estimation.fill")
    assert get_shuffle_partition_counts(plan[plan.index("Window ") :])[0] > 8
