"""Check physical plan properties that only matter at scale and are not visible in query results."""

import re

import pytest
from pyspark.sql.functions import least, lit

from tailrace import defaults
from tailrace.ingest.registry import with_station_details
from tailrace.ingest.requests import get_latest_responses
from tailrace.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    split_by_bloom_filter,
)
from tailrace.query_index import discover_queries
from tailrace.reports import changes
from tailrace.reports.selection import ReportSelection
from tests.builders import make_df
from tests.compare import bag

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys, set_conf):
    """Disable auto-broadcast joins and return a function that gets a DataFrame's physical plan."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "10000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "plan_backfill",
        "flatten_observations",
        "dim_el_area",
        "rpt_reservoir_trends",
        "rpt_precipitation_trends",
        "rpt_biggest_changes",
        "weekly_coverage_flags",
        "station_dry_spells",
        "total_stored_energy",
        "rain_fill_lag_correlation",
        "telemetry_run_summary",
    ],
)
def test_plan_has_no_python_udf_broadcast_cartesian_or_single_partition(
    spark, awkward_inputs, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_inputs.folder))
    assert not re.search("Python|Broadcast|Cartesian|SinglePartition", plan)


def test_precipitation_trends_scan_readings_once_and_windows_share_one_shuffle(
    spark, awkward_inputs, plan_of
):
    plan = plan_of(QUERIES["rpt_precipitation_trends"](spark, awkward_inputs.folder))
    (scan,) = re.findall(r"FileScan.*precipitation\.parquet.*", plan)
    assert "EqualTo(quality_code,0)" in scan and "station_name" not in scan
    # One shuffle each for the station-week aggregation, the area-week aggregation and the
    # area name lookup, plus one shared by all three windows and the join.
    assert plan.count("Exchange") == 4


def test_keys_are_broadcast_only_up_to_row_limit(spark, plan_of):
    def get_join_plan(row_count: int) -> str:
        return plan_of(
            spark.range(10).join(broadcast_if_small(spark.range(row_count)), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(MAX_BROADCAST_ROWS)
    assert "SortMergeJoin" in get_join_plan(MAX_BROADCAST_ROWS + 1)


@pytest.mark.parametrize(("words", "most_near"), [(1, 1001), (2**20, 110)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, most_near
):
    monkeypatch.setattr("tailrace.operators.joins._FILTER_WORDS", words)
    df = make_df(spark, "id bigint", [(n,) for n in [*range(1000), None]])
    keys_df = spark.range(0, 1000, 10)
    candidate_rows, unmatched_rows = map(
        bag, split_by_bloom_filter(df, keys_df.union(keys_df))
    )
    assert candidate_rows + unmatched_rows == bag(df)
    assert set(bag(keys_df)) <= set(candidate_rows) and len(candidate_rows) <= most_near


def test_skewed_station_key_triggers_skew_join(spark, plan_of, set_conf):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_station_id = least("id", lit(99)).cast("string").alias("station_id")
    readings_df = spark.range(30_000, numPartitions=6).select("id", skewed_station_id)
    registry_df = make_df(
        spark, "station_registry", [(str(n), "name", "NO1") for n in range(100)]
    )
    totals_df = (
        with_station_details(readings_df, registry_df)
        .groupBy("station_id", "el_area")
        .sum("id")
    )
    assert len(totals_df.collect()) == 100
    assert "SortMergeJoin(skew=true)" in plan_of(totals_df)


def test_response_body_is_parsed_once(spark, awkward_inputs, plan_of):
    plan = plan_of(QUERIES["flatten_observations"](spark, awkward_inputs.folder))
    assert plan.count("from_json") == 1


def test_date_range_filter_is_pushed_down_to_response_scan(awkward_inputs, plan_of):
    responses_df, stations_df = map(
        awkward_inputs.read, ["observation_responses", "station_registry"]
    )
    plan = plan_of(get_latest_responses(responses_df, stations_df, defaults.RELOAD))
    assert "EqualTo(chunk_from,2024-12-23)" in plan


def test_latest_responses_are_selected_without_sorting_bodies(awkward_inputs, plan_of):
    responses_df, stations_df = map(
        awkward_inputs.read, ["observation_responses", "station_registry"]
    )
    plan = plan_of(get_latest_responses(responses_df, stations_df, defaults.HISTORY))
    assert "Sort" not in plan[: re.search(r"FileScan.*body", plan).start()]


@pytest.mark.parametrize("name", ["precipitation_year_overlay", "precipitation_kpis"])
def test_year_filter_is_pushed_down_to_readings_scan(
    spark, awkward_inputs, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_inputs.folder))
    assert "GreaterThanOrEqual(reference_time,2018-12-31)" in plan
    assert "LessThan(reference_time,2024-12-30)" in plan


@pytest.mark.parametrize(
    ("name", "first_day"),
    [("fill_with_precipitation", "2023-01-02"), ("latest_precipitation", "2024-12-30")],
)
def test_only_recent_years_are_scanned(
    spark, awkward_inputs, plan_of, monkeypatch, name, first_day
):
    monkeypatch.setattr("tailrace.reports.queries.materialize", lambda df: df)
    plan = plan_of(QUERIES[name](spark, awkward_inputs.folder))
    scans = re.findall(r"FileScan.*precipitation\.parquet.*", plan)
    assert scans and all(
        f"GreaterThanOrEqual(reference_time,{first_day})" in scan for scan in scans
    )


def test_area_filter_is_applied_before_window_functions(spark, awkward_inputs, plan_of):
    plan = plan_of(QUERIES["slice_area_years"](spark, awkward_inputs.folder))
    assert plan.rindex("Window ") < plan.index("LeftSemi")


def test_reservoir_windows_share_one_shuffle(spark, awkward_inputs, plan_of):
    plan = plan_of(QUERIES["rpt_reservoir_trends"](spark, awkward_inputs.folder))
    assert "Exchange" not in plan[plan.index("Window ") : plan.rindex("Window ")]


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_inputs, plan_of):
    plan = plan_of(QUERIES["top_reservoir_changes"](spark, awkward_inputs.folder))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_report_selection_is_pushed_down_to_mart_scan(
    spark, awkward_inputs, warehouse, plan_of
):
    mart = warehouse.mart("weeks")
    mart.overwrite(QUERIES["named_reservoir_weeks"](spark, awkward_inputs.folder))
    plan = plan_of(
        changes.build_timeline(mart.read(), ReportSelection("A", 2019, 2020))
    )
    assert (
        "EqualTo(area_name,A)" in plan and "GreaterThanOrEqual(iso_year,2019)" in plan
    )
