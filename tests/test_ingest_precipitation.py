from collections import Counter
from pathlib import Path

import pytest

from tailrace.functions.dates import DateRange
from tailrace.ingest.observations import flatten, triage
from tailrace.ingest.precipitation import export_range, load_range
from tailrace.ingest.queries import ingest_precipitation_range
from tailrace.ingest.registry import EmptyStationSelectionError, filter_stations_by_area
from tailrace.ingest.requests import plan_requests
from tests.builders import (
    make_arrow_table,
    at,
    day,
    make_df,
    land,
    make_observation,
    make_reading,
    make_observation_response,
)
from tests.compare import bag

DATE_RANGE_STR = "2024-03-02/2024-03-04"
DATE_RANGE = DateRange.parse(DATE_RANGE_STR)
REGISTRY = [
    ("A", "Station A", "NO1"),
    ("B", "Station B", "NO2"),
    ("C", "Station C", "NO9"),
]
EXISTING_READINGS = [
    make_reading(station, f"2024-03-0{n}", 1.0)
    for station in "AB"
    for n in (1, 2, 3, 4)
]


@pytest.fixture
def stored(spark, inputs, warehouse):
    """Seed the warehouse with four days of readings for two stations.

    Returns a function that reads the stored readings as sorted (station, day, value) tuples.
    """
    land(inputs, "station_registry", REGISTRY)
    warehouse.raw("precipitation").overwrite(
        make_df(spark, "precipitation", EXISTING_READINGS)
    )
    return lambda: sorted(
        (row.station_id, row.reference_time.day, row.precipitation_mm)
        for row in warehouse.read("precipitation").collect()
    )


def test_response_body_takes_precedence_over_http_status(spark):
    # Synthetic responses, two of which are deliberately malformed.
    cases = [
        ({}, 200, ("ok", None, None)),
        ({"error": None}, 299, ("ok", None, None)),
        ({"error": {}}, 412, ("no_data", "", "")),
        (
            {"error": {"reason": "Not found", "message": "m"}},
            500,
            ("no_data", "Not found", "m"),
        ),
        ({"error": {"reason": "Busy"}, "data": []}, 200, ("failed", "Busy", "")),
        ({}, 404, ("failed", "404", None)),
        ('{"error": {"reason": "Not found"', 404, ("failed", "undecodable", None)),
        (
            {"error": {}, "data": [{"sourceId": "A"}]},
            404,
            ("failed", "undecodable", None),
        ),
    ]
    rows = [
        make_observation_response("A", DATE_RANGE_STR, body, status=status)
        for body, status, _ in cases
    ]
    classified_df = triage(make_df(spark, "observation_responses", rows)).orderBy(
        "response_id"
    )
    assert classified_df.select("outcome", "reason", "message").collect() == [
        case[2] for case in cases
    ]


def test_flatten_keeps_all_sensors_unknown_stations_and_local_dates(spark):
    observations = [
        make_observation("A:0", "2024-03-02", 1),
        make_observation("A:1", "2024-03-02", None),
        make_observation("A:0", "2024-03-02", 9.0, elementId="air_temperature"),
        make_observation("Z", "2024-02-30", -1.0),
        make_observation("A", "", 3.0) | {"referenceTime": "2024-03-03T23:30:00-11:00"},
    ]
    responses_df = make_df(
        spark,
        "observation_responses",
        [make_observation_response("A", DATE_RANGE_STR, observations)],
    )
    readings_df = flatten(responses_df, make_df(spark, "station_registry", REGISTRY))
    assert set(bag(readings_df.drop("response_id", "quality_code"))) == {
        ("A", "Station A", "NO1", day("2024-03-02"), 1.0),
        ("A", "Station A", "NO1", day("2024-03-02"), None),
        ("Z", "Unknown", "??", None, -1.0),
        ("A", "Station A", "NO1", day("2024-03-03"), 3.0),
    }


def test_reload_uses_latest_response_and_quarantines_invalid_readings(
    inputs, warehouse, stored
):
    latest_observations = [
        make_observation("A", date_str, 5.0)
        for date_str in ("2024-03-02", "2024-03-04", "soon")
    ]
    attempts = [
        make_observation_response("A", DATE_RANGE_STR, latest_observations, hours=1),
        make_observation_response("A", DATE_RANGE_STR, {}, status=500),
    ]
    land(inputs, "observation_responses", attempts)
    for _ in range(2):
        assert load_range(inputs, warehouse, DATE_RANGE, at(9)).rows_to_write == 1
        assert stored() == [
            ("A", 1, 1),
            ("A", 2, 5),
            ("A", 4, 1),
            ("B", 1, 1),
            ("B", 4, 1),
        ]
        quarantined_df = warehouse.quarantine("readings", str(DATE_RANGE)).read()
        assert bag(quarantined_df, "rejection") == {
            ("outside_request",): 1,
            ("undated",): 1,
        }


def test_reloading_one_area_leaves_other_areas_unchanged(inputs, warehouse, stored):
    observations = [
        make_observation("A", "2024-03-02", 5.0),
        make_observation("B", "2024-03-02", 5.0),
    ]
    land(
        inputs,
        "observation_responses",
        [
            make_observation_response("A", DATE_RANGE_STR, observations),
            make_observation_response("B", DATE_RANGE_STR, ""),
        ],
    )
    assert (
        load_range(inputs, warehouse, DATE_RANGE, at(9), areas="no1").rejected_count
        == 1
    )
    assert stored() == [("A", 1, 1), ("A", 2, 5), ("A", 4, 1)] + [
        ("B", n, 1) for n in (1, 2, 3, 4)
    ]


def test_failed_load_records_all_failures_and_writes_nothing_else(
    inputs, warehouse, stored
):
    valid_response = make_observation_response(
        "A", DATE_RANGE_STR, [make_observation("A", "2024-03-02", 5.0)]
    )
    land(
        inputs,
        "observation_responses",
        [
            valid_response,
            *(
                make_observation_response(station, DATE_RANGE_STR, "")
                for station in "BCZ"
            ),
        ],
    )
    paths_before = set(Path(warehouse.root).rglob("*"))
    batch = load_range(inputs, warehouse, DATE_RANGE, at(9))
    assert bag(batch.failures, "station_id") == Counter([("B",), ("C",)])
    assert export_range(inputs, f"{warehouse.root}/csv", DATE_RANGE).failed
    assert bag(warehouse.failures(str(DATE_RANGE)).read()) == bag(batch.failures)
    changed_paths = set(Path(warehouse.root).rglob("*")) ^ paths_before
    assert all(
        path.name in ("csv", "quarantine") or "failures" in path.parts
        for path in changed_paths
    )


def test_empty_batch_does_not_delete_existing_rows(inputs, warehouse, stored):
    land(
        inputs,
        "observation_responses",
        [make_observation_response("A", DATE_RANGE_STR, {"error": {}}, status=404)],
    )
    assert not load_range(inputs, warehouse, DATE_RANGE, at(9)).failed
    assert len(stored()) == len(EXISTING_READINGS)


def test_area_filter_raises_on_unknown_area_or_empty_selection(spark):
    registry_df = make_df(spark, "station_registry", REGISTRY)
    assert bag(filter_stations_by_area(registry_df, "no9, NO5"), "station_id") == {
        ("C",): 1
    }
    with pytest.raises(ValueError, match="NO8"):
        filter_stations_by_area(registry_df, "NO1,NO8")
    with pytest.raises(EmptyStationSelectionError):
        filter_stations_by_area(registry_df, "NO5")


@pytest.mark.parametrize("days", ["2024-01-01/2024-01-01", "2025-06-01/2023-06-01"])
def test_empty_or_reversed_date_range_plans_no_requests(spark, days):
    registry_df = make_df(spark, "station_registry", REGISTRY)
    assert plan_requests(registry_df, DateRange.parse(days)).isEmpty()


def test_ingest_query_writes_monthly_partitions_and_drops_undeclared_columns(
    spark, inputs
):
    existing_table = make_arrow_table("precipitation", EXISTING_READINGS)
    land(
        inputs,
        "precipitation",
        existing_table.append_column("extra", existing_table["station_id"]),
    )
    land(inputs, "station_registry", REGISTRY)
    land(
        inputs,
        "observation_responses",
        [
            make_observation_response(
                "A", DATE_RANGE_STR, [make_observation("A", "2024-03-02", 5.0)]
            )
        ],
    )
    loaded_df = ingest_precipitation_range(spark, inputs.folder, DATE_RANGE)
    assert loaded_df.columns == existing_table.column_names and loaded_df.count() == 5
    assert {Path(file).parent.name for file in loaded_df.inputFiles()} == {
        "period_month=2024-03-01"
    }
