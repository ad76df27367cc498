"""Jobs that read recorded calls. The calls are made up, and some are corrupted on purpose."""

import json
from collections import Counter
from urllib.parse import parse_qsl, urlsplit

from tailrace.functions.dates import DateRange
from tailrace.ingest import daily_calls, fetch
from tailrace.ingest.observations import triage
from tailrace.ingest.queries import fetch_observations, plan_backfill
from tailrace.ingest.recordings import ReplayFetcher
from tailrace.ingest.requests import REQUEST_KEY, plan_requests
from tailrace.plans.bootstrap import run_bootstrap
from tailrace.sources.http import HttpFetcher
from tailrace.sources.inputs import InputTables
from tests.builders import (
    at,
    day,
    land,
    write_input_tables,
    make_observation,
    make_reading,
    make_recorded_call,
)
from tests.compare import bag

REGISTRY = [("A", "a", "NO1"), ("B", "b", "NO1")]
YEAR = "2024-01-01/2025-01-01"


def run_setup(inputs, warehouse):
    fetcher = ReplayFetcher(inputs.read("service_recordings"))
    result = run_bootstrap(
        inputs,
        fetcher,
        warehouse,
        day("2025-01-01"),
        at(0),
        first_day=day("2024-01-01"),
    )
    landed_df = InputTables(inputs.spark, f"{warehouse.root}/landed").read(
        "observation_responses"
    )
    return result, bag(landed_df, "station_id", "http_status")


def test_each_planned_request_is_attempted_one_to_three_times(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    attempt_counts = bag(fetch_observations(spark, data_dir), *REQUEST_KEY)
    assert set(attempt_counts) == set(bag(plan_backfill(spark, data_dir)))
    assert set(attempt_counts.values()) == {1, 2, 3}


def test_bootstrap_stops_on_failure_and_retries_only_failed_request_on_resume(
    inputs, warehouse
):
    recordings = [
        make_recorded_call(["A"], YEAR, '{"data": [', hours=1),
        make_recorded_call(
            ["A"], YEAR, [make_observation("A", "2024-03-04", 1.0)], hours=2
        ),
        make_recorded_call(
            ["A"], YEAR, [make_observation("A", "2024-03-04", 9.0)], hours=3
        ),
        make_recorded_call(
            ["A", "B"], YEAR, [make_observation("B", "2024-03-04", 9.0)]
        ),
        *(make_recorded_call(["B"], YEAR, {}, status=503) for _ in range(3)),
        make_recorded_call(["B"], YEAR, [make_observation("B", "2024-03-04", 2.0)]),
    ]
    write_input_tables(inputs, station_registry=REGISTRY, service_recordings=recordings)

    result, response_counts = run_setup(inputs, warehouse)
    assert response_counts == {("A", 200): 2, ("B", 503): 3}
    assert bag(warehouse.failures(YEAR.replace("/", "_")).read(), "station_id") == {
        ("B",): 1
    }
    assert not result.models and not warehouse.raw("precipitation").exists()

    for _ in range(2):
        result, response_counts = run_setup(inputs, warehouse)
        assert response_counts == {("A", 200): 2, ("B", 503): 3, ("B", 200): 1}
        assert sum(len(model.results) for model in result.models) == 19
        events_df = warehouse.table("extracts/biggest_changes").read()
        assert bag(events_df, "weekly_precipitation_mm") == {(1.5,): 1}
    assert warehouse.failures(YEAR.replace("/", "_")).read().isEmpty()


def test_multi_station_calls_load_atomically_per_day(inputs, warehouse):
    day1_range, day2_range, day3_range = (
        f"2024-01-0{n}/2024-01-0{n + 1}" for n in (1, 2, 3)
    )
    older_observations = [
        make_observation(station, "2024-01-01", 1.0) for station in ("A", "B", "stray")
    ]
    newer_observations = [
        make_observation(station, "2024-01-01", 2.0) for station in ("A", "B:0", "B:1")
    ]
    recordings = [
        make_recorded_call(
            ["A", "B", "A", None],
            day1_range,
            [*older_observations, make_observation("A", "2024-01-03", 1.0)],
        ),
        make_recorded_call(["B"], day1_range, "", hours=1),
        make_recorded_call(["B"], day1_range, newer_observations, hours=1),
        make_recorded_call(["unlisted"], day1_range, "", hours=2),
        make_recorded_call(
            ["A"], day2_range, [make_observation("A", "2024-01-02", 1.0)]
        ),
        make_recorded_call(["B", "unlisted"], day2_range, {}, status=500),
        make_recorded_call(["A", "B"], day3_range, []),
    ]
    existing_rows = [make_reading("old", f"2024-01-0{n}", 7.0) for n in (1, 2, 3)]
    write_input_tables(
        inputs,
        station_registry=REGISTRY,
        service_recordings=recordings,
        precipitation=existing_rows,
    )
    warehouse.import_tables(inputs, ["precipitation"])

    for _ in range(2):
        input_dfs = map(inputs.read, ["service_recordings", "station_registry"])
        daily_results = daily_calls.load_days(*input_dfs, warehouse, at(0))
        assert daily_results == [(day("2024-01-01"), 4, 0), (day("2024-01-02"), 0, 1)]
        assert bag(
            warehouse.read("precipitation"), "station_id", "precipitation_mm"
        ) == {
            ("A", 1.0): 1,
            ("stray", 1.0): 1,
            ("B", 2.0): 2,
            ("old", 7.0): 2,
        }
    (failure,) = warehouse.failures(daily_calls.LOAD_NAME).read().collect()
    assert (failure.day, failure.station_ids) == (day("2024-01-02"), ["B", "unlisted"])
    quarantined_df = warehouse.quarantine("readings", daily_calls.LOAD_NAME).read()
    assert bag(quarantined_df, "rejection") == {
        ("outside_request",): 1,
        ("other_station",): 2,
    }


def test_daily_fetch_batches_stations_and_loads_all_readings(inputs, warehouse):
    def fake_http_get(url):
        query_params = dict(parse_qsl(urlsplit(url).query))
        base_observation = {
            "referenceTime": query_params["referencetime"].split("/")[0],
            "observations": [{"elementId": query_params["elements"]}],
        }
        observations = [
            base_observation | {"sourceId": station}
            for station in query_params["sources"].split(",")
        ]
        return 200, json.dumps({"data": observations})

    land(inputs, "station_registry", [(f"S{n}", "name", "NO1") for n in range(7)])
    stations_df = inputs.read("station_registry")
    fetcher = HttpFetcher(fake_http_get)
    assert fetch.land_day(stations_df, day("2024-01-01"), "u", fetcher, inputs, 3) == 3
    daily_calls.load_days(
        inputs.read("service_recordings"), stations_df, warehouse, at(0)
    )
    assert bag(warehouse.read("precipitation"), "station_id") == bag(
        stations_df, "station_id"
    )


def test_replay_scans_recordings_once_regardless_of_request_count(inputs, monkeypatch):
    registry = [(f"S{n}", "name", "NO1") for n in range(5)]
    recordings = [
        make_recorded_call([station], YEAR, []) for station, _, _ in registry[1:]
    ]
    write_input_tables(inputs, station_registry=registry, service_recordings=recordings)
    fetch_calls = []
    original_fetch = ReplayFetcher.fetch
    monkeypatch.setattr(
        ReplayFetcher,
        "fetch",
        lambda *args: fetch_calls.append(1) or original_fetch(*args),
    )

    requests_df = plan_requests(inputs.read("station_registry"), DateRange.parse(YEAR))
    requests_with_url_df = requests_df.withColumn("url", requests_df["station_id"])
    fetcher = ReplayFetcher(inputs.read("service_recordings"))
    fetch.land(
        requests_with_url_df,
        fetcher,
        inputs,
        "observation_responses",
        requests_per_commit=2,
    )
    landed_rows = bag(
        inputs.read("observation_responses"), "response_id", "station_id", "http_status"
    )
    assert landed_rows == {(n + 1, f"S{n}", 200 if n else 0): 1 for n in range(5)}
    assert len(fetch_calls) == 1


def test_subsequent_runs_decode_only_new_responses(inputs, monkeypatch):
    recordings = [
        make_recorded_call(["A"], YEAR, []),
        make_recorded_call(["B"], YEAR, {}, status=503),
    ]
    write_input_tables(inputs, station_registry=REGISTRY, service_recordings=recordings)
    decode_counts = Counter()

    def triage_spy(responses_df):
        decode_counts.update(bag(responses_df, "response_id"))
        return triage(responses_df)

    monkeypatch.setattr("tailrace.ingest.requests.triage", triage_spy)
    stations_df = inputs.read("station_registry")
    fetcher = ReplayFetcher(inputs.read("service_recordings"))
    request_count = fetch.land_observations(
        stations_df, DateRange.parse(YEAR), "", fetcher, inputs, runs=3
    )
    assert request_count == 4
    assert decode_counts == {(1,): 1, (2,): 1, (3,): 1}
