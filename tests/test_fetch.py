"""Test fetching without network access, using stub transports and a dummy client ID."""

import io
import json
import time
from itertools import accumulate
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

from tailrace.functions.dates import DateRange
from tailrace.ingest import fetch
from tailrace.ingest.precipitation import load_range
from tailrace.sources.http import HttpFetcher, http_transport
from tests.builders import at, day, make_df, land
from tests.compare import bag

URL = "https://weather.invalid/observations"
DATE_RANGE = DateRange.parse("2023-12-30/2024-01-02")
REGISTRY = [("A", "a", "NO1"), ("Ø &=1", "b", "NO2")]


def test_fetched_responses_load_as_readings(inputs, warehouse):
    def echo_first_day(url):
        params = dict(parse_qsl(urlsplit(url).query))
        record = {
            "sourceId": params["sources"],
            "referenceTime": params["referencetime"].split("/")[0],
            "observations": [{"elementId": params["elements"]}],
        }
        return 200 if params["timeoffsets"] == "PT6H" else 400, json.dumps(
            {"data": [record]}
        )

    land(inputs, "station_registry", REGISTRY)
    stations_df = inputs.read("station_registry")
    assert (
        fetch.land_observations(
            stations_df, DATE_RANGE, URL, HttpFetcher(echo_first_day), inputs
        )
        == 4
    )
    load_range(inputs, warehouse, DATE_RANGE, at(0))
    assert bag(warehouse.read("precipitation"), "station_id", "reference_time") == {
        (station, day(date_str)): 1
        for station, _, _ in REGISTRY
        for date_str in ("2023-12-30", "2024-01-01")
    }


def test_lands_every_attempt_and_retries_only_failures_on_resume(spark, inputs):
    def fail_for_station_a(url):
        if "sources=A&" in url:
            raise ConnectionError("refused")
        return 404, '{"error": {}}'

    stations_df = make_df(spark, "station_registry", REGISTRY)
    failing_fetcher = HttpFetcher(fail_for_station_a, backoff_seconds=0)
    healthy_fetcher = HttpFetcher(lambda url: (200, "{}"))
    request_counts = [
        fetch.land_observations(
            stations_df, DATE_RANGE, URL, fetcher, inputs, resume=True
        )
        for fetcher in (failing_fetcher, healthy_fetcher, healthy_fetcher)
    ]
    responses_df = inputs.read("observation_responses")
    assert request_counts == [4, 2, 0]
    assert bag(responses_df, "http_status") == {(0,): 6, (404,): 2, (200,): 2}
    assert len(bag(responses_df, "response_id")) == 10


def test_limits_concurrency_to_four_and_drops_no_requests_between_commits(
    spark, inputs
):
    def slow_transport(url):
        start_time = time.time()
        time.sleep(0.02)
        return 200, json.dumps([[start_time, 1], [time.time(), -1]])

    requests_df = make_df(
        spark, "page_number bigint, url string", [(n, f"u{n}") for n in range(70)]
    )
    fetch.land(
        requests_df,
        HttpFetcher(slow_transport),
        inputs,
        "catalog_responses",
        requests_per_commit=30,
    )
    responses = inputs.read("catalog_responses").collect()
    events = sorted(event for row in responses for event in json.loads(row.body))
    assert max(accumulate(delta for _, delta in events)) <= 4
    assert sorted(row.page_number for row in responses) == list(range(70))


def test_transport_sends_client_id_and_returns_error_body(monkeypatch):
    def raise_http_error(request, timeout):
        body = io.BytesIO(request.get_header("Authorization").encode())
        raise HTTPError(request.full_url, 412, "Precondition Failed", {}, body)

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http_transport("made-up")(URL) == (412, "Basic bWFkZS11cDo=")
