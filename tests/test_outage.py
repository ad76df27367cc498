"""When the latest API responses are failures, loads are no-ops and listings are empty."""

import pytest

from tailrace.query_index import discover_queries
from tailrace.sources.inputs import InputTables
from tests.awkward import DATE_RANGES, generate_edge_case_tables
from tests.builders import (
    make_api_response,
    land,
    write_input_tables,
    make_observation_response,
)
from tests.compare import assert_matches_sql, bag


@pytest.fixture(scope="module")
def outage(spark, tmp_path_factory) -> InputTables:
    inputs = InputTables(spark, str(tmp_path_factory.mktemp("outage")))
    write_input_tables(inputs, **generate_edge_case_tables())
    failed_responses = [
        make_observation_response("S1", date_range, {}, status=503, hours=9)
        for date_range in DATE_RANGES
    ]
    land(inputs, "observation_responses", failed_responses)
    land(
        inputs,
        "catalog_responses",
        [make_api_response({}, 503, hours=9, page_number=1)],
    )
    return inputs


@pytest.mark.parametrize("name", ["range", "daily", "areas"])
def test_existing_readings_are_unchanged(spark, outage, name):
    result_df = discover_queries()[f"ingest_precipitation_{name}"](spark, outage.folder)
    assert bag(result_df) == bag(outage.read("precipitation"))


@pytest.mark.parametrize(
    "name",
    [
        "backfill_precipitation_history",
        "export_precipitation_csv",
        "daily_refresh",
        "refresh_trends_after_reload",
        "discover_stations",
        "list_stations_by_area",
    ],
)
def test_result_is_empty_with_expected_columns(spark, outage, name):
    result = discover_queries()[name](spark, outage.folder).toArrow()
    assert len(result) == 0
    assert_matches_sql(result, name, outage.folder)
