import json
import re
from pathlib import Path

import pytest

from tailrace.cli import main
from tests.builders import (
    land,
    write_input_tables,
    listed_area,
    make_observation,
    make_reading,
    make_observation_response,
)

DATE_RANGE_STR = "2024-01-02/2024-01-03"


@pytest.fixture
def run(spark, inputs, warehouse, tmp_path):
    """Return a CLI runner that expands the IN, WH and OUT placeholders to directory options."""
    write_input_tables(
        inputs,
        precipitation=[make_reading("A", "2024-01-01", 1.0)],
        station_registry=[("A", "Station A", "NO1")],
        areas_elspot=[listed_area(1, "East.")],
    )
    path_options = {
        "IN": f"--inputs={inputs.folder}",
        "WH": f"--warehouse={warehouse.root}",
        "OUT": f"--output={tmp_path / 'site'}",
    }
    return lambda command: main(
        [path_options.get(arg, arg) for arg in command.split()], spark
    )


def test_correction_propagates_from_landed_response_to_site(
    spark, run, inputs, tmp_path
):
    land(
        inputs,
        "observation_responses",
        [
            make_observation_response(
                "A", DATE_RANGE_STR, [make_observation("A", "2024-01-02", 2.5)]
            )
        ],
    )
    for command in (
        "import-tables IN WH --grain day",
        "build WH",
        f"load-precipitation IN WH --days {DATE_RANGE_STR} --areas no1",
        f"compact WH --days {DATE_RANGE_STR}",
        f"refresh-trends WH --days {DATE_RANGE_STR}",
        "check WH",
        "extracts WH OUT",
        "pages WH OUT --area-name East --from-year 2024",
    ):
        assert run(command) == 0, command
    for dataset in ("extracts/precipitation_trends", "pages/precipitation/timeline"):
        (week,) = spark.read.parquet(str(tmp_path / "site" / dataset)).collect()
        assert week.weekly_precipitation_mm == 3.5


def test_failed_export_stores_failures_and_exits_with_code_1(
    spark, run, inputs, tmp_path, caplog
):
    land(
        inputs,
        "observation_responses",
        [make_observation_response("A", DATE_RANGE_STR, {}, status=503)],
    )
    assert run(f"export-precipitation IN OUT --days {DATE_RANGE_STR}") == 1
    (path,) = re.findall(r"1 requests failed, see (\S+)", caplog.text)
    assert [row.reason for row in spark.read.parquet(path).collect()] == ["503"]
    assert not Path(tmp_path, "site/precipitation.csv").exists()


def test_fetches_and_loads_days_for_all_stations(run, warehouse, monkeypatch):
    body = json.dumps({"data": [make_observation("A", "2024-01-02", 2.0)]})
    monkeypatch.setattr(
        "tailrace.commands.http_transport", lambda client_id: lambda url: (200, body)
    )
    for command in (
        f"fetch-days IN --url u --days {DATE_RANGE_STR}",
        f"load-days IN WH --days {DATE_RANGE_STR}",
    ):
        assert run(command) == 0, command
    assert warehouse.read("precipitation").count() == 1


def test_bootstrap_without_responses_exits_with_code_1(run):
    assert run("bootstrap IN WH --run-date 2015-02-01") == 1


def test_fetches_and_loads_catalog_and_reservoir_resources(run, warehouse, monkeypatch):
    bodies = {"sources": {"data": [{"id": "A"}]}, "areas": [{"elspot": [{}, {}]}]}
    monkeypatch.setattr(
        "tailrace.commands.http_transport",
        lambda client_id=None: lambda url: (
            200,
            json.dumps(bodies[url.partition("?")[0]]),
        ),
    )
    for command in (
        "fetch-catalog IN --url sources",
        "fetch-reservoir IN --resource areas areas",
        "stations IN WH",
        "load-reservoir IN WH",
        "replay-reservoir IN WH",
    ):
        assert run(command) == 0, command
    assert warehouse.table("stations/listing").read().count() == 1
    assert warehouse.read("areas_elspot").count() == 2


def test_fetches_and_backfills_gap(run, inputs, warehouse, monkeypatch):
    body = json.dumps({"data": [make_observation("A", "2024-01-02", 2.0)]})
    monkeypatch.setattr(
        "tailrace.commands.http_transport", lambda client_id: lambda url: (200, body)
    )
    land(inputs, "precipitation", [make_reading("A", "2024-01-03", 3.0)])
    for command in (
        "import-tables IN WH",
        "fetch-gaps IN WH --url u",
        "stream precipitation IN WH",
    ):
        assert run(command) == 0, command
    readings_df = warehouse.read("precipitation").orderBy("reference_time")
    assert [row.precipitation_mm for row in readings_df.collect()] == [1.0, 2.0, 3.0]


def test_query_saves_result_as_parquet(spark, run, tmp_path):
    assert run(f"query int_stations IN --save {tmp_path / 'saved'}") == 0
    assert spark.read.parquet(str(tmp_path / "saved")).collect() == [
        ("A", "Station A", "NO1")
    ]
