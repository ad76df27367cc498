"""Test that streams match their batch results regardless of arrival order, batching or restarts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tailrace.streaming.jobs import STREAM_JOBS
from tests.builders import (
    make_reservoir_band,
    day,
    land,
    write_input_tables,
    make_observation,
    page,
    make_reservoir_week,
    make_observation_response,
)
from tests.compare import assert_matches_sql, bag

SQL_STATEMENT_BY_STREAM = {
    "precipitation": "stream_ingest_precipitation",
    "fetch-health": "stream_fetch_health",
    "weekly-precipitation": "stream_precipitation_weekly",
    "latest-readings": "stream_latest_readings",
    "reservoir-stats": "stream_merge_reservoir_stats",
    "status-changes": "stream_fill_status_changes",
    "unfinished-spans": "stream_unfinished_spans",
}
TARGET_TABLES_BY_STREAM = {
    "precipitation": ["precipitation", "areas_elspot"],
    "reservoir-stats": ["reservoir_stats"],
}


def inject_failure_before_commit(monkeypatch):
    """Make streams fail after processing a micro-batch, so that Spark replays it on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return original_foreach_batch(writer, process_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_sql_with_out_of_order_and_replayed_batches(
    name, awkward_inputs, inputs, yearly_warehouse, monkeypatch
):
    job = STREAM_JOBS[name]
    yearly_warehouse().import_tables(
        awkward_inputs, TARGET_TABLES_BY_STREAM.get(name, [])
    )
    for table in job.fixed:
        land(inputs, table, pq.read_table(awkward_inputs.path(table)))
    rows = pq.read_table(awkward_inputs.path(job.streamed))
    shuffled_indices = Random(8).sample(range(len(rows)), len(rows))
    first, second, third = (
        rows.take(shuffled_indices[offset::3]) for offset in range(3)
    )

    land(inputs, job.streamed, first)
    job.run(inputs, yearly_warehouse())
    land(inputs, job.streamed, second)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        inject_failure_before_commit(patch)
        job.run(inputs, yearly_warehouse())
    land(inputs, job.streamed, third)
    land(inputs, job.streamed, [])
    result_df = job.run(inputs, yearly_warehouse(), files_per_batch=1)

    assert_matches_sql(result_df, SQL_STATEMENT_BY_STREAM[name], awkward_inputs.folder)
    assert not result_df.isEmpty()


def test_stale_response_does_not_restore_deleted_reading(inputs, warehouse):
    newer_response = make_observation_response(
        "A",
        "2024-01-01/2024-01-03",
        [make_observation("A", "2024-01-01", 1.0)],
        hours=2,
    )
    stale_observations = [
        make_observation("A", f"2024-01-0{n}", 10.0 * n) for n in (1, 2, 3)
    ]
    write_input_tables(
        inputs,
        observation_responses=[
            newer_response,
            make_observation_response("A", "2024-01-01/2024-01-09", ""),
        ],
    )
    land(
        inputs,
        "observation_responses",
        [make_observation_response("A", "2024-01-01/2024-01-04", stale_observations)],
    )
    warehouse.import_tables(inputs, ["areas_elspot"])

    readings_df = STREAM_JOBS["precipitation"].run(inputs, warehouse, files_per_batch=1)

    assert bag(readings_df, "precipitation_mm") == {(1.0,): 1, (30.0,): 1}
    trends_df = warehouse.mart("rpt_precipitation_trends").read()
    assert bag(trends_df, "weekly_precipitation_mm") == {(31.0,): 1}
    quarantined_df = warehouse.quarantine("responses", "stream_0").read()
    assert bag(quarantined_df, "reason") == {("undecodable",): 1}


def corrupt(warehouse, partition: str) -> None:
    files = list(Path(warehouse.root, partition).glob("*.parquet"))
    assert files
    for file in files:
        file.write_text("corrupted on purpose")


def test_in_order_week_does_not_read_old_partitions(inputs, warehouse):
    job = STREAM_JOBS["status-changes"]
    bands = [make_reservoir_band(week, 0.2, 0.5, 0.8) for week in range(1, 53)]
    weeks = [make_reservoir_week("2024-01-01", 0.5)]
    write_input_tables(inputs, reservoir_stats=weeks, reservoir_min_max_median=bands)
    job.run(inputs, warehouse)
    corrupt(warehouse, "live/fill_statuses/period_month=2024-01-01")
    land(inputs, "reservoir_stats", [make_reservoir_week("2024-03-04", 0.3)])
    assert job.run(inputs, warehouse).collect() == [
        ("NO1", day("2024-03-04"), day("2024-01-01"), "normal", "below_normal", 30)
    ]


def test_response_claims_are_pruned_to_requested_months(inputs, warehouse):
    def make_responses(month: str) -> list[dict]:
        return [
            make_observation_response(
                "A",
                f"{month}-01/{month}-02",
                [make_observation("A", f"{month}-01", 1.0)],
            )
        ]

    write_input_tables(inputs, observation_responses=make_responses("2024-01"))
    warehouse.import_tables(inputs, ["areas_elspot"])
    STREAM_JOBS["precipitation"].run(inputs, warehouse)
    corrupt(warehouse, "live/response_claims/period_month=2024-01-01")
    land(inputs, "observation_responses", make_responses("2024-02"))
    assert STREAM_JOBS["precipitation"].run(inputs, warehouse).count() == 2


def test_backlog_is_split_into_batches_and_new_column_type_is_widened(
    inputs, warehouse, monkeypatch
):
    monkeypatch.setattr("tailrace.sources.inputs.BYTES_PER_BATCH", 1)
    for year, value in [(2023, 1), (2024, 0.5)]:
        record = {
            "dato_Id": f"{year}-01-08",
            "omrType": "EL",
            "omrnr": 1,
            "nyttFelt": value,
        }
        land(inputs, "reservoir_responses", [page("reservoir_stats", [record])])
    merged_df = STREAM_JOBS["reservoir-stats"].run(inputs, warehouse)
    assert bag(merged_df, "nytt_felt") == {(1.0,): 1, (0.5,): 1}
    assert Path(warehouse.root, "checkpoints/reservoir_stats/commits/1").exists()


def test_unfinished_spans_stream_uses_rocksdb_state_store(inputs, warehouse):
    write_input_tables(inputs)
    STREAM_JOBS["unfinished-spans"].run(inputs, warehouse)
    offset_log = Path(
        warehouse.root, "checkpoints/unfinished_spans/offsets/0"
    ).read_text()
    assert "RocksDBStateStoreProvider" in offset_log
