import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_name

from tailrace.functions.dates import DateRange
from tailrace.operators.checks import require_not_null
from tailrace.operators.merge import upsert_by_key
from tailrace.sources.csv import read_csv, write_csv
from tailrace.sources.partitioned import Grain, PartitionedTable, open_dated_table
from tailrace.sources.warehouse import Warehouse
from tests.builders import make_arrow_table, day, make_df
from tests.compare import bag

SCHEMA = "key string, day date"
EXISTING_ROWS = [
    ("a", day("2023-06-01")),
    ("a", day("2024-01-02")),
    ("b", day("2024-01-02")),
]
PRESERVED_ROWS = [("a", day("2024-01-20"))]
BATCH_ROWS = [("a", day("2024-01-03"))]
DATE_RANGE = DateRange.parse("2024-01-01/2024-01-10")
EXPECTED_AFTER_RELOAD = Counter(EXISTING_ROWS[:1] + PRESERVED_ROWS + BATCH_ROWS)


class SimulatedFailure(Exception):
    pass


@pytest.fixture(params=[None, Grain.MONTH], ids=["plain", "partitioned"])
def reopen(request, spark, tmp_path):
    """Return a factory that reopens the same populated table, simulating a separate process."""

    def open_table():
        return open_dated_table(
            spark, str(tmp_path / "table"), col("day"), request.param
        )

    open_table().overwrite(make_df(spark, SCHEMA, EXISTING_ROWS + PRESERVED_ROWS))
    return open_table


def test_replace_days_is_idempotent(spark, reopen):
    for _ in range(2):
        reopen().replace_days(make_df(spark, SCHEMA, BATCH_ROWS), DATE_RANGE)
        assert (
            bag(spark.read.parquet(reopen().path), "key", "day")
            == EXPECTED_AFTER_RELOAD
        )
    assert [path.name for path in Path(reopen().staging).glob("[!.]*")] == [
        "pending.json"
    ]


def test_replace_days_preserves_keys_outside_scope(spark, reopen):
    scope_df = make_df(spark, "key string", [("a",)])
    reopen().replace_days(make_df(spark, SCHEMA, BATCH_ROWS), DATE_RANGE, scope_df)
    assert bag(reopen().read()) == EXPECTED_AFTER_RELOAD + Counter(EXISTING_ROWS[2:])


def test_failed_batch_computation_leaves_table_unchanged(spark, reopen):
    batch_df = require_not_null(
        make_df(spark, SCHEMA, [(None, DATE_RANGE.start)]).repartition(1), ["key"]
    )
    with pytest.raises(Exception, match="key must not be null"):
        reopen().replace_days(batch_df, DATE_RANGE)
    assert bag(reopen().read()) == Counter(EXISTING_ROWS + PRESERVED_ROWS)


def test_failed_overwrite_preserves_existing_rows(spark, reopen):
    invalid_df = make_df(
        spark, SCHEMA, BATCH_ROWS * 5 + [(None, DATE_RANGE.start)]
    ).repartition(3)
    with pytest.raises(Exception, match="key must not be null"):
        reopen().overwrite(require_not_null(invalid_df, ["key"]))
    assert bag(spark.read.parquet(reopen().path), "key", "day") == Counter(
        EXISTING_ROWS + PRESERVED_ROWS
    )
    reopen().overwrite(make_df(spark, SCHEMA, BATCH_ROWS), keep_order=True)
    assert bag(reopen().read()) == Counter(BATCH_ROWS)


def test_crash_after_deleting_old_files_loses_no_data(spark, reopen):
    table = reopen()

    def delete_then_fail(staged):
        partitions = list(Path(table.path).glob("*=2024-01-01"))
        shutil.rmtree(partitions[0] if partitions else table.path)
        raise SimulatedFailure

    table._publish = delete_then_fail
    with pytest.raises(SimulatedFailure):
        table.replace_days(make_df(spark, SCHEMA, BATCH_ROWS), DATE_RANGE)

    assert bag(reopen().read()) == EXPECTED_AFTER_RELOAD
    reopen().replace_days(make_df(spark, SCHEMA, BATCH_ROWS), DATE_RANGE)
    assert bag(spark.read.parquet(table.path), "key", "day") == EXPECTED_AFTER_RELOAD


def test_retry_does_not_commit_orphaned_task_output_from_interrupted_append(
    spark, reopen
):
    table = reopen()
    new_rows = [("a", day("2024-02-01"))]
    partition = "period_month=2024-02-01" if isinstance(table, PartitionedTable) else ""
    orphaned_task_dir = Path(table.path, "_temporary/0/task_stopped", partition)
    orphaned_task_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(SCHEMA, new_rows), orphaned_task_dir / "part-stopped.parquet"
    )

    table.replace_days(
        make_df(spark, SCHEMA, new_rows), DateRange.parse("2024-02-01/2024-02-02")
    )
    assert bag(table.read()) == Counter(EXISTING_ROWS + PRESERVED_ROWS + new_rows)


def test_compaction_merges_daily_files_sorts_by_key_and_preserves_rows(spark, reopen):
    date_range = DateRange.parse("2024-02-01/2024-02-04")
    for load_date in date_range.days():
        reopen().append(
            make_df(
                spark, SCHEMA, [("b", load_date), ("a", load_date), ("a", load_date)]
            )
        )
    rows_before = bag(reopen().read())
    reopen().compact(date_range, order=["key", "day"])
    assert bag(reopen().read()) == rows_before
    rows = (
        reopen().read_days(date_range).withColumn("file", input_file_name()).collect()
    )
    assert rows == sorted(rows) and len({row.file for row in rows}) == 1


def test_schema_evolution_adds_new_column_to_all_files(spark, reopen):
    batch_df = make_df(spark, f"{SCHEMA}, extra int", [(*PRESERVED_ROWS[0], 7)])
    reopen().merge(
        batch_df,
        lambda existing_df, updates_df: upsert_by_key(
            existing_df, updates_df, ["key", "day"]
        ),
    )
    assert bag(spark.read.parquet(reopen().path), "extra") == {(7,): 1, (None,): 3}


@pytest.mark.parametrize("grain", Grain)
def test_replace_days_clears_only_partitions_in_range(spark, tmp_path, grain):
    open_dated_table(spark, str(tmp_path / "t"), col("day"), grain).append(
        make_df(spark, SCHEMA, EXISTING_ROWS)
    )
    old_files = set(tmp_path.glob("t/*=2023-*/*.parquet"))
    table = open_dated_table(spark, str(tmp_path / "t"), col("day"), grain=None)
    new_row = ("a", day("2025-01-01"))
    table.replace_days(
        make_df(spark, SCHEMA, [new_row]), DateRange.parse("2024-01-01/2025-01-02")
    )
    assert table.grain is grain
    assert bag(table.read()) == Counter([EXISTING_ROWS[0], new_row])
    assert old_files and old_files == set(tmp_path.glob("t/*=2023-*/*.parquet"))


def test_replace_days_rejects_rows_outside_rewritten_partitions(spark, tmp_path):
    table = open_dated_table(spark, str(tmp_path / "t"), col("day"), Grain.YEAR)
    table.overwrite(make_df(spark, SCHEMA, EXISTING_ROWS))
    with pytest.raises(Exception, match="outside the rewritten periods"):
        table.replace_days(
            make_df(spark, SCHEMA, [("c", day("2023-01-01"))]), DATE_RANGE
        )
    assert bag(table.read()) == Counter(EXISTING_ROWS)


@pytest.mark.parametrize(
    ("grain", "layout"), [(None, "*.parquet"), (Grain.YEAR, "period_year=*")]
)
def test_working_copy_contains_all_rows_with_or_without_partitioning(
    awkward_inputs, grain, layout
):
    warehouse = Warehouse.working_copy(awkward_inputs, "precipitation", grain=grain)
    table = warehouse.raw("precipitation")
    assert list(Path(table.path).glob(layout))
    assert bag(table.read()) == bag(awkward_inputs.read("precipitation"))


def test_weekly_table_uses_coarser_grain_and_existing_table_keeps_partitioning(
    awkward_inputs,
):
    original_warehouse = Warehouse.working_copy(
        awkward_inputs, "reservoir_stats", grain=Grain.WEEK
    )
    reopened_warehouse = Warehouse(
        original_warehouse.spark, original_warehouse.root, Grain.MONTH
    )
    assert reopened_warehouse.raw("reservoir_stats").grain is Grain.MONTH
    assert reopened_warehouse.table("new", col("day"), weekly=True).grain is Grain.YEAR
    assert reopened_warehouse.raw("precipitation").grain is Grain.MONTH
    assert bag(reopened_warehouse.read("reservoir_stats")) == bag(
        awkward_inputs.read("reservoir_stats")
    )


def test_csv_round_trips_special_characters_and_overwrites_previous_export(
    spark, tmp_path
):
    texts = [
        "",
        " ",
        " a, b ",
        '"',
        '""',
        'a"b\\',
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
        "Ås\t",
    ]
    rows = [
        (text, day("2024-01-01"), number, text)
        for text in texts
        for number in (1e-7, None)
    ]
    export_df = make_df(
        spark, "first string, day date, number double, last string", rows
    )
    for _ in range(2):
        write_csv(export_df, str(tmp_path / "export"))
    assert bag(read_csv(spark, str(tmp_path / "export"), export_df.schema)) == Counter(
        rows
    )


@pytest.mark.parametrize("name", ["notes.txt", ".hidden"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            write_csv(make_df(spark, SCHEMA, EXISTING_ROWS), str(target))
    assert (tmp_path / name).read_text() == "keep"
