from pathlib import Path

from tailrace.ingest.inference import describe_fields
from tailrace.ingest.queries import scan_json_resources
from tailrace.ingest.reservoir import (
    AREAS,
    LATEST_WEEK,
    WEEKLY_STATS,
    read_landed_pages,
    load_resource,
)
from tests.builders import at, make_df, land, page, make_reservoir_week
from tests.compare import bag


def record(on: str | None, fill_ratio: float | None, **extra_fields) -> dict:
    return {
        "dato_Id": on,
        "omrType": "EL",
        "omrnr": 1,
        "fyllingsgrad": fill_ratio,
    } | extra_fields


def load(spark, warehouse, resource, *pages):
    load_resource(make_df(spark, "reservoir_responses", pages), resource, warehouse)
    return warehouse.read(resource.name)


def test_upsert_replaces_entire_row_with_latest_record(spark, warehouse):
    existing_rows = [
        make_reservoir_week("2023-01-02", 0.1),
        make_reservoir_week("2024-01-01", 0.2),
    ]
    warehouse.raw("reservoir_stats").overwrite(
        make_df(spark, "reservoir_stats", existing_rows)
    )
    latest_records = [
        record("2024-01-01", 0.3),
        record("2024-01-01", 0.4, erForelopig=True),
    ]
    pages = [
        page("reservoir_stats", latest_records, hours=2),
        page(
            "reservoir_stats",
            [record("2024-01-01", 0.5), record("1.1.24", 1), record(None, 0)],
        ),
        # Deliberately truncated JSON.
        page(
            "reservoir_stats",
            '[{"dato_Id": "2023-01-02", "omrType": "EL", "omrnr": 1}',
            hours=3,
        ),
    ]
    for _ in range(2):
        loaded_df = load(spark, warehouse, WEEKLY_STATS, *pages)
        assert bag(loaded_df, "dato_id", "iso_aar", "fyllingsgrad", "er_forelopig") == {
            ("2023-01-02", 2023, 0.1, None): 1,
            ("2024-01-01", None, 0.4, True): 1,
            ("1.1.24", None, 1.0, None): 1,
        }
    quarantined_df = warehouse.quarantine("reservoir_stats", "batch").read()
    assert bag(quarantined_df, "rejection") == {
        ("malformed_page",): 1,
        ("missing_key",): 1,
    }


def test_since_filters_landed_pages_by_utc_load_date(inputs):
    land(
        inputs,
        "reservoir_responses",
        [page("before", [], hours=-0.01), page("from", [])],
    )
    assert bag(read_landed_pages(inputs, since=at(0).date()), "resource") == {
        ("from",): 1
    }
    assert read_landed_pages(inputs).count() == 2


def test_undeclared_fields_become_columns(spark, warehouse):
    extra_fields = {
        "tilsig.GWh": 12,
        "ISO_AAR": 2024,
        "periodMonth": "x",
        "huge": 2**70,
        "never": None,
    }
    landed_page = page("reservoir_stats", [record("2024-01-01", 0.4, **extra_fields)])
    loaded_df = load(spark, warehouse, WEEKLY_STATS, landed_page)
    assert loaded_df.columns[10:] == ["huge", "source_period_month", "tilsig.g_wh"]
    assert bag(loaded_df, "iso_aar", "huge", "`tilsig.g_wh`") == {
        (2024, 2.0**70, 12): 1
    }


def test_type_widening_preserves_existing_values_in_all_partitions(spark, warehouse):
    for year, value in [(2021, 1), (2022, 2.5), (2023, {"a": [1]}), (2024, True)]:
        landed_page = page(
            "reservoir_stats", [record(f"{year}-01-04", 0.4, note=value)]
        )
        loaded_df = load(spark, warehouse, WEEKLY_STATS, landed_page)
    assert set(bag(loaded_df, "note")) == {
        ("1.0",),
        ("2.5",),
        ('{"a":[1]}',),
        ("true",),
    }


def test_columns_are_logged_after_each_load(run_query):
    batches = [
        [
            record("2024-01-01", 0.1, superseded=1),
            record("2024-01-01", 0.2, someNote=1),
        ],
        [
            record("2024-01-08", None, someNote=None, some_note=0.5),
            record(None, 0.1, keyless=1),
        ],
        [record("2024-01-01", 0.3, erForelopig=False), record("2024-01-08", 0.3)],
    ]
    pages = [
        page("reservoir_stats", records, hours) for hours, records in enumerate(batches)
    ]
    existing_rows = [make_reservoir_week("2023-01-02", 0.1)]
    column_log = run_query(
        "ingest_new_source_fields",
        reservoir_responses=pages,
        reservoir_stats=existing_rows,
    )
    assert len(column_log) == 3 * (10 + 6) + 4
    assert [
        row
        for row in column_log
        if row[2] in ("some_note", "er_forelopig", "fyllingsgrad")
    ] == [
        (at(0), "reservoir_stats", "fyllingsgrad", "double", False, 2, 2),
        (at(0), "reservoir_stats", "some_note", "bigint", True, 1, 2),
        (at(1), "reservoir_stats", "fyllingsgrad", "double", False, 2, 3),
        (at(1), "reservoir_stats", "some_note", "double", False, 2, 3),
        (at(2), "reservoir_stats", "er_forelopig", "boolean", True, 1, 3),
        (at(2), "reservoir_stats", "fyllingsgrad", "double", False, 3, 3),
        (at(2), "reservoir_stats", "some_note", "double", False, 0, 3),
    ]


def test_empty_load_overwrites_table_but_malformed_load_does_not(spark, warehouse):
    initial_page = page(LATEST_WEEK.name, [record("2024-01-01", 0.4)])
    assert load(spark, warehouse, LATEST_WEEK, initial_page).count() == 1
    assert (
        load(spark, warehouse, LATEST_WEEK, page(LATEST_WEEK.name, "", hours=1)).count()
        == 1
    )
    assert (
        load(
            spark, warehouse, LATEST_WEEK, initial_page, page(LATEST_WEEK.name, [], 1)
        ).count()
        == 0
    )


def test_area_arrays_become_child_tables_linked_to_parent_record(spark, warehouse):
    landed_page = page(
        "areas", [{"land": None}, {"elspot": [{"omrType": "EL"}, {"navn": "Å"}]}]
    )
    assert bag(load(spark, warehouse, AREAS, landed_page), "record_index") == {
        (0,): 1,
        (1,): 1,
    }
    child_rows = bag(
        warehouse.read("areas_elspot"), "record_index", "list_index", "omr_type", "navn"
    )
    assert child_rows == {(1, 0, "EL", None): 1, (1, 1, None, "Å"): 1}
    assert warehouse.read("areas_land").isEmpty()


def test_row_counts_continue_after_unreadable_table(spark, warehouse):
    warehouse.raw("good").overwrite(spark.range(3))
    corrupt_table_dir = Path(warehouse.raw("broken").path)
    corrupt_table_dir.mkdir()
    (corrupt_table_dir / "part-0.parquet").write_text("corrupted on purpose")
    counts = warehouse.row_counts(["broken", "good", "missing"]).collect()
    outcomes = [(row.row_count, bool(row.error)) for row in counts]
    assert outcomes == [(None, True), (3, False), (None, True)]


def test_types_are_inferred_from_json_literals(spark):
    body = """[
        {"whole": 1, "real": 1, "exp": 1e2, "text": "1", "mixed": 1, "list": [], "aB": true},
        {"whole": 12345678901234567890123, "real": 1.0, "mixed": {}, "a_b": {}, "never": null}
    ]"""
    pages_df = make_df(
        spark, "reservoir_responses", [page("r", body), page("r", '[{"x": 1}, 2]')]
    )
    fields = {
        row.source_field: tuple(row)[3:] for row in describe_fields(pages_df).collect()
    }
    assert fields == {
        "whole": ("bigint", 2, False),
        "real": ("double", 2, False),
        "exp": ("double", 1, False),
        "text": ("string", 1, False),
        "mixed": ("string", 2, False),
        "list": ("array", 1, False),
        "aB": ("boolean", 1, True),
        "a_b": ("struct", 1, True),
    }


def test_scan_json_resources_round_trips_landed_records(spark, inputs):
    pages = [
        page("a", [{"someCount": 1}, {"someCount": 2.5}]),
        page(
            "../b",
            [{"someCount": "x", "tags": ["x"]}, {"someCount": None, "some_count": 7}],
        ),
    ]
    land(inputs, "reservoir_responses", pages)
    assert set(bag(scan_json_resources(spark, inputs.folder).drop("response_id"))) == {
        ("a", 0, "some_count", "double", "1.0"),
        ("a", 1, "some_count", "double", "2.5"),
        ("../b", 0, "some_count", "string", "x"),
        ("../b", 0, "tags", "string", '["x"]'),
        ("../b", 1, "some_count", "string", "7"),
    }
