"""Test the audits on small boundary-case datasets with hand-computed expected results."""

from tests.builders import (
    make_api_response,
    at,
    day,
    make_observation,
    page,
    make_reading,
    make_reservoir_week,
    make_observation_response,
)


def test_reservoir_consistency_audit(run_query):
    def make_week(area, fill=0.5, date_str="2024-12-30", **overrides):
        return make_reservoir_week(date_str, fill, area, **overrides)

    stats = [
        make_week(1, 1.0, fyllingsgrad_forrige_uke=0.7, endring_fyllingsgrad=0.3001),
        make_week(2, 0.0, fyllingsgrad_forrige_uke=0.3, endring_fyllingsgrad=-0.30011),
        make_week(3, kapasitet_t_wh=2.2, fylling_t_wh=1.099),
        make_week(4, kapasitet_t_wh=2.2, fylling_t_wh=1.1011),
        make_week(5, 1.0001, iso_aar=2024),
        make_week(6, -0.0001, dato_id="2024-02-30"),
        make_week(7),
        make_week(7, date_str="2024-12-31"),
        make_week(7, None, omr_type="VASS", fylling_t_wh=9.0, kapasitet_t_wh=1.0),
        make_week(8, iso_uke=None),
        make_week(8, date_str="2024-12-31", iso_uke=None),
    ]
    actual = run_query("reservoir_consistency_audit", reservoir_stats=stats)
    assert sorted(row[2:] for row in actual) == [
        (2, "change_mismatch"),
        (4, "energy_mismatch"),
        (5, "fill_out_of_range"),
        (5, "wrong_iso_week"),
        (6, "bad_date"),
        (6, "fill_out_of_range"),
        *[(7, "repeated_week")] * 2,
        *[(8, "wrong_iso_week")] * 2,
    ]


def test_reservoir_revisions(run_query):
    landed_fill_by_area = {1: 0.50004, 2: 0.50005, 3: None, 9: 0.9}
    records = [
        {"dato_Id": "2024-01-01", "omrType": "EL", "omrnr": area, "fyllingsgrad": fill}
        for area, fill in landed_fill_by_area.items()
    ]
    assert run_query(
        "reservoir_revisions",
        reservoir_stats=[
            make_reservoir_week("2024-01-01", 0.5, area) for area in (1, 2, 3, 4)
        ],
        reservoir_responses=[page("reservoir_stats", records)],
    ) == [
        ("2024-01-01", "EL", 2, 50, 50.01, 0.01),
        ("2024-01-01", "EL", 3, 50, None, None),
    ]


def test_reconcile_landed_readings(run_query):
    stored = [(1, 1.0), (1, None), (2, 2.0), (2, 2.0), (3, 3.0), (5, 5.0), (6, 6.0)]
    landed = [(1, None), (1, 1.0), (2, 2.0), (4, 4.0), (5, 5.1), (6, 0.0)]
    observations = [make_observation("A:0", f"2024-01-0{n}", mm) for n, mm in landed]
    assert run_query(
        "reconcile_landed_readings",
        precipitation=[make_reading("A", f"2024-01-0{n}", mm) for n, mm in stored],
        observation_responses=[
            make_observation_response("A", "2024-01-01/2024-01-06", observations)
        ],
    ) == [
        ("A", day("2024-01-02"), 2, 1, "changed"),
        ("A", day("2024-01-03"), 1, 0, "withdrawn"),
        ("A", day("2024-01-04"), 0, 1, "missing"),
        ("A", day("2024-01-05"), 1, 1, "changed"),
    ]


def test_weekly_coverage_flags(run_query):
    readings = [
        *(make_reading("A", f"2024-01-{n:02}", 0.1) for n in range(1, 15)),
        *(make_reading("unlisted", f"2024-01-{n:02}", 0.3) for n in range(8, 14)),
        make_reading("B", "2024-01-01", 5.0, code=2),
    ]
    registry = [("A", "a", "NO1"), ("B", "b", "NO1"), ("C", "c", "NO2")]
    actual = run_query(
        "weekly_coverage_flags", precipitation=readings, station_registry=registry
    )
    assert actual == [
        ("NO1", 2024, 1, 1, 7.0, 2, 1, False, 0.0),
        ("NO1", 2024, 2, 2, 6.5, 2, 1, True, 1.1),
    ]


def test_reading_arrival_lag(run_query):
    # Ingestion times just before and exactly at the end of the 1-day and 7-day lag buckets.
    ingestion_times = [at(23.9), at(24), at(167.9), at(168), None]
    readings = [
        make_reading("A", "2025-12-31", 1.0, ingested_at=time)
        for time in ingestion_times
    ]
    actual = run_query("reading_arrival_lag", precipitation=readings)
    assert actual == [("NO1", day("2025-12-01"), 1, 2, 1, 1, 8)]


def test_audit_station_registry(run_query):
    first_page = [
        {"id": "A", "county": "Nordland", "validTo": "2024-01-01"},
        {"id": "A"},
    ]
    second_page = [{"id": "A", "county": "Oslo"}, {"id": "B"}, {"id": "c"}]
    assert run_query(
        "audit_station_registry",
        station_registry=[(station, "name", "NO1") for station in "ABC"],
        catalog_responses=[
            make_api_response(second_page, page_number=2),
            make_api_response(first_page, page_number=1),
        ],
        precipitation=[
            make_reading("A", "2024-01-01", 1.0, code=6),
            make_reading("A", "2024-01-02", None),
        ],
    ) == [
        ("A", "NO1", True, False, "NO4", True, day("2024-01-01")),
        ("B", "NO1", True, True, None, False, None),
        ("C", "NO1", False, None, None, False, None),
    ]


READINGS_WITH_GAPS = [
    make_reading("A", "2023-12-01", None),
    make_reading("A", "2023-12-29", 1.0),
    make_reading("A", "2023-12-30", 1.0, code=7),
    make_reading("A", "2024-01-01", None),
    make_reading("A", "2024-01-03", 1.0, el_area="NO2"),
    make_reading("A", "2024-01-05", 1.0),
    make_reading("unlisted", "2024-02-28", 1.0),
    make_reading("unlisted", "2024-03-01", 1.0),
]


def test_station_gap_ranges(run_query):
    assert run_query("station_gap_ranges", precipitation=READINGS_WITH_GAPS) == [
        ("A", day("2023-12-31"), day("2024-01-03"), 3),
        ("A", day("2024-01-04"), day("2024-01-05"), 1),
        ("unlisted", day("2024-02-29"), day("2024-03-01"), 1),
    ]


def test_plan_gap_reloads(run_query):
    registry = [("A", "a", "NO1")]
    assert run_query(
        "plan_gap_reloads", precipitation=READINGS_WITH_GAPS, station_registry=registry
    ) == [
        ("A", day("2023-12-31"), day("2024-01-01"), 1),
        ("A", day("2024-01-01"), day("2024-01-05"), 3),
    ]


def test_station_attribute_history(run_query):
    rows = [
        (1, "Old", None),
        (3, "Old", at(0)),
        (4, "Old", None),
        (4, "New", at(0)),
        (6, "New", at(1)),
        (6, "Old", at(1)),
    ]
    readings = [
        make_reading(
            "A", f"2024-01-0{n}", None, station_name=name, ingested_at=ingested_at
        )
        for n, name, ingested_at in rows
    ]
    actual = run_query("station_attribute_history", precipitation=readings)
    assert sorted(actual, key=lambda row: row[3]) == [
        ("A", "Old", "NO1", day("2024-01-01"), day("2024-01-04"), False),
        ("A", "New", "NO1", day("2024-01-04"), day("2024-01-06"), False),
        ("A", "Old", "NO1", day("2024-01-06"), None, True),
    ]
