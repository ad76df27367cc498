"""Boundary-case tests for the analyses, using synthetic rows and hand-computed expected results."""

import pytest

from tests.builders import (
    at,
    make_reservoir_band,
    day,
    make_reading,
    make_reservoir_week,
)


def test_rebuild_seasonal_bands(run_query):
    fill_by_date = {
        "2021-01-04": 0.1,
        "2022-01-03": 0.3001,
        "2023-01-02": 0.4,
        "2023-01-03": 0.9,
    }
    fill_by_date |= {"2024-01-01": None, "2024-01-08": 0.7}
    assert run_query(
        "rebuild_seasonal_bands",
        reservoir_stats=[
            make_reservoir_week(date, fill) for date, fill in fill_by_date.items()
        ],
        reservoir_min_max_median=[make_reservoir_band(1, 0.2, 0.5, 0.8)],
    ) == [
        ("NO1", 1, 4, 10, 35.005, 90, 50, -14.995),
        ("NO1", 2, 1, 70, 70, 70, None, None),
    ]


def test_precipitation_vs_normal(run_query):
    mm_by_date = {"2023-01-02": 0.1, "2024-01-01": 0.4, "2024-01-08": 3.0}
    readings = [make_reading("A", date, mm) for date, mm in mm_by_date.items()]
    assert run_query("precipitation_vs_normal", precipitation=readings) == [
        ("NO1", "A", 2023, 1, 0.1, 2, 0.1, 0.25, 0.4, -0.15),
        ("NO1", "A", 2024, 1, 0.4, 2, 0.1, 0.25, 0.4, 0.15),
        ("NO1", "A", 2024, 2, 3.0, 1, 3.0, 3.0, 3.0, 0.0),
    ]


def test_filling_seasons(run_query):
    # In 2023 the maximum fill precedes the minimum and two increases tie. In 2024 it only decreases.
    fill_levels = [0.9, 0.3, 0.3, 0.7, 0.2, 0.6, None]
    stats = [
        make_reservoir_week(f"2023-0{month}-10", fill)
        for month, fill in enumerate(fill_levels, 1)
    ]
    stats += [
        make_reservoir_week("2024-01-10", 0.95),
        make_reservoir_week("2024-02-10", 0.8),
    ]
    assert run_query("filling_seasons", reservoir_stats=stats) == [
        ("NO1", 2023, day("2023-02-10"), 30, day("2023-04-10"), 70, 40)
    ]


def test_low_fill_episodes(run_query):
    # Gaps of 10 and 11 days, then a week exactly 10 points below the median, which counts as normal.
    fill_by_date = {
        "2023-12-25": 0.39,
        "2024-01-04": 0.2,
        "2024-01-15": 0.3999,
        "2024-01-22": 0.4,
    }
    fill_by_date["2024-01-24"] = 0.21
    assert run_query(
        "low_fill_episodes",
        reservoir_stats=[
            make_reservoir_week(date, fill) for date, fill in fill_by_date.items()
        ],
        reservoir_min_max_median=[
            make_reservoir_band(week, 0.2, 0.5, 0.8) for week in range(1, 53)
        ],
    ) == [
        ("NO1", day("2023-12-25"), day("2024-01-04"), 2, 1, 20, -30),
        ("NO1", day("2024-01-15"), day("2024-01-15"), 1, 0, 39.99, -10.01),
        ("NO1", day("2024-01-24"), day("2024-01-24"), 1, 0, 21, -29),
    ]


def test_station_dry_spells(run_query):
    mm_by_day = {1: 0.0, 2: -1.0, 4: 0.0, 5: 0.0, 6: 0.0, 7: 2.0, 8: 0.1}
    readings = [make_reading("A", f"2024-01-0{n}", mm) for n, mm in mm_by_day.items()]
    readings += [
        make_reading("A", "2024-01-03", 0.0, code=2),
        make_reading("A", "2024-01-06", 0.1),
    ]
    assert run_query("station_dry_spells", precipitation=readings) == [
        ("A", "dry", day("2024-01-01"), day("2024-01-02"), 2),
        ("A", "rainy", day("2024-01-06"), day("2024-01-08"), 3),
    ]


def test_total_stored_energy(run_query):
    rows = [
        ("2022-01-03", 1, 1.0, 0.0),
        ("2023-01-02", 1, 0.001, 0.8),
        ("2024-01-01", 1, 9.0, 9.0),
        ("2024-01-02", 1, 0.1, 1.0),
        ("2024-01-03", 1, None, 5.0),
        ("2024-01-01", 2, 0.2, 2.0),
    ]
    stats = [
        make_reservoir_week(
            date, None, area, fylling_t_wh=stored_twh, kapasitet_t_wh=capacity_twh
        )
        for date, area, stored_twh, capacity_twh in rows
    ]
    assert run_query("total_stored_energy", reservoir_stats=stats) == [
        (2022, 1, 1, 1.0, 0.0, None, None),
        (2023, 1, 1, 0.001, 0.8, 0.13, None),
        (2024, 1, 2, 0.3, 3.0, 10.0, 0.13),
    ]


def test_rain_fill_lag_correlation(run_query):
    mondays = ["2023-12-25", "2024-01-01", "2024-01-08"]
    fill_changes = zip(mondays, [0.01, 0.03, 0.02])
    assert run_query(
        "rain_fill_lag_correlation",
        precipitation=[
            make_reading("A", date, mm) for date, mm in zip(mondays, [1.0, 2.0, 3.0])
        ],
        reservoir_stats=[
            make_reservoir_week(date, 0.5, endring_fyllingsgrad=change)
            for date, change in fill_changes
        ],
    ) == [
        ("NO1", 0, 3, pytest.approx(0.5)),
        ("NO1", 1, 2, pytest.approx(-1)),
        ("NO1", 2, 1, None),
    ]


def make_span_end(
    span_id, parent_span_id, name, hours=(0, 1), trace="build", **attributes
):
    return (
        span_id,
        parent_span_id,
        trace,
        "SpanEnd",
        name,
        at(hours[0]),
        at(hours[1]),
        attributes,
    )


def test_telemetry_run_summary(run_query):
    spans = [
        *[make_span_end(1, None, "b", duration_ms=7, node_outcome="error")] * 2,
        make_span_end(2, None, "a", duration_ms=7, node_outcome="Error"),
        make_span_end(3, None, None, (-1, 2), duration_ms=7),
        make_span_end(4, None, "Query executed x", node_outcome="error"),
        make_span_end(5, None, " Query executed"),
        make_span_end(6, None, "lost", trace=None, duration_ms=99),
        (7, None, "build", "LogRecord", "note", at(-9), at(9), None),
        (8, None, "crashed", "SpanStart", "a", at(5), None, None),
    ]
    assert run_query("telemetry_run_summary", run_spans=spans) == [
        ("build", at(-1), at(2), 3, 1, 21, "a", 1),
        ("crashed", at(5), None, 0, 0, 0, None, 0),
    ]


def test_statement_time_by_node(run_query):
    spans = [
        make_span_end(1, None, "Node evaluated (outer)"),
        make_span_end(2, 1, "Node evaluated (inner)"),
        make_span_end(3, 2, "Retry"),
        *[make_span_end(4, 3, "Query executed", (0, 2))] * 2,
        make_span_end(5, 2, "Query executed"),
        make_span_end(6, 1, "Query executed"),
        make_span_end(7, 1, "Query executed", trace="another"),
    ]
    hour_ms = 3_600_000
    assert run_query("statement_time_by_node", run_spans=spans) == [
        ("Node evaluated (inner)", 2, 3 * hour_ms, 2 * hour_ms),
        ("Node evaluated (outer)", 1, hour_ms, hour_ms),
        (None, 1, hour_ms, hour_ms),
    ]
