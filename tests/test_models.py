"""Model tests with hand-calculated expected values."""

from datetime import timedelta

from pyspark.sql.functions import col

from tailrace.models import areas, precipitation, reservoir, staging
from tests.builders import (
    make_reservoir_band,
    day,
    make_df,
    listed_area,
    make_reading,
    make_reservoir_week,
)
from tests.compare import bag

YEAR_END_READINGS = [
    make_reading("A", "2020-12-28", 1.0),
    make_reading("A", "2020-12-31", 0.0),
    make_reading("A", "2021-01-01", 50.0, code=2),
    make_reading("A", "2021-01-02", None),
    make_reading("A", "2021-01-03", 3.5),
    make_reading("A", "2021-01-04", 2.0),
    make_reading("B", "2020-12-29", 10.0),
    make_reading("C", "2020-12-30", 7.0, code=None),
]


def make_staged_readings(spark, rows):
    return staging.stage_precipitation(make_df(spark, "precipitation", rows))


def make_staged_areas(spark, *area_specs):
    return staging.stage_areas(
        make_df(spark, "areas_elspot", [listed_area(*spec) for spec in area_specs])
    )


def make_enriched_weeks(spark, weeks, bands=()):
    return reservoir.enriched_weeks(
        staging.stage_reservoir_stats(make_df(spark, "reservoir_stats", weeks)),
        staging.stage_bands(make_df(spark, "reservoir_min_max_median", bands)),
    )


def collect_ordered_values(df, order_by: str, column: str) -> list:
    return [value for (value,) in df.orderBy(order_by).select(column).collect()]


def test_stations_are_weighted_equally_in_week_spanning_year_boundary(spark):
    weekly_df = precipitation.weekly_precipitation(
        make_staged_readings(spark, YEAR_END_READINGS)
    )
    (week,) = weekly_df.filter("iso_year = 2020").collect()
    assert week[:6] == ("NO1", 2020, 53, day("2020-12-28"), day("2021-01-03"), 2)
    assert week[6:] == (7.3, 5.8, 10.0, 1.5, 4.5, 10.0, 2.0)


def test_area_dimension_counts_unverified_stations_and_keeps_areas_without_stations(
    spark,
):
    areas_df = make_staged_areas(
        spark, (1, " Øst. More. Text"), (2, "No stop"), (3, ". x"), (None, None)
    )
    dimension_df = areas.area_dimension(
        areas_df, make_staged_readings(spark, YEAR_END_READINGS)
    )
    assert set(bag(dimension_df, "el_area", "area_name", "weather_station_count")) == {
        ("NO1", "Øst", 3),
        ("NO2", "No stop", 0),
        ("NO3", "", 0),
        (None, None, 0),
    }


def test_moving_average_is_row_based_and_duplicate_areas_do_not_fan_out(spark):
    biweekly_readings = [
        make_reading("A", day("2021-01-01") + timedelta(weeks=2 * n), n)
        for n in range(1, 14)
    ]
    weekly_df = precipitation.weekly_precipitation(
        make_staged_readings(spark, biweekly_readings)
    )
    trends_df = precipitation.precipitation_trends(
        weekly_df, make_staged_areas(spark, (1, "b"), (1, "a"))
    )
    rows = trends_df.orderBy("iso_week").collect()
    assert [rows[n].precip_12w_avg_mm for n in (0, 11, 12)] == [1.0, 6.5, 7.5]
    assert rows[-1].ytd_cumulative_precipitation_mm == 91
    assert [row.area_name for row in rows] == ["a"] * 13


def test_fill_status_at_every_boundary(spark):
    wide_band = (0.2, 0.5017, 0.8)
    narrow_band = (0.45, 0.5, 0.55)
    null_band = (None, None, None)
    cases = [
        (wide_band, 0.2, "historic_low"),
        (wide_band, 0.4016, "below_normal"),
        (wide_band, 0.4017, "normal"),
        (wide_band, 0.6017, "normal"),
        (wide_band, 0.6018, "above_normal"),
        (wide_band, 0.8, "historic_high"),
        (wide_band, None, "historic_high"),
        (narrow_band, 0.44, "historic_low"),
        (narrow_band, 0.58, "normal"),
        (null_band, 0.05, "historic_high"),
    ]
    weeks = [
        make_reservoir_week("2024-01-01", fill, area)
        for area, (_, fill, _) in enumerate(cases)
    ]
    bands = [
        make_reservoir_band(1, *limits, area)
        for area, (limits, _, _) in enumerate(cases)
    ]
    statuses = collect_ordered_values(
        make_enriched_weeks(spark, weeks, bands), "area_number", "fill_status"
    )
    assert statuses == [status for _, _, status in cases]


def test_yoy_change_uses_latest_date_in_same_week_of_previous_year(spark):
    fill_by_date = {
        "2020-12-28": 0.1,
        "2022-03-07": 0.2,
        "2024-03-04": 0.3,
        "2024-03-06": 0.625,
        "2025-03-03": 0.583,
    }
    enriched_df = make_enriched_weeks(
        spark,
        [
            make_reservoir_week(date_str, fill)
            for date_str, fill in fill_by_date.items()
        ],
    )
    assert collect_ordered_values(
        enriched_df, "observation_date", "fill_pct_yoy_change"
    ) == [None] * 4 + [-4.2]


def test_null_fill_counts_toward_moving_average_window_size(spark):
    fills = [0.9, 0.1] + [None] * 12
    weeks = [
        make_reservoir_week(day("2024-01-01") + timedelta(weeks=n), fill)
        for n, fill in enumerate(fills)
    ]
    trends_df = reservoir.reservoir_trends(
        make_enriched_weeks(spark, weeks), make_staged_areas(spark)
    )
    assert collect_ordered_values(trends_df, "iso_week", "fill_pct_12w_avg") == [
        90.0
    ] + [50.0] * 11 + [10.0, None]
    assert trends_df.filter(col("ytd_max_fill_pct") == 90).count() == len(fills)
