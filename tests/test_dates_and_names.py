from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from tailrace.functions.dates import (
    DateRange,
    iso_week_columns,
    iso_week_start,
    parse_strict_date,
)
from tailrace.functions.naming import snake_case, snake_case_column, snake_case_type
from tests.builders import make_df

DATE_STRATEGY = st.dates(date(2018, 1, 1), date(2023, 1, 1))


@settings(database=None, deadline=None)
@given(DATE_STRATEGY, DATE_STRATEGY)
def test_yearly_chunks_cover_range_without_gaps_or_overlap(start, end):
    days = DateRange(start, end).days()
    chunks = [chunk.days() for chunk in DateRange(start, end).yearly_pieces()]
    assert sum(chunks, []) == days
    assert [{day.year for day in chunk} for chunk in chunks] == [
        {year} for year in sorted({day.year for day in days})
    ]


def test_whole_weeks_expands_only_unaligned_ranges():
    aligned_range = DateRange.parse("2024-12-23/2025-01-06")
    assert aligned_range.whole_weeks() == aligned_range
    assert DateRange.parse("2024-12-29/2024-12-31").whole_weeks() == aligned_range


def test_week_keys_match_iso_calendar(spark):
    days = DateRange(date(1965, 1, 1), date(2041, 1, 1)).days()
    df = make_df(spark, "day date", [(day,) for day in days]).withColumns(
        iso_week_columns("day")
    )
    for day, year, week, monday in df.withColumn(
        "monday", iso_week_start("day")
    ).collect():
        assert (year, week) == day.isocalendar()[:2]
        assert monday == date.fromisocalendar(year, week, 1)


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29T",
        "0000-01-01",
    ]
    df = make_df(
        spark,
        "text string",
        [(text,) for text in ["2024-02-29", "2024", None, *invalid_dates]],
    )
    valid_df = df.filter(parse_strict_date(col("text")).isNotNull())
    assert valid_df.collect() == [("2024-02-29",)]


def test_converts_field_names_to_snake_case_in_python_and_spark(spark):
    expected_names = {
        "dato_Id": "dato_id",
        "kapasitet_TWh": "kapasitet_t_wh",
        "medianFyllingsGrad": "median_fyllings_grad",
        "HTTPCode2Text": "http_code2_text",
        "sisteÅr": "siste_år",
    }
    assert {name: snake_case(name) for name in expected_names} == expected_names
    df = make_df(spark, "name string", [(name,) for name in expected_names])
    assert (
        dict(df.select("name", snake_case_column(col("name"))).collect())
        == expected_names
    )


def test_snake_case_type_rejects_colliding_field_names(spark):
    with pytest.raises(ValueError, match="omrType, omr_type"):
        snake_case_type(
            DataType.fromDDL("list array<struct<omrType int, omr_type int>>")
        )
