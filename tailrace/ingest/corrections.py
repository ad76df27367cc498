"""Resolve overlapping responses: the latest response that covers a station-day takes precedence.

A response *covers* every day in its requested range, including days with no reading, so that a
correction can delete a reading. Only responses with at least one accepted reading cover any days,
so a service outage never deletes data.

Coverage is resolved per station and month, using a bitmask of days. This keeps every join an
equi-join, whereas a range join would pair all of a busy station's responses with all of its rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    trunc,
)

from tailrace.ingest.observations import parse_readings_and_failures, rejection
from tailrace.ingest.requests import REQUEST_KEY
from tailrace.ingest.responses import get_latest_attempts, recency_key
from tailrace.operators.joins import split_by_bloom_filter

STATION_DAY_KEY = ["station_id", "reference_time"]
STATION_MONTH_KEY = ["station_id", "month"]
COVERAGE_KEY = [*STATION_MONTH_KEY, "response_id"]


def validate_responses(responses: DataFrame) -> DataFrame:
    """Parse readings and failures, setting ``rejection`` on rows that do not match the request."""
    is_requested_station = col("station_id") == col("requested_station")
    return parse_readings_and_failures(responses).withColumn(
        "rejection", rejection(is_requested_station)
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("rejection").isNull())


def build_request_coverage(readings: DataFrame) -> DataFrame:
    """Return each request's latest response among accepted readings, one row per ``month`` covered."""
    responses = readings.select(*REQUEST_KEY, "fetched_at", "response_id").distinct()
    months = sequence(
        trunc("chunk_from", "month"), date_sub("chunk_to", 1), expr("INTERVAL 1 MONTH")
    )
    return get_latest_attempts(responses, REQUEST_KEY).withColumn(
        "month", explode(months)
    )


def resolve_latest_coverage(coverage_df: DataFrame) -> DataFrame:
    """Return the responses that are the latest for at least one day of a station-month.

    ``days`` is a bitmask of those days, where bit 0 is the first day of the month.
    """
    start = greatest("chunk_from", "month")
    end = least("chunk_to", add_months("month", 1))
    with_mask_df = coverage_df.withColumn(
        "days", _day_bitmask(end) - _day_bitmask(start)
    )
    recency_window = Window.partitionBy(*STATION_MONTH_KEY).orderBy(
        recency_key().desc()
    )
    superseded_mask = bit_or("days").over(
        recency_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_mask = col("days").bitwiseAND(bitwise_not(coalesce(superseded_mask, lit(0))))
    return with_mask_df.select(*COVERAGE_KEY, latest_mask.alias("days")).filter(
        col("days") != 0
    )


def get_covered_days(latest_coverage_df: DataFrame) -> DataFrame:
    """Return each ``reference_time`` that is covered for at least one station."""
    month_masks_df = latest_coverage_df.groupBy("month").agg(
        bit_or("days").alias("days")
    )
    offsets_df = month_masks_df.withColumn("offset", explode(sequence(lit(0), lit(30))))
    dates_df = offsets_df.withColumn("reference_time", date_add("month", "offset"))
    return dates_df.filter(_is_day_covered()).select("reference_time")


def filter_latest_readings(
    readings: DataFrame, latest_coverage_df: DataFrame
) -> DataFrame:
    """Keep the accepted readings that come from the latest response for their station-day."""
    joined_df = _with_month(readings).join(latest_coverage_df, COVERAGE_KEY)
    return joined_df.filter(_is_day_covered()).select(*readings.columns)


def split_by_coverage(
    existing_df: DataFrame, latest_coverage_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into possibly covered and definitely not covered, without a shuffle."""
    candidate_df, unmatched_df = split_by_bloom_filter(
        _with_month(existing_df), latest_coverage_df.select(*STATION_MONTH_KEY)
    )
    return candidate_df.drop("month"), unmatched_df.drop("month")


def flag_covered_rows(
    existing_df: DataFrame, latest_coverage_df: DataFrame
) -> DataFrame:
    """Add ``is_claimed``, which is true when a response covers the existing row's station-day."""
    month_masks_df = latest_coverage_df.groupBy(*STATION_MONTH_KEY).agg(
        bit_or("days").alias("days")
    )
    joined_df = _with_month(existing_df).join(month_masks_df, STATION_MONTH_KEY, "left")
    return joined_df.select(*existing_df.columns, _is_day_covered().alias("is_claimed"))


def _with_month(readings: DataFrame) -> DataFrame:
    return readings.withColumn("month", trunc("reference_time", "month"))


def _day_bitmask(day: Column | str) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), datediff(day, "month"))


def _is_day_covered() -> Column:
    return coalesce(col("days").bitwiseAND(_day_bitmask("reference_time")), lit(0)) != 0
