"""Classify the weather service's observation responses by outcome and flatten them to readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline_outer, substring_index, when

from tailrace.functions.dates import parse_strict_date
from tailrace.ingest.registry import with_station_details
from tailrace.ingest.responses import decode_responses

# The service's element id for total daily precipitation.
DAILY_PRECIPITATION = "sum(precipitation_amount P1D)"

BODY_SCHEMA = """
    data array<struct<
        sourceId string not null,
        referenceTime string not null,
        observations array<struct<
            elementId string not null, value double, qualityCode int
        >> not null
    >>,
    error struct<reason string, message string>
"""

OK, NO_DATA, FAILED = "ok", "no_data", "failed"

# The error reason and HTTP status codes that the service returns when a station has no data.
NO_DATA_REASON = "Not found"
NO_DATA_STATUSES = (404, 412)

READING_COLUMNS = [
    "station_id",
    "station_name",
    "el_area",
    "reference_time",
    "precipitation_mm",
    "quality_code",
]


def triage(responses: DataFrame) -> DataFrame:
    """Replace each body with its ``outcome``, ``reason``, ``message`` and, if ok, its ``data``.

    An error in the body is more informative than the HTTP status, so a 404 counts as ``no_data``
    only if the body also contains the service's error object.
    """
    reason = col("reason")
    is_no_data = (reason == NO_DATA_REASON) | col("http_status").isin(*NO_DATA_STATUSES)
    outcome = (
        when(reason.isNull(), OK)
        .when(col("document.error").isNotNull() & is_no_data, NO_DATA)
        .otherwise(FAILED)
    )
    data = when(reason.isNull(), col("document.data"))
    decoded = decode_responses(responses, BODY_SCHEMA)
    return decoded.withColumns({"outcome": outcome, "data": data}).drop("document")


def parse_readings_and_failures(responses: DataFrame) -> DataFrame:
    """Return one row per precipitation reading in an ok response, and one per failed response.

    Returning both in one DataFrame lets a load decode each body once. ``station_id`` comes from
    the reading, without the sensor suffix; ``requested_station`` comes from the request. The date
    is parsed from the date part of the timestamp string, so a time zone offset never shifts it.
    """
    triaged = triage(responses).withColumnRenamed("station_id", "requested_station")
    passthrough_columns = [column for column in triaged.columns if column != "data"]
    exploded = triaged.select(*passthrough_columns, inline_outer("data")).select(
        *passthrough_columns,
        substring_index("sourceId", ":", 1).alias("station_id"),
        parse_strict_date(substring_index("referenceTime", "T", 1)).alias(
            "reference_time"
        ),
        inline_outer("observations"),
    )
    return (
        exploded.filter(
            (col("elementId") == DAILY_PRECIPITATION) | (col("outcome") == FAILED)
        )
        .withColumnsRenamed(
            {"value": "precipitation_mm", "qualityCode": "quality_code"}
        )
        .drop("elementId")
    )


def flatten(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the precipitation readings of all ok responses, with station name and price area."""
    readings = parse_readings_and_failures(responses).filter(col("outcome") == OK)
    return with_station_details(readings, registry).select(
        "response_id", *READING_COLUMNS
    )


def rejection(is_selected_station: Column) -> Column:
    """Return the rejection reason for a ``parse_readings_and_failures`` row, or null if valid."""
    day = col("reference_time")
    return (
        when(col("outcome") == FAILED, FAILED)
        .when(day.isNull(), "undated")
        .when((day < col("chunk_from")) | (day >= col("chunk_to")), "outside_request")
        .when(~is_selected_station, "other_station")
    )
