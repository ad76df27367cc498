"""Plan and track observation requests: one per station and calendar-year chunk of a date range."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
)

from tailrace.functions.conditions import any_of
from tailrace.functions.dates import DateRange
from tailrace.ingest.observations import FAILED, triage
from tailrace.ingest.responses import get_latest_attempts, recency_key

REQUEST_KEY = ["station_id", "chunk_from", "chunk_to"]


def plan_requests(stations: DataFrame, days: DateRange) -> DataFrame:
    """Return one request per station and yearly chunk, or no rows if the date range is empty."""
    chunks = array(*(struct(lit(c.start), lit(c.end)) for c in days.yearly_pieces()))
    return stations.select(
        "station_id",
        inline(chunks.cast("array<struct<chunk_from date, chunk_to date>>")),
    )


def filter_attempts_by_range(responses: DataFrame, days: DateRange) -> DataFrame:
    """Filter responses to the range's yearly chunks. The predicate is pushed down to the scan."""
    is_planned = any_of(
        (col("chunk_from") == chunk.start) & (col("chunk_to") == chunk.end)
        for chunk in days.yearly_pieces()
    )
    return responses.filter(is_planned)


def get_latest_responses(
    responses: DataFrame, stations: DataFrame, days: DateRange
) -> DataFrame:
    """Return the latest response to each planned request.

    The latest ids are selected first and applied with a hash join, so response bodies are never
    sorted or shuffled by station.
    """
    attempts = filter_attempts_by_range(responses, days)
    latest = get_latest_attempts(attempts, REQUEST_KEY).join(
        stations, "station_id", "left_semi"
    )
    latest_ids = latest.select("response_id").hint("shuffle_hash")
    return attempts.join(latest_ids, "response_id", "left_semi")


def find_pending_requests(
    responses: DataFrame, stations: DataFrame, days: DateRange
) -> DataFrame:
    """Return the planned requests that have no response or whose latest response failed."""
    return find_pending_from_outcomes(
        get_attempt_outcomes(responses, days), stations, days
    )


def get_attempt_outcomes(responses: DataFrame, days: DateRange) -> DataFrame:
    """Return the outcome of each attempt for the range's chunks, without the response body."""
    triaged = triage(filter_attempts_by_range(responses, days))
    return triaged.select(
        *REQUEST_KEY, "fetched_at", "response_id", "outcome", "reason"
    )


def find_pending_from_outcomes(
    outcomes: DataFrame, stations: DataFrame, days: DateRange
) -> DataFrame:
    """Like ``find_pending_requests``, but takes the output of ``get_attempt_outcomes``."""
    attempt_summary = outcomes.groupBy(*REQUEST_KEY).agg(
        count("*").alias("attempts"),
        max_by(struct("outcome", "reason"), recency_key()).alias("newest"),
    )
    state = coalesce("newest.outcome", lit("missing"))
    return (
        plan_requests(stations, days)
        .join(attempt_summary, REQUEST_KEY, "left")
        .filter(state.isin("missing", FAILED))
        .select(
            *REQUEST_KEY,
            state.alias("state"),
            coalesce("attempts", lit(0)).alias("attempts"),
            col("newest.reason").alias("last_reason"),
        )
    )
