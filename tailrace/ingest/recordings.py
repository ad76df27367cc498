"""Replay recorded weather service calls instead of fetching from the live service."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, get, lit, size

from tailrace.ingest.requests import REQUEST_KEY
from tailrace.ingest.responses import recency_key
from tailrace.operators.merge import union_all
from tailrace.operators.ranking import top_n_per_group
from tailrace.sources.http import NO_RESPONSE_STATUS
from tailrace.sources.scratch import materialize


def recordings_to_responses(recordings: DataFrame) -> DataFrame:
    """Rename the recordings' id and timestamp columns to match the landed response schema."""
    return recordings.withColumnsRenamed(
        {"recording_id": "response_id", "recorded_at": "fetched_at"}
    )


@dataclass(frozen=True)
class ReplayFetcher:
    """An ``HttpFetcher`` substitute that replays a request's n-th recording on its n-th attempt.

    A recording must match the request's station and date range exactly. An attempt without a
    recording gets ``NO_RESPONSE_STATUS``, the same as a connection failure.
    """

    recordings: DataFrame
    max_attempts: ClassVar[int] = 1

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Replay the next attempt of each request, continuing from ``attempts`` if present."""
        prior_attempts = col("attempts") if "attempts" in requests.columns else lit(0)
        next_attempts = requests.withColumn("turn", prior_attempts + 1)
        (max_attempt_number,) = next_attempts.select(
            coalesce(F.max("turn"), lit(1))
        ).first()
        calls = recordings_to_responses(self.recordings).filter(
            size("station_ids") == 1
        )
        ranked_calls = top_n_per_group(
            calls.withColumn("station_id", get("station_ids", 0)),
            REQUEST_KEY,
            [recency_key()],
            max_attempt_number,
            rank="turn",
        )
        # Select recordings by id only, then hash join to get the bodies, so they are never sorted.
        recording_id = col("response_id").alias("reply")
        candidates = ranked_calls.select(*REQUEST_KEY, "turn", recording_id)
        lookup = materialize(
            next_attempts.join(candidates, [*REQUEST_KEY, "turn"], "left")
        )
        matched = calls.select(recording_id, "http_status", "body").join(
            lookup.hint("shuffle_hash"), "reply"
        )
        return union_all([matched, lookup.filter(col("reply").isNull())]).select(
            *requests.columns,
            lit(0).alias("attempt"),
            current_timestamp().alias("fetched_at"),
            coalesce("http_status", lit(NO_RESPONSE_STATUS)).alias("http_status"),
            coalesce("body", lit("")).alias("body"),
        )
