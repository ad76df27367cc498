"""Fetch a table of URLs from the executors, no more than a set number at a time."""

import time
from base64 import b64encode
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import batched
from urllib import request
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tailrace.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Takes a URL and returns the status and the body.
Transport = Callable[[str], tuple[int, str]]

# The status recorded when no answer came at all.
NO_RESPONSE_STATUS = 0

_ATTEMPT_SCHEMA = "attempt int, fetched_at timestamp, http_status int, body string"
_RESPONSES_PER_BATCH = 200


def http_transport(
    client_id: str | None = None, timeout_seconds: float = 60
) -> Transport:
    """Plain GET requests, with the client id as the user of basic authentication."""

    def get(url: str) -> tuple[int, str]:
        query = request.Request(url)
        if client_id is not None:
            token = b64encode(f"{client_id}:".encode()).decode()
            query.add_unredirected_header("Authorization", f"Basic {token}")
        try:
            answer = request.urlopen(query, timeout=timeout_seconds)
        except HTTPError as refusal:
            answer = refusal
        with answer:
            return answer.status, answer.read().decode(errors="replace")

    return get


@dataclass(frozen=True)
class HttpFetcher:
    """Fetches in ``lanes`` tasks, each one request at a time.

    The weather service allows five requests at once; four leave room for a retried task.
    """

    transport: Transport
    lanes: int = 4
    max_attempts: int = 3
    backoff_seconds: float = 1.0

    def fetch(self, requests: DataFrame) -> DataFrame:
        """A row per attempt at each request's ``url``. Write it at once: every action refetches."""
        schema = StructType([*requests.schema, *DataType.fromDDL(_ATTEMPT_SCHEMA)])
        arrow_schema = to_arrow_schema(schema)

        def fetch_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            attempts = (
                row | attempt for row in rows for attempt in self._attempts(row["url"])
            )
            for some in batched(attempts, _RESPONSES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(some), arrow_schema)

        return requests.repartition(self.lanes, "url").mapInArrow(fetch_lane, schema)

    def _attempts(self, url: str) -> Iterator[dict]:
        for attempt in range(self.max_attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url)
            except (OSError, HTTPException) as error:
                status, body = NO_RESPONSE_STATUS, repr(error)
            now = datetime.now(UTC)
            yield {
                "attempt": attempt,
                "fetched_at": now,
                "http_status": status,
                "body": body,
            }
            if status not in (NO_RESPONSE_STATUS, 429) and status < 500:
                return
