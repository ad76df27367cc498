"""Shared helpers for deduplicating and decoding landed weather service responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import DataType

from tailrace.operators.ranking import first_per_group
from tailrace.operators.strict_json import decode_json


def recency_key() -> Column:
    """Return a sort key that orders responses by fetch time, breaking ties by response id."""
    return struct("fetched_at", "response_id")


def get_latest_attempts(responses: DataFrame, request_key: Sequence[str]) -> DataFrame:
    return first_per_group(responses, request_key, [recency_key().desc()])


def decode_responses(responses: DataFrame, body_schema: str) -> DataFrame:
    """Replace ``body`` with a parsed ``document`` and report errors in ``reason`` and ``message``.

    ``reason`` is null only if the body is well-formed, contains no error, and the status is 2xx.
    """
    status = col("http_status")
    error = col("document.error")
    reason = (
        when(col("document").isNull(), "undecodable")
        .when(error.isNotNull(), coalesce(error["reason"], lit("")))
        .when(~status.between(200, 299), status.cast("string"))
    )
    message = when(error.isNotNull(), coalesce(error["message"], lit("")))
    decoded = decode_json(
        responses, "body", DataType.fromDDL(body_schema), into="document"
    )
    return decoded.withColumns({"reason": reason, "message": message}).drop("body")
