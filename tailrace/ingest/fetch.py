"""Fetch from the weather and reservoir services and append every response to the landing tables.

Failed responses are stored too. Loads read only from the landing tables, because Spark may run a
task twice and a load must see the same responses each time.
"""

import math
from collections.abc import Iterator, Mapping
from datetime import date, datetime, timedelta
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    lit,
    sort_array,
    url_encode,
)

from tailrace.functions.dates import DateRange
from tailrace.ingest.observations import DAILY_PRECIPITATION
from tailrace.ingest.recordings import ReplayFetcher, recordings_to_responses
from tailrace.ingest.requests import (
    get_attempt_outcomes,
    plan_requests,
    find_pending_from_outcomes,
)
from tailrace.operators.joins import split_by_bloom_filter
from tailrace.operators.merge import union_all
from tailrace.operators.ranking import with_row_number
from tailrace.sources.filesystem import StoragePath
from tailrace.sources.http import HttpFetcher
from tailrace.sources.inputs import InputTables
from tailrace.sources.literals import create_literal_df
from tailrace.sources.schemas import TABLE_SCHEMAS
from tailrace.sources.scratch import materialize, create_scratch_dir
from tailrace.sources.table import Table

# The weather service's query parameters for daily totals measured at 06:00 UTC, and for the list
# of Norwegian stations that report them.
OBSERVATION_PARAMETERS = {"elements": DAILY_PRECIPITATION, "timeoffsets": "PT6H"}
CATALOG_PARAMETERS = {
    "types": "SensorSystem",
    "elements": DAILY_PRECIPITATION,
    "country": "NO",
}

# An interrupted live fetch loses the responses to at most this many requests.
REQUESTS_PER_COMMIT = 50_000
# Limit the station ids per call to keep the URL under 2 KB.
STATIONS_PER_CALL = 100

FetchClient = HttpFetcher | ReplayFetcher


def land_observations(
    stations: DataFrame,
    days: DateRange,
    service_url: str,
    fetcher: FetchClient,
    landing: InputTables,
    resume: bool = False,
    runs: int = 1,
) -> int:
    """Fetch a date range for the given stations and return the number of requests sent.

    With ``resume``, requests that already succeeded are skipped. Each of the ``runs`` after the
    first retries the failed requests. Outcomes are materialized incrementally, so no response
    body is decoded twice.
    """
    total_sent, outcomes, is_new = 0, [], lit(True)
    for run in range(runs):
        if resume or run:
            responses = get_or_create_landing_table(
                landing, "observation_responses"
            ).read()
            candidates, _ = split_by_bloom_filter(
                responses.filter(is_new), stations.select("station_id")
            )
            outcomes.append(materialize(get_attempt_outcomes(candidates, days)))
            is_new = col("response_id") > _get_max_response_id(responses)
            requests = materialize(
                find_pending_from_outcomes(union_all(outcomes), stations, days)
            )
        else:
            requests = plan_requests(stations, days)
        if not (sent_count := land_requests(requests, service_url, fetcher, landing)):
            break
        total_sent = total_sent + sent_count
        stations = requests.select("station_id").distinct()
    return total_sent


def land_requests(
    requests: DataFrame, service_url: str, fetcher: FetchClient, landing: InputTables
) -> int:
    """Fetch observations for the station and date range of each request."""
    with_urls = requests.withColumn(
        "url", _observations_url(service_url, col("station_id"))
    )
    return land(with_urls, fetcher, landing, "observation_responses")


def land_day(
    stations: DataFrame,
    day: date,
    service_url: str,
    fetcher: HttpFetcher,
    landing: InputTables,
    stations_per_call: int = STATIONS_PER_CALL,
) -> int:
    """Fetch one day using multi-station calls and return the number of calls."""
    numbered = with_row_number(
        stations.select("station_id"), [], ["station_id"], into="place"
    )
    calls = (
        numbered.groupBy(floor((col("place") - 1) / stations_per_call).alias("call"))
        .agg(sort_array(collect_list("station_id")).alias("station_ids"))
        .withColumns({"chunk_from": lit(day), "chunk_to": lit(day + timedelta(days=1))})
        .withColumn(
            "url", _observations_url(service_url, array_join("station_ids", ","))
        )
    )
    return land(calls, fetcher, landing, "service_recordings")


def land_catalog(service_url: str, fetcher: HttpFetcher, landing: InputTables) -> int:
    """Fetch the station catalog, which the service returns as a single page."""
    page = (1, f"{service_url}?{urlencode(CATALOG_PARAMETERS)}")
    requests = create_literal_df(
        landing.spark, [page], "page_number bigint, url string"
    )
    return land(requests, fetcher, landing, "catalog_responses")


def land_resources(
    urls: Mapping[str, str],
    loaded_at: datetime,
    fetcher: HttpFetcher,
    landing: InputTables,
) -> int:
    """Fetch reservoir resources as a single load. ``urls`` maps resource names to URLs."""
    requests = create_literal_df(
        landing.spark, urls.items(), "resource string, url string"
    )
    timestamped = requests.withColumn("loaded_at", lit(loaded_at))
    return land(timestamped, fetcher, landing, "reservoir_responses")


def land(
    requests: DataFrame,
    fetcher: FetchClient,
    landing: InputTables,
    table_name: str,
    requests_per_commit: int = REQUESTS_PER_COMMIT,
) -> int:
    """Fetch the requests and append every attempt to a landing table with a new response id.

    A replay uses a single commit, because each batch would scan all recordings and an
    interruption wastes no live calls.
    """
    table = get_or_create_landing_table(landing, table_name)
    table_columns = table.read().columns
    responses = recordings_to_responses(table.read())
    numbered = with_row_number(requests, [], ["url"], into="number")
    request_count = numbered.count()
    if isinstance(fetcher, ReplayFetcher):
        batches = [numbered] if request_count else []
    else:
        batches = _split_into_batches(numbered, request_count, requests_per_commit)
    id_offset = (
        _get_max_response_id(responses) + (col("number") - 1) * fetcher.max_attempts
    )
    response_id = id_offset + col("attempt") + 1
    for batch in batches:
        attempts = fetcher.fetch(batch).withColumn("response_id", response_id)
        table.append(attempts.select(*responses.columns).toDF(*table_columns))
    return request_count


def get_or_create_landing_table(landing: InputTables, name: str) -> Table:
    """Return the named landing table, creating an empty one if it does not exist."""
    table = Table(landing.spark, landing.path(name))
    if StoragePath(landing.spark, table.path).is_file():
        raise NotADirectoryError(
            f"{table.path} must be a folder to take further responses"
        )
    if not table.exists():
        table.append(create_literal_df(landing.spark, [], TABLE_SCHEMAS[name]))
    return table


def _get_max_response_id(responses: DataFrame) -> int:
    return responses.select(coalesce(F.max("response_id"), lit(0))).first()[0]


def _split_into_batches(
    requests: DataFrame, request_count: int, batch_size: int
) -> Iterator[DataFrame]:
    """Yield request batches, written once and partitioned so each scans only its own files."""
    spark = requests.sparkSession
    scratch_dir = create_scratch_dir(spark, "requests")
    batched = requests.withColumn("wave", floor((col("number") - 1) / batch_size))
    batched.hint("rebalance", "wave").write.parquet(
        scratch_dir, "append", partitionBy="wave"
    )
    for batch_id in range(math.ceil(request_count / batch_size)):
        yield spark.read.schema(requests.schema).parquet(
            f"{scratch_dir}/wave={batch_id}"
        )


def _observations_url(service_url: str, station_ids: Column) -> Column:
    return concat(
        lit(f"{service_url}?{urlencode(OBSERVATION_PARAMETERS)}&sources="),
        url_encode(station_ids),
        lit("&referencetime="),
        url_encode(concat_ws("/", "chunk_from", "chunk_to")),
    )
