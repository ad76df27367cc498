"""Build synthetic input rows with sensible defaults, as DataFrames or Parquet files."""

import itertools
import json
import os
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tailrace.ingest.observations import DAILY_PRECIPITATION
from tailrace.sources.inputs import InputTables
from tailrace.sources.schemas import TABLE_SCHEMAS

_serial = itertools.count(1)


def day(text: str | date) -> date:
    return date.fromisoformat(str(text))


def at(hours: float) -> datetime:
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(TABLE_SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def land(
    inputs: InputTables, table: str, rows: Iterable[dict | tuple] | pa.Table
) -> None:
    """Append a Parquet file to an input table. Streaming queries read the files in write order."""
    file_number = next(_serial)
    path = Path(inputs.path(table), f"part-{file_number}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows), path
    )
    os.utime(path, (at(0).timestamp() + file_number,) * 2)


def write_input_tables(inputs: InputTables, **tables: Iterable[dict | tuple]) -> None:
    """Write one file to every input table. Omitted tables get a file with no rows."""
    for table in TABLE_SCHEMAS:
        land(inputs, table, tables.get(table, []))


def make_reading(
    station: str,
    on: str | date,
    amount_mm: float | None,
    code: int | None = 0,
    **overrides,
) -> dict:
    return {
        "station_id": station,
        "station_name": f"Station {station}",
        "el_area": "NO1",
        "reference_time": day(on),
        "precipitation_mm": amount_mm,
        "quality_code": code,
    } | overrides


def make_reservoir_week(
    on: str | date, fill_ratio: float | None, area: int = 1, **overrides
) -> dict:
    year, week, _ = day(on).isocalendar()
    return {
        "dato_id": str(on),
        "omr_type": "EL",
        "omrnr": area,
        "iso_aar": year,
        "iso_uke": week,
        "fyllingsgrad": fill_ratio,
    } | overrides


def make_reservoir_band(
    week: int, min_fill: float, median_fill: float, max_fill: float, area: int = 1
) -> tuple:
    return "EL", area, week, min_fill, max_fill, median_fill


def listed_area(number: int | None, description: str | None) -> dict:
    return {"omrnr": number, "omr_type": "EL", "beskrivelse": description}


def make_observation(
    source_id: str, on: str | date, value: float | None, **overrides
) -> dict:
    """Build one element of an observation response's ``data`` array."""
    observation = {
        "elementId": DAILY_PRECIPITATION,
        "value": value,
        "qualityCode": 0,
    } | overrides
    return {
        "sourceId": source_id,
        "referenceTime": f"{on}T06:00:00Z",
        "observations": [observation],
    }


def make_api_response(
    body: str | dict | list, status: int = 200, hours: float = 0, **overrides
) -> dict:
    """Build a raw weather API response row. A list ``body`` is wrapped as ``{"data": body}``."""
    payload = {"data": body} if isinstance(body, list) else body
    return {
        "response_id": next(_serial),
        "fetched_at": at(hours),
        "http_status": status,
        "body": body if isinstance(body, str) else json.dumps(payload),
    } | overrides


def make_observation_response(
    station: str, days: str, body: str | dict | list, **overrides
) -> dict:
    start, end = map(day, days.split("/"))
    return make_api_response(
        body, station_id=station, chunk_from=start, chunk_to=end, **overrides
    )


def make_recorded_call(
    stations: list, days: str, body: str | dict | list, **overrides
) -> dict:
    """Build a recorded API call row for the given stations."""
    row = make_observation_response("", days, body, station_ids=stations, **overrides)
    return row | {"recording_id": row["response_id"], "recorded_at": row["fetched_at"]}


def page(resource: str, records: str | list, hours: float = 0) -> dict:
    body = records if isinstance(records, str) else json.dumps(records)
    return dict(
        response_id=next(_serial), resource=resource, loaded_at=at(hours), body=body
    )
