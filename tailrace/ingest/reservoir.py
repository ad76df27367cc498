"""Load the reservoir service's resources from landed pages into the raw tables."""

import logging
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    unix_micros,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType

from tailrace.concurrency import map_concurrently, run_concurrently
from tailrace.functions.conditions import all_not_null
from tailrace.functions.naming import snake_case_type
from tailrace.ingest.inference import RECORD_ID_COLUMNS, parse_page_fields, pivot_fields
from tailrace.operators.merge import upsert_by_key, union_all, align_column_types
from tailrace.operators.ranking import first_per_group
from tailrace.operators.strict_json import decode_json
from tailrace.sources.inputs import InputTables
from tailrace.sources.scratch import materialized
from tailrace.sources.table import Table
from tailrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MALFORMED_PAGE = "malformed_page"
MISSING_KEY = "missing_key"

# Deduplication keeps the record with the highest values in these columns for each key.
VERSION_COLUMNS = ["loaded_at", *RECORD_ID_COLUMNS]


@dataclass(frozen=True)
class Resource:
    """A resource stored in a raw table of the same name, either upserted by key or overwritten.

    ``fields`` defines the initial schema. Any other field is added as a column once it has a value.
    This includes ``later_fields``, which must also match their documented type in each page.
    """

    name: str
    fields: str
    key: tuple[str, ...]
    is_merged: bool
    later_fields: str = ""

    def documented_type(self) -> DataType:
        return DataType.fromDDL(
            ", ".join(filter(None, [self.fields, self.later_fields]))
        )


_WEEK_FIELDS = """
    dato_Id string, omrType string, omrnr bigint, iso_aar bigint, iso_uke bigint,
    fyllingsgrad double, kapasitet_TWh double, fylling_TWh double,
    fyllingsgrad_forrige_uke double, endring_fyllingsgrad double
"""
_LATER_WEEK_FIELDS = "erForelopig boolean"
_BAND_FIELDS = """
    omrType string, omrnr bigint, iso_uke bigint,
    minFyllingsgrad double, maxFyllingsgrad double, medianFyllingsGrad double
"""
_AREA_LIST_TYPE = """
    array<struct<navn string, navn_langt string, beskrivelse string, omrType string, omrnr bigint>>
"""
AREA_LISTS = ("land", "elspot", "vassdrag")
_AREA_FIELDS = ", ".join(f"{name} {_AREA_LIST_TYPE}" for name in AREA_LISTS)
_WEEK_KEY = ("dato_id", "omr_type", "omrnr")
_BAND_KEY = ("omr_type", "omrnr", "iso_uke")

WEEKLY_STATS = Resource(
    "reservoir_stats",
    _WEEK_FIELDS,
    _WEEK_KEY,
    is_merged=True,
    later_fields=_LATER_WEEK_FIELDS,
)
LATEST_WEEK = replace(WEEKLY_STATS, name="reservoir_stats_latest_week", is_merged=False)
BANDS = Resource("reservoir_min_max_median", _BAND_FIELDS, _BAND_KEY, is_merged=True)
AREAS = Resource("areas", _AREA_FIELDS, key=(), is_merged=False)
RESOURCES = (WEEKLY_STATS, LATEST_WEEK, BANDS, AREAS)


def read_landed_pages(inputs: InputTables, since: date | None = None) -> DataFrame:
    """Read landed pages, optionally from the UTC date ``since`` to avoid decoding older loads."""
    pages = inputs.read("reservoir_responses")
    if since is None:
        return pages
    return pages.filter(col("loaded_at") >= datetime.combine(since, time(), UTC))


def loaded_at_epoch() -> Column:
    """Return ``loaded_at`` in epoch microseconds to avoid time zone shifts to and from Python."""
    return unix_micros("loaded_at")


def decode_records(pages: DataFrame, resource: Resource) -> DataFrame:
    """Decode pages to one row per record: declared columns in ``record``, the rest in ``fields``.

    ``rejection`` is set for records with a missing key. A malformed page yields a single rejected
    row that retains the ``body``. An empty page yields a single row with a null record.
    """
    declared_schema = DataType.fromDDL(resource.fields)

    def build_row(record: Column, extra_fields: Column) -> Column:
        record_struct = struct(*(record[name] for name in declared_schema.names)).cast(
            snake_case_type(declared_schema)
        )
        return struct(record_struct.alias("record"), extra_fields.alias("fields"))

    resource_pages = pages.filter(col("resource") == resource.name)
    rows = zip_with(
        "records",
        parse_page_fields(col("body"), without=declared_schema.names),
        build_row,
    )
    rejection = when(col("body").isNotNull(), MALFORMED_PAGE).when(
        col("record").isNotNull() & ~all_not_null(_key_paths(resource)), MISSING_KEY
    )
    return (
        decode_json(
            resource_pages,
            "body",
            ArrayType(resource.documented_type()),
            into="records",
        )
        .withColumn("rows", when(col("records").isNotNull(), rows))
        .withColumn("body", when(col("records").isNull(), col("body")))
        .select("*", posexplode_outer("rows").alias("record_index", "row"))
        .select(*VERSION_COLUMNS, "row.*", "body")
        .withColumn("rejection", rejection)
    )


def rejected(records: DataFrame) -> DataFrame:
    return records.filter(col("rejection").isNotNull())


def accepted(records: DataFrame) -> DataFrame:
    return records.filter(col("rejection").isNull() & col("record").isNotNull())


def deduplicate_records(records: DataFrame, resource: Resource) -> DataFrame:
    """Return the latest accepted record per key, or all accepted records if there is no key."""
    if not resource.key:
        return accepted(records)
    return first_per_group(
        accepted(records), _key_paths(resource), latest_first_order()
    )


def latest_first_order() -> list[Column]:
    return [desc(column) for column in VERSION_COLUMNS]


def table_rows(records: DataFrame, table: Table, *metadata_cols: str) -> DataFrame:
    """Flatten records into table rows, with a column for every field that has a value."""
    flattened = records.select("record.*", *metadata_cols, "fields").drop(
        *_get_array_column_names(records)
    )
    return pivot_fields(flattened, table.column_types())


def select_documented_columns(
    df: DataFrame, resource: Resource, *extra_cols: str
) -> DataFrame:
    """Select a resource's documented columns and ``extra_cols``, ignoring any others."""
    columns = [
        (df[f.name] if f.name in df.columns else lit(None))
        .try_cast(f.dataType)
        .alias(f.name)
        for f in snake_case_type(resource.documented_type())
    ]
    return df.select(*columns, *extra_cols)


def load_resource(
    pages: DataFrame, resource: Resource, warehouse: Warehouse, load_name: str = "batch"
) -> None:
    """Idempotently load a resource's pages into its raw table.

    Rejected records are quarantined under ``load_name``.
    """
    write_records = _merge if resource.is_merged else _overwrite_resource
    with materialized(warehouse.spark, decode_records(pages, resource)) as records:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.quarantine(resource.name, load_name).overwrite(
                rejected(records)
            ),
            lambda: write_records(records, resource, warehouse),
        )


def load_resources(
    pages: DataFrame, warehouse: Warehouse, load_name: str = "batch"
) -> None:
    """Load all four resources, ignoring pages of unknown resources."""
    map_concurrently(
        warehouse.spark,
        lambda r: load_resource(pages, r, warehouse, load_name),
        RESOURCES,
    )


def build_child_tables(records: DataFrame, parent: str) -> dict[str, DataFrame]:
    """Explode each array of structs into a ``<parent>_<array>`` table, linked by record id."""

    def explode_array(name: str) -> DataFrame:
        exploded = posexplode(col("record")[name]).alias("list_index", "element")
        return records.select(*RECORD_ID_COLUMNS, exploded).select(
            *RECORD_ID_COLUMNS, "list_index", "element.*"
        )

    return {
        f"{parent}_{name}": explode_array(name)
        for name in _get_array_column_names(records)
    }


def _merge(records: DataFrame, resource: Resource, warehouse: Warehouse) -> None:
    table = warehouse.raw(resource.name)
    with materialized(
        warehouse.spark, deduplicate_records(records, resource)
    ) as latest_records:
        table.merge(
            table_rows(latest_records, table),
            lambda existing, updates: upsert_by_key(existing, updates, resource.key),
            resource.key,
        )


def _overwrite_resource(
    records: DataFrame, resource: Resource, warehouse: Warehouse
) -> None:
    """Overwrite with the latest load that has a well-formed page, or else keep existing tables."""
    (latest_epoch,) = (
        records.filter(col("body").isNull()).select(F.max(loaded_at_epoch())).first()
    )
    latest_records = deduplicate_records(
        records.filter(loaded_at_epoch() == latest_epoch), resource
    )
    table = warehouse.raw(resource.name)
    child_tables = build_child_tables(latest_records, resource.name)
    rows = table_rows(
        latest_records, table, *(RECORD_ID_COLUMNS if child_tables else [])
    )
    if table.exists():
        # Replace the rows but preserve all existing columns.
        rows = union_all([align_column_types(table.read().limit(0), rows), rows])
    tables = {resource.name: rows} | child_tables
    to_keep = [
        name for name in tables if latest_epoch is None and warehouse.raw(name).exists()
    ]
    if to_keep:
        log.warning(
            "No well-formed page of %s; keeping %s", resource.name, ", ".join(to_keep)
        )
    to_overwrite = [name for name in tables if name not in to_keep]
    map_concurrently(
        warehouse.spark, lambda n: warehouse.raw(n).overwrite(tables[n]), to_overwrite
    )


def _get_array_column_names(records: DataFrame) -> list[str]:
    fields = records.schema["record"].dataType
    return [field.name for field in fields if isinstance(field.dataType, ArrayType)]


def _key_paths(resource: Resource) -> list[str]:
    return [f"record.{name}" for name in resource.key]
