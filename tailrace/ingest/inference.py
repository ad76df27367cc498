"""Infer a resource's schema from its landed JSON pages and pivot its fields into typed columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    map_entries,
    map_values,
    posexplode,
    schema_of_variant,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, VariantType

from tailrace.functions.conditions import any_of
from tailrace.functions.naming import quoted, snake_case, snake_case_column
from tailrace.operators.strict_json import (
    parse_single_value,
    with_column_evaluated_once,
)
from tailrace.sources.partitioned import Grain

RECORD_ID_COLUMNS = ["response_id", "record_index"]

# Columns added by the loads. A source field with one of these names is prefixed with "source_".
METADATA_COLUMNS = ["loaded_at", *RECORD_ID_COLUMNS, *(grain.column for grain in Grain)]


def parse_page_fields(body: Column, without: Sequence[str] = ()) -> Column:
    """Parse a JSON array into each object's non-null fields: ``source_field``, ``text``, ``kind``.

    The array is parsed twice: only the string form distinguishes 1 from 1.0, and only the variant
    form distinguishes 1 from "1".
    """

    def parse_objects(value_type: DataType) -> Column:
        return parse_single_value(body, ArrayType(MapType(StringType(), value_type)))

    def describe_field(entry: Column, variant: Column) -> Column:
        name = entry["key"].alias("source_field")
        text = entry["value"].alias("text")
        is_included = entry["value"].isNotNull() & ~entry["key"].isin(list(without))
        return when(
            is_included,
            struct(name, text, _infer_json_type(entry["value"], variant).alias("kind")),
        )

    def extract_fields(texts: Column, variants: Column) -> Column:
        return array_compact(
            zip_with(map_entries(texts), map_values(variants), describe_field)
        )

    return zip_with(
        parse_objects(StringType()), parse_objects(VariantType()), extract_fields
    )


def parse_untyped_records(pages: DataFrame) -> DataFrame:
    """Return one row per object with its ``fields``. Skip pages that are not arrays of objects."""
    return (
        with_column_evaluated_once(pages, "records", parse_page_fields(col("body")))
        .filter(forall("records", isnotnull))
        .select(
            "resource",
            "response_id",
            posexplode("records").alias("record_index", "fields"),
        )
    )


def describe_fields(pages: DataFrame) -> DataFrame:
    """Return the column name, inferred type and non-null count of each top-level field.

    Fields that are always null are omitted.
    """
    values = parse_untyped_records(pages).select("resource", inline("fields"))
    type_counts = values.groupBy("resource", "source_field", "kind").count()
    json_types = sort_array(collect_list("kind"))
    data_type = (
        when(size(json_types) == 1, json_types[0])
        .when(json_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    fields = (
        type_counts.groupBy("resource", "source_field")
        .agg(data_type.alias("data_type"), F.sum("count").alias("filled_records"))
        .withColumn("column_name", snake_case_column(col("source_field")))
    )
    has_name_collision = (
        count("*").over(Window.partitionBy("resource", "column_name")) > 1
    )
    return fields.select(
        "resource",
        "source_field",
        "column_name",
        "data_type",
        "filled_records",
        has_name_collision.alias("collides"),
    )


def pivot_fields(
    df: DataFrame, stored_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Pivot ``fields`` into columns for a target table whose current schema is ``stored_types``.

    A field maps to the existing column with the same name, ignoring case and underscores, or else
    to a new snake_case column. If several fields map to one column, the first non-null value is
    used. Columns already in ``df`` keep their types. Other columns are widened to fit both stored
    and new values: bigint to double, and any type to string. Arrays and objects are stored as
    JSON strings.
    """
    input_types = dict(df.drop("fields").dtypes)
    known_types = {**(stored_types or {}), **input_types}
    by_normalized_name = {
        _strip_underscores(name): name
        for name in known_types
        if name not in METADATA_COLUMNS
    }

    def resolve_column_name(field: str) -> str:
        name = snake_case(field)
        if name in METADATA_COLUMNS or not name:
            return f"source_{name}"
        return (
            name
            if name in known_types
            else by_normalized_name.get(_strip_underscores(name), name)
        )

    overflows_bigint = (col("kind") == "bigint") & col("text").try_cast(
        "bigint"
    ).isNull()
    inferred_type = when(overflows_bigint, "double").otherwise(col("kind"))
    field_types = (
        df.select(inline("fields")).select("source_field", inferred_type).distinct()
    )
    fields_by_column: dict[str, list[tuple[str, str]]] = {}
    for field, json_type in sorted(field_types.collect()):
        fields_by_column.setdefault(resolve_column_name(field), []).append(
            (field, json_type)
        )

    columns = {name: col(quoted(name)) for name in input_types}
    for name, typed_fields in fields_by_column.items():
        fields, json_types = zip(*typed_fields)
        if name in input_types:
            columns[name] = coalesce(
                columns[name], _first_field_text(fields).try_cast(input_types[name])
            )
        else:
            data_type = reduce(
                _widen_type, json_types, known_types.get(name, json_types[0])
            )
            columns[name] = _first_field_text(fields).try_cast(data_type)
    return df.select(*(value.alias(name) for name, value in columns.items()))


def _infer_json_type(text: Column, variant: Column) -> Column:
    return (
        when(schema_of_variant(variant) == "STRING", "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text.startswith("["), "array")
        .when(text.startswith("{"), "struct")
        .when(any_of(map(text.contains, ".eE")), "double")
        .otherwise("bigint")
    )


def _widen_type(first: str, second: str) -> str:
    if {first, second} == {"bigint", "double"}:
        return "double"
    return (
        first
        if first == second and first in ("bigint", "double", "boolean")
        else "string"
    )


def _first_field_text(names: Sequence[str]) -> Column:
    return get(F.filter("fields", lambda field: field["source_field"].isin(*names)), 0)[
        "text"
    ]


def _strip_underscores(name: str) -> str:
    return name.replace("_", "")
