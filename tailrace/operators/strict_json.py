"""Parse JSON text with strict schema validation.

``from_json`` alone is too permissive for a load that must reject invalid responses. It ignores
text after the first value, coerces any value to a string, accepts an object in place of an array
and does not enforce required fields. This module adds those checks in a single parse on the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    forall,
    from_json,
    lit,
    map_keys,
    schema_of_variant,
    sha2,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tailrace.functions.conditions import all_of

_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_DOCUMENT_KEY = "document"


def decode_json(df: DataFrame, json_col: str, schema: DataType, into: str) -> DataFrame:
    """Add a column with the parsed value of ``json_col``, or null if the text is invalid.

    Valid text is a single JSON value matching the types in ``schema``, with no null or missing
    array elements or non-nullable fields. Extra fields are ignored, and integers are accepted as
    doubles.
    """

    def validate(parsed: Column) -> Column:
        return when(
            _conforms_to_schema(parsed, schema, required=True),
            parsed.cast(schema.toNullable()),
        )

    parsed = parse_single_value(col(json_col), _replace_strings_with_variants(schema))
    return with_column_evaluated_once(df, into, _evaluate_once(parsed, validate))


def parse_single_value(text: Column, schema: DataType) -> Column:
    """Parse like ``from_json``, but return null on a shape mismatch, partial parse or trailing text.

    The text is wrapped as the first entry of an object, followed by a sentinel entry. The sentinel
    is parsed as the second entry only if the text was exactly one JSON value. Its key is the text's
    own SHA-256 digest, which the text cannot contain, so it cannot be forged.
    """
    wrapper_schema = (
        StructType()
        .add("entries", MapType(StringType(), schema))
        .add("corrupt", "string")
    )

    def parse_with_sentinel(sentinel: Column) -> Column:
        def extract_document(parsed: Column) -> Column:
            is_single_value = map_keys(parsed["entries"]) == array(
                lit(_DOCUMENT_KEY), sentinel
            )
            return when(
                parsed["corrupt"].isNull() & is_single_value,
                parsed["entries"][_DOCUMENT_KEY],
            )

        prefix = lit(f'{{"entries":{{"{_DOCUMENT_KEY}":')
        wrapped = concat(prefix, text, lit(',"'), sentinel, lit('":null}}'))
        return _evaluate_once(
            from_json(wrapped, wrapper_schema, _JSON_OPTIONS), extract_document
        )

    return _evaluate_once(sha2(text, 256), parse_with_sentinel)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    With ``withColumn``, the optimizer would inline the expression into every filter on the column.
    It does not inline generator output.
    """
    return df.select("*", explode(array(value)).alias(name))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def _replace_strings_with_variants(schema: DataType) -> DataType:
    """Replace string types with variants, which record whether the JSON value was a string."""
    match schema:
        case StringType():
            return VariantType()
        case ArrayType():
            return ArrayType(_replace_strings_with_variants(schema.elementType))
        case StructType():
            return StructType(
                [
                    StructField(
                        field.name, _replace_strings_with_variants(field.dataType)
                    )
                    for field in schema
                ]
            )
    return schema


def _conforms_to_schema(value: Column, schema: DataType, required: bool) -> Column:
    """Validate what the parser does not: string types, finite numbers and required values."""
    match schema:
        case StringType():
            valid = schema_of_variant(value).isin(
                ["STRING"] if required else ["STRING", "VOID"]
            )
        case DoubleType():
            valid = F.abs(value) < float("inf")
        case ArrayType():
            valid = forall(
                value, lambda item: _conforms_to_schema(item, schema.elementType, True)
            )
        case StructType():
            valid = all_of(
                _conforms_to_schema(value[f.name], f.dataType, not f.nullable)
                for f in schema
            )
        case _:
            valid = lit(True)
    return when(value.isNull(), not required).otherwise(valid)
