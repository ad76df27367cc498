"""Normalize JSON field names to snake_case column names."""

from collections.abc import Sequence

import regex
from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

# A word starts at an uppercase letter that follows a lowercase letter or a digit, or at the last
# letter of an uppercase run that is followed by a lowercase letter.
_WORD_BOUNDARY_PATTERN = r"(?<=[\p{Ll}\p{Nd}])(?=\p{Lu})|(?<=\p{Lu})(?=\p{Lu}\p{Ll})"


def snake_case(name: str) -> str:
    """Convert to snake_case: ``omrType`` to ``omr_type``, ``kapasitet_TWh`` to ``kapasitet_t_wh``."""
    return regex.sub(_WORD_BOUNDARY_PATTERN, "_", name).lower()


def snake_case_column(name: Column) -> Column:
    """Apply the ``snake_case`` conversion to the values of a string column."""
    return lower(regexp_replace(name, _WORD_BOUNDARY_PATTERN, "_"))


def snake_case_names(names: Sequence[str]) -> list[str]:
    """Convert field names to column names, raising ``ValueError`` if any collide."""
    columns = [snake_case(name) for name in names]
    if collisions := [
        name for name, column in zip(names, columns) if columns.count(column) > 1
    ]:
        raise ValueError(
            f"These fields would share a column name: {', '.join(collisions)}"
        )
    return columns


def snake_case_type(schema: DataType) -> DataType:
    """Recursively rename a type's fields. Casting a value to the result renames its fields too."""
    match schema:
        case ArrayType():
            return ArrayType(snake_case_type(schema.elementType))
        case StructType():
            field_types = [snake_case_type(field.dataType) for field in schema]
            return StructType(
                list(map(StructField, snake_case_names(schema.names), field_types))
            )
    return schema


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"
