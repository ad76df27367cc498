"""Compare query results with each other and with their DuckDB reference SQL."""

from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tailrace.crosscheck import build_expected_sql
from tailrace.sources.schemas import TABLE_SCHEMAS

# The only column in the exact queries that is not rounded to a fixed number of decimal places.
_UNROUNDED_COLUMN = "correlation"


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, rows.select(*(columns or ["*"])).collect()))


def assert_matches_sql(
    rows: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that the schema and rows match the reference SQL result, ignoring row order.

    Rounded values must be exactly equal.
    """
    actual = rows if isinstance(rows, pa.Table) else rows.toArrow()
    expected = pa.table(database(data_dir).sql(build_expected_sql(query_name)))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    sort_keys = [(column, "ascending") for column in actual.column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in actual.column_names:
        if column == _UNROUNDED_COLUMN:
            assert actual[column].to_pylist() == pytest.approx(
                expected[column].to_pylist(), 1e-9
            )
        elif not actual[column].equals(expected[column]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0] != pair[1]
            )
            pytest.fail(
                f"{query_name} has {actual_row} where its statement has {expected_row}"
            )
