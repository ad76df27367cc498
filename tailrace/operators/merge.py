"""Union, upsert and change data capture helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tailrace.functions.naming import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_column_types(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Cast columns shared with ``reference`` to its data types where they differ."""
    target_types = dict(reference.dtypes)
    mismatched = [
        name for name, dtype in df.dtypes if target_types.get(name, dtype) != dtype
    ]
    return df.withColumns(
        {name: col(quoted(name)).cast(target_types[name]) for name in mismatched}
    )


def upsert_by_key(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``target``, replacing all existing rows with a matching key."""
    unmatched = target.join(batch, list(key), "left_anti").select(
        *map(quoted, target.columns)
    )
    return union_all([unmatched, batch])


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per changed key, with its ``change_kind`` and its new values.

    ``change_kind`` is ``insert``, ``update`` or ``delete``. The value comparison is null-safe.
    """
    values = struct(*(column for column in after.columns if column not in key))
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        before.select(*key, values.alias("old"))
        .join(after.select(*key, values.alias("new")), list(key), "full")
        .filter(~old.eqNullSafe(new))
        .select(*key, change_kind.alias("change_kind"), "new.*")
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the inserts, updates and deletes from ``diff_snapshots`` to ``target``."""
    is_deleted = col("change_kind").eqNullSafe("delete")
    return upsert_by_key(target, changes, key).filter(~is_deleted).drop("change_kind")
