"""Joins that handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tailrace.operators.joins import broadcast_if_small

MAX_HOT_KEYS = 2_000


def skew_aware_join(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Inner-join to a materialized lookup with one row per key and its frequency in ``n_rows``.

    A key is hot if it accounts for more than 1 / ``MAX_HOT_KEYS`` of the rows, so there are fewer
    than ``MAX_HOT_KEYS`` of them. Hot keys are broadcast, and only the remaining rows are shuffled.
    """
    total_rows = lookup_df.agg(F.sum("n_rows")).first()[0] or 0
    is_hot = col("n_rows") > total_rows // MAX_HOT_KEYS
    hot_keys = broadcast(lookup_df.filter(is_hot).drop("n_rows"))
    cold_keys = lookup_df.filter(~is_hot).drop("n_rows").hint("merge")
    return df.join(hot_keys, on).unionByName(
        df.join(hot_keys, on, "left_anti").join(cold_keys, on)
    )


def document_key(document_id: Column, text: Column) -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. Sorts by id, nulls last."""
    return struct(
        document_id.isNull().alias("unnamed"),
        document_id.alias("id"),
        xxhash64(text).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select each document's ``key`` and ``text``."""
    key = document_key(docs[id_col], docs[text_col])
    return docs.select(key.alias("key"), docs[text_col].alias("text"))


def filter_by_keys(
    docs: DataFrame, keys: DataFrame, how: str, id_col: str, text_col: str
) -> DataFrame:
    """Semi- or anti-join documents to a materialized table of keys from ``select_keyed_texts``."""
    filter_keys = broadcast_if_small(keys.select("key"))
    return docs.join(
        filter_keys,
        document_key(docs[id_col], docs[text_col]) == filter_keys["key"],
        how,
    )
