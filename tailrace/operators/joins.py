"""Helpers that minimize shuffling when joining against a stored table of keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    lit,
    pmod,
    xxhash64,
)

# About 50 MB in memory for a few short columns.
MAX_BROADCAST_ROWS = 500_000

# Bloom filter size in 64-bit words: about 40 MB when broadcast, regardless of the key count.
_FILTER_WORDS = 2**20
_BITS_PER_KEY = 3


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint a broadcast join if a narrow DataFrame has few rows, and a sort-merge join otherwise.

    Spark's own estimate uses file size, which ignores filters and is unreliable for keys that
    compress to a byte or two.
    """
    row_count = df.count() if row_count is None else row_count
    return df.hint("broadcast" if row_count <= MAX_BROADCAST_ROWS else "merge")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` on all its columns and rows that cannot.

    Uses a bounded-size Bloom filter, so ``df`` is not shuffled. The first result holds every match
    plus false positives, which increase with the number of keys, so an exact join must follow.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bit_positions = (
        pmod(F.hash(key_hash, lit(n)), lit(64)) for n in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    bitmask = reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, p) for p in bit_positions)
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_set")
    )
    joined = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = coalesce("_set", lit(0)).bitwiseAND(bitmask) == bitmask
    candidates, unmatched = (
        joined.filter(cond).drop("_word", "_set") for cond in (may_match, ~may_match)
    )
    return candidates, unmatched
