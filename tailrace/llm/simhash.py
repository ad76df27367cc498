"""Near-duplicate detection using SimHash (Charikar, 2002) and vantage-point tree search."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, to_json
from xxhash import xxh64_intdigest

from tailrace.llm.batches import (
    add_text_metrics,
    to_byte_buffer,
    ragged_range,
    tokenize,
)
from tailrace.llm.components import connected_components
from tailrace.llm.joins import (
    document_key,
    skew_aware_join,
    select_keyed_texts,
    filter_by_keys,
)
from tailrace.llm.vantage import find_spanning_edges
from tailrace.sources.scratch import materialize

HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


@dataclass(frozen=True)
class SimilarityConfig:
    shingle_words: int = 3
    # Maximum Hamming distance at which two fingerprints are considered near-duplicates.
    max_distance: int = 2


def fingerprint(
    docs: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite ``fingerprint``, the 64-bit SimHash of each full text, stored as a long.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` words, or
    all words of a shorter text, joined by spaces. A bit is set if it is set in more than half of
    the shingles' XXH64 hashes, so ties give 0. Null texts and texts without words hash to 0.
    """

    def compute_simhash(texts: pa.Array):
        words = tokenize(pc.ascii_lower(texts))
        padded_words = pc.binary_join_element_wise(
            words.values.cast(pa.string()), "", " "
        )
        buffer, offsets = to_byte_buffer(padded_words)
        shingle_counts = np.minimum(
            words.counts(), np.maximum(words.counts() - shingle_words + 1, 1)
        )
        doc_indices = np.repeat(np.arange(len(texts)), shingle_counts)
        starts = ragged_range(words.bounds[:-1], shingle_counts)
        ends = np.minimum(starts + shingle_words, words.bounds[doc_indices + 1])
        data = buffer.tobytes()
        spans = zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
        hashes = np.array(
            [xxh64_intdigest(data[start:end], HASH_SEED) for start, end in spans],
            np.uint64,
        )
        fingerprint_bytes = np.empty((len(texts), 8), np.uint8)
        for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            byte_counts = np.bincount(
                doc_indices << 8 | byte_values, minlength=256 * len(texts)
            ).reshape(-1, 256)
            fingerprint_bytes[:, byte_idx] = np.packbits(
                2 * (byte_counts @ _BYTE_TO_BITS) > shingle_counts[:, None]
            )
        return [fingerprint_bytes.view(np.int64).ravel()]

    return add_text_metrics(docs, text_col, compute_simhash, "fingerprint long")


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_size: int | None = None,
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``component_size`` of each input row.

    Rows are grouped into connected components of the near-duplicate graph. ``component_id`` is the
    smallest id in the component, or null if all its ids are null. Texts without words are matched
    like any other, duplicate rows all count, and other columns are ignored. Fingerprints are
    deduplicated before the search, so exact duplicates do not add to its cost.
    """
    texts_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    fingerprints_df = materialize(
        fingerprint(texts_df, similarity.shingle_words).drop("text")
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("id").alias("first_id"), count("*").alias("n_rows")
        )
    )
    roots_df = connected_components(
        find_spanning_edges(distinct_df, similarity.max_distance, shard_size)
    )
    with_root_df = materialize(
        distinct_df.join(
            roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    components_df = materialize(
        with_root_df.groupBy("root").agg(
            F.min("first_id").alias("component_id"),
            F.sum("n_rows").alias("component_size"),
            count("*").alias("n_rows"),
        )
    )
    component_lookup_df = materialize(
        skew_aware_join(with_root_df, components_df, "root").drop("root", "first_id")
    )
    return skew_aware_join(fingerprints_df, component_lookup_df, "fingerprint").select(
        col("id").alias(id_col), "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, unchanged.

    Null ids sort last. Ties on id are broken by a hash of the text, and any remaining ties by the
    other columns.
    """
    grouped_df = group_near_duplicates(
        select_keyed_texts(docs, id_col, text_col), similarity, id_col="key"
    )
    is_canonical = (col("key") == col("component_id")).alias("stays")
    key_counts_df = (
        grouped_df.filter(col("component_size") > 1)
        .groupBy("key", is_canonical)
        .count()
    )
    duplicate_keys_df = materialize(
        key_counts_df.filter(~col("stays") | (col("count") > 1))
    )
    deduplicated_df = filter_by_keys(
        docs, duplicate_keys_df, "left_anti", id_col, text_col
    )
    if (tied_keys_df := duplicate_keys_df.filter("stays")).count() == 0:
        return deduplicated_df
    # The anti join also removed canonical rows whose key is not unique, so restore one row per key.
    tied_rows_df = filter_by_keys(docs, tied_keys_df, "left_semi", id_col, text_col)
    key = document_key(tied_rows_df[id_col], tied_rows_df[text_col])
    packed_df = tied_rows_df.select(key.alias("key"), struct("*").alias("row"))
    restored_df = packed_df.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return deduplicated_df.union(restored_df.select("row.*"))
