"""Weight the texts of a training sample so that each cluster of near duplicates counts once.

Texts are compared by MinHash (Broder, 1997) over three-word shingles. Unlike the fingerprints used
to drop duplicate documents, this also matches texts in which one word in twenty differs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64
from xxhash import xxh64_intdigest

from tailrace.llm.batches import add_text_metrics, tokenize

_SHINGLE_WORDS = 3
# LSH banding: texts are candidates if a whole band matches, and near duplicates if at least half
# of all their hashes match.
_BANDS, _BAND_HASHES = 16, 4
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**64, size=_BANDS * _BAND_HASHES, dtype="u8") | 1
)


def weight_near_duplicates(sample: DataFrame, label_col: str) -> DataFrame:
    """Add a ``share`` column: the inverse of the size of each ``text``'s near-duplicate cluster.

    Clusters never span labels, because the few words that differ between such texts are what
    explains their labels. The sample must be materialized and its texts distinct. About 500 bytes
    per text are collected to the driver.
    """
    with_signatures = add_text_metrics(
        sample, "text", _compute_minhash_signatures, "signature binary"
    )
    rows = with_signatures.select(
        xxhash64("text").alias("hash"), label_col, "signature"
    ).collect()
    hashes, labels, signatures = zip(*sorted(rows)) if rows else ((), (), ())
    cluster_ids = _cluster_near_duplicates(
        labels, [np.frombuffer(signature, np.uint64) for signature in signatures]
    )
    weights = sample.sparkSession.createDataFrame(
        pa.table(
            {
                "hash": pa.array(hashes, pa.int64()),
                "share": 1 / np.bincount(cluster_ids)[cluster_ids],
            }
        )
    )
    return sample.join(broadcast(weights), xxhash64("text") == weights["hash"]).drop(
        "hash"
    )


def _compute_minhash_signatures(texts: pa.Array) -> list[list[bytes]]:
    tokens = tokenize(pc.utf8_lower(texts))
    word_ids, distinct_words = tokens.encode()
    hashes = np.array(
        [xxh64_intdigest(s.encode()) for s in distinct_words.to_pylist()], np.uint64
    )[word_ids]
    shingles, row_idx = hashes.copy(), tokens.owners()
    for offset in range(1, _SHINGLE_WORDS):
        shingles *= _HASH_MULTIPLIERS[0]
        shingles[:-offset] += hashes[offset:] * (row_idx[offset:] == row_idx[:-offset])
    has_words = tokens.counts() > 0
    starts = tokens.bounds[:-1][has_words]
    signatures = np.zeros((len(texts), len(_HASH_MULTIPLIERS)), np.uint64)
    for hash_idx, multiplier in enumerate(_HASH_MULTIPLIERS):
        signatures[has_words, hash_idx] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    return [[row.tobytes() for row in signatures]]


def _cluster_near_duplicates(labels: tuple, signatures: list[np.ndarray]) -> np.ndarray:
    """Return each text's cluster id, using union-find.

    For each band, a text is compared only with the first text in its (label, band value) bucket.
    """
    parent = list(range(len(labels)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for band in range(_BANDS):
        first_by_bucket = {}
        for i, (label, signature) in enumerate(zip(labels, signatures)):
            candidate = first_by_bucket.setdefault(
                (label, signature[band::_BANDS].tobytes()), i
            )
            if candidate != i and np.mean(signature == signatures[candidate]) >= 0.5:
                parent[find_root(i)] = find_root(candidate)
    return np.array([find_root(i) for i in range(len(labels))], int)
