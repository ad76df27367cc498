"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed byte n-grams. Each language's
training vectors are clustered with spherical k-means, so different registers and spellings get
their own centroids. A text is assigned the language of the centroid with the highest cosine
similarity, and is rejected if its distance exceeds a threshold learned from that language's
training texts.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, percentile

from tailrace.llm.batches import (
    NON_ASCII,
    ByteSet,
    add_text_metrics,
    to_byte_buffer,
    split_batches,
    sanitize_text,
)
from tailrace.llm.sampling import sample_training_examples

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_LETTER_BYTES = ByteSet(string.ascii_lowercase.encode() + NON_ASCII)
_NGRAM_LENGTHS = (2, 3, 4)
_HASH_MULTIPLIER = np.uint32(2654435761)
_KMEANS_STEPS = 15
# Vectors are dense within a chunk, so this size limits each chunk to 256 of them.
_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    # One entry per centroid, sorted by language name.
    languages: list[str]
    centroids: np.ndarray
    # Maximum accepted cosine distance for each language.
    max_distances: dict[str, float]


def fit_language_model(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    centroids_per_language: int = 4,
    texts_per_language: int = 1_000,
    accepted_share: float = 0.99,
    hash_bits: int = 14,
) -> LanguageModel:
    """Fit a model on the rows that have a language label and a text with at least one letter.

    Centroids are fitted on at most ``texts_per_language`` distinct texts of each language, one
    language per task. All valid rows contribute to the document frequencies and to the rejection
    threshold, which is set to accept ``accepted_share`` of the correctly classified texts.
    """
    training_df = labelled.select(
        col(lang_col).cast("string").alias("lang"),
        col(text_col).cast("string").alias("text"),
    ).filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    idf = _compute_idf(training_df, 2**hash_bits)

    def fit_centroids(texts: pa.Table) -> pa.Table:
        sorted_chunks = split_batches(
            texts.sort_by("text").to_batches(), "text", _CHUNK_BYTES
        )
        vectors = np.vstack(
            [_compute_tfidf_vectors(chunk["text"], idf) for chunk in sorted_chunks]
        )
        centroids = _spherical_kmeans(vectors, centroids_per_language)
        return pa.table(
            {"lang": texts["lang"][: len(centroids)], "centroid": list(centroids)}
        )

    sample = sample_training_examples(
        training_df, "lang", "text", texts_per_language
    ).rows
    centroids_df = (
        sample.withColumn("text", sanitize_text("text"))
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroid array<float>")
    )
    centroid_rows = sorted(centroids_df.collect())
    centroids = np.array([row.centroid for row in centroid_rows], np.float32).reshape(
        -1, len(idf)
    )
    model = LanguageModel(
        idf, [row.lang for row in centroid_rows], centroids, max_distances={}
    )

    # Rounding distances up to thousandths keeps cardinality low, so an exact percentile is cheap.
    max_distance = percentile(ceil(1000 * (1 - col("score"))), accepted_share) / 1000
    thresholds = (
        identify_language(training_df, model)
        .groupBy("lang", "lang_pred")
        .agg(max_distance)
    )
    return replace(
        model,
        max_distances={
            lang: distance
            for lang, pred, distance in thresholds.collect()
            if lang == pred
        },
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score``, and a ``rejected`` flag for outliers.

    Texts that are null or have no letters, and all texts if the model is empty, are labelled
    ``und`` with score 0 and rejected. Ties go to the language whose name sorts first. Texts are not
    truncated, rows are classified independently, and existing columns with these names are replaced.
    """
    # Append a zero centroid as the sentinel for "undetermined".
    languages = np.array([*model.languages, UNDETERMINED], object)
    centroids = np.vstack([model.centroids, np.zeros_like(model.idf)])
    max_distances = np.array(
        [*(model.max_distances.get(name, 0) for name in model.languages), -1]
    )

    def classify(texts: pa.Array):
        similarities = _compute_tfidf_vectors(texts, model.idf) @ centroids.T
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        nearest = np.where(has_letter, similarities.argmax(axis=1), -1)
        score = similarities[np.arange(len(texts)), nearest].astype(float).clip(0, 1)
        return languages[nearest], score, 1 - score > max_distances[nearest] + 1e-6

    schema = "lang_pred string, score double, rejected boolean"
    return add_text_metrics(docs, text_col, classify, schema, _CHUNK_BYTES)


def _compute_idf(texts: DataFrame, n_buckets: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra bucket holds the total document count.
        doc_freqs = np.zeros(n_buckets + 1, np.int64)
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            doc_freqs += np.append(
                (_count_ngrams(chunk["text"], n_buckets) > 0).sum(axis=0), len(chunk)
            )
        yield pa.record_batch({"slot": np.arange(n_buckets + 1), "texts": doc_freqs})

    partial_counts = texts.select(sanitize_text("text").alias("text")).mapInArrow(
        count_doc_freqs, "slot long, texts long"
    )
    doc_freqs = np.zeros(n_buckets + 1)
    for bucket, total in partial_counts.groupBy("slot").sum("texts").collect():
        doc_freqs[bucket] = total
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _count_ngrams(texts: pa.Array, n_buckets: int) -> np.ndarray:
    """Count hashed n-grams per lowercased text, collapsing each run of non-letters to one space."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = to_byte_buffer(padded)
    is_letter = _LETTER_BYTES.mask(data)
    keep_mask = is_letter | np.append(False, is_letter[:-1])
    keep_mask[offsets[:-1]] = True
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    ngrams = data = np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask].astype(
        np.uint32
    )
    hashes_by_length = {}
    for length in _NGRAM_LENGTHS:
        ngrams = ngrams[:-1] << 8 | data[length - 1 :]
        hashes_by_length[length] = (
            ngrams * _HASH_MULTIPLIER >> 33 - n_buckets.bit_length()
        )
    counts = np.empty((len(texts), n_buckets), np.float32)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        row_hashes = [
            hashes[start : max(start, end - length + 1)]
            for length, hashes in hashes_by_length.items()
        ]
        counts[row] = np.bincount(np.concatenate(row_hashes), minlength=n_buckets)
    return counts


def _compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(_count_ngrams(texts, len(idf))) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.vecdot(vectors, vectors)).clip(min=1e-12)[:, None]


def _spherical_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return up to ``k`` unit-length centroids. Empty clusters are dropped."""
    assignments = np.random.default_rng(0).permutation(len(vectors)) % k
    for _ in range(_KMEANS_STEPS):
        membership = np.unique(assignments)[:, None] == assignments
        centroids = _l2_normalize(membership.astype(np.float32) @ vectors)
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids
