"""Score documents with a subword unigram language model, marginalized over all segmentations.

The model samples pieces from an existing vocabulary until it emits end-of-sequence (EOS). Pieces
never cross word boundaries, so a document's lattice factorizes at whitespace and its marginal
probability is the product of its word probabilities. Scoring therefore needs only one forward pass
per distinct word in the corpus.

Piece probabilities are initialized from the vocabulary's scores and adapted to the training
documents by expectation-maximization (EM). The vocabulary itself is never modified.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from tailrace.llm.batches import (
    Tokens,
    add_text_metrics,
    split_batches,
    index_in,
    sanitize_text,
    tokenize,
)
from tailrace.llm.lattice import Lattice, Trie, Vocabulary
from tailrace.sources.scratch import materialize

_TEXT_CHUNK_BYTES = 2**23
_WORD_CHUNK_BYTES = 2**20
# Per-word columns that are summed for each document.
_SCORE_COLUMNS = ("known", "base_score", "score")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    *,
    em_steps: int = 1,
    prior_pieces: float = 10_000,
    max_common_words: int = 300_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row of ``docs``.

    Tokens are the words split on ASCII whitespace, with A-Z lowercased, plus one EOS token. Each
    output row has the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``score`` (log10 probability under the model) and ``base_score`` (the same under a token-level
    unigram model with add-one smoothing). The vocabulary's scores act as a prior worth
    ``prior_pieces`` pseudocounts. With ``em_steps=0``, only the prior is used.

    A null or empty text contains only EOS. Without training rows, all tokens are unknown. Rows with
    null or duplicate ids are counted and scored independently, and other columns are ignored.

    Up to ``max_common_words`` of the most frequent words are sent to the tasks as a lookup table.
    Only the remaining words use a shuffle join, which avoids hot keys. This setting does not affect
    the scores.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        coalesce(is_training, lit(False)).alias("training"),
    )
    word_counts = materialize(_count_words(texts))
    n_train_docs = texts.filter("training").count()
    n_words, n_distinct = word_counts.agg(
        F.sum("trained"), count_if(F.col("trained") > 0)
    ).first()
    train_tokens = (n_words or 0) + n_train_docs
    add_one_total = train_tokens + n_distinct + (n_train_docs > 0) + 1

    trie = vocabulary.trie()
    piece_counts = prior = prior_pieces * vocabulary.probabilities
    for _ in range(em_steps):
        piece_counts = prior + _compute_expected_counts(
            word_counts, trie, np.log(piece_counts / piece_counts.sum())
        )
    eos_count = 1 + (n_train_docs if em_steps else 0)
    log_probabilities = np.log(piece_counts / (piece_counts.sum() + eos_count))

    def score_words(words: pa.Array):
        return [Lattice(words, trie).log_likelihoods(log_probabilities) / math.log(10)]

    word_scores = materialize(
        add_text_metrics(
            word_counts, "word", score_words, "score double", _WORD_CHUNK_BYTES
        ).select(
            "word",
            "seen",
            (F.col("trained") > 0).cast("double").alias("known"),
            log10((F.col("trained") + 1) / add_one_total).alias("base_score"),
            "score",
        )
    )
    return _sum_word_scores(texts, word_scores, max_common_words).select(
        F.col("id").alias(id_col),
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + math.log10((n_train_docs + 1) / add_one_total)).alias(
            "base_score"
        ),
        (
            F.col("score") + math.log10(eos_count / (piece_counts.sum() + eos_count))
        ).alias("score"),
    )


def _tokenize_words(texts: pa.Array) -> Tokens:
    return tokenize(pc.ascii_lower(texts))


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each word's occurrences in all texts (``seen``) and in training texts (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", _TEXT_CHUNK_BYTES):
            tokens = _tokenize_words(chunk["text"])
            word_ids, distinct_words = tokens.encode()
            train_mask = np.repeat(
                chunk["training"].to_numpy(zero_copy_only=False), tokens.counts()
            )
            train_counts = np.bincount(
                word_ids[train_mask], minlength=len(distinct_words)
            )
            yield pa.record_batch(
                {
                    "word": distinct_words.cast(pa.string()),
                    "seen": np.bincount(word_ids),
                    "trained": train_counts,
                }
            )

    return (
        texts.select(sanitize_text("text").alias("text"), "training")
        .mapInArrow(count_partition, "word string, seen long, trained long")
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))
    )


def _compute_expected_counts(
    word_counts: DataFrame, trie: Trie, log_probabilities: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(log_probabilities))
        for chunk in split_batches(batches, "word", _WORD_CHUNK_BYTES):
            lattice = Lattice(chunk["word"], trie)
            counts += lattice.expected_uses(
                log_probabilities, chunk["trained"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    train_words = word_counts.filter(F.col("trained") > 0).select("word", "trained")
    totals = (
        train_words.mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    expected_counts = np.zeros(len(log_probabilities))
    for piece, total in totals.collect():
        expected_counts[piece] = total
    return expected_counts


def _collect_frequent_words(word_scores: DataFrame, limit: int) -> pa.Table:
    """Collect words with frequency >= 2**k, for the smallest k that selects at most ``limit``."""
    bucket = floor(log2("seen"))
    histogram = dict(word_scores.groupBy(bucket).count().collect())
    min_bucket = next(
        b for b in range(65) if sum(n for k, n in histogram.items() if k >= b) <= limit
    )
    return (
        word_scores.filter(bucket >= min_bucket)
        .select("word", *_SCORE_COLUMNS)
        .toArrow()
    )


def _sum_word_scores(
    texts: DataFrame, word_scores: DataFrame, max_common_words: int
) -> DataFrame:
    """Return each text's ``id``, ``n_words`` and the sums of its per-word score columns."""
    common_table = _collect_frequent_words(word_scores, max_common_words)
    common_words = common_table["word"].combine_chunks()
    # Append a zero so that rare words, whose lookup index is -1, contribute nothing.
    common_scores = [
        np.append(common_table[col].to_numpy(), 0) for col in _SCORE_COLUMNS
    ]

    def sum_common_scores(texts: pa.Array):
        tokens = _tokenize_words(texts)
        word_ids, distinct_words = tokens.encode()
        lookup_idx = index_in(distinct_words, common_words)[word_ids]
        row_idx = tokens.owners()
        rare_words = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(tokens.count_where(lookup_idx < 0))),
            tokens.values.filter(lookup_idx < 0).cast(pa.string()),
        )
        sums = [
            np.bincount(row_idx, scores[lookup_idx], len(texts))
            for scores in common_scores
        ]
        return rare_words, tokens.counts(), *sums

    schema = "rare array<string>, n_words long, " + ", ".join(
        f"{col} double" for col in _SCORE_COLUMNS
    )
    common_sums = materialize(
        add_text_metrics(texts, "text", sum_common_scores, schema, _TEXT_CHUNK_BYTES)
        .drop("text", "training")
        .withColumn("row", monotonically_increasing_id())
    )
    rare_sums = (
        common_sums.select("row", explode("rare").alias("word"))
        .join(word_scores, "word")
        .groupBy("row")
        .agg(*(F.sum(col).alias(f"rare_{col}") for col in _SCORE_COLUMNS))
    )
    return common_sums.join(rare_sums, "row", "left").select(
        "id",
        "n_words",
        *(
            (F.col(col) + coalesce(f"rare_{col}", lit(0))).alias(col)
            for col in _SCORE_COLUMNS
        ),
    )
