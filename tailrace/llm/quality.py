"""Quality filtering with weak supervision.

Each labeling rule votes good or bad, or abstains. No ground-truth labels are used:
expectation-maximisation (Dawid and Skene, 1979) estimates each rule's accuracy on good and bad
documents from the agreement between rules across the corpus. Documents are then classified by their
posterior probability of being good, so a single unreliable rule cannot reject a document.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, when

from tailrace.llm.batches import ByteSet, add_text_metrics, tokenize
from tailrace.llm.joins import select_keyed_texts, filter_by_keys
from tailrace.sources.scratch import materialize

# Distinct vote patterns are collected to the driver, and there can be up to 3**MAX_RULES of them.
MAX_RULES = 12
REPEAT_WINDOW = 5

_WHITESPACE_BYTES = ByteSet(string.whitespace.encode())
_SYMBOL_BYTES = ByteSet(b"#*$%&|<>")
_PUNCTUATION_BYTES = ByteSet(string.punctuation.encode())
_EXCLAMATION_BYTES = ByteSet(b"!")
_NON_NEWLINE_BYTES = ByteSet.all_but(b"\n")

_STATISTICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_punctuation long, n_exclamations long,
    n_lines long, n_dup_lines long, n_repeat_words long, n_doubled_words long, n_top_word long,
    n_letter_words long, n_upper_words long
"""

# Smoothing prior: the pseudo-count of votes per rule and class, and the fraction that are correct.
_PRIOR_VOTES = 2
_PRIOR_ACCURACY = 0.8
_MAX_EM_STEPS = 500


@dataclass(frozen=True)
class LabelingRule:
    """SQL predicates on the ``add_text_statistics`` columns. The rule abstains if neither holds."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


def make_ratio_rule(
    numerator: str, denominator: str, good_below: float, bad_above: float, least: int
) -> LabelingRule:
    """Build a rule on the ratio of two statistics. It abstains if ``denominator`` is below ``least``."""
    guarded_ratio = (
        f"{denominator} >= {least} AND try_divide({numerator}, {denominator})"
    )
    return LabelingRule(
        f"{numerator} / {denominator}",
        f"{guarded_ratio} > {bad_above}",
        f"{guarded_ratio} < {good_below}",
    )


DEFAULT_RULES = (
    LabelingRule("length", bad="n_words < 10", good="n_words >= 50"),
    LabelingRule(
        "word length",
        bad="try_divide(word_chars, n_words) NOT BETWEEN 3 AND 10",
        good="try_divide(word_chars, n_words) BETWEEN 3.5 AND 8",
    ),
    make_ratio_rule("n_symbols", "n_words", good_below=0.02, bad_above=0.1, least=1),
    make_ratio_rule(
        "n_punctuation", "word_chars", good_below=0.08, bad_above=0.2, least=50
    ),
    make_ratio_rule(
        "n_exclamations", "n_words", good_below=0.03, bad_above=0.2, least=5
    ),
    make_ratio_rule("n_upper_words", "n_words", good_below=0.1, bad_above=0.5, least=5),
    make_ratio_rule(
        "(n_words - n_letter_words)", "n_words", good_below=0.1, bad_above=0.25, least=5
    ),
    make_ratio_rule("n_dup_lines", "n_lines", good_below=0.1, bad_above=0.3, least=3),
    make_ratio_rule(
        "n_repeat_words", "n_words", good_below=0.05, bad_above=0.2, least=10
    ),
    make_ratio_rule(
        "n_doubled_words", "n_words", good_below=0.05, bad_above=0.25, least=10
    ),
    make_ratio_rule("n_top_word", "n_words", good_below=0.12, bad_above=0.25, least=20),
)


@dataclass(frozen=True)
class LabelModel:
    rules: Sequence[LabelingRule]
    good_share: float
    # Per-rule vote accuracy on good and on bad documents.
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and per-rule weights for good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self) -> Column:
        """Return the probability that a document is good, given its ``add_text_statistics`` columns."""
        logit, good_weights, bad_weights = self.log_odds()
        for rule, good_weight, bad_weight in zip(
            self.rules, good_weights.tolist(), bad_weights.tolist()
        ):
            logit += lit([bad_weight, 0.0, good_weight])[rule.vote() + 1]
        return 1 / (1 + exp(-logit))


def add_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add exact counts computed over each full text, replacing existing columns of the same name.

    Words are split on ASCII whitespace, and null is treated as an empty string. ``n_lines`` counts
    non-blank lines, ``n_dup_lines`` those that duplicate an earlier line, ``n_repeat_words`` words
    in 5-grams that occur more than once, ``n_doubled_words`` words equal to the previous word, and
    ``n_top_word`` occurrences of the most frequent word.
    """
    return add_text_metrics(docs, text_col, _compute_statistics, _STATISTICS_SCHEMA)


def fit_label_model(
    stats_df: DataFrame, rules: Sequence[LabelingRule] = DEFAULT_RULES
) -> LabelModel:
    """Estimate rule accuracies from the votes on all rows of the ``add_text_statistics`` output."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Between 1 and {MAX_RULES} rules can vote")
    patterns = stats_df.groupBy(
        *(r.vote().alias(f"vote_{i}") for i, r in enumerate(rules))
    )
    pattern_counts = np.array(sorted(patterns.count().collect()), float).reshape(
        -1, len(rules) + 1
    )
    good_votes = pattern_counts[:, :-1] > 0
    bad_votes = pattern_counts[:, :-1] < 0
    doc_counts = pattern_counts[:, -1]

    def estimate_accuracy(
        class_counts: np.ndarray, is_correct: np.ndarray
    ) -> np.ndarray:
        n_votes = class_counts @ (good_votes | bad_votes)
        return (class_counts @ is_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            n_votes + _PRIOR_VOTES
        )

    # Initialise with "all rules must pass" to fix which of the two latent classes is the good one.
    p_good = 1.0 - bad_votes.any(axis=1)
    for _ in range(_MAX_EM_STEPS):
        accuracy_on_good = estimate_accuracy(doc_counts * p_good, good_votes)
        # Clamp so that a rule can be uninformative, but a bad vote never raises the posterior.
        accuracy_on_bad = np.maximum(
            estimate_accuracy(doc_counts * (1 - p_good), bad_votes),
            1 - accuracy_on_good,
        )
        model = LabelModel(
            rules,
            (doc_counts @ p_good + 1) / (doc_counts.sum() + 2),
            accuracy_on_good,
            accuracy_on_bad,
        )
        prior, good_weights, bad_weights = model.log_odds()
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
        )
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return model


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = DEFAULT_RULES,
    *,
    min_probability: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, text statistics, ``p_good`` and ``accepted`` for each row of ``docs``.

    The texts are scanned once. Null and empty texts have all-zero statistics and are never
    accepted. Duplicate rows all count towards the fit, ``min_probability`` is inclusive, and other
    columns are ignored. Empty input produces an empty result.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    stats_df = materialize(add_text_statistics(texts).drop("text"))
    scored_df = stats_df.withColumn(
        "p_good", fit_label_model(stats_df, rules).posterior()
    )
    is_accepted = (col("p_good") >= min_probability) & (col("n_words") > 0)
    return scored_df.withColumn("accepted", is_accepted).withColumnRenamed("id", id_col)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = DEFAULT_RULES,
    *,
    min_probability: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows accepted by ``score_quality``, unchanged."""
    texts = select_keyed_texts(docs, id_col, text_col)
    scored_df = score_quality(
        texts, rules, min_probability=min_probability, id_col="key"
    )
    rejected_keys = materialize(
        scored_df.filter(~col("accepted")).select("key").distinct()
    )
    return filter_by_keys(docs, rejected_keys, "left_anti", id_col, text_col)


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = tokenize(texts)
    (word_ids, vocabulary), doc_idx = words.encode(), words.owners()
    doc_word_keys = doc_idx << 32 | word_ids
    distinct_keys, counts = np.unique(doc_word_keys, return_counts=True)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, distinct_keys >> 32, counts)
    has_letter = pc.match_substring_regex(vocabulary, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    is_upper = pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)
    return [
        words.counts(),
        pc.utf8_length(texts).to_numpy() - _WHITESPACE_BYTES.count(texts),
        _SYMBOL_BYTES.count(texts),
        _PUNCTUATION_BYTES.count(texts),
        _EXCLAMATION_BYTES.count(texts),
        *_count_lines(texts),
        words.count_where(_flag_repeated_ngrams(word_ids, doc_idx)),
        words.count_where(np.diff(doc_word_keys, prepend=-1) == 0),
        top_word_counts,
        words.count_where(has_letter[word_ids]),
        words.count_where(is_upper[word_ids]),
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = tokenize(texts, _NON_NEWLINE_BYTES)
    line_ids, distinct_lines = lines.encode()
    has_word = ~pc.ascii_is_space(distinct_lines).to_numpy(zero_copy_only=False)[
        line_ids
    ]
    distinct_keys = np.unique((lines.owners() << 32 | line_ids)[has_word])
    line_counts = lines.count_where(has_word)
    return line_counts, line_counts - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _flag_repeated_ngrams(word_ids: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Flag words in n-grams that repeat within a document. N-grams are compared by value, not hash."""
    starts = np.flatnonzero(
        doc_idx[: 1 - REPEAT_WINDOW] == doc_idx[REPEAT_WINDOW - 1 :]
    )
    ngrams = np.empty((len(starts), REPEAT_WINDOW + 1), np.int32)
    ngrams[:, -1] = doc_idx[starts]
    for offset in range(REPEAT_WINDOW):
        ngrams[:, offset] = word_ids[starts + offset]
    key_type = pa.binary(ngrams.itemsize * ngrams.shape[1])
    keys = pa.Array.from_buffers(key_type, len(starts), [None, pa.py_buffer(ngrams)])
    ngram_ids = keys.dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated
