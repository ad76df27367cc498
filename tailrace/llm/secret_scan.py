"""Detect and redact secrets using three regex rules and a neural classifier for everything else.

A candidate is either a long run of characters typical of keys that is not an ordinary word, or any
value of eight or more characters after an assignment operator or a credential keyword. A
character-level CNN scores each candidate with its surrounding context. Scores are calibrated on a
validation set, which is also used to choose a threshold that meets the required recall.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline_outer,
    left,
    lit,
    right,
    struct,
    transform,
)

from tailrace.llm.batches import add_text_metrics, sanitize_text
from tailrace.llm.char_cnn import CharCNN, sigmoid
from tailrace.llm.sampling import sample_training_examples
from tailrace.llm.secret_examples import generate_synthetic_findings

MODEL_KIND = "model"

# Rule name -> (regex whose last group captures the secret, minimum secret length).
_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w+/-])[\w+/-][\w+/.-]{10,}[\w+/-]={0,2}", re.ASCII
)
_NON_WORD_PATTERN = "[0-9]|[a-z][A-Z]"
# A value ends at whitespace or, if quoted, at its closing quote.
_VALUE_PATTERN = r"""(?:"((?:\\"|[^\s"]){8,})|'((?:\\'|[^\s']){8,})|([^\s"']\S{7,}))"""
_ASSIGNMENT_OPERATOR_PATTERN = r"(?:=>|:=|[:=])[ \t]*"
_CREDENTIAL_KEYWORD_PATTERN = r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?|bearer|basic)"
# Keywords are matched separately because they can appear inside another value, such as a URL.
_ASSIGNED_VALUE_PATTERNS = (
    _ASSIGNMENT_OPERATOR_PATTERN + _VALUE_PATTERN,
    rf"""{_CREDENTIAL_KEYWORD_PATTERN}(?:["']?[ \t]*{_ASSIGNMENT_OPERATOR_PATTERN}|[ \t]+(?:is[ \t]+)?){_VALUE_PATTERN}""",
)
# Clearly benign candidates: numbers with separators, and hostnames.
_BENIGN_PATTERN = re.compile(
    r"[0-9+/.-]+|([a-z]+[0-9]*\.)+(com|org|net|edu|gov)", re.IGNORECASE
)

# Number of characters the network sees before, inside and after a value. Longer values are split
# into several windows, whose logits are averaged.
_BEFORE, _INSIDE, _AFTER = 24, 48, 8
_VOCAB_SIZE = 256
_VALUE_SYMBOL_OFFSETS = np.repeat(np.uint8([0, 128, 0]), [_BEFORE, _INSIDE, _AFTER])
_MAX_TRAINING_VALUE_LENGTH = 4_096

_FINDING_SCHEMA = (
    "struct<before: string, value: string, after: string, is_secret: boolean>"
)
_SPAN_SCHEMA = "struct<kind: string, start: long, end: long, value_start: long, probability: double>"


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    probability: float = 1.0


@dataclass(frozen=True)
class SecretModel:
    network: CharCNN
    # Platt scaling slope and intercept, used to convert a logit to a probability.
    calibration: tuple[float, float]
    threshold: float
    held_out_recall: float
    held_out_precision: float

    def probabilities(self, findings: Sequence[Sequence[str]]) -> np.ndarray:
        """Return the probability that each (before, value, after) finding is a secret."""
        slope, intercept = self.calibration
        return sigmoid(slope * _compute_mean_logits(self.network, findings) + intercept)


def label_by_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Label the candidates in a corpus that match a rule or are clearly benign.

    A bare hex string may just be a digest, so the hex rule does not produce positive labels.
    """

    def label_batch(texts: pa.Array):
        findings = [[] for _ in texts]
        rule_spans = _find_rule_spans(texts)
        for row_idx, text, candidates in _find_candidates(texts):
            secret_starts = {
                span.value_start for span in rule_spans[row_idx] if span.kind != "hex"
            }
            findings[row_idx] = [
                (*_extract_context(text, start, end), start in secret_starts)
                for start, end in candidates
                if start in secret_starts or _is_benign(text, start, end)
            ]
        return [findings]

    labelled_df = add_text_metrics(
        docs.select(text_col),
        text_col,
        label_batch,
        f"findings array<{_FINDING_SCHEMA}>",
    )
    return labelled_df.select(inline_outer("findings")).dropna()


def fit_secret_model(
    findings: DataFrame,
    *,
    min_recall: float = 0.98,
    findings_per_label: int = 1_500,
    starter_examples: int = 6_000,
    training_steps: int = 600,
) -> SecretModel:
    """Train on findings (``before``, ``value``, ``after``, ``is_secret``) and synthetic examples.

    A quarter of the values are held out for validation. From the rest, the network is trained on at
    most ``findings_per_label`` distinct findings per label, with values up to 4,096 characters. It
    is calibrated on all held-out findings. The threshold is 0.5, lowered as needed to reach
    ``min_recall`` on both the supplied and the synthetic held-out secrets. Null context is treated
    as empty, and findings without a value or label are ignored.
    """
    valid_df = findings.filter(
        col("is_secret").isNotNull() & (col("value") != "")
    ).select(
        array(
            right(sanitize_text("before"), lit(_BEFORE)),
            sanitize_text("value"),
            left(sanitize_text("after"), lit(_AFTER)),
        ).alias("finding"),
        col("is_secret").cast("boolean"),
    )
    value = col("finding")[1]
    synthetic_examples = list(generate_synthetic_findings(starter_examples))
    is_held_out = crc32(value) % 4 == 0

    train_df = valid_df.filter(
        ~is_held_out & (F.length(value) <= _MAX_TRAINING_VALUE_LENGTH)
    )
    sampled_rows = sample_training_examples(
        train_df, "is_secret", "finding", findings_per_label
    ).rows.collect()
    train_examples = sorted((*row.finding, row.is_secret) for row in sampled_rows)
    train_examples += [
        example for example in synthetic_examples if zlib.crc32(example[1].encode()) % 4
    ]
    labels = np.array([example[-1] for example in train_examples])
    if len(set(labels)) < 2:
        raise ValueError("Too few findings: both labels are needed to train")
    windows, finding_indices = _encode_windows(train_examples)
    network = CharCNN.fit(windows, labels[finding_indices], _VOCAB_SIZE, training_steps)

    held_out = [
        example
        for example in synthetic_examples
        if not zlib.crc32(example[1].encode()) % 4
    ]
    synthetic_histogram = np.column_stack(
        [
            _compute_mean_logits(network, held_out),
            [e[-1] for e in held_out],
            np.ones(len(held_out)),
        ]
    )
    histograms = [
        _build_logit_histogram(network, valid_df.filter(is_held_out).distinct()),
        synthetic_histogram,
    ]
    return _calibrate_model(network, histograms, min_recall)


def find_secrets(
    docs: DataFrame, model: SecretModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of spans found in each full text, with ``kind`` and ``probability``.

    ``start`` and ``end`` are code point offsets, with ``end`` exclusive. Rule matches have kind
    ``assign``, ``access`` or ``hex`` and may overlap. An assignment span starts at the key name,
    such as "password", and the secret itself starts at ``value_start``. Candidates flagged by the
    network and not contained in a rule-matched secret have kind ``model``. Spans are sorted by
    start, then by kind in the order above. Null and empty texts have no spans, rows are scanned
    independently, and an existing ``secrets`` column is overwritten.
    """
    return add_text_metrics(
        docs,
        text_col,
        lambda texts: [_find_secret_spans(texts, model)],
        f"secrets array<{_SPAN_SCHEMA}>",
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    placeholder: str = "<SECRET>",
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each contiguous run of secret values with a placeholder, keeping all rows and columns.

    If ``length_col`` exists, it is updated to the redacted length. Rows without secrets, including
    those with null text, are unchanged.
    """

    def redact_batch(texts: pa.Array):
        redacted_texts = [None] * len(texts)
        for row_idx, spans in enumerate(_find_secret_spans(texts, model)):
            if spans:
                text = texts[row_idx].as_py()
                parts = []
                cursor = 0
                for start, end in _get_value_ranges(spans):
                    if start > cursor or not parts:
                        parts.append(text[cursor:start])
                    cursor = max(cursor, end)
                redacted_texts[row_idx] = placeholder.join([*parts, text[cursor:]])
        return [redacted_texts]

    packed_df = docs.select(struct("*").alias("row"), docs[text_col].alias("text"))
    updated_row = col("row").withField(f"`{text_col}`", coalesce("changed", "text"))
    if length_col in docs.columns:
        length = coalesce(F.length("changed"), col("row")[length_col])
        updated_row = updated_row.withField(f"`{length_col}`", length)
    return (
        add_text_metrics(packed_df, "text", redact_batch, "changed string")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (row index, text) for matching texts. Arrow prefilters much faster than Python."""
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        yield row_idx, texts[row_idx].as_py()


def _find_rule_spans(texts: pa.Array) -> list[list[_Span]]:
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in _RULES.items():
        for row_idx, text in _iter_matching_texts(texts, pattern):
            spans[row_idx] += [
                _Span(kind, *match.span(), match.start(match.lastindex))
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[match.lastindex]) >= min_length
            ]
    return spans


def _get_value_ranges(spans: list[_Span]) -> list[tuple[int, int]]:
    return sorted((span.value_start, span.end) for span in spans)


def _find_candidates(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[tuple[int, int]]]]:
    """Yield (row index, text, spans) for texts with candidates. Spans sort by start, longest first."""
    is_non_word = re.compile(_NON_WORD_PATTERN).search
    spans_by_row = defaultdict(set)
    for row_idx, text in _iter_matching_texts(texts, _NON_WORD_PATTERN):
        spans_by_row[row_idx].update(
            match.span()
            for match in _CANDIDATE_PATTERN.finditer(text)
            if is_non_word(match[0])
        )
    for pattern in _ASSIGNED_VALUE_PATTERNS:
        for row_idx, text in _iter_matching_texts(texts, pattern):
            spans_by_row[row_idx].update(
                map(_get_value_span, re.finditer(pattern, text, re.ASCII))
            )
    for row_idx, spans in spans_by_row.items():
        if spans:
            yield row_idx, texts[row_idx].as_py(), sorted(
                spans, key=lambda span: (span[0], -span[1])
            )


def _get_value_span(match: re.Match) -> tuple[int, int]:
    """Return the span of a matched value, excluding trailing punctuation if it is unquoted."""
    start = match.start(match.lastindex)
    unquoted_value = match[3] or ""
    return start, start + len(
        unquoted_value.rstrip("\"'`,;.") or match[match.lastindex]
    )


def _is_benign(text: str, start: int, end: int) -> bool:
    """Check if a candidate is clearly benign. After a credential keyword, even a number is not."""
    before, value, _ = _extract_context(text, start, end)
    return bool(_BENIGN_PATTERN.fullmatch(value)) and not re.search(
        _CREDENTIAL_KEYWORD_PATTERN, before
    )


def _find_secret_spans(texts: pa.Array, model: SecretModel) -> list[list[_Span]]:
    spans = _find_rule_spans(texts)
    locations = []
    findings = []
    for row_idx, text, candidates in _find_candidates(texts):
        rule_ranges = _get_value_ranges(spans[row_idx])[::-1]
        max_rule_end = 0
        for start, end in candidates:
            while rule_ranges and rule_ranges[-1][0] <= start:
                max_rule_end = max(max_rule_end, rule_ranges.pop()[1])
            if end > max_rule_end:
                locations.append((row_idx, start, end))
                findings.append(_extract_context(text, start, end))
    last_flagged_end = [0] * len(texts)
    for (row_idx, start, end), probability in zip(
        locations, model.probabilities(findings).tolist()
    ):
        if probability >= model.threshold and end > last_flagged_end[row_idx]:
            spans[row_idx].append(_Span(MODEL_KIND, start, end, start, probability))
            last_flagged_end[row_idx] = end
    return [sorted(row_spans, key=lambda span: span.start) for row_spans in spans]


def _extract_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    return (
        text[max(start - _BEFORE, 0) : start],
        text[start:end],
        text[end : end + _AFTER],
    )


def _encode_windows(findings: Sequence[Sequence]) -> tuple[np.ndarray, np.ndarray]:
    """Return encoded windows and their finding indices. Values and context use separate symbols."""
    windows, finding_indices = [], []
    for finding_idx, (before, value, after, *_) in enumerate(findings):
        before = before[-_BEFORE:].rjust(_BEFORE, "\0")
        after = after[:_AFTER].ljust(_AFTER, "\0")
        last_start = max(len(value) - _INSIDE, 0)
        for start in (*range(0, last_start, _INSIDE), last_start):
            windows.append(
                before + value[start : start + _INSIDE].ljust(_INSIDE, "\0") + after
            )
            finding_indices.append(finding_idx)
    symbols = np.frombuffer("".join(windows).encode("ascii", "replace"), np.uint8)
    return symbols.reshape(
        -1, len(_VALUE_SYMBOL_OFFSETS)
    ) | _VALUE_SYMBOL_OFFSETS, np.array(finding_indices, int)


def _compute_mean_logits(network: CharCNN, findings: Sequence[Sequence]) -> np.ndarray:
    windows, finding_indices = _encode_windows(findings)
    return np.bincount(finding_indices, network.logits(windows)) / np.bincount(
        finding_indices
    )


def _build_logit_histogram(network: CharCNN, findings: DataFrame) -> np.ndarray:
    """Return (logit, label, count) rows. Logits are rounded down to bound the number of rows."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = _compute_mean_logits(network, batch["finding"].to_pylist()).clip(
                -50, 50
            )
            is_secret = batch["is_secret"]
            yield pa.record_batch(
                {"logit": np.floor(100 * logits) / 100, "label": is_secret}
            )

    grouped = findings.mapInArrow(score_batches, "logit double, label boolean").groupBy(
        "logit", "label"
    )
    return np.array(sorted(grouped.count().collect()), float).reshape(-1, 3)


def _calibrate_model(
    network: CharCNN, histograms: list[np.ndarray], min_recall: float
) -> SecretModel:
    logits, is_secret, counts = np.vstack(histograms).T
    if len(set(is_secret)) < 2:
        raise ValueError(
            "Too few findings: both labels are needed among those held out"
        )
    slope, intercept = _fit_platt_scaling(logits, is_secret > 0, counts)
    threshold = 0.5
    for histogram in histograms:
        positives = histogram[histogram[:, 1] > 0]
        if len(positives):
            # Find the highest threshold that still achieves min_recall.
            negated_probs = -sigmoid(slope * positives[:, 0] + intercept)
            max_threshold = -np.quantile(
                negated_probs,
                min_recall,
                weights=positives[:, 2],
                method="inverted_cdf",
            )
            threshold = min(threshold, max_threshold)
    flagged_counts = counts * (sigmoid(slope * logits + intercept) >= threshold)
    recall, precision = (
        flagged_counts
        @ is_secret
        / np.array([counts @ is_secret, flagged_counts.sum()])
    )
    return SecretModel(
        network, (slope, intercept), *map(float, (threshold, recall, precision))
    )


def _fit_platt_scaling(
    logits: np.ndarray, is_secret: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit a logistic regression by Newton's method, with label smoothing as in Platt (1999)."""
    n_positive = counts @ is_secret
    n_negative = counts @ ~is_secret
    target = np.where(is_secret, 1 - 1 / (n_positive + 2), 1 / (n_negative + 2))
    features = np.column_stack([logits, np.ones(len(logits))])
    weights = np.zeros(2)
    for _ in range(25):
        probability = sigmoid(features @ weights)
        hessian = features.T * (counts * probability * (1 - probability)) @ features
        gradient = features.T @ (counts * (target - probability))
        weights += np.linalg.solve(hessian + 1e-6 * np.eye(2), gradient)
    return weights.tolist()
