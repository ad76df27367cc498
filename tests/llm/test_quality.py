import random
import re
from collections import Counter

import numpy as np
import pytest

from tailrace.llm.quality import (
    LabelingRule,
    drop_low_quality,
    fit_label_model,
    score_quality,
    add_text_statistics,
)
from tailrace.llm.queries import document_quality
from tests.compare import bag
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    ids,
    stored,
    table,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_and_filter_decisions_on_corpus(spark, corpus_dir):
    rows_by_id = collect_by_doc_id(document_quality(spark, corpus_dir))
    for doc in stored(corpus_dir, "documents"):
        row = rows_by_id[doc["doc_id"]]
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts(doc["text"])
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.p_good >= 0.5)
    labels = [
        row
        for row in stored(corpus_dir, "labels")
        if not rows_by_id[row["doc_id"]].base_failed
    ]
    for quality in (0, 1):
        kept_flags = [
            rows_by_id[row["doc_id"]].kept
            for row in labels
            if row["quality"] == quality
        ]
        assert np.mean(kept_flags) == pytest.approx(quality, abs=0.02)


def test_text_statistics_on_repetitive_texts(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "é#\t", "\n", " \n", "a\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    stats_df = add_text_statistics(documents(spark, texts))
    assert bag(stats_df, "text", *COUNT_COLUMNS) == Counter(
        (text, *counts(text)) for text in texts
    )


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.85, 0.55]

    def simulate_votes(true_label):
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        return [vote if rng.random() < 0.8 else 0 for vote in votes]

    schema = "a int, b int, c int, d int"
    votes_df = table(
        spark,
        [simulate_votes(1 if rng.random() < 0.7 else -1) for _ in range(20_000)],
        schema,
    )
    model = fit_label_model(
        votes_df, [LabelingRule(name, f"{name} < 0", f"{name} > 0") for name in "abcd"]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)

    # A negative vote from the least accurate rule is outweighed, but one from the most accurate
    # rule is not. When all rules abstain, the posterior equals the prior.
    cases_df = table(spark, [(0, 0, 1, -1), (-1, 0, 0, 1), (0, 0, 0, 0)], schema)
    weak_negative, strong_negative, all_abstain = (
        row[0] for row in cases_df.select(model.posterior()).collect()
    )
    assert (
        weak_negative > 0.9
        and strong_negative < 0.2
        and all_abstain == pytest.approx(model.good_share)
    )


def test_handles_edge_case_rows(odd_docs):
    scored_df = score_quality(odd_docs)
    assert bag(scored_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (r[0], *counts(r[1])) for r in EDGE_CASE_ROWS
    )
    assert all(
        0 <= r.p_good <= 1 and (r.n_words or not r.accepted)
        for r in scored_df.collect()
    )
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes and ids(filtered_df) == ids(
        scored_df.filter("accepted")
    )


def test_handles_empty_input(no_docs):
    assert score_quality(no_docs).collect() == []
