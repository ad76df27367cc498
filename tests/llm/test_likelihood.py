import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tailrace.crosscheck import build_expected_sql
from tailrace.llm.lattice import Lattice, Vocabulary
from tailrace.llm.likelihood import score_documents
from tailrace.llm.queries import document_likelihoods
from tests.compare import bag
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    connect_corpus_database,
    documents,
    assign_fold,
    prose,
    stored,
)

SUBWORD_PIECES = [
    b" ",
    b"a",
    b"b",
    b" a",
    b"ab",
    b"ba",
    b"aab",
    b" abab",
    b"\xc3",
    b"\xa9",
    "é".encode(),
]
TINY_VOCABULARY = Vocabulary(SUBWORD_PIECES, np.arange(1, 12) / 66)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.from_sentencepiece(str(tokenizer_dir / "piece_bpe_32k.model"))


def enumerate_segmentations(data: bytes):
    if not data:
        yield []
    for piece_id, piece in enumerate(SUBWORD_PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


@settings(deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=4))
def test_forward_backward_matches_brute_force_enumeration(words):
    marginals = []
    expected_counts = np.zeros(len(SUBWORD_PIECES))
    for count, word in enumerate(words, 1):
        paths = [
            (path, TINY_VOCABULARY.probabilities[path].prod())
            for path in enumerate_segmentations(f" {word}".encode())
        ]
        marginals.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(expected_counts, path, count * probability / marginals[-1])
    lattice = Lattice(pa.array(words), TINY_VOCABULARY.trie())
    log_probs = np.log(TINY_VOCABULARY.probabilities)
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(marginals))
    assert lattice.expected_uses(
        log_probs, np.arange(1, len(words) + 1)
    ) == pytest.approx(expected_counts)


@pytest.mark.parametrize("max_common_words", [0, 1, 100])
def test_score_equals_log_marginal_likelihood_of_full_text(spark, max_common_words):
    texts = ["AB ab\n abab  ab", "aabé ba ab", "ab", ""]
    scored_df = score_documents(
        documents(spark, texts),
        TINY_VOCABULARY,
        lit(True),
        em_steps=0,
        prior_pieces=9,
        max_common_words=max_common_words,
    )
    for text, row in zip(texts, scored_df.orderBy("doc_id").collect(), strict=True):
        normalized = "".join(f" {word}" for word in text.lower().split()).encode()
        marginal = sum(
            (0.9 * TINY_VOCABULARY.probabilities[path]).prod()
            for path in enumerate_segmentations(normalized)
        )
        assert row.score == pytest.approx(math.log10(0.1 * marginal))


def test_training_favours_held_out_in_domain_text(spark, vocabulary):
    docs = documents(
        spark, ["The committee will meet again.", *(prose(200, i) for i in range(99))]
    )
    before, after = (
        collect_by_doc_id(
            score_documents(docs, vocabulary, col("doc_id") > 1, em_steps=n)
        )
        for n in (0, 2)
    )
    assert after[0].score < before[0].score
    assert after[1].score > 0.7 * before[1].score


def test_base_scores_match_reference_sql(spark, corpus_dir):
    rows_by_id = collect_by_doc_id(document_likelihoods(spark, corpus_dir))
    database = connect_corpus_database(corpus_dir)
    held_out = [assign_fold(doc_id, 7) == 2 for doc_id in rows_by_id]
    database.register(
        "folds", pa.table({"doc_id": list(rows_by_id), "held_out": held_out})
    )
    expected = database.sql(build_expected_sql("add_one_unigram_scores")).fetchall()
    assert len(expected) == len(stored(corpus_dir, "documents"))
    for *id_and_counts, base_score in expected:
        assert list(rows_by_id[id_and_counts[0]][:5]) == id_and_counts
        assert rows_by_id[id_and_counts[0]].base_score == pytest.approx(
            base_score, rel=1e-10
        )


def test_handles_edge_case_rows(odd_docs, vocabulary):
    scored_df = score_documents(odd_docs, vocabulary, col("doc_id") > 0)
    token_counts = [
        (doc_id, len((text or "").encode().split()) + 1)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert bag(scored_df, "doc_id", "n_tokens") == Counter(token_counts)
    for row in scored_df.collect():
        assert row.train_tokens == sum(
            n for doc_id, n in token_counts if (doc_id or 0) > 0
        )
        assert -math.inf < row.score < 0 and -math.inf < row.base_score < 0


def test_handles_empty_input_and_empty_training_set(spark, no_docs):
    assert score_documents(no_docs, TINY_VOCABULARY, lit(True)).collect() == []
    row = score_documents(
        documents(spark, ["a b"]), TINY_VOCABULARY, lit(False)
    ).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
