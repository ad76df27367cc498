from collections import Counter

import numpy as np
import pytest

from tailrace.llm.language import fit_language_model, identify_language
from tailrace.llm.queries import document_languages
from tests.compare import bag
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    assign_fold,
    prose,
    stored,
)

# Syllables for two synthetic languages. The second uses both Latin and Cyrillic scripts.
FIRST = "ka lo mi ru te"
LATIN = "sch ung bir pf zw"
CYRILLIC = "да не по ст ви"


@pytest.fixture(scope="module")
def model(spark):
    labeled_syllables = [(FIRST, "aa"), (LATIN, "bb"), (CYRILLIC, "bb")] * 40
    rows = [
        (i, prose(40, i, syllables), lang)
        for i, (syllables, lang) in enumerate(labeled_syllables)
    ]
    return fit_language_model(documents(spark, rows))


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    predictions = collect_by_doc_id(document_languages(spark, corpus_dir))
    docs = stored(corpus_dir, "documents")
    assert all(
        predictions[d["doc_id"]].held_out == (assign_fold(d["doc_id"], 4) == 2)
        for d in docs
    )
    held_out = [
        (d, predictions[d["doc_id"]]) for d in docs if predictions[d["doc_id"]].held_out
    ]
    assert np.mean([row.lang_pred == d["lang"] for d, row in held_out]) > 0.98
    assert np.mean([row.rejected for _, row in held_out]) < 0.05


def test_fits_separate_centroid_per_script(spark, model):
    texts = [prose(40, 999, syllables) for syllables in (FIRST, LATIN, CYRILLIC)]
    predictions = (
        identify_language(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == ["aa", "bb", "bb"]
    # A single centroid for two unrelated scripts would cap the cosine similarity at 0.71.
    assert min(row.score for row in predictions) > 0.85


def test_rejects_unknown_language(spark, model):
    row = identify_language(
        documents(spark, [prose(40, 0, "ολ πα τη ka")]), model
    ).first()
    assert row.rejected and row.lang_pred in {"aa", "bb"}


def test_long_text_is_not_truncated(spark, model):
    text = prose(2_000, 0, FIRST) + " " + prose(200_000, 0, CYRILLIC).upper()
    assert identify_language(documents(spark, [text]), model).first().lang_pred == "bb"


def test_breaks_ties_alphabetically(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "mm")])
    assert bag(
        identify_language(docs_df, fit_language_model(docs_df)), "lang_pred"
    ) == {("mm",): 2}


def test_handles_edge_case_rows(odd_docs):
    rows = identify_language(odd_docs, fit_language_model(odd_docs)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in ({"en", "no"} if has_letter else {"und"})
        assert 0 < row.score <= 1 if has_letter else row.score == 0 and row.rejected


def test_handles_empty_tables(no_docs, odd_docs, model):
    assert identify_language(no_docs, model).collect() == []
    predictions_df = identify_language(odd_docs, fit_language_model(no_docs))
    assert set(bag(predictions_df, "lang_pred", "score", "rejected")) == {
        ("und", 0.0, True)
    }
