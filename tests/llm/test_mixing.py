import re
from collections import Counter

import numpy as np
import pytest

from tailrace.llm.mixing import (
    MixtureConfig,
    sample_mixture,
    fit_domain_classifier,
    fit_mixture,
)
from tailrace.llm.queries import mixing_rates
from tests.compare import bag
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    ids,
    prose,
    stored,
)

CODE, NEWS = "if do of", "ka lo mi"


@pytest.fixture(scope="module")
def docs(spark):
    def make_row(i):
        source = "crawl" if i % 3 else "archive"
        if i % 10 == 0:
            return i, f"{prose(4, i, CODE)} {prose(4, i, NEWS)}", None, source
        domain, syllables = ("code", CODE) if i % 10 < 3 else ("news", NEWS)
        return i, prose(10 + i % 20, i, syllables), domain, source

    return documents(spark, [make_row(i) for i in range(1_500)])


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_domain_classifier(docs, "lang")


def test_expected_and_sampled_tokens_meet_domain_and_source_targets(docs, classifier):
    config = MixtureConfig(
        {"code": 1, "news": 1}, {"archive": 3, None: 2}, token_budget=15_000
    )
    mixture = fit_mixture(docs, classifier, config)
    rows = mixture.rates().collect()
    tokens = np.array([row.rate * row.n_tokens for row in rows])
    assert tokens @ [row.posteriors for row in rows] == pytest.approx(
        [7_500, 7_500], rel=1e-3
    )
    assert tokens @ [row.doc_id % 3 == 0 for row in rows] == pytest.approx(
        9_000, rel=1e-3
    )
    assert all(
        total.expected == pytest.approx(total.target, rel=1e-3)
        for total in mixture.totals
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        15_000, rel=0.05
    )
    # Mixed-domain documents get a soft assignment across both domains.
    assert (
        0.05
        < np.median([row.posteriors[0] for row in rows if row.doc_id % 10 == 0])
        < 0.95
    )

    sampled_df = sample_mixture(docs.repartition(5), mixture)
    expected = Counter((row.doc_id, n + 1) for row in rows for n in range(row.copies))
    assert bag(sampled_df, "doc_id", "copy") == expected


def test_rates_stay_in_bounds_when_target_is_infeasible(docs, classifier, caplog):
    mixture = fit_mixture(
        docs, classifier, MixtureConfig({"code": 1}, max_rate=2, max_steps=12)
    )
    rows = mixture.rates().collect()
    assert all(0 <= row.rate <= 2 for row in rows)
    assert all(row.rate == 2 for row in rows if row.posteriors[0] > 0.99)
    code_total = mixture.totals[0]
    assert code_total.expected == pytest.approx(2 * code_total.available, rel=0.02)
    assert code_total.expected < code_total.target
    assert "The domain 'code' gets" in caplog.text


def test_upsamples_rare_domain_to_meet_target(spark, classifier, caplog):
    texts = [prose(50, i, NEWS if i else CODE) for i in range(200)]
    mixture = fit_mixture(documents(spark, texts), classifier)
    assert collect_by_doc_id(mixture.rates())[0].rate == pytest.approx(
        200 / (1 + 199**0.5), rel=1e-3
    )
    assert "instead of" not in caplog.text


def test_meets_per_source_targets_with_thousands_of_sources(spark, no_docs):
    source_sizes = {f"site{i}": 1 + i % 3 for i in range(2_500)} | {
        "crawl": 1_000,
        None: 40,
    }
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    docs = documents(
        spark, [(i, "kalo mika", None, source) for i, source in enumerate(sources)]
    )
    mixture = fit_mixture(docs, fit_domain_classifier(no_docs, "lang"))
    scale = len(sources) / sum(size**0.5 for size in source_sizes.values())
    rows_by_id = collect_by_doc_id(mixture.rates())
    expected = [scale / source_sizes[source] ** 0.5 for source in sources]
    np.testing.assert_allclose(
        [rows_by_id[i].rate for i in range(len(sources))], expected, rtol=1e-3
    )
    assert {total.name for total in mixture.totals} == set(source_sizes)
    assert sample_mixture(docs, mixture).count() == sum(
        row.copies for row in rows_by_id.values()
    )


def test_rejects_weights_for_unknown_domain(docs, classifier):
    with pytest.raises(ValueError, match="Weights"):
        fit_mixture(docs, classifier, MixtureConfig({"poems": 1}))


def test_language_shares_follow_square_root_weighting_on_corpus(spark, corpus_dir):
    rows_by_id = collect_by_doc_id(mixing_rates(spark, corpus_dir))
    tokens_before = Counter()
    tokens_after = Counter()
    for doc in stored(corpus_dir, "documents"):
        row = rows_by_id[doc["doc_id"]]
        tokens_before[doc["lang"]] += row.n_tokens
        tokens_after[doc["lang"]] += row.n_tokens * row.rate
    weights = {lang: tokens**0.5 for lang, tokens in tokens_before.items()}
    for lang, weight in weights.items():
        assert tokens_after[lang] / tokens_before.total() == pytest.approx(
            weight / sum(weights.values()), abs=0.01
        )


def test_handles_edge_case_rows(odd_docs):
    mixture = fit_mixture(
        odd_docs, fit_domain_classifier(odd_docs, "lang"), MixtureConfig(max_steps=3)
    )
    rows = mixture.rates().collect()
    token_counts = Counter(
        (r[0], len(re.findall(r"\S+", r[1] or "", re.ASCII))) for r in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == token_counts
    assert all(
        sum(r.posteriors) == pytest.approx(1) and (r.n_tokens or not r.rate)
        for r in rows
    )
    sampled_df = sample_mixture(odd_docs, mixture)
    assert sampled_df.columns == odd_docs.columns
    assert ids(sampled_df) == Counter(
        row.doc_id for row in rows for _ in range(row.copies)
    )


def test_handles_empty_input_and_empty_training_set(no_docs, docs, classifier):
    assert sample_mixture(no_docs, fit_mixture(no_docs, classifier)).collect() == []
    source_only_mixture = fit_mixture(docs, fit_domain_classifier(no_docs, "lang"))
    assert set(bag(source_only_mixture.rates(), "domain")) == {(None,)}
    assert all(
        total.expected == pytest.approx(total.target)
        for total in source_only_mixture.totals
    )
