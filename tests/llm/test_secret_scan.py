"""Secret detection and redaction tests. All keys, tokens and passwords are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from tailrace.llm.char_cnn import CharCNN
from tailrace.llm.queries import document_secrets, secret_model
from tailrace.llm.secret_examples import generate_synthetic_findings
from tailrace.llm.secret_scan import find_secrets, fit_secret_model, redact_secrets
from tests.compare import bag
from tests.llm.corpus import LONG_TEXT, collect_by_doc_id, documents, stored, table

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"


@pytest.fixture(scope="module")
def model(no_docs):
    return secret_model(no_docs)


def key(length, seed=0, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_regex_matches(text):
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.ASCII)
            if len(m[2]) >= 8
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_spans_match_reference_regexes_on_corpus(spark, corpus_dir):
    rows_by_id = collect_by_doc_id(document_secrets(spark, corpus_dir))
    assert any(row.n_assign for row in rows_by_id.values())
    for doc in stored(corpus_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], find_regex_matches(doc["text"])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        kinds = [kind for kind, _, _ in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == serialized_spans
        )
        assert "token" in doc["text"].lower() or not row.spans


def test_rules_match_reference_regexes_on_boundary_cases(spark, model):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "🙂",
        "\n",
    ]
    parts += ["AKIA", "ABCDEF", "1234567", "8", "abcdef0123456789", "g"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2_000)]
    for row in find_secrets(documents(spark, texts), model).collect():
        assert [
            span[:3] for span in row.secrets if span.kind != "model"
        ] == find_regex_matches(row.text)


def test_model_uses_both_value_and_context(spark, model):
    secret_texts = [
        f"push with ghp_{key(36)} today",
        f"curl -H 'Authorization: Bearer {key(30)}'",
        f'{LONG_TEXT} private_key: "{key(300)}"',
    ]
    benign_texts = [
        f"the file has checksum = '{key(30)}'",
        "call 4000123412341234 or see 192.168.100.200",
        "run getElementsByClassName on numpy-2.3.5.tar.gz",
    ]
    rows = (
        find_secrets(documents(spark, secret_texts + benign_texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.kind for span in row.secrets] for row in rows] == [["model"]] * 3 + [
        []
    ] * 3
    assert rows[2].text[slice(*rows[2].secrets[0][1:3])] == key(300)


def test_recall_and_calibration_on_unseen_findings(model):
    findings = list(generate_synthetic_findings(4_000, seed=1))
    probabilities = model.probabilities(findings)
    is_secret = np.array([f[-1] for f in findings])
    assert model.held_out_recall >= 0.98
    assert np.mean(probabilities[is_secret] >= model.threshold) > 0.97
    assert np.mean(probabilities[~is_secret] >= model.threshold) < 0.03
    assert probabilities.mean() == pytest.approx(is_secret.mean(), abs=0.01)


def test_fully_redacts_short_plain_and_punctuated_passwords(spark, model):
    secrets_by_template = {
        "DB_PASS={}": "Xk9fQ2mZ7p",
        "pwd={}": "Tr0ub4dor&3x!Q",
        "SECRET_KEY={}": "correcthorsebatterystaple",
        "set password={} today": "Tr0ub4dor&3x!Q",
        "the password is {}.": "Xk9f#2mZ",
    }
    benign_texts = [
        "name=christopher",
        "Note: everything is fine",
        "the key difference is small",
    ]
    texts = [
        template.format(value) for template, value in secrets_by_template.items()
    ] + benign_texts
    rows = redact_secrets(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        template.format("<SECRET>") for template in secrets_by_template
    ] + benign_texts


def test_recall_and_false_positive_rate_on_full_texts(spark, model):
    findings = list(generate_synthetic_findings(4_000, seed=2))
    rows_by_id = collect_by_doc_id(
        find_secrets(documents(spark, ["".join(f[:3]) for f in findings]), model)
    )
    detected, false_positives = [], []
    for i, (before, value, _, is_secret) in enumerate(findings):
        spans, start, end = rows_by_id[i].secrets, len(before), len(before + value)
        if is_secret:
            detected.append(
                any(span.value_start <= start and end <= span.end for span in spans)
            )
        else:
            false_positives.append(any(span.kind == "model" for span in spans))
    assert np.mean(detected) >= 0.98 and np.mean(false_positives) < 0.03


def test_lowers_threshold_to_meet_min_recall(spark):
    # One in five "maybe" findings is a secret, and no feature distinguishes it from the rest.
    labeled_prefixes = (
        [("yes ", True), ("maybe ", True)]
        + [("no ", False)] * 2
        + [("maybe ", False)] * 4
    )
    rows = [
        (prefix, key(12, i, "01"), None, label)
        for i, (prefix, label) in enumerate(labeled_prefixes * 250)
    ]
    findings_df = table(
        spark,
        [*rows, (None, None, None, True), ("", "value", "", None)],
        FINDINGS_SCHEMA,
    )
    model = fit_secret_model(
        findings_df, min_recall=0.95, starter_examples=0, training_steps=100
    )
    assert model.held_out_recall >= 0.95 and model.threshold < 0.3
    ambiguous_probs = model.probabilities(
        [("maybe ", key(12, -i, "01"), "") for i in range(100)]
    )
    assert ambiguous_probs.mean() == pytest.approx(0.2, abs=0.07)
    with pytest.raises(ValueError, match="both labels"):
        fit_secret_model(findings_df.filter("is_secret"), starter_examples=0)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = CharCNN(*(p.astype(float) for p in vars(CharCNN.untrained(6, rng)).values()))
    windows = rng.integers(6, size=(4, 9))
    labels = np.array([0, 1, 1, 0])

    def compute_loss():
        return np.mean(
            np.logaddexp(0, net.logits(windows)) - labels * net.logits(windows)
        )

    for parameter, gradient in zip(
        vars(net).values(), net.gradients(windows, labels), strict=True
    ):
        perturbation = 1e-8 * rng.normal(size=parameter.shape)
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3, abs=1e-15
        )


def test_redaction_merges_overlapping_spans(spark, model):
    text = f"é token={'ab' * 16}XY and AKIA{'Q' * 16}"
    docs = documents(
        spark, [(1, text, "en", "web", len(text)), (2, "f" * 32, "en", "web", None)]
    )
    assert bag(
        redact_secrets(docs, model, length_col="n_chars"), "text", "n_chars"
    ) == {
        ("é token=<SECRET> and <SECRET>", 29): 1,
        ("<SECRET>", 8): 1,
    }


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    assert all(row.secrets == [] for row in find_secrets(odd_docs, model).collect())
    redacted_df = redact_secrets(odd_docs, model, length_col="n_chars")
    columns = odd_docs.columns[:-1]
    assert redacted_df.dtypes == odd_docs.dtypes
    assert bag(redacted_df, *columns) == bag(odd_docs, *columns)
    assert find_secrets(no_docs, model).collect() == []
