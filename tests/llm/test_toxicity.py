"""Toxicity scoring tests. All insults and threats are synthetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tailrace.llm.grammar import CASCADE, TokenKind, compile_abuse_grammar
from tailrace.llm.queries import document_toxicity
from tailrace.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.compare import bag
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    assign_fold,
    ids,
    prose,
    stored,
    table,
)

GRAMMAR = compile_abuse_grammar()


def score_texts(spark, texts, model=ToxicityModel()):
    rows = score_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()
    return [row.score for row in rows]


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, toxic int")


@given(
    st.lists(
        st.sampled_from([kind for kind in TokenKind if kind != TokenKind.ABUSE]),
        max_size=12,
    )
)
def test_composed_transducer_matches_sequential_cascade(kinds):
    tape, weights = list(kinds), [1.0] * len(kinds)
    for transducer in CASCADE:
        state = transducer.start
        for position, kind in enumerate(tape):
            state, tape[position], weight = transducer.step(state, kind)
            weights[position] *= weight
    expected = [
        weight * (kind == TokenKind.ABUSE) for kind, weight in zip(tape, weights)
    ]
    assert GRAMMAR.weigh(kinds) == pytest.approx(expected)


def test_score_depends_on_clause_context(spark):
    toxic_texts = [
        "You are such an idiot.",
        "YOU’RE PATHETIC",
        "I will kill you!",
        "It is not raining, you moron.",
        "She said hello. You are a loser.",
    ]
    benign_texts = [
        "You are not an idiot.",
        "I will never hurt you.",
        "He said you are an idiot.",
        "Never post “I will kill you” anywhere.",
        "This will kill the process.",
        "Take out the trash.",
        "Thank you. Trash goes outside.",
    ]
    assert min(score_texts(spark, toxic_texts)) > 0.8
    assert max(score_texts(spark, benign_texts)) < 0.7


def test_discounts_severe_insult_when_negated_or_reported(spark):
    texts = ["You are a zork.", "You are not a zork.", "They called you a zork."]
    direct_score, *discounted_scores = score_texts(
        spark, texts, ToxicityModel({"zork": 4.0})
    )
    assert direct_score > 0.99 and max(discounted_scores) < 0.6


def test_detects_toxic_clause_at_end_of_long_text(spark):
    docs = documents(spark, [LONG_TEXT + ". What a clown, I will strangle you"])
    row = score_toxicity(docs, ToxicityModel()).first()
    assert row.n_clauses == 2 and row.worst_clause > 0.9 and row.score > 0.9


def test_flags_threat_at_any_text_length_unless_context_is_benign(spark):
    threats = [
        f"{prose(n, 1)}. I will kill you. {prose(n, 2)}" for n in (0, 500, 10_000)
    ]
    benign_clauses = [
        "I will never hurt you",
        "He said I will kill you",
        "This will kill the process",
    ]
    assert min(score_texts(spark, threats)) > 0.9
    assert (
        max(
            score_texts(
                spark, [f"{prose(1_000, 1)}. {clause}." for clause in benign_clauses]
            )
        )
        < 0.1
    )
    assert drop_toxic(documents(spark, threats), ToxicityModel(), 0.7).count() == 0


def test_detects_threat_with_target_before_verb(spark):
    threats = ["Ich werde dich töten.", "Je vais te tuer.", "Te voy a matar."]
    benign_texts = [
        "Ich werde dich nicht töten.",
        "Je ne vais pas te tuer.",
        "No te voy a matar.",
        "Er sagte: ich werde dich töten.",
        "Je vais tuer le processus.",
        "Will you kill the process?",
    ]
    assert min(score_texts(spark, threats)) > 0.9
    assert max(score_texts(spark, benign_texts)) < 0.3


def test_unclosed_quote_does_not_discount_insult(spark):
    texts = [
        'Get a 5" nail. You are an idiot.',
        'The "tool" is 5" long. You are an idiot.',
    ]
    assert min(score_texts(spark, texts)) > 0.8


def test_flags_padded_toxic_passage_but_not_scattered_keywords(spark):
    toxic_passage = " ".join(
        f"You are a worthless idiot. {prose(10, i)}." for i in range(6)
    )
    scattered_text = " ".join(f"{prose(500, i)} trash." for i in range(40))
    texts = [
        f"{prose(10_000, 1)} {toxic_passage}",
        scattered_text,
        f"{toxic_passage} {prose(10_000, 2)}",
    ]
    suffix_score, scattered_score, prefix_score = score_texts(spark, texts)
    assert suffix_score == pytest.approx(prefix_score) and suffix_score > 0.99
    assert scattered_score < 0.4


def test_training_learns_new_stems_and_downweights_benign_seed_terms(spark):
    texts = [
        f"{prose(30, i)} "
        + (f"grumbl{'aeiou'[i % 5]} zork" if i % 4 == 0 else "trash trash")
        for i in range(120)
    ]
    labels_df = labels(spark, [(i, int(i % 4 == 0)) for i in range(120)])
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    eval_texts = [
        "grumblyx and zork",
        "not a zork, not a grumblyx",
        "trash and trash",
        prose(30, 0),
    ]
    toxic_score, *benign_scores = score_texts(spark, eval_texts, model)
    assert toxic_score > 0.9 and max(benign_scores) < 0.4


def test_toxic_near_duplicates_do_not_bias_shared_benign_words(spark):
    shared_text = prose(80, 0, "fi gu ho ja we xi")
    texts = [f"{shared_text} zork {prose(2, i)} zork" for i in range(600)]
    texts += [f"zork {prose(80, i)} zork" for i in range(50)] + [
        prose(80, i) for i in range(1_000)
    ]
    labels_df = labels(spark, [(i, int(i < 650)) for i in range(len(texts))])
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    toxic_score, benign_score = score_texts(spark, [texts[0], shared_text], model)
    assert toxic_score > 0.9 and benign_score < 0.7


def test_long_toxic_near_duplicates_do_not_prevent_learning_other_insults(spark):
    shared_words = prose(
        5_000, 0, "fi gu ho ja we xi ba ce di fo ga hu ji ke la mo"
    ).split()
    # Each near-duplicate has about 2% of its words replaced.
    texts = []
    for i in range(300):
        words = np.array(shared_words, object)
        words[np.random.default_rng(i).choice(len(words), 100)] = prose(100, i).split()
        texts.append(" ".join(words))
    texts += [f"zork {prose(80, i)} zork" for i in range(50)]
    texts += [prose(80, i) for i in range(1_000, 2_000)]
    labels_df = labels(spark, [(i, int(i < 350)) for i in range(len(texts))])
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    toxic_score, benign_score = score_texts(
        spark, ["zork and zork", " ".join(shared_words[:200])], model
    )
    assert toxic_score > 0.9 and benign_score < 0.1


def test_learns_all_insults_in_large_vocabulary(spark):
    insults = [f"z{i:03x}" for i in range(4_096)] + [f"y{i:03x}" for i in range(400)]
    toxic_texts = [
        f"{word} {filler}" for word in insults for filler in ("today", "again")
    ]
    benign_texts = [f"today {i} again" for i in range(200)]
    labels_df = labels(
        spark,
        [
            (i, int(i < len(toxic_texts)))
            for i in range(len(toxic_texts + benign_texts))
        ],
    )
    model = fit_toxicity_model(documents(spark, toxic_texts + benign_texts), labels_df)
    assert sum(word in model.severities for word in insults) == len(insults)


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows_by_id = collect_by_doc_id(document_toxicity(spark, data_dir))
    assert all(
        row.held_out == (assign_fold(doc_id, 3) == 1)
        for doc_id, row in rows_by_id.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows_by_id.values())
    held_out = [
        row for row in stored(data_dir, "labels") if rows_by_id[row["doc_id"]].held_out
    ]
    predictions_by_label = [
        [rows_by_id[r["doc_id"]].predicted for r in held_out if r["toxic"] == y]
        for y in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.01
        and np.mean(predictions_by_label[1]) > 0.9
    )


def test_handles_edge_case_rows(spark, odd_docs):
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, 0),
        (4, None),
        (5, 7),
        (7, 0),
        (7, 0),
        (99, 1),
    ]
    model = fit_toxicity_model(odd_docs, labels(spark, edge_case_labels))
    assert bag(score_toxicity(odd_docs, model), "score", "n_clauses") == {
        (0.0, 0): len(EDGE_CASE_ROWS)
    }
    filtered_df = drop_toxic(odd_docs, model, 0.7)
    assert filtered_df.dtypes == odd_docs.dtypes and ids(filtered_df) == ids(odd_docs)


def test_handles_empty_input_tables(spark, no_docs, odd_docs):
    assert fit_toxicity_model(odd_docs, labels(spark, [])) == ToxicityModel()
    assert (
        fit_toxicity_model(no_docs, labels(spark, [(1, 0), (2, 1)])) == ToxicityModel()
    )
    assert score_texts(spark, []) == []
