import random
import re
from collections import Counter

import pytest

from tailrace.crosscheck import build_expected_sql
from tailrace.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    find_benchmark_matches,
    measure_contamination,
)
from tailrace.llm.postings import write_index
from tailrace.llm.queries import benchmark_contamination
from tests.compare import bag
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    connect_corpus_database,
    documents,
    ids,
    prose,
    table,
)


def benchmark(spark, rows):
    return table(spark, rows, "item_id bigint, text string")


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matched_words(text, item, window, slop):
    """Return matched word positions by trying every window at every start position.

    The result maps ``True`` to positions in exact matches and ``False`` to those in near matches.
    """
    doc = words(text)
    item = words(item)
    matches = {True: set(), False: set()}
    for window_start in range(max(len(item) - window, 0) + 1 if item else 0):
        phrase = item[window_start : window_start + window]
        for start in (i for i, word in enumerate(doc) if word == phrase[0]):
            remaining = list(phrase)
            for position in range(start, min(start + len(phrase) + slop, len(doc))):
                remaining = remaining[doc[position] == remaining[0] :]
                if not remaining:
                    matches[position - start + 1 == len(phrase)].update(
                        range(start, position + 1)
                    )
                    break
    return matches


def test_contamination_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = (
        connect_corpus_database(data_dir)
        .sql(build_expected_sql("exact_contamination"))
        .fetchall()
    )
    assert any(row[-1] for row in expected)
    assert bag(benchmark_contamination(spark, data_dir).drop("n_near")) == Counter(
        expected
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_equal_brute_force_across_shards_and_blocks(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [" ".join(rng.choices("aaabbcdé", k=rng.randrange(60))) for _ in range(40)]
    items = [", ".join(rng.choices("Aabbcdé", k=rng.randrange(9))) for _ in range(15)]
    index = write_index(
        documents(spark, texts), str(tmp_path / "index"), shard_bytes=3_000
    )
    rule = ContaminationRule(window=5, slop=slop, block_bytes=80)
    actual = {}
    for row in find_benchmark_matches(
        index, benchmark(spark, enumerate(items)), rule
    ).collect():
        key = (row.id, int(row.item_id), row.exact)
        actual.setdefault(key, set()).update(range(row.start, row.end))
    assert index.count() > 5
    assert actual == {
        (doc_id, item_id, is_exact): positions
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for is_exact, positions in brute_force_matched_words(
            text, item, 5, slop
        ).items()
        if positions
    }


def test_contamination_rule_boundaries(spark):
    item_words = [f"w{i}" for i in range(13)]
    texts = [
        " ".join(item_words) + " x" * 247,
        " ".join(item_words) + " x" * 248,
        " ".join(item_words[:12]),
        " ".join(item_words[12:]),
        " ".join([*item_words[:6], "x", "y", *item_words[6:]]),
        " ".join([*item_words[:6], "x", "y", "z", *item_words[6:]]),
    ]
    benchmark_df = benchmark(
        spark, [(9, "-".join(item_words).upper()), (10, " ".join(item_words))]
    )
    rows = (
        measure_contamination(documents(spark, texts), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [(r.n_hit, r.n_near, r.item_ids, r.contaminated) for r in rows] == [
        (13, 13, ["10", "9"], True),
        (13, 13, ["10", "9"], False),
        (0, 0, [], False),
        (0, 0, [], False),
        (0, 15, [], False),
        (0, 0, [], False),
    ]


def test_handles_edge_case_rows(spark, odd_docs):
    items = [
        (1, None),
        (2, "?!"),
        (3, prose(20, 2)),
        (3, prose(20, 2)),
        (None, prose(15, 3)),
    ]
    items.append((4, LONG_TEXT.splitlines()[-1][-120:]))
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        hit_positions = set().union(
            *(brute_force_matched_words(text, item, 13, 0)[True] for _, item in items)
        )
        expected[doc_id, len(words(text)), len(hit_positions)] += 1
    contamination_df = measure_contamination(odd_docs, benchmark(spark, items))
    assert bag(contamination_df, "doc_id", "n_words", "n_hit") == expected

    clean_df = decontaminate(odd_docs, benchmark(spark, items))
    assert clean_df.schema == odd_docs.schema
    assert ids(odd_docs) - ids(clean_df) == {6: 1, None: 1}


def test_handles_empty_tables(spark, no_docs, odd_docs):
    assert (
        measure_contamination(no_docs, benchmark(spark, [(1, "a b")])).collect() == []
    )
    assert ids(decontaminate(odd_docs, benchmark(spark, []))) == ids(odd_docs)
