import random
import sys
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tailrace.llm.queries import document_token_counts
from tailrace.llm.token_counts import TokenCounter, count_tokens
from tests.compare import bag
from tests.llm.corpus import EDGE_CASE_ROWS, documents, stored


@pytest.fixture(scope="module")
def counter(tokenizer_dir):
    return TokenCounter.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoded(tokenizer_dir):
    """Return a function that computes expected (id, n_bytes, n_tokens) by encoding each full text."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    return lambda rows: Counter(
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text, *_ in rows
    )


def test_counts_match_reference_tokenizer_on_corpus(spark, corpus_dir, encoded):
    rows = document_token_counts(spark, corpus_dir).collect()
    expected = encoded(
        (doc["doc_id"], doc["text"]) for doc in stored(corpus_dir, "documents")
    )
    assert Counter(row[:3] for row in rows) == expected
    assert all(row.over_limit == (row.n_tokens > 512) for row in rows)


def test_counts_match_reference_tokenizer_on_fuzzed_texts(spark, counter, encoded):
    rng = random.Random(0)
    parts = [*"   ''\n\t\rstmdlSé1²._\0\x1c\x85\xa0\u3000\u0301\ufffd東🙂"]
    parts += ["re", "ve", "ll", "the", "<|endoftext|>", "<|endoftext"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000, 3),
        *range(0x20000, sys.maxunicode, 97),
    ]
    texts += [
        "".join(f"{chr(c)}'s 1{chr(c)}  " for c in code_points[i::500])
        for i in range(500)
    ]
    counts_df = count_tokens(documents(spark, texts), counter)
    assert bag(counts_df, "doc_id", "n_bytes", "n_tokens") == encoded(enumerate(texts))


def test_only_verified_single_tokens_skip_bpe_merges(spark, counter):
    tokenizer = counter.tokenizer
    single_pretokens = [
        text
        for text in counter.whole_tokens.to_pylist()
        if len(tokenizer.pre_tokenizer.pre_tokenize_str(text)) == 1
    ]
    assert len(single_pretokens) > 49_000 and {
        len(tokenizer.encode(text)) for text in single_pretokens
    } == {1}
    row = count_tokens(documents(spark, ["the quick zqxjvw fox"]), counter).first()
    assert row.n_whole_tokens == 3 and row.n_tokens > 4


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.from_file(str(tokenizer_dir / "word_bpe_49k.json"))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, counter, encoded):
    counts_df = count_tokens(odd_docs, counter)
    assert bag(counts_df, "doc_id", "n_bytes", "n_tokens") == encoded(EDGE_CASE_ROWS)
    assert count_tokens(no_docs, counter).collect() == []
