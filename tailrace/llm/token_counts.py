"""Exact token counts for a byte-level BPE tokenizer, without encoding full texts.

A text's token count is the sum of the counts of its pre-tokens. Each vocabulary string is encoded
once up front, which confirms that most of them encode to a single token. Pre-tokens matching one of
those strings are counted directly, and BPE merges run only on the remaining distinct pre-tokens.
"""

import json
import re
import sys
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tailrace.llm.batches import Tokens, add_text_metrics, to_byte_buffer, index_in

# Limits for the per-task cache of merge results: number of entries and bytes per pre-token.
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHED_TOKEN_BYTES = 64
_CHUNK_BYTES = 2**21

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes that byte-level pre-tokenization keeps attached to the apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Byte-level vocabularies map printable bytes to themselves and all others to U+0100 and above.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_CODE_POINT = np.arange(256, dtype=np.uint16)
_BYTE_TO_CODE_POINT[sorted(set(range(256)) - _PRINTABLE_BYTES)] = np.arange(
    256, 512 - len(_PRINTABLE_BYTES)
)


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer and the precomputed lookup tables used to count its tokens."""

    tokenizer: Tokenizer
    whole_tokens: pa.Array
    # Character class of every code point, according to the installed ``tokenizers`` build.
    character_kinds: np.ndarray
    special_strings: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Load a ``tokenizers`` file. Raises ``ValueError`` unless it is plain byte-level BPE."""
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        _validate_byte_level_bpe(config)
        whole_tokens = [
            tokenizer.decoder.decode([token])
            for token in config["model"]["vocab"]
            if len(tokenizer.model.tokenize(token)) == 1
        ]
        # A token that ends mid-character decodes to U+FFFD and can never be a pre-token.
        whole_tokens = pa.array(
            sorted(text for text in whole_tokens if "\ufffd" not in text),
            pa.large_string(),
        )
        special_tokens = sorted(
            (t["content"] for t in config["added_tokens"]), key=len, reverse=True
        )
        return cls(
            tokenizer,
            whole_tokens,
            _classify_characters(tokenizer),
            tuple(special_tokens),
        )


def count_tokens(
    docs: DataFrame, counter: TokenCounter, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` (tokens that needed no BPE merges).

    No tokens are added and nothing is truncated. A special token in the text counts as one token.
    Null and empty texts count as zero, rows are counted independently, and existing columns with
    these names are overwritten.
    """
    merge_cache = _BpeMergeCache(counter.tokenizer)
    special_pattern = "|".join(map(re.escape, counter.special_strings)) or r"[^\s\S]"

    def count_batch(texts: pa.Array):
        segments = pc.split_pattern_regex(texts, special_pattern)
        segment_offsets = segments.offsets.to_numpy()
        pre_tokens = _pre_tokenize(segments.flatten(), counter.character_kinds)
        bounds = pre_tokens.bounds[segment_offsets]
        pre_token_ids, distinct_pre_tokens = pre_tokens.encode()
        is_whole_token = index_in(distinct_pre_tokens, counter.whole_tokens) >= 0
        token_counts = np.ones(len(distinct_pre_tokens), np.int64)
        token_counts[~is_whole_token] = merge_cache.count(
            distinct_pre_tokens.filter(~is_whole_token)
        )
        cumulative_counts = np.append(0, np.cumsum(token_counts[pre_token_ids]))
        return (
            pc.binary_length(texts).to_numpy(),
            np.diff(cumulative_counts[bounds]) + np.diff(segment_offsets) - 1,
            Tokens(pre_tokens.values, bounds).count_where(
                is_whole_token[pre_token_ids]
            ),
        )

    schema = "n_bytes long, n_tokens long, n_whole_tokens long"
    return add_text_metrics(docs, text_col, count_batch, schema, _CHUNK_BYTES)


class _BpeMergeCache:
    """LRU cache of token counts per pre-token. Runs the BPE merges on a cache miss."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.pre_tokens = pa.array([], pa.large_string())
        self.counts = np.zeros(0, np.int64)

    def count(self, distinct_pre_tokens: pa.Array) -> np.ndarray:
        positions = index_in(self.pre_tokens, distinct_pre_tokens)
        counts = np.zeros(len(distinct_pre_tokens), np.int64)
        counts[positions[positions >= 0]] = self.counts[positions >= 0]
        counts[counts == 0] = self._merge(distinct_pre_tokens.filter(counts == 0))
        is_cacheable = (
            pc.binary_length(distinct_pre_tokens).to_numpy() <= _MAX_CACHED_TOKEN_BYTES
        )
        lru_keys = pa.concat_arrays(
            [
                distinct_pre_tokens.filter(is_cacheable),
                self.pre_tokens.filter(positions < 0),
            ]
        )
        self.pre_tokens = lru_keys[:_MAX_CACHE_ENTRIES]
        self.counts = np.append(counts[is_cacheable], self.counts[positions < 0])[
            :_MAX_CACHE_ENTRIES
        ]
        return counts

    def _merge(self, pre_tokens: pa.Array) -> list[int]:
        data, offsets = to_byte_buffer(pre_tokens)
        byte_level_text = _BYTE_TO_CODE_POINT[data].tobytes().decode("utf-16")
        apply_bpe = self.tokenizer.model.tokenize
        return [
            len(apply_bpe(byte_level_text[start:end]))
            for start, end in pairwise(offsets.tolist())
        ]


def _pre_tokenize(texts: pa.Array, class_lookup: np.ndarray) -> Tokens:
    """Split texts into runs of the same character class, matching byte-level pre-tokenization."""
    data, offsets = to_byte_buffer(texts)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    # Pad with three characters so that every lookahead stays in bounds.
    code_points = np.frombuffer(
        (data.tobytes().decode() + "\0\0\0").encode("utf-32-le"), np.uint32
    )
    char_classes = class_lookup[code_points]
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True
    is_token_start = is_text_start | np.append(
        True, char_classes[1:] != char_classes[:-1]
    )

    # The last whitespace character before a word is its own pre-token, but a space joins the word.
    before_word = np.flatnonzero(
        (char_classes[:-1] == _SPACE) & is_token_start[1:] & ~is_text_start[1:]
    )
    is_token_start[before_word] = True
    is_token_start[before_word[code_points[before_word] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_token_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for lookahead, letter in enumerate(suffix, 1):
            positions = positions[
                (code_points[positions + lookahead] == ord(letter))
                & ~is_text_start[positions + lookahead]
            ]
        is_token_start[positions + 1], is_token_start[positions + 1 + len(suffix)] = (
            False,
            True,
        )

    token_offsets = char_offsets[is_token_start[: len(char_offsets)]]
    values = pa.LargeStringArray.from_buffers(
        len(token_offsets) - 1, *map(pa.py_buffer, (token_offsets, data))
    )
    return Tokens(values, np.searchsorted(token_offsets, offsets))


def _classify_characters(tokenizer: Tokenizer) -> np.ndarray:
    """Classify code points by probing the pre-tokenizer, whose Unicode version may not match Python's."""
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def classify(code_point: int) -> int:
        probes = ((_LETTER, "a"), (_NUMBER, "1"), (_SPACE, "\n"))
        return next(
            (
                char_class
                for char_class, probe in probes
                if len(pre_tokenize(probe + chr(code_point))) == 1
            ),
            _OTHER,
        )

    class_lookup = np.zeros(sys.maxunicode + 1, np.uint8)
    class_lookup[:0x80] = list(map(classify, range(0x80)))
    for first, last in ((0x80, 0xD7FF), (0xE000, sys.maxunicode)):
        for _, (start, end) in pre_tokenize("".join(map(chr, range(first, last + 1)))):
            class_lookup[first + start : first + end] = classify(first + start)
    return class_lookup


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or model.get("dropout")
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(
            "The whole-token shortcut is proven only for plain byte-level BPE"
        )
