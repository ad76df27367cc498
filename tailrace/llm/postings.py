"""Positional inverted index, sharded by document, with phrase search.

Each shard indexes a few megabytes of consecutive documents and assigns sequential positions to
their words. This spreads the postings of very frequent words and the matches of heavily duplicated
passages across all shards, and neither indexing nor searching requires a shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.types import ArrayType, DataType

from tailrace.llm.batches import (
    NON_ASCII,
    ByteSet,
    Tokens,
    slice_by_budget,
    split_batches,
    index_in,
    ragged_range,
    sanitize_text,
    tokenize,
)

SHARD_BYTES = 2 * 2**20

_WORD_BYTES = ByteSet((string.digits + string.ascii_lowercase).encode() + NON_ASCII)
_CANDIDATE_BATCH_SIZE = 2**19
_SENTINEL_POSITION = 2**31
# Each shard is one large row. Small row groups limit how many shards a reader loads at once.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_index(
    docs: DataFrame,
    output_dir: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write an inverted index of all words in ``docs`` to a new directory and read it back.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Each row is
    one ``shard``, containing document ``ids`` and ``lengths`` (in words), ``terms``, term
    ``frequencies``, and ``positions`` sorted by term and then by position.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", shard_bytes):
            words = _tokenize_words(chunk["text"])
            term_ids, terms = words.encode()
            columns = {
                "lengths": words.counts().astype(np.int32),
                "terms": terms.cast(pa.string()),
                "frequencies": np.bincount(term_ids).astype(np.int32),
                "positions": np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(
                    np.int32
                ),
                "ids": chunk["id"],
            }
            yield pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(c)], c)
                    for name, c in columns.items()
                }
            )

    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    schema = DataType.fromDDL(
        "lengths array<int>, terms array<string>, frequencies array<int>, positions array<int>"
    ).add("ids", ArrayType(texts.schema["id"].dataType))
    shards = texts.mapInArrow(build_shards, schema).withColumn(
        "shard", monotonically_increasing_id()
    )
    shards.write.options(**_PARQUET_OPTIONS).parquet(output_dir)
    return docs.sparkSession.read.schema(shards.schema).parquet(output_dir)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's ``shard``, ``slot`` (index within the shard), ``id`` and ``n_words``."""
    exploded_docs = posexplode(arrays_zip("ids", "lengths")).alias("slot", "doc")
    return index.select("shard", exploded_docs).select(
        "shard",
        "slot",
        col("doc.ids").alias("id"),
        col("doc.lengths").cast("long").alias("n_words"),
    )


def search(index: DataFrame, items: pa.Table, window_size: int, slop: int) -> DataFrame:
    """Search every shard for the sliding windows of a batch of items (``item_id``, ``text``).

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter. It
    matches when its words appear in order with at most ``slop`` intervening words, and is ``exact``
    if there are none. Overlapping or adjacent matches of the same item are merged into one span of
    word offsets, with ``end`` exclusive.
    """
    windows = _Windows.of(items["text"].combine_chunks(), window_size)
    item_ids = items["item_id"].combine_chunks()

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            for window_idx, start, end in _Postings(shard, windows.vocabulary).matches(
                windows, slop
            ):
                is_exact = end - start == windows.lengths[window_idx]
                for exact, mask in ((True, is_exact), (False, ~is_exact)):
                    item_idx = windows.items[window_idx[mask]]
                    spans = _merge_matches(
                        shard, item_ids, item_idx, start[mask], end[mask]
                    )
                    yield spans.append_column("exact", pa.repeat(exact, len(spans)))

    schema = DataType.fromDDL(
        "shard long, slot int, item_id string, start long, end long"
    )
    schema.add("id", index.schema["ids"].dataType.elementType).add("exact", "boolean")
    return index.mapInArrow(search_shards, schema)


def _tokenize_words(texts: pa.Array) -> Tokens:
    return tokenize(pc.ascii_lower(texts), _WORD_BYTES)


@dataclass(frozen=True)
class _Windows:
    """Query windows, with one row of ``terms`` (indices into ``vocabulary``) per window.

    Short windows are padded by repeating their last word.
    """

    vocabulary: pa.Array
    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window_size: int) -> "_Windows":
        words = _tokenize_words(texts)
        term_ids, vocabulary = words.encode()
        word_counts = words.counts()
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window_size + 1, 1), 0
        )
        items = np.repeat(np.arange(len(texts)), window_counts)
        lengths = np.minimum(word_counts, window_size)[items]
        offsets = np.minimum(np.arange(window_size), lengths[:, None] - 1)
        terms = term_ids[
            ragged_range(words.bounds[:-1], window_counts)[:, None] + offsets
        ]
        distinct = np.unique(
            np.column_stack([items, lengths, terms]).astype(np.int32), axis=0
        )
        return cls(vocabulary, distinct[:, 2:], distinct[:, 1], distinct[:, 0])


class _Postings:
    """A shard's posting lists for the query terms, stored as sorted, packed (term, position) keys."""

    def __init__(self, shard: pa.StructScalar, vocabulary: pa.Array):
        shard_freqs = np.append(shard["frequencies"].values.to_numpy(), 0)
        term_idx = index_in(vocabulary, shard["terms"].values)
        self.frequencies = shard_freqs[term_idx]
        self.firsts = np.cumsum(self.frequencies) - self.frequencies
        posting_idx = ragged_range(
            (np.cumsum(shard_freqs) - shard_freqs)[term_idx], self.frequencies
        )
        self.positions = shard["positions"].values.to_numpy()[posting_idx]
        terms = np.repeat(np.arange(len(vocabulary)), self.frequencies)
        self.keys = np.append(terms << 32 | self.positions, np.iinfo(np.int64).max)

    def seek(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after ``position``, or the sentinel if none."""
        base = term.astype(np.int64) << 32
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base + position)] - base,
            _SENTINEL_POSITION,
        )

    def matches(self, windows: _Windows, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the window indices, start positions and end positions of matches in bounded batches."""
        min_freqs = self.frequencies[windows.terms].min(axis=1)
        candidates = np.flatnonzero(min_freqs)
        for batch in slice_by_budget(
            min_freqs[candidates] * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            terms = windows.terms[candidates[batch]]
            lengths = windows.lengths[candidates[batch]]
            row, start = self._intersect(terms, lengths, slop)
            end = start
            for offset in range(terms.shape[1]):
                end = np.where(
                    offset < lengths[row], self.seek(terms[row, offset], end) + 1, end
                )
            within_slop = end - start <= lengths[row] + slop
            yield candidates[batch][row[within_slop]], start[within_slop], end[
                within_slop
            ]

    def _intersect(self, terms: np.ndarray, lengths: np.ndarray, slop: int):
        """Find candidate starts by intersecting offset-adjusted posting lists, rarest term first."""
        by_rarity = np.minimum(
            np.argsort(self.frequencies[terms], axis=1), lengths[:, None] - 1
        )
        rarest = terms[np.arange(len(terms)), by_rarity[:, 0]]
        row = np.repeat(np.arange(len(terms)), self.frequencies[rarest])
        positions = self.positions[
            ragged_range(self.firsts[rarest], self.frequencies[rarest])
        ]
        start = ((positions - by_rarity[row, 0])[:, None] - np.arange(slop + 1)).ravel()
        row = np.repeat(row, slop + 1)[start >= 0]
        start = start[start >= 0]
        for rank in range(1, terms.shape[1]):
            offset = by_rarity[row, rank]
            within_slop = (
                self.seek(terms[row, offset], start + offset) <= start + offset + slop
            )
            row, start = row[within_slop], start[within_slop]
        first_term_matches = self.seek(terms[row, 0], start) == start
        return row[first_term_matches], start[first_term_matches]


def _merge_matches(
    shard: pa.StructScalar,
    item_ids: pa.Array,
    item_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> pa.RecordBatch:
    """Drop matches that cross a document boundary and merge overlapping or adjacent ones per item."""
    doc_starts = np.append(0, np.cumsum(shard["lengths"].values.to_numpy()))
    slot = np.searchsorted(doc_starts, start, side="right") - 1
    group_key = slot * len(item_ids) + item_idx
    order = np.lexsort((start, group_key))
    order = order[(end <= doc_starts[slot + 1])[order]]
    group_key = group_key[order]
    start = start[order]
    end = end[order]

    # Offset each group past the previous one so a single running maximum works across all groups.
    group_offset = np.cumsum(np.diff(group_key, prepend=-1) > 0) << 32
    max_end = np.maximum.accumulate(np.append(0, end + group_offset))
    span_start_idx = np.flatnonzero(start + group_offset > max_end[:-1])
    slot, item_idx = np.divmod(group_key[span_start_idx], len(item_ids))
    return pa.record_batch(
        {
            "shard": pa.repeat(shard["shard"], len(span_start_idx)),
            "slot": slot.astype(np.int32),
            "item_id": item_ids.take(item_idx),
            "start": start[span_start_idx] - doc_starts[slot],
            "end": np.maximum.reduceat(end, span_start_idx) - doc_starts[slot],
            "id": shard["ids"].values.take(slot),
        }
    )
