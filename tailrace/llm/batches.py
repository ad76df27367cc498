"""Run numpy and Arrow code on a DataFrame's text column in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2**20

# Minimum size counted per row, which also caps the number of rows in a chunk.
_MIN_ROW_BYTES = 512


def sanitize_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def add_text_metrics(
    df: DataFrame,
    text_col: str,
    metrics_fn: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``metrics_fn`` computes per text, replacing any with the same names.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    result_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def measure_chunk(texts: pa.Array) -> pa.Array:
        columns = zip(metrics_fn(texts), fields, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(c, f.type) for c, f in columns], fields=fields
        )

    @arrow_udf(result_type)
    def measure_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [measure_chunk(texts[s]) for s in _slice_by_bytes(texts, chunk_bytes)]
        )

    result = measure_texts(sanitize_text(text_col))
    return df.withColumns({name: result[name] for name in result_type.names})


def split_batches(
    batches: Iterable[pa.RecordBatch],
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of at most ``chunk_bytes`` plus one text."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch[text_col], chunk_bytes):
            yield batch[row_slice]


def slice_by_budget(costs: np.ndarray, budget: int) -> list[slice]:
    """Split items into contiguous slices, each exceeding ``budget`` by at most one item."""
    chunk_ids = (np.cumsum(costs, dtype=np.int64) - costs) // budget
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(costs)])]


def _slice_by_bytes(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    # Workers are reused across tasks and would otherwise retain memory from earlier batches.
    pa.default_memory_pool().release_unused()
    sizes = pc.binary_length(texts).to_numpy()
    return slice_by_budget(np.maximum(sizes, _MIN_ROW_BYTES), chunk_bytes)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set.cast(values.type)).fill_null(-1).to_numpy()


def ragged_range(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


class ByteSet:
    """A set of byte values with vectorized membership tests."""

    def __init__(self, members: Iterable[int]):
        self._table = bytes(map(set(members).__contains__, range(256)))

    @classmethod
    def all_but(cls, excluded: bytes) -> "ByteSet":
        return cls(set(range(256)) - set(excluded))

    def mask(self, data: np.ndarray) -> np.ndarray:
        return np.frombuffer(data.tobytes().translate(self._table), bool)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the bytes of each text that are in the set."""
        data, offsets = to_byte_buffer(texts)
        return np.diff(np.searchsorted(np.flatnonzero(self.mask(data)), offsets))


NON_ASCII = bytes(range(0x80, 0x100))
NON_SPACE = ByteSet.all_but(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Tokens:
    """The flattened tokens of a batch of texts. Text i has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the tokens, returning the indices and the vocabulary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the tokens of each text for which ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))


def tokenize(
    texts: pa.Array, token_bytes: ByteSet = NON_SPACE, marks: ByteSet | None = None
) -> Tokens:
    """Split texts into maximal runs of ``token_bytes``. Each byte in ``marks`` is its own token."""
    data, offsets = to_byte_buffer(texts)
    in_token = token_bytes.mask(data)
    prev_in_token = np.append(False, in_token)
    prev_in_token[offsets] = False
    is_start = in_token & ~prev_in_token[:-1]
    if marks is not None:
        is_mark = marks.mask(data)
        in_token = in_token | is_mark
        is_start = is_start | is_mark
    token_data = data[in_token]
    token_offsets = np.append(np.flatnonzero(is_start[in_token]), len(token_data))
    values = pa.LargeStringArray.from_buffers(
        len(token_offsets) - 1, pa.py_buffer(token_offsets), pa.py_buffer(token_data)
    )
    return Tokens(values, np.searchsorted(np.flatnonzero(is_start), offsets))
