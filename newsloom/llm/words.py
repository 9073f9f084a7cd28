"""Executor-side text helpers. Size-limited Arrow batches are tokenized so each distinct word is processed once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 8 << 20
WORD_CACHE_BYTES = 64 << 20

_MAX_CHUNKS = 64
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` unless a limit is already set. A task needs many times that in memory."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
) -> Column:
    """Apply ``func`` to batches of whole texts as an Arrow UDF, treating nulls as empty strings."""
    limit_arrow_batch_size(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return func(texts.fill_null(""))

    return F.arrow_udf(process_batch, return_type)(text)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and start offsets of a string or binary array. The last offset marks the end."""
    _, offsets, data = values.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build an Arrow array without copying ``data``. This is the inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def as_strings(texts: pa.Array) -> list[str]:
    """Convert ``texts`` to a Python list. Faster than ``to_pylist`` for many short strings."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def as_lists(arrays: list[np.ndarray]) -> pa.Array:
    """Convert ``arrays`` to an Arrow list array with one list of 64-bit integers per input array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int64), *arrays])
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. The words of text ``i`` are ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` on ASCII whitespace, dropping empty tokens."""
        token_lists = pc.ascii_split_whitespace(texts)
        words = token_lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        return cls._of(
            words.filter(is_word),
            np.append(0, np.cumsum(is_word))[token_lists.offsets.to_numpy()],
        )

    @classmethod
    def cut(
        cls, texts: pa.Array, find_word_starts: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        """Split ``texts`` before each byte position returned by ``find_word_starts``, preserving every byte."""
        data, offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_word_starts(data)] = is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return cls._of(
            from_byte_buffers(data, word_offsets, pa.large_string()),
            np.searchsorted(word_offsets, offsets),
        )

    @classmethod
    def _of(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which holds one value per distinct word, over the words of each text."""
        totals = np.zeros(len(self.bounds) - 1, word_values.dtype)
        has_words = np.diff(self.bounds) > 0
        totals[has_words] = np.add.reduceat(
            word_values[self.index], self.bounds[:-1][has_words]
        )
        return totals


class WordCache:
    """Cache of per-word results shared across batches, limited to about ``max_bytes``.

    Entries are stored in two Arrow columns, which use a quarter of the memory of a dict. When full, the cache evicts
    the newer half of its entries, since frequent words tend to appear early.
    """

    def __init__(self, kind: pa.DataType, max_bytes: int = WORD_CACHE_BYTES):
        self._room = max_bytes
        self.known = pa.schema({"word": pa.large_string(), "value": kind}).empty_table()

    def values(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value of each of the distinct ``words``, passing only cache misses to ``compute``."""
        words = words.cast(pa.large_string())
        indices = pc.index_in(self.known["word"], words)
        cached_chunks = self.known["value"].filter(indices.is_valid()).chunks
        indices = indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[indices] = False
        misses = words.filter(is_miss)
        computed = compute(misses)
        self._remember(misses, computed)
        take_indices = np.empty(len(words), np.int64)
        take_indices[np.append(indices, np.flatnonzero(is_miss))] = np.arange(
            len(words)
        )
        return pa.concat_arrays([*cached_chunks, computed]).take(take_indices)

    def _remember(self, words: pa.Array, values: pa.Array) -> None:
        entries = pa.concat_tables(
            [self.known, pa.table([words, values], schema=self.known.schema)]
        )
        while len(entries) and entries.nbytes > self._room:
            entries = entries.take(np.arange(len(entries) // 2))
        self.known = (
            entries.combine_chunks()
            if entries["word"].num_chunks > _MAX_CHUNKS
            else entries
        )
