"""Compute the set of word shingles of a text as sorted 63-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from newsloom.llm.words import Words

SHINGLE_WORDS = 5

# An odd multiplier with evenly spread bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_LENGTH = 127


def shingle_sets(
    texts: pa.Array, shingle_size: int, longest_first: bool = False
) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words yields one
    shingle, and a text with no words yields none. With ``longest_first``, the top seven of the 63 bits encode the
    shingle's length instead, so that long shingles, which tend to be rare, sort first.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad the end of each text so that a short text still fills one shingle.
    n_words = np.diff(words.bounds)
    padding_offsets = np.arange(len(texts)) * (shingle_size - 1)
    positions = np.arange(len(words.index)) + np.repeat(padding_offsets, n_words)
    padded_size = len(positions) + len(texts) * (shingle_size - 1)

    def get_shifted_views(word_values: np.ndarray) -> list[np.ndarray]:
        padded = np.zeros(padded_size + shingle_size, word_values.dtype)
        padded[positions] = word_values[words.index]
        return [padded[shift : shift + padded_size] for shift in range(shingle_size)]

    hashes = np.zeros(padded_size, np.uint64)
    for shifted_hashes in get_shifted_views(word_hashes):
        hashes += shifted_hashes
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    hashes = (hashes >> np.uint64(8 if longest_first else 1)).view(np.int64)
    if longest_first:
        lengths = sum(get_shifted_views(pc.binary_length(words.distinct).to_numpy()))
        hashes |= np.maximum(_MAX_LENGTH - lengths, 0).astype(np.int64) << 56

    starts = words.bounds[:-1] + padding_offsets
    ends = starts + np.maximum(n_words - shingle_size + 1, n_words > 0)
    return [
        _distinct(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first]
