"""Encode token ids as a binary column of little-endian uint32 values that Spark can slice, concatenate and checksum."""

import os
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from newsloom.llm.vocabularies import BYTE_BPE, resolve_tokenizer_path
from newsloom.llm.words import (
    WordCache,
    Words,
    from_byte_buffers,
    apply_text_udf,
    to_byte_buffers,
)

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_WORDS_PER_CALL = 128
# The last two UTF-8 bytes of each non-ASCII whitespace character; U+3000 is the highest.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def token_ids(
    spark: SparkSession, text: Column | str, end_id: int, tokenizer: str = BYTE_BPE
) -> Column:
    """Encode the full text using a ``tokenizers`` file and append ``end_id``. Null is treated as empty text.

    No other special tokens are added, and special-token strings in the input are encoded as ordinary text.
    """
    encoder = Tokenizer.from_file(resolve_tokenizer_path(tokenizer))
    # A byte-level vocabulary represents each byte as one character.
    token_bytes = np.array(
        [
            len(encoder.id_to_token(token_id) or "")
            for token_id in range(encoder.get_vocab_size())
        ]
    )
    # Each Python worker deserializes its own copy once and fills the cache with per-word token ids.
    shared = spark.sparkContext.broadcast(
        (encoder, token_bytes, WordCache(pa.large_binary()))
    )
    end_token = F.lit(np.array(end_id, ID_TYPE).tobytes())
    return F.concat(
        apply_text_udf(spark, partial(_encode, shared), "binary", text), end_token
    )


def count_ids(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (F.octet_length(ids) / ID_BYTES).cast("bigint")


def _encode(shared: Broadcast, texts: pa.Array) -> pa.Array:
    tokenizer, token_bytes, cache = shared.value
    # Default to single-threaded tokenization, since Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _splits_at_spaces(tokenizer):
        return pa.array(
            [_encode_flat(tokenizer, [text]).tobytes() for text in texts.to_pylist()],
            pa.binary(),
        )
    words = Words.cut(texts, _word_starts)
    encoded = cache.values(
        words.distinct, partial(_encode_words, tokenizer, token_bytes)
    )
    data, offsets = to_byte_buffers(encoded.take(words.index))
    return from_byte_buffers(data, offsets[words.bounds]).cast(pa.binary())


def _encode_flat(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
    )


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether words can be encoded independently, i.e. no token spans a word and the following whitespace."""
    splitter = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_supported = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    return (
        is_supported
        and tokenizer.normalizer is None
        and all(token.special for token in added_tokens)
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and newlines after non-whitespace, and of periods and commas after a-z."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_two_bytes = data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]
    spaces = spaces[
        (data[spaces - 1] > ord(" "))
        & ~np.isin(prev_two_bytes, _WIDE_SPACE_ENDS, kind="table")
    ]
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    return np.append(
        spaces,
        punctuation[
            (data[punctuation - 1] >= ord("a")) & (data[punctuation - 1] <= ord("z"))
        ],
    )


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.Array:
    """Encode words, concatenating those that would be split apart again, since the library is slow on tiny inputs."""
    data, offsets = to_byte_buffers(words)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[_word_starts(data)] = False
    is_boundary[offsets[::_WORDS_PER_CALL]] = True
    ids = _encode_flat(
        tokenizer,
        from_byte_buffers(
            data, np.flatnonzero(is_boundary), pa.large_string()
        ).to_pylist(),
    )
    token_offsets = np.searchsorted(np.cumsum(token_bytes[ids]), offsets, side="right")
    return from_byte_buffers(ids, token_offsets * ID_BYTES)
