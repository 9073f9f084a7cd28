"""Count the tokens a unigram tokenizer would produce, without building tokens or back-pointers."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark import Broadcast
from pyspark.sql import DataFrame

from newsloom.llm.vocabularies import (
    SENTENCE_PIECES,
    SPACE_MARK,
    load_sentence_pieces,
    build_piece_matcher,
    get_piece_scores,
)
from newsloom.llm.words import WordCache, Words, as_strings, apply_text_udf

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, vocabulary: str = SENTENCE_PIECES) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the best-scoring segmentation of the full ``text``.

    Pieces, scores and normalisation come from the SentencePiece file ``vocabulary``, which is treated as a unigram
    model regardless of how it was trained. Null and empty texts have zero tokens. Rows are counted independently, and
    empty input produces empty output.
    """
    model = load_sentence_pieces(vocabulary)
    scores = get_piece_scores(model)
    matcher = build_piece_matcher(
        (piece, (len(piece), score)) for piece, score in scores.items()
    )
    count_fn = partial(
        _count_batch,
        # Each Python worker deserializes its own copy once and fills the cache with per-word token counts.
        docs.sparkSession.sparkContext.broadcast(
            (model, matcher, WordCache(pa.int64()))
        ),
        unknown_score=min(scores.values()) - UNKNOWN_PENALTY,
        byte_fallback=any(map(model.is_byte, range(len(model)))),
        by_word=" " in scores and not any(" " in piece.lstrip(" ") for piece in scores),
    )
    return docs.withColumn(
        "n_tokens", apply_text_udf(docs.sparkSession, count_fn, "bigint", "text")
    )


def viterbi_count(
    matcher: Automaton, text: str, unknown_score: float, byte_fallback: bool
) -> int:
    """Count the pieces on the Viterbi path through ``text``. ``matcher`` yields each piece's length and score.

    As in the reference tokenizers, a later candidate must score strictly higher, so ties go to the longer final piece.
    An out-of-vocabulary character can be consumed as unknown. With ``byte_fallback`` it counts as one token per UTF-8
    byte; otherwise consecutive unknown characters count as a single token.
    """
    best_scores = [0.0] + [-math.inf] * len(text)
    counts = [0] * len(best_scores)
    unknown_ends = set()

    def consume_unknown(first: int, last: int) -> None:
        for end in range(first, last + 1):
            if best_scores[end - 1] + unknown_score > best_scores[end]:
                best_scores[end] = best_scores[end - 1] + unknown_score
                n_added = (
                    len(text[end - 1].encode())
                    if byte_fallback
                    else end - 1 not in unknown_ends
                )
                counts[end] = counts[end - 1] + n_added
                unknown_ends.add(end)

    finalized_end = 0
    for last, (length, score) in matcher.iter(text):
        if finalized_end < last:
            consume_unknown(finalized_end + 1, last)
        end = last + 1
        score += best_scores[end - length]
        if score > best_scores[end]:
            best_scores[end], counts[end] = score, counts[end - length] + 1
        finalized_end = end if length == 1 else last
    consume_unknown(finalized_end + 1, len(text))
    return counts[-1]


def _count_batch(
    shared: Broadcast,
    texts: pa.Array,
    unknown_score: float,
    byte_fallback: bool,
    by_word: bool,
) -> pa.Array:
    model, matcher, cache = shared.value
    normalized = pa.array(
        [model.normalize(text).replace(SPACE_MARK, " ") for text in texts.to_pylist()],
        pa.string(),
    )
    # If no piece spans a word and the following space, every path splits there, so words can be counted independently.
    words = Words.cut(normalized, _word_starts if by_word else lambda _: [])
    count_fn = partial(
        viterbi_count, matcher, unknown_score=unknown_score, byte_fallback=byte_fallback
    )
    counts = cache.values(
        words.distinct,
        lambda uncached: pa.array(map(count_fn, as_strings(uncached)), pa.int64()),
    )
    return pa.array(words.sums(counts.to_numpy()))


def _word_starts(data: np.ndarray) -> np.ndarray:
    is_space = data == ord(" ")
    return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
