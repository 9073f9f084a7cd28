"""Language identification using unigram models over a fixed public vocabulary, marginalized over all segmentations.

Each language has its own probabilities for the same subword pieces. A word's likelihood is the sum over all of its
segmentations into pieces. A text's likelihood is the product over its words, which are lower-cased runs of letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.expressions import nested_literal
from newsloom.llm.lattice import BLOCK_BITS, N_BLOCKS, Lattice
from newsloom.llm.vocabularies import (
    SENTENCE_PIECES,
    load_sentence_pieces,
    build_piece_matcher,
    get_piece_scores,
)
from newsloom.llm.words import (
    WordCache,
    Words,
    as_strings,
    from_byte_buffers,
    apply_text_udf,
    to_byte_buffers,
    limit_arrow_batch_size,
)
from newsloom.operators.shaping import collect_bounded
from newsloom.session import get_shuffle_partitions
from newsloom.workspace import materialize, temporary_tables

UNDETERMINED = "und"
# Higher than the number of ISO 639-3 languages. A model takes about 100 KB per language.
MAX_LANGUAGES = 8000

_SMOOTHING = 0.05
_LATTICE_CELLS = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probs`` has shape (pieces + fallback code point blocks, languages)."""

    languages: list[str]
    log_priors: np.ndarray
    pieces: list[str]
    log_probs: np.ndarray

    def alphabet(self) -> str:
        """Return an RE2 character class matching the code point blocks seen in the training data."""
        is_used = (self.log_probs > self.log_probs.min(axis=0)).any(axis=1)
        blocks = {
            ord(letter) >> BLOCK_BITS
            for piece in compress(self.pieces, is_used)
            for letter in piece.strip()
        }
        blocks.update(np.flatnonzero(is_used[len(self.pieces) :]).tolist())
        ranges = (
            rf"\x{{{block << BLOCK_BITS:x}}}-\x{{{(block + 1 << BLOCK_BITS) - 1:x}}}"
            for block in sorted(blocks)
        )
        return f"[ {''.join(ranges)}]"

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory at ``path``."""
        models = {
            "lang": self.languages,
            "log_prior": self.log_priors,
            "log_probs": self.log_probs.T.tolist(),
        }
        spark.createDataFrame(pa.table(models)).write.parquet(f"{path}/languages")
        spark.createDataFrame(pa.table({"pieces": [self.pieces]})).write.parquet(
            f"{path}/pieces"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        languages, log_priors, log_probs = zip(
            *sorted(spark.read.parquet(f"{path}/languages").collect())
        )
        pieces = spark.read.parquet(f"{path}/pieces").first().pieces
        return cls(
            list(languages),
            np.array(log_priors),
            pieces,
            np.array(log_probs, np.float32).T.copy(),
        )


def train_language_model(
    docs: DataFrame, vocabulary: str = SENTENCE_PIECES, passes: int = 3
) -> LanguageModel:
    """Train on the full ``text`` of every row with a ``lang``, using ``passes`` iterations of expectation maximisation.

    Word counts per language are computed once. Each iteration distributes the distinct words across the executors,
    which sum the expected count of each piece over all segmentations. If no row is labelled, the model is empty.
    """
    spark = docs.sparkSession
    labelled = docs.dropna(subset="lang").selectExpr(
        "string(lang) AS lang", "coalesce(text, '') AS text"
    )
    doc_counts = dict(
        sorted(
            collect_bounded(
                labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages"
            )
        )
    )
    is_word_part = regex.compile(r" ?[\p{L}\p{M}]*").fullmatch
    pieces = [
        p
        for p in get_piece_scores(load_sentence_pieces(vocabulary))
        if is_word_part(p) and p == p.lower()
    ]

    def fit_model(counts: np.ndarray) -> LanguageModel:
        log_probs = np.log(
            (counts + _SMOOTHING) / (counts + _SMOOTHING).sum(axis=0)
        ).astype(np.float32)
        return LanguageModel(
            list(doc_counts), np.log(list(doc_counts.values())), pieces, log_probs
        )

    model = fit_model(np.zeros((len(pieces) + N_BLOCKS, len(doc_counts))))
    if not doc_counts:
        return model
    limit_arrow_batch_size(spark)
    language_index = (
        F.array_position(
            nested_literal(model.languages, "array<string>"), F.col("lang")
        )
        - 1
    )
    texts = labelled.select(language_index.alias("language"), "text")
    words = texts.mapInArrow(_count_words, "language int, word string, n long")
    with temporary_tables(spark):
        counts = words.groupBy("language", "word").agg(F.sum("n").alias("n"))
        repartitioned = counts.repartition(
            get_shuffle_partitions(spark), "word"
        ).sortWithinPartitions("language")
        words = materialize(repartitioned, "language-words")
        for _ in range(passes):
            shared = _broadcast_model(spark, model)
            expected_counts = words.mapInArrow(
                partial(_compute_expected_counts, shared),
                "piece long, language long, uses double",
            )
            totals = (
                expected_counts.groupBy("piece", "language")
                .agg(F.sum("uses").alias("uses"))
                .toArrow()
            )
            shared.destroy()
            counts = np.zeros(model.log_probs.shape)
            counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
                "uses"
            ].to_numpy()
            model = fit_model(counts)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    Words in a script not seen in training are ignored, and the score is reduced by their share of the text's letters.
    A text containing only such words scores 0.

    Ties are broken by language name. A text that is null or has no letters gets ``und`` with score 0, as does every
    text if the model is empty. Rows are scored independently. Empty input gives empty output.
    """
    return docs.drop("lang_pred", "score").select(
        "*", F.inline(F.array(_prediction_column(docs.sparkSession, model)))
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep the rows of ``docs`` whose ``identify_language`` score is at least ``min_score``.

    An empty model cannot score texts, so it only drops those that are null or have no letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        _prediction_column(docs.sparkSession, model)["score"]
        >= max(min_score, 1 / MAX_LANGUAGES)
    )


def _prediction_column(spark: SparkSession, model: LanguageModel):
    predict = partial(
        _predict,
        _broadcast_model(spark, model),
        model.languages,
        model.log_priors,
        model.alphabet(),
    )
    return apply_text_udf(spark, predict, "lang_pred string, score double", "text")


def _broadcast_model(spark: SparkSession, model: LanguageModel) -> Broadcast:
    matcher = build_piece_matcher(
        (piece, piece_id) for piece_id, piece in enumerate(model.pieces)
    )
    lengths = np.array(list(map(len, model.pieces)))
    # Each Python worker deserializes its own copy once and caches word likelihoods in the dictionary.
    return spark.sparkContext.broadcast((matcher, lengths, model.log_probs, {}))


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.between_spaces(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\s]+", " ")
    )


def _iter_lattices(
    shared: Broadcast, words: pa.Array, n_models: int
) -> Iterator[tuple[Lattice, slice]]:
    """Yield lattices of bounded size, each with the slice of ``words`` it covers."""
    matcher, lengths, *_ = shared.value
    cumulative_cells = np.cumsum(
        pc.utf8_length(words).to_numpy() + 2, dtype=np.int64
    ) * max(n_models, 8)
    starts = np.flatnonzero(
        np.diff(cumulative_cells // _LATTICE_CELLS, prepend=-1)
    ).tolist()
    for chunk in map(slice, starts, [*starts[1:], None]):
        yield Lattice(matcher, lengths, as_strings(words[chunk])), chunk


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            words = _tokenize_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            n = np.bincount(words.index, minlength=len(words.distinct))
            yield pa.record_batch(
                {
                    "language": np.full(len(n), language, np.int32),
                    "word": words.distinct,
                    "n": n,
                }
            )


def _compute_expected_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    _, _, log_probs, _ = shared.value
    counts = np.zeros(log_probs.shape)
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            lang_rows = batch.filter(pc.equal(batch["language"], language))
            for lattice, chunk in _iter_lattices(shared, lang_rows["word"], 1):
                counts[:, language] += lattice.expected_counts(
                    log_probs[:, language], lang_rows["n"].to_numpy()[chunk]
                )
    piece, language = np.nonzero(counts)
    yield pa.record_batch(
        {"piece": piece, "language": language, "uses": counts[piece, language]}
    )


def _predict(
    shared: Broadcast,
    languages: list[str],
    log_priors: np.ndarray,
    alphabet: str,
    texts: pa.Array,
) -> pa.Array:
    _, _, log_probs, worker_state = shared.value
    cache = worker_state.setdefault("likelihoods", WordCache(pa.large_binary()))
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))

    def compute_likelihoods(uncached_words: pa.Array) -> pa.Array:
        by_word = np.empty((len(uncached_words), len(languages)), np.float32)
        for lattice, chunk in _iter_lattices(shared, uncached_words, len(languages)):
            by_word[chunk] = lattice.log_likelihoods(log_probs)
        return from_byte_buffers(
            by_word.ravel(),
            np.arange(len(uncached_words) + 1) * len(languages) * by_word.itemsize,
        )

    if languages:
        words = _tokenize_words(texts)
        likelihood_bytes, _ = to_byte_buffers(
            cache.values(words.distinct, compute_likelihoods)
        )
        by_language = likelihood_bytes.view(np.float32).reshape(-1, len(languages)).T
        in_alphabet = (
            pc.match_substring_regex(words.distinct, alphabet)
            .cast(pa.float64())
            .to_numpy()
        )
        log_joint = (
            np.column_stack(
                [words.sums(column * in_alphabet) for column in by_language]
            )
            + log_priors
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions[has_letter] = np.array(languages, object)[log_joint.argmax(axis=1)][
            has_letter
        ]
        scores[has_letter] = (
            1
            / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)[
                has_letter
            ]
        )
        word_lengths = pc.utf8_length(words.distinct).to_numpy()
        scores *= words.sums(word_lengths * in_alphabet) / np.maximum(
            words.sums(word_lengths), 1
        )
    return pa.record_batch(
        {"lang_pred": pa.array(predictions, pa.string()), "score": scores}
    ).to_struct_array()
