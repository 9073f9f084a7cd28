"""Exact substring deduplication: remove passages that occur in an earlier document, using merged suffix arrays.

Anchors group the text segments (stretches) that may share a window of bytes. Within a group, a Burrows-Wheeler
transform is built for each shard and the transforms are merged. In each interval of suffixes that match on a full
window, all but those from the lowest document id are duplicates (Lee et al., "Deduplicating training data makes
language models better", 2022). Matching compares raw bytes, so the result is exact.

A skewed group, where many documents share a passage, is split into parts with its leader replicated to each. Windows
that a part cannot confirm as duplicates are searched again with full windows as anchors, so that each window's leader
is its earliest occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.expressions import let
from newsloom.llm.anchors import (
    MIN_GRAM,
    PIECE_SCHEMA,
    AnchorConfig,
    slice_pieces,
    shared_stretches,
)
from newsloom.llm.bwt import MAX_SHARD_BYTES, repeated_intervals
from newsloom.llm.rows import repeat_rows, unused_column_name, text_key
from newsloom.llm.words import to_byte_buffers
from newsloom.operators.shaping import join_skewed_aggregate, union_by_name
from newsloom.session import get_shuffle_partitions
from newsloom.workspace import materialize_steps

_MAX_GRAMS = 32
_NO_DOCUMENT = np.iinfo(np.int64).max
_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Search settings. ``window`` is the minimum match length in bytes; the others affect performance only.

    Texts are split into overlapping pieces of ``piece_bytes``. Shards of about ``shard_bytes`` are merged, at least
    ``merge_bytes`` at a time, and a leader's group is split if its followers exceed ``part_bytes``.
    """

    window: int = 50
    piece_bytes: int = 8 << 10
    shard_bytes: int = 16 << 10
    merge_bytes: int = 48 << 10
    part_bytes: int = 128 << 10

    def __post_init__(self):
        if (
            self.window < MIN_GRAM
            or self.shard_bytes + self.piece_bytes + self.window > MAX_SHARD_BYTES
        ):
            raise ValueError(
                f"A window needs {MIN_GRAM} bytes, and must fit with a shard into {MAX_SHARD_BYTES}"
            )


def repeated_spans(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``(doc_id, text_key, spans)`` for the rows of ``(doc_id, text)`` that contain duplicated text.

    ``spans`` lists, in ascending order, the maximal UTF-8 byte ranges ``(start, end)`` covered by windows that also
    occur in a document with a lower id. Repeats within a document, or across rows with the same id, do not count. Rows
    with a null id are ignored.
    """
    spark = docs.sparkSession

    def run_search_pass(pieces: DataFrame, pass_index: int) -> DataFrame:
        n_grams = (
            1
            if pass_index
            else min(search.window // 3, search.window - MIN_GRAM + 1, _MAX_GRAMS)
        )
        anchor_config = AnchorConfig(
            search.window, search.window - n_grams + 1, pass_index
        )
        stretches = materialize_steps(
            spark, partial(shared_stretches, pieces, anchor_config), "stretches"
        )
        parts = (
            _split(stretches, search)
            .repartition(get_shuffle_partitions(spark), "part")
            .sortWithinPartitions("part")
        )
        return parts.mapInArrow(
            partial(_search_parts, search), f"{PIECE_SCHEMA}, end int"
        )

    def find_spans() -> DataFrame:
        pieces = _split_into_pieces(docs, search)
        repeats = []
        while not repeats or not pieces.isEmpty():
            pass_results = materialize_steps(
                spark, partial(run_search_pass, pieces, len(repeats)), "repeats"
            )
            repeats.append(pass_results.filter(F.isnull("bytes")))
            pieces = pass_results.dropna(subset="bytes").drop("end")
        return _merge_spans(union_by_name(*repeats))

    return materialize_steps(spark, find_spans, "repeated-spans")


def remove_repeated_spans(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add ``removed`` (the row's ``repeated_spans``) and ``kept`` (the remaining bytes of its text).

    A span may start or end inside a multibyte character, so ``kept`` is binary. Null text is treated as empty,
    duplicate rows get the same result, and empty input returns no rows. Texts of any length are searched in pieces and
    are only held in memory in full for slicing.
    """
    key_col = unused_column_name(docs, "text_key")
    spans = repeated_spans(docs, search).toDF("doc_id", key_col, "removed")
    joined = (
        docs.drop("removed")
        .withColumn(key_col, text_key())
        .join(spans, ["doc_id", key_col], "left")
        .drop(key_col)
    )
    removed = F.col("removed")

    def strip_spans(data: Column) -> Column:
        starts = F.array_prepend(removed["end"], 0)
        ends = F.array_append(removed["start"], F.octet_length(data))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    return joined.withColumn("removed", F.coalesce(removed, F.array())).withColumn(
        "kept", let(_text_bytes(), strip_spans)
    )


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def _split_into_pieces(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Split texts into ``PIECE_SCHEMA`` rows that overlap so that each window lies in exactly one piece."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_key(), _text_bytes().alias("bytes")
    ).dropna(subset="doc_id")
    last_start = F.octet_length("bytes") - search.window
    starts = F.explode(
        F.when(
            last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(search.piece_bytes))
        )
    )
    piece = F.substr(
        "bytes", F.col("start") + 1, F.lit(search.piece_bytes + search.window - 1)
    )
    return texts.withColumn("start", starts).select(
        "doc_id", "text_key", "start", piece.alias("bytes")
    )


def _split(stretches: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Assign each stretch a salted ``part`` key, setting ``is_final`` if that part has all its possible earlier matches."""
    leader_cols = ["leader_id", "leader_start"]
    n_parts = F.coalesce("n_parts", F.lit(1))
    followers = stretches.filter("NOT leads").groupBy(leader_cols)
    part_counts = followers.agg(
        F.ceil(F.sum(F.octet_length("bytes")) / search.part_bytes).alias("n_parts")
    )
    joined = join_skewed_aggregate(
        stretches, part_counts.filter("n_parts > 1"), leader_cols, "left"
    )
    replicated = repeat_rows(
        joined, "copy", F.when(F.col("leads"), n_parts).otherwise(1)
    )
    salt = F.when(F.col("leads"), F.col("copy")).otherwise(
        F.pmod(F.xxhash64("text_key", "start"), n_parts)
    )
    part = F.xxhash64(*leader_cols, salt)
    is_final = F.col("leads") | (n_parts == 1)
    return replicated.select(
        "doc_id",
        "text_key",
        "start",
        "bytes",
        part.alias("part"),
        is_final.alias("is_final"),
    )


def _search_parts(search: RepeatSearchConfig, batches: _Batches) -> _Batches:
    """Search complete parts for duplicates, buffering small parts so they are merged together."""
    buffered_batches = []
    buffered_bytes = 0
    current_part = None
    for batch in batches:
        start_row = 0
        sizes = pc.binary_length(batch["bytes"]).to_numpy().tolist()
        for i, part in enumerate(batch["part"].to_numpy().tolist()):
            if part != current_part and buffered_bytes >= search.merge_bytes:
                yield from _find_repeated_runs(
                    pa.Table.from_batches([*buffered_batches, batch[start_row:i]]),
                    search,
                )
                buffered_batches = []
                buffered_bytes = 0
                start_row = i
            buffered_bytes = buffered_bytes + sizes[i]
            current_part = part
        buffered_batches.append(batch[start_row:])
    if buffered_bytes:
        yield from _find_repeated_runs(pa.Table.from_batches(buffered_batches), search)


def _find_repeated_runs(stretches: pa.Table, search: RepeatSearchConfig) -> _Batches:
    """Yield runs of duplicate windows with null ``bytes``, then runs of unresolved windows with their ``bytes``."""
    doc_id = stretches["doc_id"].to_numpy()
    encoded = stretches["bytes"].combine_chunks().dictionary_encode()
    # Identical stretches have the same suffixes, so deduplicate them before the transforms, keeping the lowest doc_id.
    dict_indices = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, dict_indices, doc_id)
    data, starts = to_byte_buffers(encoded.dictionary)
    window_min_ids = _min_doc_id_per_window(data, starts, min_doc_ids, search)

    sizes = np.diff(starts)[dict_indices]
    offsets = np.append(0, np.cumsum(sizes))
    row_indices = np.repeat(np.arange(len(stretches)), sizes)
    positions = np.arange(len(row_indices)) + np.repeat(
        starts[dict_indices] - offsets[:-1], sizes
    )
    is_window_start = positions + search.window <= np.repeat(
        starts[dict_indices + 1], sizes
    )
    is_duplicate = doc_id[row_indices] > window_min_ids[positions]
    is_unresolved = ~is_duplicate & ~stretches["is_final"].to_numpy()[row_indices]

    for mask in (is_duplicate, is_unresolved):
        run_starts, run_ends = (
            np.flatnonzero(np.diff(mask & is_window_start, prepend=False))
            .reshape(-1, 2)
            .T
        )
        source_rows = row_indices[run_starts]
        lengths = run_ends - run_starts + search.window - 1
        runs = slice_pieces(
            stretches,
            source_rows,
            run_starts - offsets[source_rows],
            run_starts - offsets[source_rows] + lengths,
        )
        if mask is is_duplicate:
            runs["bytes"] = pa.nulls(len(run_starts), pa.binary())
        yield pa.record_batch(
            runs | {"end": (runs["start"] + lengths).astype(np.int32)}
        )


def _min_doc_id_per_window(
    data: np.ndarray, starts: np.ndarray, doc_id: np.ndarray, search: RepeatSearchConfig
) -> np.ndarray:
    """Return the minimum ``doc_id`` in each window's merged suffix interval; ``starts`` delimits the stretches."""
    sizes = np.diff(starts)
    is_window_start = np.arange(len(data)) + search.window <= starts[1:].repeat(sizes)
    window_doc_ids = np.where(is_window_start, doc_id.repeat(sizes), _NO_DOCUMENT)
    _, shard_start_indices = np.unique(
        starts[:-1] // search.shard_bytes, return_index=True
    )
    suffixes, intervals = repeated_intervals(
        data, starts[shard_start_indices], search.window
    )
    window_min_ids = np.empty_like(window_doc_ids)
    window_min_ids[suffixes] = np.minimum.reduceat(
        window_doc_ids[suffixes], intervals
    ).repeat(np.diff(intervals, append=len(data)))
    return window_min_ids


def _merge_spans(spans: DataFrame) -> DataFrame:
    key_cols = ["doc_id", "text_key"]
    span_window = Window.partitionBy(key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn("opens", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("opens").over(span_window)
    )
    runs = with_run_ids.groupBy(*key_cols, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy(key_cols).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
