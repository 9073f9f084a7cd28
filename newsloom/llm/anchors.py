"""Group text spans that may share a byte window, and prune those that cannot.

A window's anchor is the minimum hash of its n-grams, so identical windows have the same anchor and adjacent windows
usually do (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). A window whose anchor occurs in only one document cannot
be duplicated in another. The remaining windows are assigned to their anchor's leader: the piece with the lowest
``(doc_id, start)`` that contains it. A duplicated passage has the same leader throughout, so it is shuffled as one span.

Anchors are only used for candidate generation. A hash collision causes extra comparisons but does not affect results.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from newsloom.llm.words import from_byte_buffers, to_byte_buffers
from newsloom.session import get_shuffle_partitions
from newsloom.workspace import materialize

# A piece is a byte range, beginning at ``start``, of the text identified by ``doc_id`` and ``text_key``.
PIECE_SCHEMA = "doc_id bigint, text_key bigint, start int, bytes binary"
MIN_GRAM = 8

# Approximate number of anchors a task holds in memory at once, when either computing or counting them.
_ANCHORS_PER_BATCH = 1 << 19
# Number of bytes hashed at a time, small enough for the working set to fit in the CPU cache.
_SLICE_BYTES = 1 << 15
# An odd multiplier with evenly spread bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Anchor occurrences are shuffled as packed columns of these dtypes, storing only the low 32 bits of each anchor.
_PACKED_DTYPES = {"anchor": "<u4", "doc_id": "<i8", "start": "<i4", "is_shared": "?"}
_OCCURRENCE_SCHEMA = (
    "lot int, bucket int, anchor binary, doc_id binary, start binary, is_shared binary"
)


@dataclass(frozen=True)
class AnchorConfig:
    """Winnowing window and n-gram sizes in bytes. Longer n-grams are more selective but produce more anchors."""

    window: int
    gram: int
    seed: int = 0

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of each sliding window over ``data``."""
        hashes = _mix_hashes(
            np.ndarray(len(data) - MIN_GRAM + 1, "<u8", data, strides=1)
            + np.uint64(self.seed)
        )
        covered = MIN_GRAM
        while covered < self.gram:
            step = min(covered, self.gram - covered)
            hashes = (
                hashes[:-step] * pow(int(_HASH_MULTIPLIER), step, 1 << 64)
                + hashes[step:]
            )
            covered = covered + step
        while covered < self.window:
            step = min(covered - self.gram + 1, self.window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def runs(self, pieces: pa.ChunkedArray, n_buckets: int) -> list[np.ndarray]:
        """Return the piece index, start, exclusive end and anchor of each run of windows with the same anchor.

        The upper 32 bits of each anchor identify its bucket.
        """
        data, offsets = to_byte_buffers(pieces.combine_chunks())
        slice_bounds = np.unique(
            np.searchsorted(offsets, [*range(0, len(data), _SLICE_BYTES), len(data)])
        )
        starts, values = [], []
        for low, high in pairwise(slice_bounds):
            anchors = self.anchors(data[offsets[low] : offsets[high]])
            is_run_start = np.append(True, anchors[1:] != anchors[:-1])
            is_run_start[offsets[low:high] - offsets[low]] = True
            start_idx = np.flatnonzero(is_run_start)
            starts.append(start_idx + offsets[low])
            values.append(anchors[start_idx])
        start, anchors = np.concatenate(starts), (
            _mix_hashes(np.concatenate(values)) % (n_buckets << 32)
        ).astype(np.int64)
        piece_idx = np.searchsorted(offsets, start, side="right") - 1
        end = np.minimum(
            np.append(start[1:], len(data)), offsets[piece_idx + 1] - self.window + 1
        )
        return [
            col[start < end]
            for col in (
                piece_idx,
                start - offsets[piece_idx],
                end - offsets[piece_idx],
                anchors,
            )
        ]

    def stretches(self, batch: pa.Table, leaders: pa.Table, n_buckets: int) -> pa.Table:
        """Return the maximal spans of the pieces in ``batch`` whose anchors all map to the same leader."""
        piece_idx, start, end, anchors = self.runs(batch["bytes"], n_buckets)
        leader_idx = pc.index_in(anchors, leaders["anchor"]).fill_null(-1).to_numpy()
        piece_idx, start, end, leader_idx = (
            col[leader_idx >= 0] for col in (piece_idx, start, end, leader_idx)
        )
        leader_id, leader_start = (
            leaders[name].to_numpy()[leader_idx] for name in ("doc_id", "start")
        )
        is_start = np.ones(len(piece_idx), bool)
        is_start[1:] = (start[1:] != end[:-1]) | np.diff(
            [piece_idx, leader_id, leader_start]
        ).any(axis=0)
        end = end[np.roll(is_start, -1)] + self.window - 1
        piece_idx, start, leader_id, leader_start = (
            col[is_start] for col in (piece_idx, start, leader_id, leader_start)
        )
        is_leader = (batch["doc_id"].to_numpy()[piece_idx] == leader_id) & (
            batch["start"].to_numpy()[piece_idx] == leader_start
        )
        leader_columns = {
            "leader_id": leader_id,
            "leader_start": leader_start,
            "leads": is_leader,
        }
        return pa.table(slice_pieces(batch, piece_idx, start, end) | leader_columns)


def shared_stretches(pieces: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    """Return the spans of ``pieces`` whose anchors occur in multiple documents.

    The output has the ``PIECE_SCHEMA`` columns plus ``leader_id``, ``leader_start`` and ``leads``, which flags the
    leader's own spans. Pieces are hash-partitioned into batches (the ``lot`` column). Each batch deduplicates its
    anchors before they are shuffled to buckets for aggregation, and the shared anchors are then joined back to it.
    """
    n_partitions = get_shuffle_partitions(pieces.sparkSession)
    (n_bytes,) = pieces.agg(F.sum(F.octet_length("bytes"))).fillna(0).first()
    n_anchors = 2 * n_bytes // (anchoring.window - anchoring.gram + 2)
    n_batches = n_partitions * (n_anchors // (n_partitions * _ANCHORS_PER_BATCH) + 1)

    def group_by(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(n_partitions, key).groupBy(key)

    def extract_anchors(batch: pa.Table) -> pa.Table:
        piece_idx, _, _, anchors = anchoring.runs(batch["bytes"], n_batches)
        doc_id, start = (
            batch[name].to_numpy()[piece_idx] for name in ("doc_id", "start")
        )
        leaders, _ = _deduplicate_anchors(anchors, doc_id, start, is_shared=False)
        return _pack_occurrences(
            np.full(len(leaders), batch["lot"][0].as_py()), leaders
        )

    def find_shared(bucket: pa.Table) -> pa.Table:
        batch_ids, occurrences = _unpack_occurrences(bucket.sort_by("lot"))
        leaders, leader_idx = _deduplicate_anchors(
            *(col.to_numpy() for col in occurrences.columns)
        )
        is_shared = leaders["is_shared"].to_numpy()[leader_idx]
        return _pack_occurrences(
            batch_ids[is_shared], leaders.take(leader_idx[is_shared])
        )

    def extract_spans(batch: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        return anchoring.stretches(
            batch, _unpack_occurrences(shared_anchors)[1], n_batches
        )

    batched_df = pieces.withColumn(
        "lot", F.pmod(F.xxhash64("text_key", "start"), n_batches).cast("int")
    )
    anchors_df = group_by(batched_df, "lot").applyInArrow(
        extract_anchors, _OCCURRENCE_SCHEMA
    )
    shared_df = materialize(
        group_by(anchors_df, "bucket").applyInArrow(find_shared, _OCCURRENCE_SCHEMA),
        "shared-anchors",
        wide=True,
    )
    schema = f"{PIECE_SCHEMA}, leader_id bigint, leader_start int, leads boolean"
    return (
        group_by(batched_df, "lot")
        .cogroup(group_by(shared_df, "lot"))
        .applyInArrow(extract_spans, schema)
    )


def slice_pieces(
    pieces: pa.Table, piece_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict:
    """Return the ``PIECE_SCHEMA`` columns for the byte range ``[start, end)`` of each piece in ``piece_idx``."""
    data, offsets = to_byte_buffers(pieces["bytes"].combine_chunks())
    bounds = zip(
        (offsets[piece_idx] + start).tolist(), (offsets[piece_idx] + end).tolist()
    )
    return {
        name: pieces[name].to_numpy()[piece_idx] for name in ("doc_id", "text_key")
    } | {
        "start": (pieces["start"].to_numpy()[piece_idx] + start).astype(np.int32),
        "bytes": pa.array(
            [data[low:high].tobytes() for low, high in bounds], pa.binary()
        ),
    }


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    return hashes


def _deduplicate_anchors(
    anchors: np.ndarray,
    doc_id: np.ndarray,
    start: np.ndarray,
    is_shared: np.ndarray | bool,
) -> tuple[pa.Table, np.ndarray]:
    """Return the sorted distinct ``anchors``, each with its lowest ``(doc_id, start)``, and the inverse indices."""
    distinct, inverse = np.unique(anchors, return_inverse=True)
    min_doc_id, min_start = (
        np.full(len(distinct), np.iinfo(dtype).max, dtype)
        for dtype in (np.int64, np.int32)
    )
    np.minimum.at(min_doc_id, inverse, doc_id)
    is_later_doc = doc_id > min_doc_id[inverse]
    np.minimum.at(min_start, inverse[~is_later_doc], start[~is_later_doc])
    shared_mask = np.zeros(len(distinct), bool)
    shared_mask[inverse[is_later_doc | is_shared]] = True
    return (
        pa.table(
            {
                "anchor": distinct,
                "doc_id": min_doc_id,
                "start": min_start,
                "is_shared": shared_mask,
            }
        ),
        inverse,
    )


def _pack_occurrences(batch_ids: np.ndarray, occurrences: pa.Table) -> pa.Table:
    """Pack each run of ``occurrences`` with the same batch and bucket into one row that Spark copies as raw bytes."""
    group_keys = np.array([batch_ids, occurrences["anchor"].to_numpy() >> 32], np.int32)
    run_starts = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))

    def pack_column(values: np.ndarray) -> pa.Array:
        return from_byte_buffers(
            values, np.append(run_starts, len(batch_ids)) * values.itemsize
        ).cast(pa.binary())

    columns = {
        name: pack_column(occurrences[name].to_numpy().astype(dtype))
        for name, dtype in _PACKED_DTYPES.items()
    }
    return pa.table(
        {"lot": group_keys[0, run_starts], "bucket": group_keys[1, run_starts]}
        | columns
    )


def _unpack_occurrences(packed: pa.Table) -> tuple[np.ndarray, pa.Table]:
    sizes = pc.binary_length(packed["is_shared"]).to_numpy()
    batch_ids, bucket_ids = (
        np.repeat(packed[name].to_numpy(), sizes) for name in ("lot", "bucket")
    )
    columns = {
        name: np.frombuffer(b"".join(packed[name].to_numpy()), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    }
    columns["anchor"] = bucket_ids.astype(np.int64) << 32 | columns["anchor"]
    return batch_ids, pa.table(columns)
