"""Burrows-Wheeler transforms (BWTs) of byte shards, and BWT merging by interleave refinement.

Merging does not re-sort the suffixes. It refines an interleave of the shards' rows a few symbols at a time, reading
only the BWTs (Holt and McMillan, "Merging of multi-string BWTs with applications", 2014). The first pass that
distinguishes two adjacent rows gives their longest common prefix, or LCP (Egidi and Manzini, "Lightweight BWT and LCP
merging via the Gap algorithm", 2017).

Shards are treated as cyclic, so they need no sentinel and may contain any byte. Suffixes are sorted only to the depth
that the merge requires.
"""

from collections.abc import Sequence

import numpy as np

# A sort key must fit two ranks and a position.
MAX_SHARD_BYTES = 1 << 21

_STRIDE = 5


def transform(shard: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and BWT of ``shard``, with suffixes sorted by their first ``depth`` bytes."""
    if not 0 < len(shard) <= MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds 1 to {MAX_SHARD_BYTES} bytes")
    position_bits = max((len(shard) - 1).bit_length(), 8)
    ranks = shard.astype(np.uint64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        keys = ranks
        n_ranks = (64 - position_bits) // rank_bits
        for i in range(1, n_ranks):
            keys = keys << rank_bits | np.roll(ranks, -i * sorted_depth)
        keys = np.sort(keys << position_bits | np.arange(len(shard), dtype=np.uint64))
        suffix_array = (keys & (1 << position_bits) - 1).astype(np.intp)
        sorted_depth = sorted_depth * n_ranks
        rank_bits = position_bits
        if sorted_depth >= depth:
            return suffix_array, shard[suffix_array - 1]
        keys >>= position_bits
        ranks[suffix_array] = np.cumsum(np.append(False, keys[1:] != keys[:-1]))


def merge(
    bwts: Sequence[np.ndarray], depth: int, stride: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the concatenated ``bwts``, sorted by the first ``depth`` bytes of their suffixes.

    Also returns the LCP array, capped at ``depth``. Each pass processes ``stride`` symbols, or as many as fit in a
    sort key. LCP values below ``depth`` are rounded down to a multiple of that step size.
    """
    positions = interleave = np.arange(sum(map(len, bwts)))
    position_bits = len(positions).bit_length()
    position_mask = (1 << position_bits) - 1
    lf_tables = _build_lf_tables(
        bwts, min(stride, depth, (63 - position_bits) // 8), position_bits
    )
    is_tied = positions > 0
    lcp = np.zeros(len(positions), np.min_scalar_type(depth))
    for sorted_depth in range(0, depth, len(lf_tables)):
        step_size = min(len(lf_tables), depth - sorted_depth)
        keys = lf_tables[step_size - 1].take(interleave)
        lf_rows = keys & position_mask
        # Sort rows by their preceding symbols. Including the position in the key makes the sort stable.
        keys ^= lf_rows
        keys |= positions
        keys.sort()
        # Tag each row with the id of its group of tied suffixes.
        lf_rows |= np.cumsum(~is_tied) << position_bits
        sorted_rows = lf_rows.take(keys & position_mask)
        interleave = sorted_rows & position_mask
        # Adjacent rows stay tied if their leading symbols match (checked in the first pass) and the rest was tied.
        group_ids = (sorted_rows if sorted_depth else keys) >> position_bits
        is_tied[1:] &= group_ids[1:] == group_ids[:-1]
        lcp += is_tied * np.uint8(step_size)
    return interleave, lcp


def _build_lf_tables(
    bwts: Sequence[np.ndarray], max_steps: int, row_bits: int
) -> list[np.ndarray]:
    """Build LF-mapping tables for 1 to ``max_steps`` steps.

    Each entry packs the bytes preceding a row's suffix, with the mapped row in the lowest ``row_bits`` bits.
    """
    lf_mapping = np.empty(sum(map(len, bwts)), np.int64)
    offset = 0
    for bwt in bwts:
        lf_mapping[offset + np.argsort(bwt, kind="stable")] = np.arange(
            offset, offset + len(bwt)
        )
        offset += len(bwt)
    tables = [np.concatenate(bwts).astype(np.int64) << row_bits | lf_mapping]
    row_mask = (1 << row_bits) - 1
    for n_steps in range(1, max_steps):
        next_step = tables[0].take(tables[-1] & row_mask)
        tables.append(
            (next_step & ~row_mask) << 8 * n_steps
            | tables[-1] & ~row_mask
            | next_step & row_mask
        )
    return tables


def repeated_intervals(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged suffix array of ``data``, sharded at ``offsets``, and the start index of each interval.

    An interval contains all suffixes that share the same first ``depth`` bytes.
    """
    suffix_arrays, bwts = zip(
        *[transform(shard, depth) for shard in np.split(data, offsets[1:])]
    )
    interleave, lcp = merge(bwts, depth, _STRIDE)
    return np.concatenate(list(map(np.add, suffix_arrays, offsets)))[
        interleave
    ], np.flatnonzero(lcp < depth)
