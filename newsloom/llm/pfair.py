"""Proportionate-fair (Pfair) scheduling for any number of lanes, computed in parallel with native Spark operators.

Block ``k`` of a lane with weight ``w`` is released at slot ``floor(k / w)`` and is due before ``ceil((k + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline. After any ``t`` slots, each lane deviates from
``w * t`` by less than one block (Baruah, Cohen, Plaxton and Varvel, "Proportionate progress", 1996).

Slots are partitioned into frames and are never processed sequentially. The set of slots used by a frame's
highest-priority blocks is independent of their order and can be found with a running sum. Blocks and slots are
therefore split recursively by priority until one of each remains (Dekel and Sahni, "Binary trees and parallel
scheduling algorithms", 1983). The cost per slot is logarithmic in the number of lanes, and a task sorts only a few
rows per lane at a time.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from newsloom.llm.rows import repeat_rows
from newsloom.session import get_shuffle_partitions

_BRANCHES = 4
_MIN_FRAME_BLOCKS = 64


def whole(dividend: Column, divisor: Column | int) -> Column:
    """Divide two integers, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def release(block: Column, share: Column, period: int) -> Column:
    """Return the earliest eligible slot for ``block`` in a lane that gets ``share`` of every ``period`` slots."""
    return whole(_to_wide_decimal(block) * period, share)


def deadline(block: Column, share: Column, period: int) -> Column:
    """Return the slot before which ``block`` must be scheduled."""
    return _ceil_div(_to_wide_decimal(block + 1) * period, share)


def pfair_schedule(
    lanes: DataFrame, n_slots: int | None = None, frame_slots: int | None = None
) -> DataFrame:
    """Compute ``(slot, lane, block)`` from a materialized table of distinct ``lane`` values with an integer ``share``.

    The schedule's period is the sum of the shares. Returns one period, or its first ``n_slots`` slots. Deadline ties
    go to the lower lane. ``frame_slots`` affects performance only, never the result.
    """
    lanes = lanes.filter("share > 0").select("lane", F.col("share").cast("bigint"))
    n_lanes, period = lanes.agg(F.count("*"), F.sum("share")).fillna(1).first()
    if frame_slots is None:
        frame_slots = (
            _BRANCHES ** _depth(max(4 * n_lanes, _MIN_FRAME_BLOCKS)) - 2 * n_lanes
        )
    events = _build_events(
        _with_carryover_capacity(
            _expand_blocks_to_frames(
                lanes, period, min(n_slots or period, period), frame_slots
            )
        )
    )
    # Within a frame, a lane has at most two more blocks than its share of the slots.
    for level in reversed(range(_depth(frame_slots + 2 * n_lanes))):
        events = _narrow_rank_ranges(events, _BRANCHES**level)
    matches = events.groupBy("start", "rank").agg(
        *[F.max(name).alias(name) for name in ("slot", "lane", "block")]
    )
    return matches.dropna(subset="slot").select("slot", "lane", "block")


def _expand_blocks_to_frames(
    lanes: DataFrame, period: int, n_slots: int, frame_slots: int
) -> DataFrame:
    """Return one row for each block and each frame ``[start, end)`` in which it is eligible to run.

    ``first`` is the number of blocks in the lane that were due before that frame.
    """
    start, end, share, block = map(F.col, ("start", "end", "share", "block"))
    frames = repeat_rows(
        lanes, "frame", F.lit(-(-n_slots // frame_slots)).cast("bigint")
    )
    frames = frames.withColumn("start", F.col("frame") * frame_slots).drop("frame")
    partitioned = frames.repartition(
        get_shuffle_partitions(lanes.sparkSession), "start"
    ).withColumns(
        {
            "end": F.least(start + frame_slots, F.lit(n_slots)),
            "first": whole(_to_wide_decimal(start) * share, period),
        }
    )
    exploded = repeat_rows(
        partitioned,
        "nth",
        _ceil_div(_to_wide_decimal(end) * share, period) - F.col("first"),
    )
    slot_bounds = {
        "release": release(block, share, period),
        "deadline": deadline(block, share, period),
    }
    return exploded.withColumn("block", F.col("first") + F.col("nth")).withColumns(
        slot_bounds
    )


def _with_carryover_capacity(frame_blocks: DataFrame) -> DataFrame:
    """Add ``place`` (release order in the frame) and, for blocks released earlier, ``room`` (carryover capacity).

    The backlog at any slot is known without a schedule: blocks released minus slots elapsed. ``room`` is the minimum
    backlog between a block's release and the frame, an upper bound on the pending blocks released no later than it.
    """
    frame_window = Window.partitionBy("start")
    release_window = frame_window.orderBy("release", "lane")
    due_before = F.sum(F.when(F.col("nth") == 0, F.col("first"))).over(
        _cumulative_window(release_window, Window.unboundedFollowing)
    )
    ranked = frame_blocks.withColumns(
        {
            "place": F.row_number().over(release_window),
            "due_before": due_before,
            "next_release": F.coalesce(F.lead("release").over(release_window), "end"),
        }
    )
    backlog = F.expr(
        "if(next_release >= start, due_before + place - next_release, NULL)"
    )
    with_min_backlog = ranked.withColumn(
        "lowest",
        F.min(backlog).over(
            _cumulative_window(frame_window.orderBy(F.desc("place")), 0)
        ),
    )
    earlier_frames = _cumulative_window(
        Window.partitionBy("block", "lane").orderBy("start"), -1
    )
    return with_min_backlog.withColumn("room", F.min("lowest").over(earlier_frames))


def _build_events(frame_blocks: DataFrame) -> DataFrame:
    """Build each frame's block and slot events, sortable by ``time`` and ``tie``. Blocks get a ``rank`` by deadline.

    Whenever blocks carried over from earlier frames exceed their ``room``, one of them has already run, which is
    represented by a placeholder event with a null slot. A frame has at least as many blocks as slots, so the real slot
    events are also generated from the block rows.
    """
    frame_window = Window.partitionBy("start")
    excess = F.col("place") - F.col("room")
    has_run = excess > F.greatest(
        F.max(excess).over(_cumulative_window(frame_window.orderBy("place"), -1)),
        F.lit(0),
    )
    ranked = frame_blocks.repartition(
        get_shuffle_partitions(frame_blocks.sparkSession), "start"
    ).withColumns(
        {
            "has_run": has_run,
            "rank": F.row_number().over(frame_window.orderBy("deadline", "lane")) - 1,
        }
    )
    events = ranked.withColumn("slot", F.expr("start + place - 1")).selectExpr(
        "start",
        """stack(
            3,
            true,       true,  release, 2 * place,     rank, lane, block, NULL,
            has_run,    false, release, 2 * place + 1, 0,    NULL, NULL,  NULL,
            slot < end, false, slot,    NULL,          0,    NULL, NULL,  slot
        ) AS (occurs, is_block, time, tie, rank, lane, block, slot)""",
    )
    return events.filter("occurs").drop("occurs")


def _narrow_rank_ranges(events: DataFrame, width: int) -> DataFrame:
    """Narrow each slot's range of candidate block ranks to ``width``; a slot's ``rank`` is the range's lower bound.

    Higher-priority branches leave a slot unused if their running balance of blocks minus slots hits a new minimum there.
    """
    rank, is_block = F.col("rank"), F.col("is_block")
    nodes = events.withColumn("node", whole(rank, width * _BRANCHES))
    event_window = Window.partitionBy("start", "node").orderBy(
        "time", F.asc_nulls_last("tie")
    )
    branch = whole(rank, width) % _BRANCHES
    deltas = [
        F.when(is_block, (branch < bound).cast("int")).otherwise(-1)
        for bound in range(1, _BRANCHES)
    ]
    balances = {
        f"balance_{i}": F.sum(delta).over(_cumulative_window(event_window, 0))
        for i, delta in enumerate(deltas)
    }
    new_min_flags = [
        F.col(name)
        < F.least(F.min(name).over(_cumulative_window(event_window, -1)), F.lit(0))
        for name in balances
    ]
    skipped_branches = sum(is_new_min.cast("int") for is_new_min in new_min_flags)
    return (
        nodes.withColumns(balances)
        .withColumn("rank", rank + skipped_branches * width)
        .select(events.columns)
    )


def _cumulative_window(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def _depth(n_blocks: int) -> int:
    return 0 if n_blocks <= 1 else 1 + _depth(-(-n_blocks // _BRANCHES))


def _to_wide_decimal(value: Column) -> Column:
    """Cast ``value`` to decimal for use in products that would overflow 64 bits at a few billion rows."""
    return value.cast("decimal(19)")


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return whole(dividend + divisor - 1, divisor)
