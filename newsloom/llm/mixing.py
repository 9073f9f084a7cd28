"""Interleave sources according to target weights, using native Spark operators.

Each source's rows are shuffled, split into blocks and assigned slots from the Pfair schedule of the weights. In every
prefix of the mix, each source deviates from its target weight by less than one block. Sources and weights stay in
DataFrames, so the number of sources is not limited.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.expressions import nested_literal, quoted
from newsloom.llm.pfair import deadline, pfair_schedule, release, whole
from newsloom.llm.rows import group_key, unused_column_name, with_shuffled_rank
from newsloom.operators.shaping import union_by_name
from newsloom.sources.tables import has_table, read_table
from newsloom.workspace import materialize

log = logging.getLogger(__name__)

_INVALID_SHARE_MESSAGE = "Shares must be whole numbers, 0 or more"


@dataclass(frozen=True)
class Mixture:
    """Integer target weights: a mapping such as ``{"web": 70, None: 30}``, or a DataFrame of ``(source, share)``.

    If the DataFrame lists a source more than once, its shares are summed. All unlisted sources are pooled into one
    additional source with the share ``rest``.
    """

    shares: Mapping[str | None, int] | DataFrame
    rest: int = 0

    def __post_init__(self):
        share_values = self.shares.values() if isinstance(self.shares, Mapping) else ()
        if any(
            share < 0 or share != int(share) for share in (self.rest, *share_values)
        ):
            raise ValueError(_INVALID_SHARE_MESSAGE)

    def lanes(self, docs: DataFrame) -> DataFrame:
        """Return ``(key, lane, share, n_rows)`` for each source in ``docs``."""
        source_shares, rest, share = self.shares, int(self.rest), F.col("share")
        if isinstance(source_shares, Mapping):
            divisor = math.gcd(rest, *map(int, source_shares.values())) or 1
            entries = [
                {"source": name, "share": int(n) // divisor}
                for name, n in source_shares.items()
            ]
            rest = rest // divisor
            entries = nested_literal(
                entries, "array<struct<source: string, share: bigint>>"
            )
            source_shares = docs.sparkSession.range(1).select(F.inline(entries))
        validated_share = F.when(
            (share >= 0) & (share % 1 == 0), share.cast("bigint")
        ).otherwise(F.raise_error(_INVALID_SHARE_MESSAGE))
        key = group_key("source").alias("key")
        sources = (
            docs.groupBy(key)
            .count()
            .join(
                source_shares.groupBy(key).agg(F.sum(validated_share).alias("share")),
                "key",
                "left",
            )
        )
        lane = F.when(share.isNull(), "").otherwise(F.col("key")).alias("lane")
        return sources.select(
            "key",
            lane,
            F.coalesce(share, F.lit(rest)).alias("share"),
            F.expr("count AS n_rows"),
        )


def capped_mixture(
    docs: DataFrame, cap: float = 0.1, block_size: int = 1, min_kept: float = 0.5
) -> Mixture:
    """Compute weights for the largest mix in which no source, including null, exceeds the fraction ``cap``.

    The largest sources are downsampled to a common size, and all others keep every block. The cap is infeasible with
    fewer than ``1 / cap`` sources, or if the mix would retain less than the fraction ``min_kept`` of all blocks. In
    that case, each source is weighted by its size and no rows are dropped.
    """
    n_blocks = whole(F.count("*") + block_size - 1, block_size).alias("share")
    sizes = materialize(docs.groupBy("source").agg(n_blocks), "source-sizes")
    (total,), exact_cap = sizes.agg(F.sum("share")).fillna(0).first(), Fraction(
        str(cap)
    )
    top_sizes = [
        row.share
        for row in sizes.select("share")
        .orderBy(F.desc("share"))
        .take(math.ceil(1 / exact_cap) - 1)
    ]
    # For every n, the block limit must satisfy the cap on the total left after downsampling the n largest sources.
    max_blocks = min(
        exact_cap * (total - top_sum) // (1 - n * exact_cap)
        for n, top_sum in enumerate(accumulate(top_sizes, initial=0))
    )
    if total - sum(max(size - max_blocks, 0) for size in top_sizes) < max(
        min_kept * total, 1
    ):
        log.warning(
            "A cap of %s on each source is out of reach, so the sources keep their proportions",
            cap,
        )
        return Mixture(sizes)
    return Mixture(sizes.withColumn("share", F.least("share", F.lit(max_blocks))))


def target_mixture(
    spark: SparkSession,
    data_dir: str,
    docs: DataFrame,
    cap: float = 0.1,
    block_size: int = 1,
) -> Mixture:
    """Load ``(source, share)`` from the ``source_weights`` table in ``data_dir``, or fall back to ``capped_mixture``."""
    if has_table(spark, data_dir, "source_weights"):
        return Mixture(read_table(spark, data_dir, "source_weights"))
    return capped_mixture(docs, cap, block_size)


def mix_sources(
    docs: DataFrame, mixture: Mixture, block_size: int = 1, seed: int = 42
) -> DataFrame:
    """Add ``weight``, ``block``, ``release``, ``deadline``, ``slot`` and ``in_mix`` to ``(doc_id, source)``.

    Each source is shuffled by a seeded hash of its ids and split into blocks of ``block_size`` rows; the last block may
    be partial. The mix ends at the first slot whose source is exhausted, so ``in_mix`` rows occupy contiguous slots
    from 0. Rows past that point keep the slot they would have had.

    Empty sources are excluded and the remaining weights are renormalized. Rows of a source without a share get weight
    0 and a null slot. Rows with duplicate or null ids get adjacent ranks in nondeterministic order. Empty input
    returns no rows.
    """
    docs = docs.drop("weight", "block", "release", "deadline", "slot", "in_mix")
    key_col, lane_col, share_col, rank_col, entry_col = (
        unused_column_name(docs, name)
        for name in ("key", "lane", "share", "rank", "turn")
    )
    sources = materialize(mixture.lanes(docs), "sources")
    lanes = sources.groupBy("lane", "share").agg(
        whole(F.sum("n_rows") + block_size - 1, block_size).alias("block")
    )
    block = F.col("block")
    share = F.nullif(F.col(share_col), F.lit(0))
    # A lane's block count is also the index of its first empty block.
    first_empty_blocks = lanes.filter("share > 0").toDF(lane_col, share_col, "block")
    period, n_periods = (
        first_empty_blocks.agg(F.sum(share), F.max((block + 2) / share))
        .fillna(1)
        .first()
    )
    schedule = materialize(
        pfair_schedule(lanes, math.ceil(n_periods * period)), "turns"
    ).select(F.struct("*").alias(entry_col))

    def with_slots(blocks: DataFrame) -> DataFrame:
        # Blocks without a share never match. Use their block number as the join key to avoid null-key skew.
        entry = F.col(entry_col)
        block_in_period = F.coalesce(block % share, block)
        scheduled = blocks.join(
            schedule,
            (entry["block"] == block_in_period) & (entry["lane"] == F.col(lane_col)),
            "left",
        )
        return scheduled.withColumn(
            "slot", whole(block, share) * period + entry["slot"]
        )

    (end_slot,) = with_slots(first_empty_blocks).agg(F.min("slot")).first()
    keyed = docs.withColumn(key_col, group_key("source")).join(
        sources.drop("n_rows").toDF(key_col, lane_col, share_col), key_col
    )
    ranked = with_shuffled_rank(keyed, rank_col, lane_col, ["doc_id"], seed)
    return with_slots(
        ranked.withColumn("block", whole(F.col(rank_col), block_size))
    ).select(
        *map(quoted, docs.columns),
        (F.col(share_col) / period).alias("weight"),
        "block",
        release(block, share, period).alias("release"),
        deadline(block, share, period).alias("deadline"),
        "slot",
        F.coalesce(F.col("slot") < F.lit(end_slot), F.lit(False)).alias("in_mix"),
    )


def select_mixed_rows(
    docs: DataFrame, mixture: Mixture, block_size: int = 1, seed: int = 42
) -> DataFrame:
    """Return the rows of ``docs`` that ``mix_sources`` includes in the mix, unchanged and ordered by slot.

    Only ids and sources are scheduled, which avoids an extra shuffle of the texts. Rows with the same id and source
    are matched one-to-one with their slots.
    """
    key_cols = ("doc_id", "source")
    slots = (
        mix_sources(docs.select(*key_cols), mixture, block_size, seed)
        .filter("in_mix")
        .select(*key_cols, "slot")
    )
    combined = union_by_name(
        docs.select(*key_cols, F.struct("*").alias("row")), slots
    ).repartition(*key_cols)
    combined = combined.withColumn(
        "repeat",
        F.row_number().over(
            Window.partitionBy(*key_cols, F.isnull("slot")).orderBy("slot")
        ),
    )
    paired = combined.withColumn(
        "slot", F.max("slot").over(Window.partitionBy(*key_cols, "repeat"))
    )
    return (
        paired.filter(F.isnotnull("row") & F.isnotnull("slot"))
        .orderBy("slot", "doc_id")
        .select("row.*")
    )
