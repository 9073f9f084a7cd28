"""Assign shingle sets to blocks so that every similar pair shares at least one block.

A single signature tree over the whole corpus would not fit in one task, and its upper bitmaps would be saturated.
Blocking uses prefix filtering instead: under any fixed shingle order, the prefixes of similar sets overlap. Sets that
share a prefix shingle are assigned to the block of the smallest among them. Near duplicates share many such shingles,
so they are compared in a few blocks rather than once per shingle.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.operators.shaping import join_skewed_aggregate
from newsloom.workspace import materialize


def prefix_length(size: int, threshold: Fraction) -> int:
    """Return the prefix length: the most shingles a match can be missing, plus half as many as slack, plus one."""
    max_missing = int(size * (1 - threshold))
    return min(size, max_missing + 1 + max_missing // 2)


def find_candidate_ids(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ids in ``(doc_id, size, nominees)`` that may have a match, using only their prefixes (``nominees``).

    The prefix overlap of two similar sets exceeds the smaller set's slack. Most sets share far fewer prefix shingles
    than that with the entire corpus and can be pruned.
    """
    min_match_size = F.col("size") - _max_missing_shingles(F.col("size"), threshold)
    slack = F.least(
        F.shiftright(_max_missing_shingles(min_match_size, threshold), 1),
        min_match_size - 1,
    )
    shared = _filter_shared_shingles(
        sets.select("doc_id", "size", F.explode("nominees").alias("shingle"))
    )
    return (
        shared.groupBy("doc_id", "size")
        .count()
        .filter(F.col("count") > slack)
        .select("doc_id")
    )


def assign_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(block, doc_id, size)`` assignments for a materialized table of ``(doc_id, text_key, shingles)``.

    Shingles are ordered by exact document frequency, so boilerplate sorts last and only forms blocks of sets that are
    mostly boilerplate.
    """
    size, remaining = F.col("size"), F.col("left")

    def can_match(other_size: Column) -> Column:
        return (
            remaining * threshold.denominator
            >= (size + other_size - remaining) * threshold.numerator
        )

    shingles = sets.selectExpr(
        "doc_id",
        "text_key",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    reverse_window = Window.partitionBy("doc_id", "text_key").orderBy(
        F.desc("n_sets"), F.desc("shingle")
    )
    # Positional filter: two sets can overlap by at most the shingles remaining from their first shared one onwards.
    ranked = _filter_shared_shingles(shingles).withColumn(
        "left", F.row_number().over(reverse_window).cast("bigint")
    )
    prefixes = materialize(
        ranked.filter(can_match(remaining)).select("shingle", "doc_id", "size", "left"),
        "prefixes",
    )

    leader_candidates = prefixes.filter(can_match(size))
    leaders = leader_candidates.groupBy("shingle").agg(
        F.min(F.struct("size", "doc_id")).alias("leader")
    )
    members = join_skewed_aggregate(prefixes, leaders, "shingle").filter(
        can_match(F.col("leader.size"))
    )
    return members.select(
        F.col("leader.doc_id").alias("block"), "doc_id", "size"
    ).distinct()


def _max_missing_shingles(size: Column, threshold: Fraction) -> Column:
    return F.call_function(
        "div", size * (1 - threshold).numerator, F.lit((1 - threshold).denominator)
    )


def _filter_shared_shingles(shingles: DataFrame) -> DataFrame:
    """Keep rows whose ``shingle`` occurs more than once, adding its count as ``n_sets``."""
    counts = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    return join_skewed_aggregate(shingles, counts, "shingle")
