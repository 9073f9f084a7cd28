"""Top level of the signature trees, stored in tables: partitions large blocks into trees and prunes tree pairs.

Trees are sized so that two fit in one task. Members are sorted by their most frequent shingles, so each tree groups
similar documents and its root signature distinguishes it from most other trees. Texts are sent only to the tree pairs
that remain after pruning.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.rows import repeat_rows
from newsloom.operators.ranking import with_running_total
from newsloom.operators.shaping import (
    join_skewed_aggregate,
    union_by_name,
    with_columns_no_pushdown,
)
from newsloom.workspace import materialize

# Fixed task cost per member on top of its shingle count, measured in shingles.
_MEMBER_OVERHEAD = 64
_ROOT_BITMAP_WORDS = 1024
_PROFILE_LENGTH = 64
_TREE_KEYS = ["block", "tree"]


def assign_tree_pair_tiles(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    capacity: int,
    skip_core: bool,
) -> DataFrame:
    """Replicate each ``(block, doc_id, label)`` to every ``(row, column)`` tile that needs its ``tree``.

    A tree holds about ``capacity`` shingles from ``shingle_sets``. With ``skip_core``, the members of the ``label``
    with the highest load form a block's core. Edges within the core are redundant, so core trees are paired only with
    non-core trees.
    """
    weighted = members.select(
        "block", "doc_id", "label", (F.col("size") + _MEMBER_OVERHEAD).alias("load")
    )
    label_loads = weighted.groupBy("block", "label").agg(F.sum("load").alias("load"))
    core = F.max(F.when(F.lit(skip_core), F.struct("load", "label")))
    core_load = F.zeroifnull(core["load"])
    load_aggs = [core_load.alias("inner"), (F.sum("load") - core_load).alias("outer")]
    block_stats = (
        label_loads.groupBy("block")
        .agg(core["label"].alias("core"), *load_aggs)
        .filter("outer > 0")
    )
    flagged = materialize(
        join_skewed_aggregate(weighted, block_stats, "block").selectExpr(
            "*", "label <=> core AS in_core"
        ),
        "groves",
    )
    small_blocks = flagged.filter(F.col("outer") <= capacity)
    large_blocks = flagged.filter(F.col("outer") > capacity)
    paired = _pair_with_core(small_blocks, capacity)
    if not large_blocks.isEmpty():
        paired = union_by_name(
            paired, _pruned_pairs(large_blocks, shingle_sets, threshold, capacity)
        )
    tile_exprs = [
        "0 AS deal",
        "least(tree, partner) AS row",
        "greatest(tree, partner) AS column",
    ]
    return paired.selectExpr("block", "doc_id", "label", "tree", *tile_exprs)


def _pair_with_core(members: DataFrame, capacity: int) -> DataFrame:
    """Put all non-core members in tree 0, and pair it with itself and similarly sized hash partitions of the core."""
    in_core = F.col("in_core")
    n_partitions = F.ceil(F.col("inner") / F.greatest("outer", F.lit(capacity // 8)))
    assigned = members.withColumn(
        "tree",
        F.when(in_core, 1 + F.pmod(F.xxhash64("doc_id"), n_partitions)).otherwise(0),
    )
    return repeat_rows(
        assigned, "partner", F.when(in_core, 1).otherwise(1 + n_partitions)
    )


def _pruned_pairs(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction, capacity: int
) -> DataFrame:
    members = members.groupBy("block", "doc_id", "label", "in_core").agg(
        F.sum("load").alias("load")
    )
    shingles = members.join(shingle_sets, "doc_id").select(
        "block", "doc_id", F.explode("shingles").alias("shingle")
    )
    doc_freqs = shingles.groupBy("shingle", "block").count().filter("count > 1")
    shared_shingles = materialize(
        join_skewed_aggregate(shingles, doc_freqs, ["shingle", "block"]),
        "shared-shingles",
    )

    # Shingles from one passage share a frequency, so a member's top frequencies identify its most common passages.
    profile = F.slice(
        F.sort_array(F.collect_set("count"), asc=False), 1, _PROFILE_LENGTH
    ).alias("profile")
    profiled = members.join(
        shared_shingles.groupBy("doc_id", "block").agg(profile),
        ["doc_id", "block"],
        "left",
    )
    with_sort_key = profiled.withColumn(
        "order", F.struct("block", "in_core", "profile", "doc_id")
    ).drop("profile")
    # Core trees have odd ids.
    tree_id = F.expr(f"(total - load) DIV {capacity} * 2 + int(in_core) AS tree")
    assigned = with_running_total(with_sort_key, "load", "order", "total").select(
        "block", "doc_id", "label", tree_id
    )
    assigned = materialize(assigned, "groves")
    roots = materialize(
        _build_root_signatures(assigned, shingle_sets, shared_shingles), "roots"
    )
    return assigned.join(
        materialize(_find_candidate_tree_pairs(roots, threshold), "partners"),
        _TREE_KEYS,
    )


def _build_root_signatures(
    members: DataFrame, shingle_sets: DataFrame, shared_shingles: DataFrame
) -> DataFrame:
    """Compute each tree's root signature.

    It holds the range of set sizes, the OR of the members' hashed shingles (``bits``), and the bit position of each
    shingle present in every member (``in_all``).
    """
    size = F.size("shingles").cast("bigint")
    sizes = members.join(shingle_sets, "doc_id").groupBy(_TREE_KEYS)
    sizes = sizes.agg(
        F.min(size).alias("smallest"),
        F.max(size).alias("largest"),
        F.count("*").alias("n_sets"),
    )
    counts = (
        shared_shingles.join(members, ["doc_id", "block"])
        .groupBy("shingle", *_TREE_KEYS)
        .count()
        .join(sizes, _TREE_KEYS)
    )
    bitmap_words = counts.withColumn(
        "bit", F.pmod("shingle", 64 * _ROOT_BITMAP_WORDS).cast("int")
    )
    bitmap_words = bitmap_words.groupBy(*sizes.columns, F.expr("bit >> 6 AS word")).agg(
        F.expr("bit_or(1L << (bit % 64)) AS bits"),
        F.expr("collect_list(if(count = n_sets, bit, NULL)) AS in_all"),
    )
    sparse_bitmap = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
        "bits"
    )
    roots = bitmap_words.groupBy(sizes.columns).agg(
        sparse_bitmap, F.flatten(F.collect_list("in_all")).alias("in_all")
    )
    return roots.withColumn(
        "bits",
        F.expr(
            f"transform(sequence(0, {_ROOT_BITMAP_WORDS - 1}), at -> zeroifnull(bits[at]))"
        ),
    )


def _find_candidate_tree_pairs(roots: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(block, tree, partner)``, in both directions, for pairs whose similarity bound reaches ``threshold``."""
    a, b = F.col("a"), F.col("b")

    def overlap_upper_bound(root: Column, other: Column) -> Column:
        missing = F.filter(
            root["in_all"],
            lambda bit: F.bit_get(other["bits"][F.shiftright(bit, 6)], bit % 64) == 0,
        )
        return root["largest"] - F.size(missing)

    # Salt the self-join by splitting each block's n roots into about sqrt(n) slices.
    slice_counts = roots.groupBy("block").agg(
        F.ceil(F.sqrt(F.count("*"))).alias("n_slices")
    )
    nodes = join_skewed_aggregate(roots, slice_counts, "block").select(
        "block", "n_slices", F.struct(roots.columns).alias("a")
    )
    left = nodes.select(
        "block", F.pmod(F.xxhash64(a["tree"]), "n_slices").alias("slice"), "a"
    )
    right = repeat_rows(nodes, "slice", F.col("n_slices")).select(
        "block", "slice", a.alias("b")
    )
    pairs = left.join(right, ["block", "slice"]).filter(
        "a.tree <= b.tree AND a.tree % 2 + b.tree % 2 < 2"
    )
    pairs = with_columns_no_pushdown(
        pairs,
        most_overlap=F.least(overlap_upper_bound(a, b), overlap_upper_bound(b, a)),
    )
    min_union_size = a["smallest"] + b["smallest"] - F.col("most_overlap")
    pairs = pairs.filter(
        F.col("most_overlap") * threshold.denominator
        >= min_union_size * threshold.numerator
    )
    symmetric_pairs = (
        "array(struct(a.tree, b.tree AS partner), struct(b.tree, a.tree AS partner))"
    )
    return pairs.selectExpr("block", f"inline(array_distinct({symmetric_pairs}))")
