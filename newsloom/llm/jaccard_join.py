"""Exact Jaccard similarity self-join on document word shingles, using signature trees.

Documents with identical shingle sets form an equivalence class, and only its lowest id is searched. Candidates are
grouped into blocks, blocks are split into tiles of bounded size, and a dual-tree traversal finds the matching pairs in
each tile. Tiles whose tree roots rule out a match are pruned before any text is shuffled to them. Shingles are compared
by their length and a 56-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.blocking import assign_blocks, prefix_length, find_candidate_ids
from newsloom.llm.components import connected_components
from newsloom.llm.groves import assign_tree_pair_tiles
from newsloom.llm.rows import keep_selected_rows, text_key
from newsloom.llm.shingles import SHINGLE_WORDS, shingle_sets
from newsloom.llm.signature_tree import Traversal, build_tree, make_leaves
from newsloom.llm.words import as_lists, apply_text_udf
from newsloom.operators.shaping import add_pushdown_barrier, join_skewed_aggregate
from newsloom.session import get_shuffle_partitions
from newsloom.workspace import materialize, materialize_steps

# A document counts as one towards the tree size, plus one for each multiple of this many shingles.
_SHINGLES_PER_WEIGHT = 4096
_LINKS_PER_BATCH = 50_000
_TILE_KEYS = ["block", "deal", "row", "column"]
_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: documents match if the Jaccard similarity of their ``width``-word shingles reaches ``threshold``.

    Each block is first searched in trees of ``tree_size`` documents. Unresolved pairs are then searched in groups of
    ``grove_shingles`` shingles. These two settings affect performance only, never the result.
    """

    width: int = SHINGLE_WORDS
    threshold: float = 0.8
    tree_size: int = 256
    grove_shingles: int = 1 << 20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def similar_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``(doc_id, n_shingles, component_id, class_id, text_key)`` per input row.

    ``docs`` needs ``doc_id`` and ``text``. ``component_id`` is the lowest id in the connected component, and
    ``class_id`` is the lowest id with an identical shingle set. Null, empty or blank texts have no shingles and never
    match. Rows with a null id never match either, and get null for both ids. Rows that share an id are treated as one
    document with the matches of all their texts. Texts are never truncated. Empty input gives empty output.
    """

    def build_groups() -> DataFrame:
        documents, members, texts = _prepare(docs, similarity)
        roots = connected_components(
            _find_links(
                _assign_initial_tiles(members), texts, similarity, spanning=True
            )
        )
        large_blocks = members.filter("n_trees > 1").join(
            roots.toDF("doc_id", "root"), "doc_id", "left"
        )
        labelled = materialize(
            large_blocks.withColumn("label", F.coalesce("root", "doc_id")),
            "large-blocks",
        )
        tiles = assign_tree_pair_tiles(
            labelled, texts, similarity.ratio, similarity.grove_shingles, skip_core=True
        )
        extra_links = materialize(
            _find_links(tiles, texts, similarity, spanning=True), "links"
        )
        if not extra_links.isEmpty():
            roots = connected_components(extra_links.select("a", "b").union(roots))
        joined = documents.join(roots.toDF("class_id", "root"), "class_id", "left")
        component_id = F.coalesce("root", "class_id").alias("component_id")
        return joined.select(
            "doc_id", "n_shingles", component_id, "class_id", "text_key"
        )

    return materialize_steps(docs.sparkSession, build_groups, "similar-groups")


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of classes as ``(a, b, similarity)`` with ``a < b``, and each row's ``class_id``.

    Edge cases are handled as in ``similar_groups``. The number of pairs is quadratic in the size of a near-duplicate
    group. If only the groups are needed, ``similar_groups`` finds them in roughly linear time.
    """
    documents, members, texts = _prepare(docs, similarity)
    labelled = members.withColumn("label", F.col("doc_id"))
    tiles = assign_tree_pair_tiles(
        labelled, texts, similarity.ratio, similarity.grove_shingles, skip_core=False
    )
    links = _find_links(tiles, texts, similarity, spanning=False).filter("a != b")
    return (
        links.groupBy("a", "b").agg(F.max("similarity").alias("similarity")),
        documents,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the lowest id in their near-duplicate group or a null id. Repeated rows are kept once."""
    return keep_selected_rows(
        docs, similar_groups(docs, similarity).filter("doc_id <=> component_id")
    )


def _prepare(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's class, ``(block, doc_id, weight, n_trees)`` for candidate classes, and the candidate texts."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", text_key())
    documents = materialize_steps(
        spark, partial(_assign_equivalence_classes, docs, similarity), "classes"
    )
    # Search an id if it is a class representative or if its rows belong to multiple classes.
    is_searched = F.expr(
        "max(class_id) = doc_id OR min(class_id) < max(class_id)"
    ).alias("is_searched")
    search_ids = (
        documents.filter("may_link")
        .groupBy("doc_id")
        .agg(is_searched)
        .filter("is_searched")
    )
    candidates = docs.join(search_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text_key"]
    )
    shingles = apply_text_udf(
        spark,
        lambda batch: as_lists(_build_shingle_sets(similarity, batch)),
        "array<bigint>",
        "text",
    )
    texts = materialize_steps(
        spark, lambda: candidates.withColumn("shingles", shingles), "texts"
    )
    members = materialize_steps(
        spark, partial(_assign_blocks_with_sizes, texts, similarity), "blocks"
    )
    return (
        documents.drop("may_link"),
        members,
        texts.select("doc_id", "text", "shingles"),
    )


def _assign_equivalence_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    summary_schema = "size bigint, set_digest binary, nominees array<bigint>"
    summary = apply_text_udf(
        docs.sparkSession, partial(_summarize, similarity), summary_schema, "text"
    )
    sets = materialize(
        docs.select("doc_id", "text_key", F.inline(F.array(summary))), "shingle-sets"
    )
    can_link = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    classes = (
        sets.filter(can_link)
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("class_id"))
    )
    candidates = (
        find_candidate_ids(sets.filter(can_link), similarity.ratio)
        .distinct()
        .withColumn("may_link", F.lit(True))
    )
    class_id = (
        F.when(can_link, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id")
    )
    joined = join_skewed_aggregate(sets, classes, "set_digest", "left").join(
        candidates, "doc_id", "left"
    )
    return joined.select(
        "doc_id", F.col("size").alias("n_shingles"), class_id, "text_key", "may_link"
    )


def _assign_blocks_with_sizes(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    weight = 1 + F.floor(F.col("size") / _SHINGLES_PER_WEIGHT)
    blocks = add_pushdown_barrier(assign_blocks(texts, similarity.ratio)).withColumn(
        "weight", weight
    )
    totals = blocks.groupBy("block").agg(
        F.count("*").alias("n"), F.sum("weight").alias("total")
    )
    sizes = totals.filter("n > 1").select(
        "block", F.ceil(F.col("total") / similarity.tree_size).alias("n_trees")
    )
    return join_skewed_aggregate(blocks, sizes, "block")


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Use one tile per small block; hash-partition large blocks into trees twice so dense groups end up connected."""
    replicated = members.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("n_trees", F.lit(2))))
    )
    tree = F.pmod(F.xxhash64("block", "deal", "doc_id"), "n_trees")
    return replicated.withColumns(
        {"row": tree, "column": tree, "tree": tree, "label": F.col("doc_id")}
    )


def _find_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    rows = tiles.join(texts, "doc_id").select(*_TILE_KEYS, "tree", "label", "text")
    grouped = rows.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS)
    return grouped.mapInArrow(
        partial(_search_tiles, similarity, spanning),
        "a bigint, b bigint, similarity double",
    )


def _build_shingle_sets(similarity: SimilarityConfig, texts: pa.Array) -> list:
    return shingle_sets(texts.fill_null(""), similarity.width, longest_first=True)


def _summarize(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    sets = _build_shingle_sets(similarity, texts)
    threshold = similarity.ratio
    columns = {
        "size": pa.array(map(len, sets), pa.int64()),
        "set_digest": pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            pa.binary(),
        ),
        "nominees": as_lists(
            [shingles[: prefix_length(len(shingles), threshold)] for shingles in sets]
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _search_tiles(
    similarity: SimilarityConfig, spanning: bool, batches: _Batches
) -> _Batches:
    threshold = similarity.ratio

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            *tile, tree, label = (
                batch[name].to_numpy().tolist()
                for name in (*_TILE_KEYS, "tree", "label")
            )
            yield from (
                row
                for row in zip(
                    zip(*tile),
                    tree,
                    label,
                    _build_shingle_sets(similarity, batch["text"]),
                )
                if len(row[3])
            )

    def iter_links() -> Iterator[tuple]:
        for (*_, row, column), members in groupby(iter_rows(), itemgetter(0)):
            _, trees, labels, sets = zip(*members)
            if {row, column} - set(trees):
                continue
            leaves, traversal = make_leaves(labels, sets), Traversal(
                threshold, spanning
            )
            roots = [
                build_tree([leaf for leaf, tree in zip(leaves, trees) if tree == side])
                for side in {row, column}
            ]
            matches = (
                traversal.within(*roots) if row == column else traversal.between(*roots)
            )
            pairs = [
                (
                    *sorted((a.label, b.label)),
                    overlap / (a.largest + b.largest - overlap),
                )
                for a, b, overlap in matches
            ]
            # Star edges to the lowest label give the same components as the matched pairs, with shorter paths.
            star_edges = (
                (traversal.lowest(label), label, None) for label in set(labels)
            )
            yield from (
                (edge for edge in star_edges if edge[0] != edge[1])
                if spanning
                else pairs
            )

    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})
    links = iter_links()
    while chunk := list(islice(links, _LINKS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema)
