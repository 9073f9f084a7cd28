"""Merkle manifest with a root digest for the whole dataset and an inclusion proof for each document.

Each digest is the SHA-256 of its concatenated inputs, with child digests encoded as lowercase hex. Documents form one
tree per group (language by default), and the group roots, or subroots, form a top-level tree. Given a trusted root, a
single document or language can be verified without reading the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.expressions import ColumnOrName, nested_literal, quoted
from newsloom.llm.rows import group_key
from newsloom.llm.time_forward import (
    PROOF_TYPE,
    SweepConfig,
    sweep_backward,
    sweep_forward,
)
from newsloom.workspace import materialize, materialize_steps

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's ``fields``, encoding each as ``<UTF-8 byte length>:<value>``, or as ``-`` if null."""
    values = [F.col(quoted(name)).cast("string") for name in fields]
    encoded = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_col: str = "lang",
    sweep: SweepConfig = SweepConfig(),
) -> DataFrame:
    """Return ``(doc_id, leaf, subroot, root, proof)`` for each row of ``docs``. Empty input returns no rows.

    Within each ``group_col`` value, leaves are sorted by id (nulls first), then by digest. Duplicate rows each get a
    leaf. Subroots are sorted by the group's UTF-8 bytes (nulls first). The root of a single-node tree is that node.
    Texts are hashed in full during the scan and are never shuffled. Only the columns in ``fields`` are hashed.
    """

    def build_proofs() -> DataFrame:
        digests = docs.select(
            "doc_id",
            group_key(group_col).alias("tree"),
            F.unhex(leaf_digest(fields)).alias("digest"),
        )
        digests = materialize(
            digests.withColumn("row", F.monotonically_increasing_id()), "leaves"
        )
        group_levels = sweep_forward(
            _index_nodes(digests, "doc_id", "digest", "row").drop("row"), sweep
        )
        top_levels = sweep_forward(
            _index_nodes(
                group_levels[-1].selectExpr("'' AS tree", "tree AS group", "digest"),
                "group",
            ),
            sweep,
        )

        root = top_levels[-1].select(
            "tree",
            nested_literal([], PROOF_TYPE).alias("proof"),
            _hex("digest").alias("root"),
        )
        subroots = sweep_backward(top_levels, root, sweep)
        proof_suffixes = subroots.select(
            F.col("group").alias("tree"),
            "proof",
            "root",
            _hex("digest").alias("subroot"),
        )
        leaves = sweep_backward(group_levels, proof_suffixes, sweep)
        return leaves.select(
            "doc_id", _hex("digest").alias("leaf"), "subroot", "root", "proof"
        )

    return materialize_steps(docs.sparkSession, build_proofs, "manifest")


def root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the root digest from ``leaf`` and its inclusion ``proof``."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(
            F.concat(_hex(step.left), node, _hex(step.right)), 256
        ),
    )


def proof_digest(proof: ColumnOrName) -> Column:
    """Hash all sibling digests in ``proof``, level by level and from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: _hex(F.concat(step.left, step.right))), ""
        ),
        256,
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Check a stored ``manifest`` against the current ``docs``, adding ``folded_root`` and ``verified`` to each entry.

    ``folded_root`` is the root recomputed from the entry's proof and the document with the same id, or null if that
    document is missing. Ids are compared null-safely. If several documents match, an unchanged one is preferred,
    falling back to the one with the lowest leaf digest.
    """
    current_leaves = docs.select(
        group_key("doc_id").alias("key"), leaf_digest(fields).alias("leaf")
    )
    current_leaves = materialize(current_leaves.distinct(), "offered")
    missing_leaves = (
        manifest.select(group_key("doc_id").alias("key"), "leaf")
        .distinct()
        .join(current_leaves, "leaf", "left_anti")
    )
    changed = missing_leaves.join(
        current_leaves.groupBy("key").agg(F.min("leaf").alias("now")), "key", "left"
    )
    entries = manifest.select("doc_id", "leaf", "subroot", "root", "proof")
    flagged = entries.join(
        changed.select("leaf", F.struct("now").alias("change")), "leaf", "left"
    )
    leaf = F.when(F.isnull("change"), F.col("leaf")).otherwise(F.col("change.now"))
    recomputed = flagged.select(
        *entries.columns, root_from_proof(leaf, "proof").alias("folded_root")
    )
    return recomputed.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def find_unlisted_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return ``(doc_id, leaf)`` for the rows of ``docs`` that were added or changed since ``manifest`` was built."""
    leaves = docs.select("doc_id", leaf_digest(fields).alias("leaf"))
    return leaves.join(manifest.select("leaf"), "leaf", "left_anti").select(
        leaves.columns
    )


def _hex(digests: ColumnOrName) -> Column:
    return F.lower(F.hex(digests))


def _index_nodes(nodes: DataFrame, *order_cols: str) -> DataFrame:
    """Materialize ``nodes`` with their ``index`` by ``order_cols`` within each ``tree``, and the tree's ``width``.

    Each range partition is numbered independently, so a skewed tree is spread across many tasks.
    """
    # Range boundaries are sampled, so materialize the result to give both sides of the join the same partitions.
    partitioned = materialize(
        nodes.repartitionByRange("tree", *order_cols).withColumn(
            "range", F.spark_partition_id()
        ),
        "ranges",
    )
    tree_window = Window.partitionBy("tree")
    row_count = F.col("count")
    totals = {
        "before": F.sum(row_count).over(tree_window.orderBy("range")) - row_count,
        "width": F.sum(row_count).over(tree_window),
    }
    with_offsets = partitioned.join(
        partitioned.groupBy("tree", "range").count().withColumns(totals),
        ["tree", "range"],
    )
    index = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order_cols))
        - 1
    )
    return materialize(
        with_offsets.select(*nodes.columns, "width", index.alias("index")), "nodes"
    )
