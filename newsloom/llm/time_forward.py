"""Compute digests and inclusion proofs for many Merkle trees at once using time-forward processing.

Instead of looking up other nodes, each node sends its result through a priority queue keyed by the recipient's label,
and nodes are visited in label order (Chiang et al., "External-memory graph algorithms", 1995). The forward sweep
propagates digests to parents, and the backward sweep propagates proof suffixes to children.

The queue lives in external memory. Messages for the next few levels are materialized as a run, which Spark sorts by
label and partitions into blocks, each a subtree of bounded size. A task holds only one block's messages in a heap, and
messages addressed outside the block form the next run.
"""

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from newsloom.session import get_shuffle_partitions
from newsloom.workspace import materialize

# The left and right sibling digests at each level, as raw bytes, ordered from leaf to root.
PROOF_TYPE = "array<struct<left: binary, right: binary>>"

_RUN_SCHEMA = pa.schema(
    {
        "tree": pa.string(),
        "width": pa.int64(),
        "index": pa.int64(),
        "digest": pa.binary(),
    }
)


@dataclass(frozen=True)
class SweepConfig:
    """Tree and block shape. Each group of ``fan_out`` nodes (the last may be partial) gets a parent, up to one root.

    ``block_levels`` is the height of a block; it affects performance only, never the result.
    """

    fan_out: int = 8
    block_levels: int = 3

    def __post_init__(self):
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "A parent needs room for two children, and a block needs a level"
            )

    def visit(self, block: pa.Table) -> Iterator[tuple[int, int, bytes, list[bytes]]]:
        """Yield ``(level, index, digest, child digests)`` for each internal node of a block, or for a lone root."""
        width, height = block["width"][0].as_py(), 0
        while height < self.block_levels and self.fan_out**height < width:
            height += 1
        if not height:
            yield 0, 0, block["digest"][0].as_py(), []
            return
        nodes = zip(block["index"].to_pylist(), block["digest"].to_pylist())
        queue = sorted(
            (1, index // self.fan_out, index, digest) for index, digest in nodes
        )
        while queue:
            (level, index), children = queue[0][:2], []
            while queue and queue[0][:2] == (level, index):
                children.append(heapq.heappop(queue)[-1])
            digest = hashlib.sha256(b"".join(children).hex().encode()).digest()
            yield level, index, digest, children
            if level < height:
                heapq.heappush(queue, (level + 1, index // self.fan_out, index, digest))

    def visit_reversed(
        self, block: pa.Table, root_proof: list[dict]
    ) -> Iterator[list[dict]]:
        """Yield the proof of each row in ``block`` by descending index, given the proof of the block's root."""
        children_by_node = {
            (-level, -index): children
            for level, index, _, children in self.visit(block)
        }
        queue = [(*min(children_by_node), root_proof)]
        while queue:
            level, index, proof = heapq.heappop(queue)
            children = children_by_node.get((level, index), [])
            if not children:
                yield proof
            for offset in range(len(children)):
                siblings = {
                    "left": b"".join(children[:offset]),
                    "right": b"".join(children[offset + 1 :]),
                }
                heapq.heappush(
                    queue,
                    (level + 1, index * self.fan_out - offset, [siblings, *proof]),
                )


def sweep_forward(leaves: DataFrame, config: SweepConfig) -> list[DataFrame]:
    """Return the queue's runs, starting with the materialized ``leaves`` and ending with one row per root.

    Each run has ``(tree, width, index, digest)``, where ``index`` is zero-based within a level of ``width`` nodes.
    """

    def compute_block_root(block: pa.Table) -> pa.Table:
        *_, (level, index, digest, _) = config.visit(block)
        width = -(-block["width"][0].as_py() // config.fan_out**level)
        return pa.table([block["tree"][:1], [width], [index], [digest]], _RUN_SCHEMA)

    runs, (max_width,) = [leaves], leaves.agg(F.max("width")).fillna(0).first()
    while max_width > 1:
        run = runs[-1].select(_RUN_SCHEMA.names)
        runs.append(
            materialize(
                _blocks(run, config).applyInArrow(compute_block_root, run.schema), "run"
            )
        )
        max_width = -(-max_width // config.fan_out**config.block_levels)
    return runs


def sweep_backward(
    runs: list[DataFrame], root_proofs: DataFrame, config: SweepConfig
) -> DataFrame:
    """Return the leaves of ``runs``, each with its inclusion ``proof``.

    ``root_proofs`` holds the ``proof`` of each ``tree``'s root. Its other columns are propagated to all leaves.
    """
    inherited_schema = root_proofs.drop("tree").schema
    with_proofs = runs[-1].join(root_proofs, "tree")

    def propagate_proofs(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by([("index", "descending")]).drop_columns("block")
        proofs = pa.array(
            list(config.visit_reversed(block, root["proof"][0].as_py())),
            root["proof"].type,
        )
        for name in inherited_schema.names:
            block = block.append_column(
                name,
                proofs if name == "proof" else pa.repeat(root[name][0], len(block)),
            )
        return block

    for run in reversed(runs[:-1]):
        roots = _group_by_block(
            with_proofs.select(
                "tree", F.col("index").alias("block"), *inherited_schema.names
            )
        )
        schema = f"{run.schema.toNullable().toDDL()}, {inherited_schema.toNullable().toDDL()}"
        with_proofs = (
            _blocks(run, config).cogroup(roots).applyInArrow(propagate_proofs, schema)
        )
    return with_proofs


def _blocks(run: DataFrame, config: SweepConfig) -> GroupedData:
    return _group_by_block(
        run.withColumn(
            "block", F.expr(f"index DIV {config.fan_out**config.block_levels}")
        )
    )


def _group_by_block(messages: DataFrame) -> GroupedData:
    return messages.repartition(
        get_shuffle_partitions(messages.sparkSession), "tree", "block"
    ).groupBy("tree", "block")
