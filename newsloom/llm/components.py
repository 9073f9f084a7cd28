"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from newsloom.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of the edges ``(a, b)``. A root is its component's smallest node.

    Edges are directed towards their smaller endpoint. Each iteration links a node's parents to the smallest of them,
    then shortcuts each edge by one hop (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). This halves path lengths and never adds an edge. Each iteration is written to shared storage.
    """
    parents = edges.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    while True:
        parents = materialize(parents.distinct(), "components")
        endpoints = parents.selectExpr(
            "inline(array(struct(node, root), struct(root AS node, NULL AS root)))"
        )
        nodes = (
            endpoints.groupBy("node")
            .agg(F.min("root").alias("lowest"), F.count("*").alias("n_edges"))
            .dropna()
        )
        # Converged once every non-root node has exactly one edge, which means all components are stars.
        stats = Observation()
        min_parents = materialize(
            nodes.observe(stats, F.expr("count_if(n_edges > 1) AS n")).drop("n_edges"),
            "lowest",
        )
        if parents.isEmpty() or not stats.get["n"]:
            return parents
        child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        linked = parents.join(min_parents, "node").select(
            child.alias("node"), F.col("lowest").alias("root")
        )
        with_grandparents = linked.join(
            min_parents.toDF("root", "lowest"), "root", "left"
        )
        parents = with_grandparents.select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
