"""Connected components of a graph with integer node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from topicmill.operators.joins import lookup_join
from topicmill.sources.scratch import SizedFrame, IterationScratch, store


def connected_components(edges: DataFrame) -> SizedFrame:
    """Return ``(node, root)`` for each non-root node of ``edges (high, low)``. A component's root is its smallest node.

    Each edge must have ``high > low``. In each iteration, a node takes its smallest neighbour as its parent.
    The edge to the parent is redirected to the grandparent (pointer jumping), and every other edge to the
    parents of its endpoints. Path lengths halve, the edge count never grows, and a high-degree node's edges
    are never collected in one task. Iteration stops when every component is a star.
    """
    scratch = IterationScratch(edges.sparkSession)
    with scratch.step():
        current_edges = store(edges.distinct())
    while True:
        with scratch.step():
            parents = store(
                current_edges.frame.groupBy(col("high").alias("node")).agg(
                    F.min("low").alias("root")
                )
            )
            next_edges = store(
                _relabel_edges(current_edges.frame, parents),
                n_jumped="count_if(jumped)",
            )
        if current_edges.n_rows == parents.n_rows and not next_edges.totals["n_jumped"]:
            return parents
        current_edges = next_edges


def _relabel_edges(edges: DataFrame, parents: SizedFrame) -> DataFrame:
    joined = lookup_join(edges, parents.select(high="node", parent="root"), ["high"])
    joined = lookup_join(
        joined, parents.select(low="node", low_parent="root"), ["low"], "left"
    )
    endpoints = "IF(low = parent, high, parent), coalesce(low_parent, low)"
    relabelled = joined.selectExpr(
        f"greatest({endpoints}) AS high",
        f"least({endpoints}) AS low",
        "low_parent IS NOT NULL AS jumped",
    )
    return (
        relabelled.where("high > low")
        .groupBy("high", "low")
        .agg(bool_or("jumped").alias("jumped"))
    )
