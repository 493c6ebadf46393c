"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from valuerank.operators.joins import join_dimension
from valuerank.scratch import Workspace


def find_connected_components(
    edges: DataFrame, workspace: Workspace, labels: DataFrame | None = None
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable through ``edges`` (id, other_id).

    The smallest node of each component is omitted. ``labels`` from an earlier call are treated as extra edges.
    Each iteration hooks every node to its smallest neighbour and contracts the resulting trees to their roots.
    This at least halves the number of nodes with edges every two iterations.
    """
    while True:
        if labels is not None:
            edges = relabel(
                workspace.save(relabel(edges, "id", labels)), "other_id", labels
            )
        edges = workspace.save(orient_edges(edges.filter(col("id") != col("other_id"))))
        if labels is not None and edges.isEmpty():
            return labels
        parents = edges.groupBy(col("id").alias("node")).agg(
            F.min("other_id").alias("component")
        )
        roots = _compress_paths(workspace.save(parents), workspace)
        labels = (
            roots
            if labels is None
            else workspace.save(relabel(labels, "component", roots).unionByName(roots))
        )


def orient_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        greatest("id", "other_id").alias("id"),
        least("id", "other_id").alias("other_id"),
    )


def relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their component labels, leaving unlabelled nodes unchanged."""
    joined_df = join_dimension(
        df,
        labels.select(col("node").alias(node_col), col("component").alias("_label")),
        [node_col],
        "left",
    )
    return joined_df.withColumn(node_col, coalesce("_label", node_col)).drop("_label")


def _compress_paths(forest: DataFrame, workspace: Workspace) -> DataFrame:
    """Point every node at its root by pointer jumping, which doubles the distance covered on each pass."""
    while True:
        next_forest = workspace.save(
            relabel(forest.withColumn("before", col("component")), "component", forest)
        )
        workspace.discard(forest)
        forest = next_forest
        if forest.filter(col("before") != col("component")).isEmpty():
            return forest.drop("before")
