"""Resolve chains of linked rows to their terminal nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull

from valuerank.operators.joins import join_dimension
from valuerank.scratch import materialize

# Enough to cover any chain whose length fits in a bigint.
_MAX_ITERATIONS = 62


def resolve_chains(edges: DataFrame, node_col: str, successor_col: str) -> DataFrame:
    """Follow ``successor_col`` to add each node's terminal node (``chain_end``) and distance to it (``hop_count``).

    Every successor must itself be a node, and a null successor ends a chain. Uses pointer jumping, so the
    number of iterations is logarithmic in the length of the longest chain.
    """
    paths = materialize(
        edges.select(
            *edges.columns,
            coalesce(successor_col, node_col).alias("chain_end"),
            isnotnull(successor_col).cast("bigint").alias("hop_count"),
        )
    )
    for iteration in range(_MAX_ITERATIONS):
        # A path with fewer than 2**iteration hops has already reached its terminal node.
        is_active = col("hop_count") == 2**iteration
        active_paths = paths.filter(is_active)
        if active_paths.isEmpty():
            return paths
        lookup_df = paths.select(
            col(node_col).alias("chain_end"),
            col("chain_end").alias("_end"),
            col("hop_count").alias("_hops"),
        )
        extended_paths = join_dimension(active_paths, lookup_df, ["chain_end"]).select(
            *edges.columns,
            col("_end").alias("chain_end"),
            (col("hop_count") + col("_hops")).alias("hop_count"),
        )
        paths = materialize(paths.filter(~is_active).unionByName(extended_paths))
    raise ValueError(f"The links in {successor_col} form a cycle.")
