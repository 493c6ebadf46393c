"""For each row, find the first row in a given order that dominates it (is at least as good on two metrics).

As a join, this has three inequality conditions, which Spark could only evaluate by comparing all pairs. Instead,
the ordered rows are split into chunks, and each row searches at most two: the chunk where its search starts and
the first later chunk that contains a match. The latter is found by a descending sweep over the second metric,
range-partitioned into stripes. Each stripe needs only one value per chunk from all preceding stripes.

Each row appears twice: as a *candidate*, with ``asker`` 0 and its own position as ``place``, and as a *query*,
with its own position as ``asker`` and its current search position as ``place``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lead,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from valuerank.operators.joins import join_dimension
from valuerank.operators.selection import union_all
from valuerank.scratch import materialize
from valuerank.session import parallelism, repartition_and_group

POSITION = "position"

# Rows per chunk and per stripe on large inputs.
MAX_CHUNK_ROWS = 250_000


def with_first_dominating(
    ordered_df: DataFrame,
    x: Column,
    y: Column,
    output_cols: Mapping[str, str],
    after: Column | None = None,
    strict_x: bool = False,
) -> DataFrame:
    """Add columns from the first row whose ``x`` and ``y`` are at least the current row's, or nulls if none matches.

    ``ordered_df`` must have consecutive 1-based row numbers in ``POSITION``. ``output_cols`` maps each new column
    name to a column of the matching row. Only positions greater than ``after`` match, and ``strict_x`` requires a
    strictly greater ``x``. If neither is set, a row may match itself.
    """
    num_rows = ordered_df.count()
    num_tasks = parallelism(ordered_df.sparkSession)
    # Chunks of at least sqrt(num_rows) rows keep the stripe-by-chunk table roughly within the size of the input.
    chunk_rows = (
        max(math.isqrt(num_rows), min(num_rows // (4 * num_tasks), MAX_CHUNK_ROWS)) + 1
    )
    metrics = x.cast("double").alias("x"), y.alias("y")
    start = (lit(0) if after is None else after).cast("bigint") + 1
    candidates = ordered_df.select(
        lit(0).cast("bigint").alias("asker"), col(POSITION).alias("place"), *metrics
    )
    queries = ordered_df.select(
        col(POSITION).alias("asker"), start.alias("place"), *metrics
    )

    chunk = floor(col("place") / chunk_rows)
    candidates = candidates.withColumn("chunk", chunk)
    queries = queries.withColumn("chunk", chunk)
    routed_queries = _route_queries_to_chunks(
        candidates, queries, num_rows // chunk_rows + 1, strict_x
    )
    chunk_matches = _search_chunks(
        candidates,
        queries.unionByName(materialize(routed_queries)),
        chunk_rows,
        strict_x,
    )
    first_matches = chunk_matches.groupBy(col("asker").alias(POSITION)).agg(
        F.min("place").alias("_match")
    )

    aliased_cols = (col(source).alias(name) for name, source in output_cols.items())
    matched_df = materialize(ordered_df.join(first_matches, POSITION, "left"))
    lookup_df = ordered_df.select(col(POSITION).alias("_match"), *aliased_cols)
    return join_dimension(matched_df, lookup_df, ["_match"], "left").drop("_match")


def _route_queries_to_chunks(
    candidates: DataFrame, queries: DataFrame, num_stripes: int, strict_x: bool
) -> DataFrame:
    """Route each query to the first later chunk that contains a match, dropping queries that have none."""
    sweep_df = candidates.unionByName(queries.withColumn("chunk", col("chunk") + 1))
    sweep_df = sweep_df.repartitionByRange(num_stripes, desc("y"), "asker", "place")
    sweep_df = materialize(sweep_df.withColumn("stripe", spark_partition_id()))

    # Candidates in preceding stripes already satisfy the y condition, so only each chunk's maximum x matters.
    window = Window.partitionBy("chunk").orderBy("stripe")
    stripe = col("stripe")
    prefix_maxima = (
        sweep_df.where(col("asker") == 0)
        .groupBy("chunk", "stripe", "asker")
        .agg(
            F.max("x").alias("x"), F.max("y").alias("y"), F.min("place").alias("place")
        )
        .withColumns(
            {
                "x": F.max("x").over(window),
                "until": lead(stripe, 1, num_stripes).over(window),
            }
        )
        .withColumn("stripe", explode(sequence(stripe + 1, "until")))
        .drop("until")
    )
    return _match_queries(
        union_all([sweep_df, prefix_maxima]), ["stripe"], "chunk", strict_x
    ).drop("stripe")


def _search_chunks(
    candidates: DataFrame, queries: DataFrame, chunk_rows: int, strict_x: bool
) -> DataFrame:
    """Match each query within its chunk. Hot chunks are replicated once per batch of queries to avoid skew."""
    batch_counts = materialize(
        queries.groupBy("chunk").agg(ceil(count("*") / chunk_rows).alias("batches"))
    )
    batch_ids = explode(sequence(lit(0), col("batches") - 1))
    salted_df = union_all(
        [
            join_dimension(candidates, batch_counts, ["chunk"]).withColumn(
                "batch", batch_ids
            ),
            join_dimension(queries, batch_counts, ["chunk"]).withColumn(
                "batch", pmod(xxhash64("asker"), "batches")
            ),
        ]
    )
    return _match_queries(
        salted_df.drop("batches"), ["chunk", "batch"], "place", strict_x
    )


def _match_queries(
    df: DataFrame, groups: list[str], order_col: str, strict_x: bool
) -> DataFrame:
    """Advance each query's ``order_col`` to the first matching candidate in its group, dropping unmatched queries."""

    def match_group(group: pd.DataFrame) -> pd.DataFrame:
        candidates = group[group["asker"] == 0].sort_values(order_col)
        queries = group[group["asker"] > 0]
        positions = candidates[order_col].to_numpy()
        min_x = np.nextafter(queries["x"], np.inf) if strict_x else queries["x"]
        indices = find_first_match(
            (candidates["x"], candidates["y"]),
            (min_x, queries["y"]),
            positions.searchsorted(queries[order_col]),
        )
        has_match = indices < len(candidates)
        return queries[has_match].assign(**{order_col: positions[indices[has_match]]})

    return repartition_and_group(df, *groups).applyInPandas(match_group, df.schema)


def find_first_match(
    candidates: Sequence[ArrayLike], queries: Sequence[ArrayLike], starts: np.ndarray
) -> np.ndarray:
    """Return the index of the first candidate that dominates each query, searching from the query's start index.

    Both inputs are (x, y) pairs of arrays. Unmatched queries get an index past the last candidate. The search is
    vectorized across queries and skips aligned blocks with no match, first in increasing, then decreasing size.
    """
    xs = np.sort(candidates[0])
    ys = np.sort(candidates[1])
    size, indices = len(xs), starts.copy()
    # Convert values to ranks among the candidates, ascending for x and descending for y.
    candidate_x = xs.searchsorted(candidates[0])
    query_x = xs.searchsorted(queries[0])
    candidate_y = size - ys.searchsorted(candidates[1], side="right")
    query_y = size - ys.searchsorted(queries[1])

    def skip_blocks_without_match(level: int, is_aligned: np.ndarray) -> None:
        active = np.flatnonzero(is_aligned & (indices < size))
        if active.size == 0:
            return
        # Offset the ranks by block so that a single sort and running maximum cover all blocks.
        offset = (np.arange(size) >> level) * (size + 1)
        query_offset = (indices[active] >> level) * (size + 1)
        y_order = np.argsort(offset + candidate_y)
        running_max_x = np.maximum.accumulate(
            np.concatenate([[-1], (offset + candidate_x)[y_order]])
        )
        y_cutoff = (offset + candidate_y)[y_order].searchsorted(
            query_offset + query_y[active]
        )
        indices[active[running_max_x[y_cutoff] < query_offset + query_x[active]]] += (
            1 << level
        )

    levels = range(size.bit_length() + 1)
    for level in levels:
        skip_blocks_without_match(level, indices % (2 << level) == 1 << level)
    for level in reversed(levels):
        skip_blocks_without_match(level, indices % (1 << level) == 0)
    return indices
