"""Exact k-nearest-neighbour search for low-dimensional data.

Space is partitioned into regions with roughly equal point counts. Each point's search radius is bounded using
its own region, and the point is then replicated as a query to every region within that radius.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    pandas_udf,
    sort_array,
    struct,
)

from valuerank.operators.joins import join_dimension
from valuerank.operators.selection import top_n_per_group
from valuerank.scratch import materialize
from valuerank.session import parallelism, repartition_and_group

_REGION_POINTS = 200_000
_MAX_REGIONS = 2**15
_SAMPLE_PER_REGION = 32
_CELL_POINTS = 128


def with_neighbours(
    df: DataFrame, key_col: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Add ``neighbours``: the ``k`` nearest other points as (``distance``, ``neighbour``), nearest first.

    Distance is Euclidean over the ``axes`` columns. Ties are broken by ascending ``key_col``, a unique string.
    """
    axes, k_with_self = list(axes), k + 1
    # Among points with identical coordinates, only the first k + 1 by key can be selected as neighbours.
    eligible_points = top_n_per_group(df, axes, [key_col], k_with_self)
    locations = materialize(
        eligible_points.groupBy(*axes).agg(collect_list(key_col).alias("keys"))
    )
    region_tree = _fit_regions(locations.select(*axes))

    @pandas_udf("bigint")
    def assign_region(*coordinates: pd.Series) -> pd.Series:
        return pd.Series(region_tree.containing(np.column_stack(coordinates)))

    def replicate_queries(region_pdf: pd.DataFrame) -> pd.DataFrame:
        points = region_pdf[axes].to_numpy()
        sq_radii = _squared_search_radius(points, k_with_self)
        row_idx, region_ids = region_tree.within(points, sq_radii)
        replicas = region_pdf.iloc[row_idx]
        is_local = replicas["region"].to_numpy() == region_ids
        return replicas.assign(
            keys=replicas["keys"].where(is_local, None),
            region=region_ids,
            reach=sq_radii[row_idx],
        )

    def search_region(pdf: pd.DataFrame) -> pd.DataFrame:
        local_pdf = pdf[pdf["keys"].notna()]
        query_idx, match_idx, sq_dists = _nearest_within_radius(
            pdf[axes].to_numpy(),
            pdf["reach"].to_numpy(),
            local_pdf[axes].to_numpy(),
            k_with_self,
        )
        return (
            pdf[axes]
            .iloc[query_idx]
            .assign(
                keys=local_pdf["keys"].to_numpy()[match_idx], distance=sq_dists**0.5
            )
        )

    base_schema = locations.schema.toNullable().toDDL()
    by_region = repartition_and_group(
        locations.withColumn("region", assign_region(*axes)), "region"
    )
    queries = by_region.applyInPandas(
        replicate_queries, f"{base_schema}, region bigint, reach double"
    )
    matches = repartition_and_group(queries, "region").applyInPandas(
        search_region, f"{base_schema}, distance double"
    )

    candidates = matches.select(*axes, "distance", explode("keys").alias("neighbour"))
    nearest = top_n_per_group(candidates, axes, ["distance", "neighbour"], k_with_self)
    neighbour_lists = nearest.groupBy(*axes).agg(
        sort_array(collect_list(struct("distance", "neighbour"))).alias("neighbours")
    )
    without_self = F.filter(
        "neighbours", lambda candidate: candidate["neighbour"] != col(key_col)
    )
    return join_dimension(df, materialize(neighbour_lists), axes).withColumn(
        "neighbours", F.slice(without_self, 1, k)
    )


class _KDTree:
    """A heap-indexed k-d tree that splits each node at the median of its highest-variance axis."""

    def __init__(self, sample: np.ndarray, min_leaves: int) -> None:
        self.depth = (max(min_leaves, 1) - 1).bit_length()
        self.axis, self.cut = np.zeros(2**self.depth, np.int64), np.zeros(2**self.depth)
        pending = {1: sample}
        for node in range(1, 2**self.depth):
            points = pending.pop(node)
            if len(points):
                self.axis[node] = points.var(axis=0).argmax()
                axis_values = points[:, self.axis[node]]
                median = np.median(axis_values)
                self.cut[node] = (
                    median if median < axis_values.max() else axis_values.mean()
                )
            is_right = points[:, self.axis[node]] > self.cut[node]
            pending[2 * node], pending[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )

    def containing(self, points: np.ndarray) -> np.ndarray:
        return self.within(points, np.full(len(points), -1.0))[1]

    def within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and leaf IDs for each point's own leaf and all others within its squared radius."""
        row_idx = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        sq_gaps = np.zeros(points.shape)
        for _ in range(self.depth):
            offset = points[row_idx, self.axis[nodes]] - self.cut[nodes]
            far_sq_gaps = sq_gaps.copy()
            far_sq_gaps[np.arange(len(row_idx)), self.axis[nodes]] = offset**2
            crosses = far_sq_gaps.sum(axis=1) <= sq_radii[row_idx]
            near = 2 * nodes + (offset > 0)
            row_idx = np.concatenate([row_idx, row_idx[crosses]])
            nodes = np.concatenate([near, near[crosses] ^ 1])
            sq_gaps = np.concatenate([sq_gaps, far_sq_gaps[crosses]])
        return row_idx, nodes


def _fit_regions(locations: DataFrame) -> _KDTree:
    """Build the region tree from a bounded sample. Sampling affects load balance, never the result."""
    num_rows = max(locations.count(), 1)
    num_tasks = parallelism(locations.sparkSession)
    num_regions = min(
        max(num_rows // _REGION_POINTS, 2 * num_tasks),
        num_rows // _SAMPLE_PER_REGION + 1,
        _MAX_REGIONS,
    )
    sample = locations.sample(
        min(1.0, num_regions * _SAMPLE_PER_REGION / num_rows), seed=0
    )
    return _KDTree(sample.toArrow().to_pandas().to_numpy(), num_regions)


def _cell_distances(
    queries: np.ndarray, sq_radii: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield in-range query indices, candidate indices and their squared distances for each k-d tree cell."""
    tree = _KDTree(candidates, len(candidates) // _CELL_POINTS)
    candidate_cells = tree.containing(candidates)
    candidates_by_cell = pd.Series(candidate_cells).groupby(candidate_cells).indices
    row_idx, query_cells = tree.within(queries, sq_radii)
    for cell, pair_idx in pd.Series(query_cells).groupby(query_cells).indices.items():
        if cell in candidates_by_cell:
            query_idx = row_idx[pair_idx]
            candidate_idx = candidates_by_cell[cell]
            by_axis = zip(
                queries[query_idx].T, candidates[candidate_idx].T, strict=True
            )
            yield query_idx, candidate_idx, sum(
                np.subtract.outer(a, b) ** 2 for a, b in by_axis
            )


def _nth_smallest(sq_dists: np.ndarray, n: int) -> np.ndarray:
    return (
        np.partition(sq_dists, n - 1)[:, n - 1]
        if sq_dists.shape[1] >= n
        else np.full(len(sq_dists), np.inf)
    )


def _squared_search_radius(points: np.ndarray, k: int) -> np.ndarray:
    """Return a squared radius per point that is guaranteed to cover its ``k`` nearest points, including itself."""
    sq_radii = np.empty(len(points))
    for query_idx, _, sq_dists in _cell_distances(
        points, np.full(len(points), -1.0), points
    ):
        sq_radii[query_idx] = _nth_smallest(sq_dists, k)
    return sq_radii


def _nearest_within_radius(
    queries: np.ndarray, sq_radii: np.ndarray, candidates: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return parallel arrays of query index, candidate index and squared distance.

    The result is a superset of each query's ``k`` nearest candidates within its radius.
    """
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_idx, candidate_idx, sq_dists in _cell_distances(
        queries, sq_radii, candidates
    ):
        thresholds = np.minimum(sq_radii[query_idx], _nth_smallest(sq_dists, k))
        row_idx, col_idx = np.nonzero(sq_dists <= thresholds[:, None])
        matches.append(
            (query_idx[row_idx], candidate_idx[col_idx], sq_dists[row_idx, col_idx])
        )
    return [np.concatenate(arrays) for arrays in zip(*matches, strict=True)]
