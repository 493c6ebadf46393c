"""Deterministic k-means with multiple restarts over the full dataset.

MLlib samples its initial centres per partition, so its clusters depend on the partitioning, and it executes one
run at a time. Here all sampling is derived from a hash of each point's key, and all runs share each table scan.
Only centres and per-cluster aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from valuerank.errors import ValueRankError
from valuerank.functions.columns import number_array

NUM_RUNS = 24
MAX_ITERATIONS = 300

# A run has converged when the next iteration's fraction of reassigned points and relative cost reduction
# are both within these tolerances.
_MOVEMENT_TOLERANCE = 0.01
_COST_TOLERANCE = 0.001


class _KMeansRun(NamedTuple):
    """State of one run: the ``centres`` used to assign points and the ``means`` of the resulting clusters."""

    centres: np.ndarray
    means: np.ndarray
    empty_clusters: int = 0


def with_clusters(
    points: DataFrame, key_col: str, feature_cols: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Add each point's 0-based ``cluster`` and its Euclidean ``distance`` to the cluster mean.

    Uses the run with the lowest sum of squared distances. ``points`` is scanned many times.
    """
    vectors = points.select(
        xxhash64(key_col, lit(seed)).alias("hash"), array(*feature_cols).alias("point")
    )
    initial_runs = [
        _KMeansRun(centres, centres)
        for centres in _init_centres(vectors, k, len(feature_cols))
    ]
    active_runs = [run for run, _, _ in _run_lloyd_iteration(vectors, initial_runs)]
    converged_runs = []
    for _ in range(MAX_ITERATIONS):
        results = list(
            zip(active_runs, _run_lloyd_iteration(vectors, active_runs), strict=True)
        )
        converged_runs += [
            (run.empty_clusters, round(cost, 6), run)
            for run, (_, cost, converged) in results
            if converged
        ]
        active_runs = [
            next_run for _, (next_run, _, converged) in results if not converged
        ]
        if not active_runs:
            break
    else:
        raise ValueRankError(f"k-means has not settled after {MAX_ITERATIONS} passes.")
    *_, best_run = min(converged_runs, key=lambda result: result[:2])
    centre_dists = _distance_columns(feature_cols, best_run.centres)
    cluster = array_position(centre_dists, array_min(centre_dists)).cast("int") - 1
    distance = sqrt(_distance_columns(feature_cols, best_run.means)[col("cluster")])
    return points.withColumn("cluster", cluster).withColumn("distance", distance)


def _init_centres(vectors: DataFrame, k: int, num_dims: int) -> np.ndarray:
    """Initialize centres with k-means++, weighting each point by squared distance to its nearest chosen centre.

    Weighted sampling selects the point with the largest ratio of that distance to its own exponential variate.
    """
    centres = np.zeros((NUM_RUNS, k, num_dims))
    for index in range(k):

        def sample_candidates(
            batches: Iterator[pa.RecordBatch], chosen=centres[:, :index]
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points, variates = _matrix(batch, "point"), _matrix(batch, "variates").T
                weights = (
                    [
                        _squared_distances(points, run_centres).min(axis=0)
                        for run_centres in chosen
                    ]
                    if chosen.size
                    else 1
                )
                scores = weights / variates
                samples = list(points[scores.argmax(axis=1)])
                yield pa.record_batch(
                    {
                        "run": np.arange(len(scores)),
                        "bid": scores.max(axis=1),
                        "point": samples,
                    }
                )

        draw_ids = sequence(lit(index * NUM_RUNS + 1), lit((index + 1) * NUM_RUNS))
        variates = transform(
            draw_ids, lambda draw_id: -log(xxhash64("hash", draw_id) / 2.0**64 + 0.5)
        )
        variates_df = vectors.select("point", variates.alias("variates"))
        candidates = variates_df.mapInArrow(
            sample_candidates, "run bigint, bid double, point array<double>"
        )
        for run_index, best in (
            candidates.groupBy("run").agg(F.max(struct("bid", "point"))).collect()
        ):
            centres[run_index, index] = best.point
    return centres


def _run_lloyd_iteration(
    vectors: DataFrame, runs: Sequence[_KMeansRun]
) -> Iterator[tuple[_KMeansRun, float, bool]]:
    """Run one iteration of Lloyd's algorithm, yielding each run's next state, current cost and convergence flag."""
    k, num_dims = runs[0].means.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(runs), 4 + num_dims, k))
        for batch in batches:
            points = _matrix(batch, "point")
            for run_index, run in enumerate(runs):
                distances = _squared_distances(points, run.means)
                labels, new_labels = _squared_distances(points, run.centres).argmin(
                    axis=0
                ), distances.argmin(axis=0)
                cost = distances[labels, np.arange(len(points))]
                terms = (
                    None,
                    labels != new_labels,
                    cost,
                    cost - distances.min(axis=0),
                    *points.T,
                )
                totals[run_index] += [
                    np.bincount(new_labels, term, k) for term in terms
                ]
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    totals = np.zeros((len(runs), 4 + num_dims, k))
    partial_totals = vectors.select("point").mapInArrow(
        aggregate_partition, "cell bigint, total double"
    )
    for flat_index, total in partial_totals.groupBy("cell").sum("total").collect():
        totals.flat[flat_index] = total
    for run, (sizes, reassignments, cost, improvement, *sums) in zip(
        runs, totals, strict=True
    ):
        means = np.where(sizes > 0, sums / np.maximum(sizes, 1), run.means.T).T
        is_stable = reassignments.sum() <= _MOVEMENT_TOLERANCE * sizes.sum()
        converged = round(improvement.sum(), 12) == 0 or (
            is_stable and improvement.sum() <= _COST_TOLERANCE * cost.sum()
        )
        yield _KMeansRun(
            run.means, means, np.count_nonzero(sizes == 0)
        ), cost.sum(), converged


def _matrix(batch: pa.RecordBatch, col_name: str) -> np.ndarray:
    return batch[col_name].flatten().to_numpy().reshape(len(batch), -1)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        np.square(points[:, axis] - centres[:, axis, None])
        for axis in range(points.shape[1])
    )


def _distance_columns(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    def squared_distance_to(centre: Column) -> Column:
        return sum(
            F.pow(col(name) - centre[axis], 2) for axis, name in enumerate(feature_cols)
        )

    return array(*(squared_distance_to(number_array(centre)) for centre in centres))
