"""Pareto frontiers (skyline queries): the rows that are not dominated by any other row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from valuerank.operators.dominance import (
    POSITION,
    find_first_match,
    with_first_dominating,
)
from valuerank.operators.joins import join_dimension
from valuerank.operators.ranking import with_row_number
from valuerank.operators.selection import union_all
from valuerank.scratch import materialize
from valuerank.session import parallelism

# The final pass runs in one task if at most this many points remain after pruning; otherwise it is distributed.
MAX_POINTS_IN_ONE_TASK = 100_000


def pareto_frontier(df: DataFrame, cost: Column, x: Column, y: Column) -> DataFrame:
    """Return the non-dominated rows, minimizing ``cost`` and maximizing ``x`` and ``y``.

    Identical points do not dominate each other. A point dominated within any batch is dominated globally,
    so each task prunes locally first.
    """
    objectives = {"_cost": cost, "_x": x, "_y": y}
    scored = df.withColumns(
        {name: objective.cast("double") for name, objective in objectives.items()}
    )
    points = scored.select(*objectives)
    points = materialize(points.mapInPandas(_prune_batches, points.schema))
    if points.count() <= MAX_POINTS_IN_ONE_TASK:
        frontier = points.coalesce(1).mapInPandas(_prune_partition, points.schema)
    else:
        # In this order only earlier points can dominate, so a point is on the frontier if it is its own first match.
        ordered = with_row_number(
            points.distinct(), ["_cost", desc("_x"), desc("_y")], POSITION
        )
        matched = with_first_dominating(
            ordered, col("_x"), col("_y"), {"_first": POSITION}
        )
        frontier = matched.where(col("_first") == col(POSITION)).select(*objectives)
    return join_dimension(
        scored, materialize(frontier), list(objectives), "left_semi"
    ).select(df.columns)


def pareto_layers(df: DataFrame, cost: Column, gain: Column, depth: int) -> DataFrame:
    """Return the rows on the first ``depth`` frontiers of low ``cost`` and high ``gain``, with their ``layer``.

    Each layer is the frontier after removing the earlier layers. A point's layer within a partition never
    exceeds its global layer, so each partition is first pruned to its own ``depth`` layers.
    """
    scored = df.withColumns(
        {"_cost": cost.cast("double"), "_gain": gain.cast("double")}
    )
    partition_id = pmod(xxhash64("_cost", "_gain"), 4 * parallelism(df.sparkSession))
    points = (
        scored.select("_cost", "_gain").distinct().withColumn("_part", partition_id)
    )
    points = materialize(
        _layers_within_partitions(points, depth).select(
            "_cost", "_gain", lit(0).alias("_part")
        )
    )
    num_points = points.count()
    if num_points <= MAX_POINTS_IN_ONE_TASK:
        layers = _layers_within_partitions(points, depth)
    else:
        layers = _layers_across_partitions(
            points, depth, num_points // MAX_POINTS_IN_ONE_TASK + 1
        )
    layers = materialize(layers.select("_cost", "_gain", col("layer").cast("bigint")))
    return join_dimension(scored, layers, ["_cost", "_gain"]).select(
        *df.columns, "layer"
    )


def _prune_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ordered = batch.sort_values(
            ["_cost", "_x", "_y"], ascending=[True, False, False]
        )
        gains = (ordered["_x"], ordered["_y"])
        positions = np.arange(len(ordered))
        yield ordered[
            find_first_match(gains, gains, np.zeros_like(positions)) == positions
        ]


def _prune_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    all_batches = list(batches)
    return _prune_batches(iter([pd.concat(all_batches)] if all_batches else []))


def _exceeds_running_max(gain: Column) -> Column:
    """Return whether ``gain`` exceeds all preceding gains in its partition, in cost order. Nulls are ignored."""
    preceding_window = (
        Window.partitionBy("_part")
        .orderBy("_cost", desc("_gain"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(gain > F.max(gain).over(preceding_window), gain.isNotNull())


def _layers_within_partitions(points: DataFrame, depth: int) -> DataFrame:
    points = points.withColumn("layer", lit(None).cast("int"))
    for layer in range(1, depth + 1):
        on_frontier = _exceeds_running_max(when(isnull("layer"), col("_gain")))
        points = points.withColumn(
            "layer", when(on_frontier, layer).otherwise(col("layer"))
        )
    return points.where(isnotnull("layer"))


def _layers_across_partitions(
    points: DataFrame, depth: int, num_partitions: int
) -> DataFrame:
    """Range-partition by cost and extract one layer per pass.

    Each partition needs only the maximum gain of the preceding partitions.
    """
    partitioned = points.repartitionByRange(num_partitions, "_cost", desc("_gain"))
    remaining = materialize(partitioned.withColumn("_part", spark_partition_id()))
    layers = []
    for layer in range(1, depth + 1):
        max_gains = dict(remaining.groupBy("_part").agg(F.max("_gain")).collect())
        prefix_max = np.maximum.accumulate(
            [max_gains.get(i - 1, -np.inf) for i in range(num_partitions)]
        )
        on_frontier = _exceeds_running_max(col("_gain")) & (
            col("_gain") > lit(prefix_max)[col("_part")]
        )
        labelled = materialize(remaining.withColumn("layer", when(on_frontier, layer)))
        layers.append(labelled.where(isnotnull("layer")))
        remaining = labelled.where(isnull("layer"))
    return union_all(layers)
