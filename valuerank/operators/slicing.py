"""Range partitioning of a numeric column into slices, so that order-dependent work can run in parallel."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx, when

from valuerank.functions.columns import number_array
from valuerank.session import estimate_size_in_bytes, limit_partitions, parallelism

SLICE = "_slice"
ALL_TIES = "_all_ties"

_CUTS_PER_TASK = 4
_MAX_CUTS = 16_384

# Larger inputs are sampled before their cut points are estimated.
MAX_UNSAMPLED_BYTES = 2**28
_SAMPLE_PER_CUT = 200


def estimate_quantiles(df: DataFrame, value: Column, num_quantiles: int) -> list[float]:
    """Return observed values at evenly spaced quantiles, with relative error at most ``1 / (4 * num_quantiles)``."""
    probabilities = number_array(i / num_quantiles for i in range(1, num_quantiles + 1))
    return (
        limit_partitions(df)
        .agg(percentile_approx(value, probabilities, 4 * num_quantiles))
        .first()[0]
        or []
    )


def cut_points(df: DataFrame, value: Column, slices: int | None = None) -> list[float]:
    """Return boundaries for slices that each fit in one task. They affect load balance, never the result."""
    slices = min(slices or _CUTS_PER_TASK * parallelism(df.sparkSession), _MAX_CUTS)
    return sorted(
        {
            cut + 0.0
            for cut in estimate_partition_bounds(df, value, slices)
            if math.isfinite(cut)
        }
    )


def estimate_partition_bounds(
    df: DataFrame, value: Column, num_quantiles: int
) -> list[float]:
    """Estimate quantiles accurately enough to balance partitions, sampling the input if it is large."""
    if estimate_size_in_bytes(df) > MAX_UNSAMPLED_BYTES:
        df = df.sample(
            min(1.0, num_quantiles * _SAMPLE_PER_CUT / max(df.count(), 1)), seed=0
        )
    return estimate_quantiles(df, value, num_quantiles)


def with_slice(df: DataFrame, value: str, cuts: Sequence[float]) -> DataFrame:
    """Add ``SLICE``, a 0-based slice ID that is non-decreasing in ``value``. Nulls go in the last slice.

    Each cut point gets its own slice. A value too frequent for one task is always a cut point, so every slice
    is either small or holds a single value. ``ALL_TIES`` flags the single-value slices.
    """
    bounds = sorted({*cuts, *(math.nextafter(cut, math.inf) for cut in cuts)})
    is_single_value = (
        number_array([0, *np.isin(bounds, cuts).astype(int).tolist(), 1], "int")[
            col(SLICE)
        ]
        == 1
    )
    sliced = with_interval(df, col(value), bounds, SLICE).fillna(
        {SLICE: len(bounds) + 1}
    )
    return sliced.withColumn(ALL_TIES, is_single_value)


def with_interval(
    df: DataFrame, value: Column, bounds: Sequence[float], name: str
) -> DataFrame:
    """Add a bucket index: the number of ``bounds`` less than or equal to ``value``.

    ``bounds`` must be finite and strictly increasing.
    """
    if not bounds:
        return df.withColumn(name, when(value.isNotNull(), 0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf],
        inputCol="_searched",
        outputCol="_interval",
    )
    # Adding zero normalizes -0.0 to 0.0; the binary search would otherwise treat them as different values.
    bucketed = bucketizer.transform(df.withColumn("_searched", value + 0.0))
    return bucketed.select(*df.columns, col("_interval").cast("int").alias(name))
