"""Combine the four benchmarks into one capability index using principal component analysis (PCA)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_divide

from valuerank.functions.numbers import weighted_sum
from valuerank.operators.moments import compute_moments
from valuerank.plans.metrics import benchmark_profiles
from valuerank.schema import BENCHMARK_NAMES
from valuerank.scratch import materialize
from valuerank.sources.tables import read_table


def compute_capability_index(benchmarks: DataFrame) -> DataFrame:
    """Score each model with all benchmarks as 100 + 10 * the first principal component of its standardized means.

    ``explained_share`` is that component's explained variance ratio. Returns no rows if the total variance is zero.
    """
    profiles = materialize(benchmark_profiles(benchmarks).dropna())
    moments = compute_moments(profiles, BENCHMARK_NAMES)
    variances, components = np.linalg.eigh(moments.correlation)
    weights = components[:, -1] if components[:, -1].sum() > 0 else -components[:, -1]
    return profiles.select(
        "model_id",
        (100 + 10 * weighted_sum(moments.standardized().values(), weights)).alias(
            "capability_index"
        ),
        try_divide(lit(float(variances[-1])), lit(float(variances.sum()))).alias(
            "explained_share"
        ),
    ).dropna()


def general_capability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a PCA-based index of each model's overall capability, as an alternative to the unweighted mean score."""
    return compute_capability_index(read_table(spark, data_dir, "benchmarks"))
