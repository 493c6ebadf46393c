"""Predict a model's score on one benchmark from its other benchmark scores and its catalogue metadata.

A ridge regression is fitted for each target benchmark and missingness pattern of the other benchmarks.
Models are split into folds and all predictions are out-of-fold, so an observed score never leaks into its own
prediction and the two can be compared fairly.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    posexplode,
    when,
)

from valuerank.functions.columns import number_array
from valuerank.functions.numbers import stable_mean, stable_sum
from valuerank.plans.metrics import CONTEXT, SPEED, value_for_benchmark
from valuerank.schema import BENCHMARK_NAMES
from valuerank.scratch import materialize
from valuerank.sources.tables import read_table

_NUM_FOLDS = 5
_RIDGE_PENALTY = 1.0

# Scores are centred on _MIDDLE and scaled by _SPREAD. With no training data, the prediction is _MIDDLE.
_MIDDLE, _SPREAD = 50, 10

# A missingness pattern is a bitmask: bit i is set if benchmark i is available as a predictor for the model.
_NUM_MISSINGNESS_PATTERNS = 2 ** len(BENCHMARK_NAMES)


def predict_scores(benchmarks: DataFrame, models: DataFrame) -> DataFrame:
    """Return the observed mean score (null if missing) and predicted score for each scored model and benchmark."""
    features_df = _build_feature_rows(benchmarks, models)
    num_features = len(BENCHMARK_NAMES) + len(_catalogue_features())
    regression_index = (
        col("fold") * len(BENCHMARK_NAMES) + col("target")
    ) * _NUM_MISSINGNESS_PATTERNS + col("pattern")
    weights = F.slice(
        number_array(_fit(features_df, num_features).ravel()),
        regression_index * num_features + 1,
        num_features,
    )
    predicted = _MIDDLE + _SPREAD * sum(
        col("weights")[i] * col("terms")[i] for i in range(num_features)
    )
    return features_df.withColumn("weights", weights).select(
        "model_id",
        lit(list(BENCHMARK_NAMES))[col("target")].alias("benchmark_name"),
        "observed_score",
        least(greatest(predicted, lit(0.0)), lit(100.0)).alias("predicted_score"),
    )


def _catalogue_features() -> list[Column]:
    """Return centred release year, log speed and log context, plus an intercept scaled so its penalty is negligible."""
    years = datediff("release_date", lit(date(2024, 1, 1))) / 365.25
    return [years, log(col(SPEED) / 100), log(col(CONTEXT) / 2**15), lit(10.0)]


def _build_feature_rows(benchmarks: DataFrame, models: DataFrame) -> DataFrame:
    """Build one row per scored model and ``target`` benchmark, with features in ``terms`` (0 for missing scores)."""
    # Exclude failed runs and scores recorded as fractions instead of percentages: they are useless as predictors.
    score = col("score")
    scores_df = benchmarks.withColumn(
        "plausible", when((score > 1) & (score < 100), score)
    )
    mean_scores_df = scores_df.groupBy("model_id").agg(
        array(
            *(stable_mean(value_for_benchmark(name)) for name in BENCHMARK_NAMES)
        ).alias("observed"),
        *(
            stable_mean(value_for_benchmark(name, "plausible")).alias(name)
            for name in BENCHMARK_NAMES
        ),
    )
    score_features = (
        coalesce((col(name) - _MIDDLE) / _SPREAD, lit(0.0)) for name in BENCHMARK_NAMES
    )
    features_df = mean_scores_df.join(models, "model_id").select(
        "model_id",
        "observed",
        pmod(F.hash("model_id"), _NUM_FOLDS).alias("fold"),
        sum(
            isnotnull(name).cast("int") * 2**bit
            for bit, name in enumerate(BENCHMARK_NAMES)
        ).alias("pattern"),
        array(*score_features, *_catalogue_features()).alias("terms"),
    )
    return materialize(features_df).select(
        "*", posexplode("observed").alias("target", "observed_score")
    )


def _fit(features_df: DataFrame, num_features: int) -> np.ndarray:
    """Fit ridge weights for each fold, target and pattern. Features excluded from a regression get weight 0."""
    values = [
        *(col("terms")[i] for i in range(num_features)),
        (col("observed_score") - _MIDDLE) / _SPREAD,
    ]
    products = (stable_sum(a * b) for a, b in combinations_with_replacement(values, 2))
    sums_df = (
        features_df.dropna(subset=["observed_score"])
        .groupBy("fold", "target", "pattern")
        .agg(array(*products))
    )
    shape = (_NUM_FOLDS, len(BENCHMARK_NAMES), _NUM_MISSINGNESS_PATTERNS)
    grams, (rows, cols) = np.zeros(
        (*shape, num_features + 1, num_features + 1)
    ), np.triu_indices(num_features + 1)
    for *group_key, upper_triangle in sums_df.collect():
        grams[*group_key, rows, cols] = grams[*group_key, cols, rows] = upper_triangle

    weights = np.zeros((*shape, num_features))
    for fold, target, pattern in product(*map(range, shape)):
        predictor_mask = pattern & ~(1 << target)
        feature_indices = [
            i
            for i in range(num_features)
            if i >= len(BENCHMARK_NAMES) or predictor_mask >> i & 1
        ]
        has_predictors = [
            other & predictor_mask == predictor_mask
            for other in range(_NUM_MISSINGNESS_PATTERNS)
        ]
        gram = np.delete(grams[:, target], fold, axis=0)[:, has_predictors].sum(
            axis=(0, 1)
        )
        regularized = gram[
            np.ix_(feature_indices, feature_indices)
        ] + _RIDGE_PENALTY * np.eye(len(feature_indices))
        weights[fold, target, pattern, feature_indices] = np.linalg.solve(
            regularized, gram[feature_indices, -1]
        )
    return weights


def missing_score_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every cell of the model-by-benchmark matrix to impute missing scores."""
    return predict_scores(
        read_table(spark, data_dir, "benchmarks"), read_table(spark, data_dir, "models")
    )
