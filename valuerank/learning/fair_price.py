"""Estimate fair prices by regressing cost on quality, speed and context size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, log

from valuerank.functions.numbers import weighted_sum
from valuerank.operators.moments import compute_moments
from valuerank.plans.metrics import (
    CONTEXT,
    COST,
    SCORE,
    SPEED,
    is_paid_model,
    read_rated_models,
)
from valuerank.scratch import materialize

# Predictors that agree to within this fraction of their variance are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def estimate_fair_prices(rated_models: DataFrame) -> DataFrame:
    """Return each paid model's predicted cost from a least-squares fit and its ratio of actual to predicted cost.

    Log cost is regressed on mean score, log speed and log context. The fit tolerates constant or collinear predictors.
    """
    log_columns = {
        "log_speed": log(SPEED),
        "log_context": log(CONTEXT),
        "log_cost": log(COST),
    }
    paid_models = materialize(
        rated_models.filter(is_paid_model())
        .withColumns(log_columns)
        .select("model_id", COST, SCORE, *log_columns)
    )
    moments = compute_moments(paid_models, [SCORE, *log_columns])
    *predictors, _ = moments.standardized().values()
    target_covariances = (moments.covariance[-1] * moments.scales)[:-1]
    coefficients = np.linalg.lstsq(
        moments.correlation[:-1, :-1], target_covariances, rcond=_COLLINEARITY_TOLERANCE
    )[0]
    fair_cost = exp(weighted_sum(predictors, coefficients) + float(moments.means[-1]))
    return paid_models.select(
        "model_id",
        COST,
        fair_cost.alias("fair_cost"),
        (col(COST) / fair_cost).alias("price_ratio"),
    )


def fair_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each paid model's cost with the cost predicted from its quality, speed and context size."""
    return estimate_fair_prices(read_rated_models(spark, data_dir))
