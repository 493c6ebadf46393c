"""Cluster models into market segments, as an alternative to fixed price tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, log, log1p

from valuerank.functions.columns import number_array
from valuerank.operators.clustering import with_clusters
from valuerank.operators.moments import compute_moments
from valuerank.plans.metrics import CONTEXT, COST, SCORE, SPEED, read_rated_models
from valuerank.scratch import materialize


def segment_models(rated_models: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each rated model's k-means segment, numbered by ascending mean cost, and its distance to the centroid.

    The features are mean score, log(1 + cost), log(speed) and log(context), all standardized.
    """
    features = {
        "quality": col(SCORE),
        "price": log1p(COST),
        "speed": log(SPEED),
        "context": log(CONTEXT),
    }
    features_df = materialize(
        rated_models.withColumns(features).select("model_id", COST, *features)
    )
    features_df = features_df.withColumns(
        compute_moments(features_df, list(features)).standardized()
    )
    clustered_df = with_clusters(features_df, "model_id", list(features), num_segments)
    mean_costs = dict(clustered_df.groupBy("cluster").agg(avg(COST)).collect())
    clusters_by_cost = sorted(
        mean_costs, key=lambda cluster: (mean_costs[cluster], cluster)
    )
    segment = array_position(number_array(clusters_by_cost, "int"), col("cluster"))
    return clustered_df.select("model_id", segment.alias("segment"), "distance")


def model_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all rated models into five segments by quality, cost, speed and context."""
    return segment_models(read_rated_models(spark, data_dir))
