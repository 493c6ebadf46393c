"""Approximate aggregations that use mergeable sketches to avoid a full-table shuffle."""

from __future__ import annotations

import bisect
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    map_from_arrays,
    percentile_approx,
    trunc,
    when,
)

from valuerank.functions.columns import number_array
from valuerank.functions.dates import utc_day
from valuerank.functions.market import is_valid_score
from valuerank.functions.numbers import round_for_comparison
from valuerank.functions.text import has_text
from valuerank.operators.joins import find_frequent_values
from valuerank.operators.slicing import estimate_quantiles, with_interval
from valuerank.plans.metrics import VALUE, read_rated_models
from valuerank.schema import BENCHMARK_NAMES
from valuerank.scratch import materialize
from valuerank.session import limit_partitions
from valuerank.sources.tables import read_table

# Bounds the rank error of an approximate quantile to 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def estimate_score_quantiles(
    score_feed: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate score percentiles per benchmark. Each estimate is an actual score from the feed."""
    estimates = percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    score_by_percentile = map_from_arrays(number_array(percentiles, "bigint"), "scores")
    return (
        limit_partitions(
            score_feed.filter(
                col("benchmark_name").isin(*BENCHMARK_NAMES) & is_valid_score()
            )
        )
        .groupBy("benchmark_name")
        .agg(count("*").alias("score_count"), estimates.alias("scores"))
        .select("*", explode(score_by_percentile).alias("pct", "score"))
        .select("benchmark_name", "pct", "score_count", "score")
    )


def estimate_value_percentiles(
    rated_models: DataFrame, num_buckets: int = 1000
) -> DataFrame:
    """Estimate the percentage of paid models at or below each paid model's value, to within two quantile buckets."""
    values = materialize(
        rated_models.select("model_id", VALUE).filter(isnotnull(VALUE))
    )
    quantiles = estimate_quantiles(values, round_for_comparison(VALUE), num_buckets)
    bounds = sorted(set(filter(math.isfinite, quantiles)))
    percentile_ranks = [
        0.0,
        *(
            100 * bisect.bisect_right(quantiles, bound) / num_buckets
            for bound in bounds
        ),
    ]
    return with_interval(
        values, round_for_comparison(VALUE), bounds, "interval"
    ).select(
        "model_id",
        VALUE,
        number_array(percentile_ranks)[col("interval")].alias("value_percentile"),
    )


def estimate_model_coverage(score_feed: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct model counts per benchmark, by month received."""
    cumulative_window = Window.partitionBy("benchmark_name").orderBy("month_start")
    return (
        limit_partitions(
            score_feed.filter(
                col("benchmark_name").isin(*BENCHMARK_NAMES) & has_text("model_id")
            )
        )
        .groupBy(
            "benchmark_name",
            trunc(utc_day("received_at"), "month").alias("month_start"),
        )
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("model_id", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("model_count", hll_sketch_estimate("sketch"))
        .withColumn(
            "models_to_date",
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)),
        )
        .drop("sketch")
    )


def find_most_submitted(score_feed: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find the model ids that account for at least a ``min_support`` fraction of rows with a non-blank id.

    The first pass finds a bounded set of candidates, and the second counts only those, so the counts are exact.
    """
    model_id = col("model_id")
    scores_with_id = score_feed.filter(has_text(model_id))
    candidate_id = when(
        model_id.isin(
            find_frequent_values(scores_with_id, model_id, 0.8 * min_support)
        ),
        model_id,
    )
    counts = materialize(
        scores_with_id.groupBy(candidate_id.alias("model_id")).agg(
            count("*").alias("approx_rows")
        )
    )
    return counts.withColumn(
        "total_rows", counts.select(F.sum("approx_rows")).scalar()
    ).filter(
        model_id.isNotNull() & (col("approx_rows") / col("total_rows") >= min_support)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of feed scores for each benchmark."""
    return estimate_score_quantiles(read_table(spark, data_dir, "score_feed"))


def approx_value_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each paid model's percentile rank by value, avoiding the global sort of an exact ranking."""
    return estimate_value_percentiles(read_rated_models(spark, data_dir))


def approx_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct models submitted for each benchmark, monthly and cumulatively."""
    return estimate_model_coverage(read_table(spark, data_dir, "score_feed"))


def most_submitted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models that each account for at least 0.5% of score submissions."""
    return find_most_submitted(read_table(spark, data_dir, "score_feed"))
