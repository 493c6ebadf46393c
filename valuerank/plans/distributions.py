"""Distributions of quality, cost and value by provider and over time, and correlations between metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    grouping_id,
    isnotnull,
    lit,
    stddev_samp,
    trunc,
)

from valuerank.functions.market import TIER_BOUNDS, TierBounds, price_tier
from valuerank.functions.numbers import round_for_comparison, nan_to_null
from valuerank.operators.statistics import exact_quantiles, spearman_pairs
from valuerank.plans.metrics import (
    COST,
    SCORE,
    SPEED,
    VALUE,
    benchmark_profiles,
    current_prices,
    is_paid_model,
    mean_scores,
    read_category_scores,
    read_rated_models,
)
from valuerank.schema import BENCHMARK_NAMES
from valuerank.scratch import materialize
from valuerank.sources.tables import Tables, read_table, read_tables

ALL = "(all)"


def describe_by_provider(df: DataFrame, value_col: str = VALUE) -> DataFrame:
    """Compute the mean, exact median, sample standard deviation and count per provider, ignoring nulls and NaNs."""
    values = materialize(
        df.filter(isnotnull("provider")).select(
            "provider", nan_to_null(value_col).alias(value_col)
        )
    )
    medians = exact_quantiles(
        values, value_col, {"value_median": 0.5}, by=["provider"]
    ).drop("value_count")
    stats = values.groupBy("provider").agg(
        avg(value_col).alias("value_mean"),
        stddev_samp(value_col).alias("value_std"),
        count(value_col).alias("value_count"),
    )
    return stats.join(medians, "provider", "left").select(
        "provider", "value_mean", "value_median", "value_std", "value_count"
    )


def roll_up_providers_and_tiers(
    rated_models: DataFrame, bounds: TierBounds = TIER_BOUNDS
) -> DataFrame:
    """Aggregate model counts and means by provider and price tier, with subtotals for each and a grand total."""
    level_names = lit(["provider_tier", "provider", "tier", "total"])
    agg_exprs = {
        "model_count": count("*"),
        "free_count": count_if("is_free"),
        SCORE: avg(SCORE),
        COST: avg(COST),
        "avg_value_score": avg(VALUE),
    }
    return (
        rated_models.withColumns(
            {"price_tier": price_tier(COST, bounds), "is_free": ~is_paid_model()}
        )
        .cube("provider", "price_tier")
        .agg(
            level_names[grouping_id().cast("int")].alias("level"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .fillna(ALL, ["provider", "price_tier"])
        .select("level", "provider", "price_tier", *agg_exprs)
    )


def describe_release_quarters(category_scores: DataFrame) -> DataFrame:
    """Compute summary statistics of model scores per category and release quarter."""
    group_keys = ["category", "release_quarter"]
    score_col = "category_score"
    quarter = trunc("release_date", "quarter").alias("release_quarter")
    scores = materialize(category_scores.select("category", quarter, score_col))
    deciles = exact_quantiles(
        scores, score_col, {"p10_score": 0.1, "p90_score": 0.9}, group_keys
    )
    stats = scores.groupBy(*group_keys).agg(
        count("*").alias("model_count"),
        avg(score_col).alias("mean_score"),
        stddev_samp(score_col).alias("std_score"),
        F.max(score_col).alias("best_score"),
    )
    return stats.join(deciles, group_keys).select(
        *group_keys,
        "model_count",
        "mean_score",
        "std_score",
        "p10_score",
        "p90_score",
        "best_score",
    )


def correlate_metrics(tables: Tables) -> DataFrame:
    """Compute pairwise Spearman correlations of mean score, current cost and speed across the catalogue."""
    metrics = (
        tables.models.join(mean_scores(tables.benchmarks), "model_id", "left")
        .join(current_prices(tables.pricing), "model_id", "left")
        .select(
            "model_id",
            col(SCORE).alias("score"),
            col(COST).alias("cost"),
            col(SPEED).alias("speed"),
        )
    )
    pairs = _correlate_columns(metrics, ["cost", "score", "speed"])
    return pairs.select(
        col("a").alias("metric_a"), col("b").alias("metric_b"), "pair_count", "spearman"
    )


def correlate_benchmarks(benchmarks: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of per-model mean scores for each pair of benchmarks present in the data."""
    pairs = _correlate_columns(
        benchmark_profiles(benchmarks), list(BENCHMARK_NAMES)
    ).filter("both_occur")
    return pairs.select(
        col("a").alias("benchmark_a"),
        col("b").alias("benchmark_b"),
        "pair_count",
        "spearman",
    )


def _correlate_columns(model_metrics: DataFrame, columns: list[str]) -> DataFrame:
    return spearman_pairs(
        model_metrics.withColumns(
            {name: round_for_comparison(name) for name in columns}
        ),
        columns,
    )


def provider_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of value scores for each provider."""
    return describe_by_provider(read_rated_models(spark, data_dir))


def provider_tier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize model count, quality, cost and value by provider and price tier, with subtotals and a grand total."""
    return roll_up_providers_and_tiers(read_rated_models(spark, data_dir))


def quality_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize category scores by release quarter to show whether quality is improving and converging."""
    return describe_release_quarters(read_category_scores(spark, data_dir))


def spearman_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank correlations between quality, cost and speed across the catalogue."""
    return correlate_metrics(read_tables(spark, data_dir))


def benchmark_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between the benchmarks' model rankings."""
    return correlate_benchmarks(read_table(spark, data_dir, "benchmarks"))
