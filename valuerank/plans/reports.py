"""The six standard reports. Ranks are computed before metrics are rounded for display.

The three full rankings scan their input more than once, so their input is materialized first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from valuerank.functions.market import TIER_BOUNDS, TierBounds, price_tier
from valuerank.functions.numbers import (
    round_for_comparison,
    pct_change,
    ratio,
    round_for_display,
)
from valuerank.operators.ranking import with_rank
from valuerank.operators.selection import top_n_per_group, top_ranked
from valuerank.plans.metrics import (
    COST,
    SCORE,
    SPEED,
    VALUE,
    category_means,
    model_summary,
    explode_category_means,
)
from valuerank.plans.prices import price_moves, with_provider
from valuerank.scratch import materialize
from valuerank.sources.tables import read_table

# A function that adds a rank column and takes the same arguments as ``with_rank``.
Ranker = Callable[..., DataFrame]

_MODEL_COLUMNS = ("model_id", "provider", "model_name")

# Display precision: two decimal places for scores and percentages, four for costs and ratios.
_DECIMAL_PLACES = {
    SCORE: 2,
    "category_score": 2,
    "pct_change_from_prev": 2,
    COST: 4,
    VALUE: 4,
    "speed_per_dollar": 4,
}


def rank_by_value(rated: DataFrame, ranker: Ranker = with_rank) -> DataFrame:
    """Rank all rated models by value. Free models tie for last."""
    metrics = rated.select(*_MODEL_COLUMNS, SCORE, COST, VALUE)
    return _round_for_display(
        ranker(metrics, round_for_comparison(VALUE), "value_rank")
    )


def select_best_per_tier(
    rated: DataFrame, bounds: TierBounds = TIER_BOUNDS
) -> DataFrame:
    """Return the highest-value model in each price tier, breaking ties by the lowest ``model_id``."""
    tiered = rated.select(
        price_tier(COST, bounds).alias("price_tier"),
        *_MODEL_COLUMNS,
        SCORE,
        COST,
        VALUE,
    )
    sort_order = [round_for_comparison(VALUE).desc_nulls_last(), "model_id"]
    return _round_for_display(top_n_per_group(tiered, ["price_tier"], sort_order))


def rank_within_categories(
    category_scores: DataFrame, ranker: Ranker = with_rank
) -> DataFrame:
    """Rank all scored models within each category, including models without a price."""
    metrics = category_scores.select("category", *_MODEL_COLUMNS, "category_score")
    return _round_for_display(
        ranker(
            metrics,
            round_for_comparison("category_score"),
            "category_rank",
            by=["category"],
        )
    )


def list_price_changes(pricing: DataFrame, models: DataFrame) -> DataFrame:
    """Return each price with its version number and percent change from the model's previous price."""
    changes = with_provider(price_moves(pricing), models).select(
        "provider",
        "model_id",
        "effective_date",
        COST,
        pct_change(COST, "previous_cost").alias("pct_change_from_prev"),
        "price_version",
    )
    return _round_for_display(changes)


def rank_by_speed_per_dollar(rated: DataFrame, ranker: Ranker = with_rank) -> DataFrame:
    """Rank all rated models by speed per dollar. Free models tie for last."""
    metrics = rated.select(
        *_MODEL_COLUMNS,
        SPEED,
        COST,
        SCORE,
        ratio(SPEED, COST).alias("speed_per_dollar"),
    )
    return _round_for_display(
        ranker(metrics, round_for_comparison("speed_per_dollar"), "efficiency_rank")
    )


def select_top_scores(benchmarks: DataFrame, models: DataFrame) -> DataFrame:
    """Return all rows tied for each benchmark's top score. A model appears once per date it achieved that score."""
    scores = benchmarks.select("benchmark_name", "model_id", "score")
    top_scores = top_ranked(
        scores, col("score"), "benchmark_rank", ["benchmark_name"], worst_rank=1
    )
    return top_scores.join(models, "model_id").select(
        "benchmark_name", *_MODEL_COLUMNS, "score", "benchmark_rank"
    )


def _round_for_display(report: DataFrame) -> DataFrame:
    return report.withColumns(
        {
            name: round_for_display(name, _DECIMAL_PLACES[name])
            for name in report.columns
            if name in _DECIMAL_PLACES
        }
    )


def value_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated models by mean benchmark score per dollar at current prices."""
    return rank_by_value(materialize(model_summary(spark, data_dir)))


def best_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-value model in each of the budget, mid and premium price tiers."""
    return select_best_per_tier(model_summary(spark, data_dir))


def category_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored models within the coding, reasoning and math categories."""
    means = (
        read_table(spark, data_dir, "benchmarks")
        .groupBy("model_id")
        .agg(category_means())
    )
    model_means = materialize(
        read_table(spark, data_dir, "models")
        .select(*_MODEL_COLUMNS)
        .join(means, "model_id")
    )
    return rank_within_categories(explode_category_means(model_means))


def price_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's price history, with version numbers and percent changes."""
    return list_price_changes(
        read_table(spark, data_dir, "pricing"), read_table(spark, data_dir, "models")
    )


def speed_vs_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated models by tokens per second per dollar at current prices."""
    return rank_by_speed_per_dollar(materialize(model_summary(spark, data_dir)))


def top_model_per_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest score ever recorded on each benchmark, including ties."""
    return select_top_scores(
        read_table(spark, data_dir, "benchmarks"), read_table(spark, data_dir, "models")
    )
