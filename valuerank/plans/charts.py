"""Datasets for the comparison charts, usable with any plotting tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, initcap, translate, when

from valuerank.functions.market import label_sort_key
from valuerank.functions.numbers import round_for_comparison, label, stable_mean
from valuerank.operators.ranking import with_row_number
from valuerank.operators.selection import top_n_per_group, top_ranked
from valuerank.plans.metrics import (
    COST,
    SCORE,
    SPEED,
    VALUE,
    benchmark_matrix,
    read_category_scores,
    read_rated_models,
)
from valuerank.schema import BENCHMARK_NAMES

PODIUM_PLACES = 3

# Scatter plot bubble size per point of mean score.
BUBBLE_SIZE_PER_POINT = 8

# Lower and upper score bounds of the heatmap's colour scale.
HEATMAP_LOW, HEATMAP_HIGH = 30, 100


def build_provider_bars(rated_models: DataFrame) -> DataFrame:
    """Build bar chart data of mean value score per provider, positioned in ascending order."""
    provider_means = rated_models.groupBy("provider").agg(
        stable_mean(VALUE).alias("avg_value_score")
    )
    return _build_bars(provider_means, "avg_value_score", "provider", places=2)


def build_value_bars(rated_models: DataFrame) -> DataFrame:
    """Build bar chart data of value score per model, positioned in ascending order."""
    return _build_bars(
        rated_models.select("model_id", "provider", VALUE), VALUE, "model_id", places=1
    )


def build_scatter(rated_models: DataFrame) -> DataFrame:
    """Build scatter plot data of cost and speed per model, sized by mean score."""
    bubble_size = col(SCORE) * BUBBLE_SIZE_PER_POINT
    return rated_models.select(
        "model_id", "provider", COST, SPEED, bubble_size.alias("bubble_size")
    )


def build_heatmap(score_matrix: DataFrame) -> DataFrame:
    """Unpivot the score matrix into one heatmap cell per model and benchmark, keeping null scores."""
    benchmark_cols = [col(name.lower()).alias(name) for name in BENCHMARK_NAMES]
    intensity = (col("score") - HEATMAP_LOW) / (HEATMAP_HIGH - HEATMAP_LOW)
    return score_matrix.unpivot(
        ["model_id", "provider"], benchmark_cols, "benchmark_name", "score"
    ).select(
        "model_id",
        "provider",
        "benchmark_name",
        label_sort_key("benchmark_name", BENCHMARK_NAMES)
        .cast("bigint")
        .alias("column_no"),
        "score",
        when(intensity < 0, 0.0)
        .when(intensity > 1, 1.0)
        .otherwise(intensity)
        .alias("intensity"),
        label("score", 1).alias("label"),
    )


def select_category_leaders(
    category_scores: DataFrame, places: int = PODIUM_PLACES
) -> DataFrame:
    """Return the models ranked ``places`` or better in each category. Ties are kept and leave gaps in the ranks."""
    scores = category_scores.select(
        "category", "model_id", "provider", col("category_score").alias("score")
    )
    return top_ranked(
        scores, round_for_comparison("score"), "category_rank", ["category"], places
    )


def build_podium(category_scores: DataFrame) -> DataFrame:
    """Select one model for each top rank present in a category, breaking ties by smallest id."""
    leaders = select_category_leaders(category_scores)
    return top_n_per_group(leaders, ["category", "category_rank"], ["model_id"]).select(
        initcap("category").alias("category_label"),
        "category_rank",
        "model_id",
        "provider",
        "score",
        translate("model_id", "-", "\n").alias("label"),
    )


def _build_bars(df: DataFrame, value_col: str, key_col: str, places: int) -> DataFrame:
    bars = with_row_number(
        df, [round_for_comparison(value_col).asc_nulls_last(), key_col], "position"
    )
    return bars.withColumn("label", label(value_col, places))


def provider_value_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare providers by the mean value score of their models."""
    return build_provider_bars(read_rated_models(spark, data_dir))


def speed_cost_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points of speed against cost, sized by mean benchmark score."""
    return build_scatter(read_rated_models(spark, data_dir))


def value_score_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a labelled bar for each rated model, positioned by ascending value score with free models last."""
    return build_value_bars(read_rated_models(spark, data_dir))


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full grid of latest scores by model and benchmark, with colour intensity and labels."""
    return build_heatmap(benchmark_matrix(spark, data_dir))


def category_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models ranked in the top three for coding, reasoning and math, including ties."""
    return select_category_leaders(read_category_scores(spark, data_dir))


def category_podium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled model for each of the top three ranks in every category."""
    return build_podium(read_category_scores(spark, data_dir))
