"""Base per-model metrics shared by all reports: mean score, current cost and value.

A model is *rated* if it is in the catalogue and has both scores and prices. Its *value* is its mean score per
unit of current blended cost; free models are retained in every result with a null value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    isnotnull,
    lit,
    map_from_arrays,
    max_by,
    when,
)

from valuerank.errors import ConstraintError
from valuerank.functions.dates import parse_day
from valuerank.functions.market import (
    CATEGORIES,
    Categories,
    benchmark_category,
    blended_cost,
    price_tier,
)
from valuerank.functions.numbers import nan_to_null, ratio, stable_mean
from valuerank.functions.text import has_text
from valuerank.operators.joins import join_dimension
from valuerank.operators.selection import latest_per_key
from valuerank.schema import BENCHMARK_NAMES
from valuerank.scratch import materialize
from valuerank.sources.tables import Tables, read_feeds, read_table, read_tables

SCORE = "avg_benchmark_score"
COST = "avg_cost_per_1m"
VALUE = "value_score"
SPEED = "tokens_per_second"
CONTEXT = "context_window_tokens"

SUMMARY_COLUMNS = ("model_id", "provider", "model_name", SPEED, COST, SCORE, VALUE)


def is_paid_model(cost_col: str = COST) -> Column:
    return col(cost_col) > 0


def mean_scores(benchmarks: DataFrame) -> DataFrame:
    """Compute the score count and mean per model, weighting all rows equally regardless of benchmark."""
    return benchmarks.groupBy("model_id").agg(
        count("score").alias("score_count"), stable_mean("score").alias(SCORE)
    )


def current_prices(pricing: DataFrame) -> DataFrame:
    """Return each model's latest price and its blended cost, even if that price is future-dated."""
    latest_prices = pricing.groupBy("model_id").agg(
        max_by("input_cost_per_1m", "effective_date").alias("input_cost_per_1m"),
        max_by("output_cost_per_1m", "effective_date").alias("output_cost_per_1m"),
        F.max("effective_date").alias("effective_date"),
    )
    return latest_prices.withColumn(COST, blended_cost())


def with_value(df: DataFrame) -> DataFrame:
    return df.withColumn(VALUE, ratio(SCORE, COST))


def rated_models(tables: Tables) -> DataFrame:
    """Return each rated model's catalogue columns, current price, mean score and value, all unrounded.

    Both fact tables are pre-aggregated by model before their shuffles, and the joins reuse that partitioning.
    """
    metrics = current_prices(tables.pricing).join(
        mean_scores(tables.benchmarks), "model_id"
    )
    return with_value(metrics.join(tables.models, "model_id"))


def read_rated_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return rated_models(read_tables(spark, data_dir))


def category_scores(
    benchmarks: DataFrame, models: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Return the mean score per model and category, with the model's catalogue columns."""
    # Explode the categories after the join, so that the join needs no extra shuffle.
    return explode_category_means(
        models.join(
            benchmarks.groupBy("model_id").agg(category_means(categories)), "model_id"
        )
    )


def category_means(categories: Categories = CATEGORIES) -> Column:
    """Build the ``means`` aggregate expression: a map from category to mean score."""
    category = benchmark_category("benchmark_name", categories)
    means = array(
        *(stable_mean(when(category == name, col("score"))) for name in categories)
    )
    return map_from_arrays(lit(list(categories)), means).alias("means")


def explode_category_means(models: DataFrame) -> DataFrame:
    """Explode the ``means`` map into ``category`` and ``category_score``, dropping categories without scores."""
    exploded = models.select(
        "*", explode_outer("means").alias("category", "category_score")
    )
    return exploded.filter(isnotnull("category_score")).drop("means")


def read_category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_scores(
        read_table(spark, data_dir, "benchmarks"), read_table(spark, data_dir, "models")
    )


def value_for_benchmark(benchmark_name: str, value_col: str = "score") -> Column:
    """Return ``value_col`` for rows of the given benchmark, and null otherwise."""
    return when(col("benchmark_name") == benchmark_name, col(value_col))


def benchmark_profiles(
    benchmarks: DataFrame, names: Sequence[str] = BENCHMARK_NAMES
) -> DataFrame:
    """Pivot mean scores to one row per model and one column per benchmark, with null for missing scores."""
    return benchmarks.groupBy("model_id").agg(
        *(stable_mean(value_for_benchmark(name)).alias(name) for name in names)
    )


def latest_scores() -> list[Column]:
    """Build aggregate expressions for each benchmark's latest score, aliased to its lowercase name."""
    return [
        max_by("score", value_for_benchmark(name, "recorded_date")).alias(name.lower())
        for name in BENCHMARK_NAMES
    ]


def pivot_latest_scores(
    benchmarks: DataFrame, models: DataFrame, strict: bool = False
) -> DataFrame:
    """Pivot each scored model's latest scores into lowercase benchmark columns and add its provider.

    With ``strict``, raise ``ConstraintError`` if a model has multiple scores for the same benchmark.
    """
    if strict:
        duplicate = (
            benchmarks.groupBy("model_id", "benchmark_name")
            .count()
            .filter(col("count") > 1)
            .first()
        )
        if duplicate:
            raise ConstraintError(
                f"Model {duplicate.model_id!r} has {duplicate['count']} scores on {duplicate.benchmark_name}."
            )
    return (
        benchmarks.groupBy("model_id")
        .agg(*latest_scores())
        .join(models.select("model_id", "provider"), "model_id")
    )


def rate_unvalidated_models(
    models: DataFrame, scores: DataFrame, prices: DataFrame, strict: bool = False
) -> DataFrame:
    """Add cost, mean score and value to each row of ``models`` that has a score and a price.

    The inputs need not satisfy the store's constraints and only require the columns used here. Nulls and NaNs
    are ignored: the cost comes from the latest price with both amounts and a parseable date, with ties broken
    by the highest ``feed_id`` if that column exists. With ``strict``, raise ``ConstraintError`` if a
    non-blank date cannot be parsed.
    """
    parsed_date = parse_day("effective_date")
    if strict:
        invalid_row = prices.filter(
            has_text(col("effective_date").cast("string")) & parsed_date.isNull()
        ).first()
        if invalid_row:
            raise ConstraintError(
                f"Cannot read the price date {invalid_row.effective_date!r}."
            )
    tie_breakers = ["feed_id"] if "feed_id" in prices.columns else []
    parsed = prices.select(
        "model_id",
        parsed_date.alias("day"),
        *tie_breakers,
        nan_to_null(blended_cost()).alias(COST),
    )
    costs = latest_per_key(
        parsed.dropna(subset=["day", COST]), ["model_id"], ["day", *tie_breakers]
    )
    means = mean_scores(scores.select("model_id", nan_to_null("score").alias("score")))
    metrics = (
        costs.join(means, "model_id")
        .filter(has_text("model_id"))
        .dropna(subset=[SCORE])
    )
    rated = with_value(
        join_dimension(
            models, materialize(metrics.select("model_id", COST, SCORE)), ["model_id"]
        )
    )
    return rated.withColumns(
        {name: nan_to_null(name) for name, dtype in rated.dtypes if dtype == "double"}
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded speed, cost, mean score and value of each rated model."""
    return read_rated_models(spark, data_dir).select(*SUMMARY_COLUMNS)


def avg_benchmark_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score count and mean for each scored model, including models without a price."""
    return mean_scores(read_table(spark, data_dir, "benchmarks"))


def category_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's unrounded mean score in coding, reasoning and math."""
    return read_category_scores(spark, data_dir).select(
        "model_id", "provider", "category", "category_score"
    )


def latest_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's current price, blended cost and price tier."""
    return current_prices(read_table(spark, data_dir, "pricing")).select(
        "model_id",
        "input_cost_per_1m",
        "output_cost_per_1m",
        COST,
        "effective_date",
        price_tier(COST).alias("price_tier"),
    )


def benchmark_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scores, with one row per scored model and one column per benchmark."""
    return pivot_latest_scores(
        read_table(spark, data_dir, "benchmarks"), read_table(spark, data_dir, "models")
    )


def value_score_from_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value scores from the three unvalidated feeds, keeping duplicate catalogue rows and all columns."""
    return rate_unvalidated_models(*read_feeds(spark, data_dir))
