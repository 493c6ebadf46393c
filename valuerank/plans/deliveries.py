"""Analyses of raw feed records, before constraint validation.

Feeds contain exact duplicates, which share a ``feed_id``, and can be heavily skewed towards one model or benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    datediff,
    explode,
    isnotnull,
    when,
)

from valuerank.functions.dates import parse_day
from valuerank.functions.market import benchmark_category, blended_cost, is_valid_score
from valuerank.functions.numbers import (
    round_for_comparison,
    is_finite,
    nan_to_null,
    ratio,
    stable_mean,
)
from valuerank.functions.text import has_text
from valuerank.operators.joins import as_of_join, join_dimension
from valuerank.operators.ranking import value_distribution, with_rank
from valuerank.operators.statistics import (
    exact_quantiles,
    with_percentile_cap,
    with_minmax,
)
from valuerank.plans.metrics import COST
from valuerank.scratch import materialize
from valuerank.sources.tables import read_table, create_temp_store


def enrich_scores(score_feed: DataFrame, models: DataFrame) -> DataFrame:
    """Enrich deduplicated scores for known models with provider, category, parsed date and days since release."""
    recorded_date = parse_day("recorded_date").alias("recorded_date")
    scores = score_feed.select(
        "feed_id",
        "model_id",
        "benchmark_name",
        nan_to_null("score").alias("score"),
        recorded_date,
    )
    enriched = join_dimension(
        scores, models.select("model_id", "provider", "release_date"), ["model_id"]
    ).distinct()
    return enriched.select(
        "feed_id",
        "model_id",
        "provider",
        "benchmark_name",
        benchmark_category("benchmark_name").alias("category"),
        "score",
        "recorded_date",
        datediff("recorded_date", "release_date")
        .cast("bigint")
        .alias("days_since_release"),
    )


def rank_in_configured_categories(
    score_feed: DataFrame, models: DataFrame, category_map: DataFrame
) -> DataFrame:
    """Rank known models by mean score within each category in ``category_map``. Categories may overlap."""
    category_benchmarks = category_map.select(
        "category", explode(array_distinct("benchmark_names")).alias("benchmark_name")
    )
    valid_scores = score_feed.filter(is_valid_score()).select(
        "feed_id", "model_id", "benchmark_name", "score"
    )
    category_scores = (
        join_dimension(
            valid_scores.distinct(), category_benchmarks.dropna(), ["benchmark_name"]
        )
        .groupBy("category", "model_id")
        .agg(
            count("*").alias("score_count"),
            stable_mean("score").alias("category_score"),
        )
        .join(models, "model_id", "left_semi")
        .select("category", "model_id", "score_count", "category_score")
    )
    return with_rank(
        materialize(category_scores),
        round_for_comparison("category_score"),
        "category_rank",
        by=["category"],
    )


def cap_costs(price_feed: DataFrame, percentile: float = 90) -> DataFrame:
    """Return each price record's blended cost, both uncapped and capped at an exact percentile."""
    has_finite_costs = is_finite("input_cost_per_1m") & is_finite("output_cost_per_1m")
    costs = price_feed.select(
        "feed_id", when(has_finite_costs, blended_cost()).alias("cost")
    )
    return with_percentile_cap(costs, "cost", "capped_cost", percentile, cap_name="cap")


def normalize_scores(score_feed: DataFrame) -> DataFrame:
    """Min-max scale scores to [0, 1] within each benchmark. Out-of-range scores are treated as null."""
    score = when(is_valid_score(), col("score")).alias("score")
    scores = score_feed.select("feed_id", "benchmark_name", score)
    return with_minmax(
        scores, {"normalized": "score"}, by=["benchmark_name"]
    ).distinct()


def rank_scores(score_feed: DataFrame) -> DataFrame:
    """Rank scores in ascending order, overall and per benchmark, assigning ties their average rank.

    Scores have low cardinality, so the distinct values are ranked and joined back to avoid sorting the feed.
    """
    scores = score_feed.select(
        "feed_id", "benchmark_name", nan_to_null("score").alias("score")
    )
    ranked = deduplicated = materialize(scores.distinct())
    avg_rank = col("below") + (col("frequency") + 1) / 2
    for rank_col, by in (("overall_rank", []), ("benchmark_rank", ["benchmark_name"])):
        ranks = value_distribution(deduplicated, "score", by).select(
            *by, "score", avg_rank.alias(rank_col)
        )
        ranked = join_dimension(ranked, materialize(ranks), [*by, "score"], "left")
    return ranked


def join_effective_prices(score_feed: DataFrame, pricing: DataFrame) -> DataFrame:
    """As-of join each record with a valid score and date to the model's price on that date, if any."""
    scores = score_feed.select(
        "feed_id",
        "model_id",
        parse_day("recorded_date").alias("recorded_date"),
        "score",
    )
    valid_scores = scores.filter(is_valid_score() & isnotnull("recorded_date"))
    prices = pricing.select(
        "model_id",
        col("effective_date").alias("price_date"),
        blended_cost().alias(COST),
    )
    joined = as_of_join(
        valid_scores, prices, ["model_id"], "recorded_date", "price_date"
    ).distinct()
    return joined.withColumn("score_per_dollar", ratio("score", COST))


def find_outliers(
    score_feed: DataFrame,
    min_group_size: int = 5,
    mad_multiplier: float = 5,
    min_deviation: float = 10,
) -> DataFrame:
    """Find outlier scores per model and benchmark using the median absolute deviation (MAD).

    An outlier differs from the group median by more than ``min_deviation`` points and more than
    ``mad_multiplier`` times the MAD. Groups with fewer than ``min_group_size`` records are skipped.
    """
    group_keys = ["model_id", "benchmark_name"]
    valid_scores = score_feed.filter(
        is_valid_score() & has_text("model_id") & has_text("benchmark_name")
    )
    scores = materialize(
        valid_scores.select("feed_id", *group_keys, "score").distinct()
    )
    medians = exact_quantiles(scores, "score", {"median_score": 0.5}, group_keys)
    medians = materialize(medians.filter(col("value_count") >= min_group_size))
    abs_deviation = F.abs(col("score") - col("median_score"))
    score_deviations = materialize(
        join_dimension(scores, medians, group_keys).withColumn(
            "deviation", abs_deviation
        )
    )
    group_mads = exact_quantiles(
        score_deviations, "deviation", {"median_deviation": 0.5}, group_keys
    ).drop("value_count")
    return (
        join_dimension(
            score_deviations.filter(round_for_comparison("deviation") > min_deviation),
            materialize(group_mads),
            group_keys,
        )
        .filter(
            round_for_comparison("deviation")
            > round_for_comparison(mad_multiplier * col("median_deviation"))
        )
        .select(
            *scores.columns,
            "median_score",
            "median_deviation",
            col("value_count").alias("group_size"),
        )
    )


def enrich_scores_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the score feed as a denormalized table with provider, category and parsed date, and return it."""
    enriched = enrich_scores(
        read_table(spark, data_dir, "score_feed"), read_table(spark, data_dir, "models")
    )
    draft = create_temp_store(spark).draft()
    draft.replace("enriched_scores", enriched)
    return draft.publish().read("enriched_scores")


def configured_category_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models within each category in ``category_map``, including benchmarks that the store rejects."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("score_feed", "models", "category_map")
    )
    return rank_in_configured_categories(*inputs)


def cap_at_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap price feed costs at their exact 90th percentile to limit the influence of outliers."""
    return cap_costs(read_table(spark, data_dir, "price_feed"))


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize feed scores to [0, 1] within each benchmark."""
    return normalize_scores(read_table(spark, data_dir, "score_feed"))


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score's average rank across the feed and within its benchmark."""
    return rank_scores(read_table(spark, data_dir, "score_feed"))


def scores_at_price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed scores with the model's price as of the recorded date."""
    score_feed = read_table(spark, data_dir, "score_feed")
    pricing = read_table(spark, data_dir, "pricing")
    return join_effective_prices(score_feed, pricing)


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed scores that are in range but are outliers for their model and benchmark."""
    return find_outliers(read_table(spark, data_dir, "score_feed"))
