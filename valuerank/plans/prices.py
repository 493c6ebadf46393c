"""Analyses of each model's price history.

These analyses use windows partitioned by model. The store allows one price per model and day, so the size of
a window partition is bounded by the date range rather than the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    first,
    isnull,
    lag,
    lead,
    log,
    max_by,
    min_by,
    row_number,
    signum,
    struct,
    when,
    year,
)

from valuerank.functions.market import TIER_BOUNDS, TierBounds, blended_cost, price_tier
from valuerank.functions.numbers import round_for_comparison, pct_change
from valuerank.plans.metrics import COST, is_paid_model
from valuerank.sources.tables import read_table

_DAYS_PER_YEAR = 365.25


def _price_history_window() -> WindowSpec:
    return Window.partitionBy("model_id").orderBy("effective_date")


def with_provider(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add the provider column, dropping unmatched rows. Assumes a bounded number of rows per model."""
    return df.join(models.select("model_id", "provider"), "model_id")


def price_moves(pricing: DataFrame) -> DataFrame:
    """Add each price's blended cost and version number, and the model's previous and launch cost and date.

    ``direction`` is -1 for a decrease, 1 for an increase, 0 for no change and null for a model's first price.
    """
    window = _price_history_window()
    changes = pricing.withColumn(COST, blended_cost()).withColumns(
        {
            "price_version": row_number().over(window).cast("bigint"),
            "previous_cost": lag(COST).over(window),
            "previous_date": lag("effective_date").over(window),
            "launch_cost": first(COST).over(window),
            "launch_date": first("effective_date").over(window),
        }
    )
    return changes.withColumn(
        "direction",
        signum(round_for_comparison(COST) - round_for_comparison("previous_cost")),
    )


def merge_into_periods(pricing: DataFrame) -> DataFrame:
    """Merge consecutive identical prices into periods from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
    price_cols = ("input_cost_per_1m", "output_cost_per_1m", "currency")
    window = _price_history_window()
    price = struct(*price_cols)
    listings = pricing.withColumns(
        {
            "is_change": ~price.eqNullSafe(lag(price).over(window)),
            "listing_no": row_number().over(window),
            "listings": count("*").over(Window.partitionBy("model_id")),
        }
    )
    next_listing_no = coalesce(lead("listing_no").over(window), col("listings") + 1)
    return listings.filter("is_change").select(
        "model_id",
        col("effective_date").alias("valid_from"),
        lead("effective_date").over(window).alias("valid_to"),
        *price_cols,
        (next_listing_no - col("listing_no")).alias("listing_count"),
    )


def summarize_since_launch(pricing: DataFrame, models: DataFrame) -> DataFrame:
    """Summarize each priced model's launch cost, current cost and number of price decreases and increases."""
    model_stats = (
        price_moves(pricing)
        .groupBy("model_id")
        .agg(
            min_by(COST, "effective_date").alias("launch_cost"),
            max_by(COST, "effective_date").alias("current_cost"),
            datediff(F.max("effective_date"), F.min("effective_date"))
            .cast("bigint")
            .alias("days_between"),
            count_if(col("direction") < 0).alias("cut_count"),
            count_if(col("direction") > 0).alias("rise_count"),
        )
    )
    is_unchanged = round_for_comparison("current_cost") == round_for_comparison(
        "launch_cost"
    )
    total_pct_change = when(is_unchanged, 0.0).otherwise(
        pct_change("current_cost", "launch_cost")
    )
    return with_provider(model_stats, models).select(
        "model_id",
        "provider",
        "launch_cost",
        "current_cost",
        "days_between",
        when(is_paid_model("launch_cost"), total_pct_change).alias("total_pct_change"),
        "cut_count",
        "rise_count",
    )


def count_tier_transitions(
    pricing: DataFrame, bounds: TierBounds = TIER_BOUNDS
) -> DataFrame:
    """Count price tier transitions per year. A model's first price has a ``from_tier`` of ``new``."""
    from_tier = when(isnull("previous_cost"), "new").otherwise(
        price_tier("previous_cost", bounds)
    )
    return (
        price_moves(pricing)
        .groupBy(
            year("effective_date").cast("bigint").alias("effective_year"),
            from_tier.alias("from_tier"),
            price_tier(COST, bounds).alias("to_tier"),
            "model_id",
        )
        .agg(
            count("*").alias("moves"),
            F.sum(datediff("effective_date", "previous_date")).alias("days"),
        )
        .groupBy("effective_year", "from_tier", "to_tier")
        .agg(
            F.sum("moves").alias("move_count"),
            count("*").alias("model_count"),
            (F.sum("days") / F.sum("moves")).alias("avg_days_at_price"),
        )
    )


def fit_price_trends(pricing: DataFrame, models: DataFrame) -> DataFrame:
    """Regress log price change on years since launch per provider, using least squares with no intercept."""
    years = datediff("effective_date", "launch_date") / _DAYS_PER_YEAR
    log_change = log(col(COST) / col("launch_cost"))
    model_sums = (
        price_moves(pricing)
        .filter(
            (col("price_version") > 1) & is_paid_model() & is_paid_model("launch_cost")
        )
        .groupBy("model_id")
        .agg(
            count("*").alias("points"),
            F.sum(years * log_change).alias("xy"),
            F.sum(years * years).alias("xx"),
        )
    )
    return (
        with_provider(model_sums, models)
        .groupBy("provider")
        .agg(
            F.sum("points").alias("point_count"),
            count("*").alias("model_count"),
            (F.sum("xy") / F.sum("xx")).alias("yearly_log_change"),
        )
    )


def list_costs_over_time(pricing: DataFrame, models: DataFrame) -> DataFrame:
    return with_provider(pricing, models).select(
        "provider", "model_id", "effective_date", blended_cost().alias(COST)
    )


def price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's unrounded blended cost over time, ordered by date."""
    timeline = list_costs_over_time(
        read_table(spark, data_dir, "pricing"), read_table(spark, data_dir, "models")
    )
    return timeline.orderBy("effective_date", "model_id")


def price_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history as validity periods (SCD Type 2), merging consecutive identical prices."""
    return merge_into_periods(read_table(spark, data_dir, "pricing"))


def price_change_since_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's total price change and number of price changes since launch."""
    return summarize_since_launch(
        read_table(spark, data_dir, "pricing"), read_table(spark, data_dir, "models")
    )


def price_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly transition counts between the budget, mid and premium tiers."""
    return count_tier_transitions(read_table(spark, data_dir, "pricing"))


def provider_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's yearly log price change; -0.22 is a decrease of about 20% per year."""
    return fit_price_trends(
        read_table(spark, data_dir, "pricing"), read_table(spark, data_dir, "models")
    )
