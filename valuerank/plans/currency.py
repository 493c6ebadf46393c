"""Value ranking with all prices converted to US dollars."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, translate, trim, when

from valuerank.functions.market import blended_cost
from valuerank.functions.numbers import (
    round_for_comparison,
    is_finite,
    ratio,
    round_for_display,
)
from valuerank.operators.joins import as_of_join, join_dimension
from valuerank.operators.ranking import with_rank
from valuerank.operators.selection import latest_per_key
from valuerank.plans.metrics import COST, SCORE, VALUE, mean_scores
from valuerank.scratch import materialize
from valuerank.sources.tables import Tables, read_table, read_tables

USD_COST = "usd_cost_per_1m"


def with_usd_rate(prices: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Add the latest ``usd_rate`` on or before each ``effective_date``, with no lookback limit; null if none exists.

    Currency codes are trimmed and matched case-insensitively. Rates that are not finite and positive are ignored,
    and the highest ``rate_id`` is kept per currency and day. The as-of lookup runs once per currency and day
    rather than once per price.
    """
    valid_rates = exchange_rates.filter(
        is_finite("usd_per_unit") & (col("usd_per_unit") > 0)
    )
    valid_rates = valid_rates.select(
        _normalized_currency_code(), "rate_date", "rate_id", "usd_per_unit"
    ).dropna()
    daily_rates = materialize(
        latest_per_key(valid_rates, ["code", "rate_date"], ["rate_id"])
    )
    lookup_keys = materialize(
        prices.select(_normalized_currency_code(), "effective_date").distinct()
    )
    usd_rate = (
        when(col("code") == "USD", 1.0).otherwise(col("usd_per_unit")).alias("usd_rate")
    )
    rates = as_of_join(
        lookup_keys, daily_rates, ["code"], "effective_date", "rate_date"
    ).select("code", "effective_date", usd_rate)
    return join_dimension(
        prices.select("*", _normalized_currency_code()),
        materialize(rates),
        ["code", "effective_date"],
    ).drop("code")


def rank_by_value_in_usd(tables: Tables, exchange_rates: DataFrame) -> DataFrame:
    """Rank rated models by mean score per dollar. Free models and those without an exchange rate tie for last."""
    prices = tables.pricing.select(
        "model_id", "effective_date", "currency", blended_cost().alias(COST)
    )
    metrics = latest_per_key(prices, ["model_id"], ["effective_date"]).join(
        mean_scores(tables.benchmarks), "model_id"
    )
    rated_models = materialize(
        metrics.join(tables.models.select("model_id", "provider"), "model_id")
    )
    converted = with_usd_rate(rated_models, exchange_rates).withColumn(
        USD_COST, col("usd_rate") * col(COST)
    )
    ranked = with_rank(
        converted.withColumn(VALUE, ratio(SCORE, USD_COST)),
        round_for_comparison(VALUE),
        "value_rank",
    )
    display_cols = (
        round_for_display(name, places).alias(name)
        for name, places in ((SCORE, 2), (USD_COST, 4), (VALUE, 4))
    )
    return ranked.select(
        "model_id", "provider", "currency", "usd_rate", *display_cols, "value_rank"
    )


def _normalized_currency_code() -> Column:
    return translate(trim("currency"), ascii_lowercase, ascii_uppercase).alias("code")


def value_ranking_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by value after converting each current price to USD at the rate as of its effective date."""
    return rank_by_value_in_usd(
        read_tables(spark, data_dir), read_table(spark, data_dir, "exchange_rates")
    )
