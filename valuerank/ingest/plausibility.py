"""Data quality checks for rows that satisfy every constraint but would still distort the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    lit,
    lower,
    struct,
    trim,
    xxhash64,
)

from valuerank.functions.market import blended_cost
from valuerank.functions.numbers import round_for_comparison, ratio
from valuerank.ingest.checks import select_valid_feed_rows
from valuerank.operators.joins import as_of_join, join_dimension
from valuerank.operators.selection import top_n_per_group
from valuerank.schema import PRICING
from valuerank.scratch import materialize
from valuerank.sources.tables import Tables, read_table, read_tables

SUSPECT_PRICE_FACTOR = 100


def find_price_jumps(
    price_feed: DataFrame, pricing: DataFrame, min_factor: float = SUSPECT_PRICE_FACTOR
) -> DataFrame:
    """Return valid feed prices that are at least ``min_factor`` times the stored price as of their effective date.

    Such a price was most likely quoted in the wrong unit. Merging it would push its model down every ranking.
    """
    feed_costs = select_valid_feed_rows(price_feed, PRICING).select(
        "feed_id", "model_id", "effective_date", blended_cost().alias("cost")
    )
    stored_costs = pricing.select(
        "model_id",
        col("effective_date").alias("stored_date"),
        blended_cost().alias("stored_cost"),
    )
    return (
        as_of_join(
            feed_costs, stored_costs, ["model_id"], "effective_date", "stored_date"
        )
        .withColumn("factor", ratio("cost", "stored_cost"))
        .filter(round_for_comparison("factor") >= min_factor)
        .distinct()
    )


def find_provider_variants(models: DataFrame) -> DataFrame:
    """Return provider names that differ from a more common one only in case or leading and trailing spaces.

    Reports match providers exactly, so each variant splits a provider's metrics. Among equally common
    spellings, the first in code-point order is treated as canonical.
    """
    spellings = models.groupBy("provider").agg(count("*").alias("model_count"))
    spellings = materialize(spellings.withColumn("folded", lower(trim("provider"))))
    canonical = top_n_per_group(
        spellings, ["folded"], [desc("model_count"), "provider"]
    ).select(
        "folded",
        col("provider").alias("usual_provider"),
        col("model_count").alias("usual_model_count"),
    )
    return (
        join_dimension(spellings, canonical, ["folded"])
        .filter(col("provider") != col("usual_provider"))
        .drop("folded")
    )


def find_duplicate_listings(tables: Tables) -> DataFrame:
    """Return rated models whose score and price history duplicates that of an ``original_model_id``.

    A duplicate ties with its original and is double-counted in every ranking. The original is the model with the
    earliest release date, then the smallest id. Histories are compared by 128-bit fingerprints.
    """
    score_hashes = _fingerprints(
        tables.benchmarks, "scores", ["benchmark_name", "recorded_date", "score"]
    )
    price_hashes = _fingerprints(
        tables.pricing,
        "prices",
        ["effective_date", "input_cost_per_1m", "output_cost_per_1m"],
    )
    catalogue = tables.models.select("model_id", "provider", "release_date")
    listings = materialize(
        score_hashes.join(price_hashes, "model_id").join(catalogue, "model_id")
    )
    hash_columns = ["scores", "prices"]
    originals = (
        listings.groupBy(*hash_columns)
        .agg(
            count("*").alias("listing_count"),
            F.min(struct("release_date", "model_id")).alias("first"),
        )
        .filter(col("listing_count") > 1)
        .select(
            *hash_columns,
            col("first.model_id").alias("original_model_id"),
            "listing_count",
        )
    )
    return (
        join_dimension(listings, materialize(originals), hash_columns)
        .filter(col("model_id") != col("original_model_id"))
        .select("model_id", "provider", "original_model_id", "listing_count")
    )


def _fingerprints(
    facts: DataFrame, output_column: str, columns: list[str]
) -> DataFrame:
    """Return an order-independent hash per model. ``columns`` must be unique per model, as XOR cancels duplicates."""
    seeded_hashes = (bit_xor(xxhash64(lit(seed), *columns)) for seed in range(2))
    return facts.groupBy("model_id").agg(array(*seeded_hashes).alias(output_column))


def price_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed prices that are at least 100 times their model's stored price, for review before a merge."""
    return find_price_jumps(
        read_table(spark, data_dir, "price_feed"),
        read_table(spark, data_dir, "pricing"),
    )


def provider_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored provider names that are likely spelling variants of a more common one."""
    return find_provider_variants(read_table(spark, data_dir, "models"))


def relisted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored models that duplicate another model's scores and prices under a new id."""
    return find_duplicate_listings(read_tables(spark, data_dir))
