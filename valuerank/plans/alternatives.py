"""Model alternatives: Pareto frontiers, substitutes, upgrades and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, when

from valuerank.functions.numbers import round_for_comparison, pct_change
from valuerank.operators.chains import resolve_chains
from valuerank.operators.dominance import POSITION, with_first_dominating
from valuerank.operators.joins import join_dimension
from valuerank.operators.neighbours import with_neighbours
from valuerank.operators.pareto import pareto_frontier, pareto_layers
from valuerank.operators.ranking import with_row_number
from valuerank.plans.metrics import (
    CONTEXT,
    COST,
    SCORE,
    SPEED,
    benchmark_profiles,
    is_paid_model,
    read_rated_models,
)
from valuerank.schema import BENCHMARK_NAMES
from valuerank.scratch import materialize
from valuerank.sources.tables import read_table


def find_pareto_optimal(rated_models: DataFrame) -> DataFrame:
    """Return the models that no other model dominates on cost, score and speed."""
    metrics = materialize(
        rated_models.select("model_id", "provider", COST, SCORE, SPEED)
    )
    return pareto_frontier(
        metrics, round_for_comparison(COST), round_for_comparison(SCORE), col(SPEED)
    )


def find_frontier_layers(rated_models: DataFrame, max_layers: int = 10) -> DataFrame:
    """Return paid models in the first ``max_layers`` cost-quality Pareto layers. Ties on both share a layer."""
    paid_models = materialize(
        rated_models.filter(is_paid_model()).select("model_id", COST, SCORE)
    )
    layers = pareto_layers(
        paid_models, round_for_comparison(COST), round_for_comparison(SCORE), max_layers
    )
    return layers.select("model_id", "layer", COST, SCORE)


def find_substitutes(rated_models: DataFrame) -> DataFrame:
    """Find each model's cheapest paid substitute with a lower cost and at least its mean score and context window.

    Cost ties are broken by highest score, then smallest id.
    """
    order_by = [
        is_paid_model().desc(),
        round_for_comparison(COST),
        round_for_comparison(SCORE).desc(),
        "model_id",
    ]
    ordered = with_row_number(
        rated_models.select("model_id", COST, SCORE, CONTEXT), order_by, POSITION
    )
    # Free models sort last, so a paid model matches itself before any free model.
    matched = with_first_dominating(
        ordered,
        round_for_comparison(SCORE),
        col(CONTEXT),
        {"match_id": "model_id", "match_cost": COST},
    )
    is_cheaper = round_for_comparison("match_cost") < round_for_comparison(COST)
    return matched.select(
        "model_id",
        COST,
        when(is_cheaper, col("match_id")).alias("substitute_id"),
        when(is_cheaper, col("match_cost")).alias("substitute_cost"),
        when(is_cheaper, -pct_change("match_cost", COST)).alias("saving_pct"),
    )


def resolve_upgrade_chains(rated_models: DataFrame) -> DataFrame:
    """Find each model's next upgrade and the final model in its upgrade chain.

    An upgrade is a later release from the same provider with a higher mean score and no higher cost. The next
    upgrade is the earliest such release, with ties broken by smallest id.
    """
    release_keys = ["provider", "release_date"]
    ordered = with_row_number(
        rated_models.select("model_id", *release_keys, COST, SCORE),
        [*release_keys, "model_id"],
        POSITION,
    )
    release_end_positions = materialize(
        ordered.groupBy(*release_keys).agg(F.max(POSITION).alias("last_of_launch"))
    )
    matched = with_first_dominating(
        materialize(join_dimension(ordered, release_end_positions, release_keys)),
        round_for_comparison(SCORE),
        -round_for_comparison(COST),
        {"match_id": "model_id", "match_provider": "provider"},
        after=col("last_of_launch"),
        strict_x=True,
    )
    # Rows are ordered by provider, so a first match from another provider means the model has no upgrade.
    upgrade_id = when(col("match_provider") == col("provider"), col("match_id"))
    edges = matched.select("model_id", upgrade_id.alias("next_model_id"))
    return resolve_chains(edges, "model_id", "next_model_id").withColumnRenamed(
        "chain_end", "final_model_id"
    )


def find_peers(benchmarks: DataFrame, k: int = 5) -> DataFrame:
    """Find the exact ``k`` nearest neighbours by mean score per benchmark, among models scored on all benchmarks."""
    profiles = materialize(benchmark_profiles(benchmarks).dropna())
    return (
        with_neighbours(profiles, "model_id", BENCHMARK_NAMES, k)
        .select("model_id", posexplode("neighbours").alias("index", "peer"))
        .select(
            "model_id",
            (col("index") + 1).cast("bigint").alias("peer_rank"),
            col("peer.neighbour").alias("peer_id"),
            "peer.distance",
        )
    )


def cost_quality_speed_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models on the Pareto frontier of cost, quality and speed."""
    return find_pareto_optimal(read_rated_models(spark, data_dir))


def cost_quality_frontier_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten cost-quality Pareto layers, giving the best model and fallbacks at each price."""
    return find_frontier_layers(read_rated_models(spark, data_dir))


def cheapest_substitute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's cheapest paid substitute with at least the same quality and context window."""
    return find_substitutes(read_rated_models(spark, data_dir))


def upgrade_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each model's upgrade chain through its provider's later releases that score higher and cost no more."""
    return resolve_upgrade_chains(read_rated_models(spark, data_dir))


def nearest_peer_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's five nearest neighbours by benchmark profile."""
    return find_peers(read_table(spark, data_dir, "benchmarks"))
