"""Sensitivity analysis of the value ranking under alternative quality and cost metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, when

from valuerank.functions.numbers import round_for_comparison, ratio, stable_mean
from valuerank.operators.ranking import with_rank
from valuerank.operators.statistics import with_percentile_cap, with_minmax
from valuerank.plans.metrics import (
    COST,
    SCORE,
    SPEED,
    VALUE,
    current_prices,
    is_paid_model,
    read_rated_models,
)
from valuerank.schema import BENCHMARK_NAMES
from valuerank.scratch import materialize
from valuerank.sources.tables import Tables, read_tables

# Input tokens as a percentage of a workload's total tokens.
EVEN_MIX = 50
TOKEN_MIXES = (10, 25, 50, 75, 90)

_NO_EXCLUSION = "nothing"


def rank_without_each_benchmark(tables: Tables) -> DataFrame:
    """Compute each paid model's leave-one-out value and rank, excluding one benchmark at a time."""
    scenarios = [_NO_EXCLUSION, *BENCHMARK_NAMES]
    means = tables.benchmarks.groupBy("model_id").agg(
        *(
            stable_mean(when(col("benchmark_name") != name, col("score"))).alias(name)
            for name in scenarios
        )
    )
    values = (
        means.join(current_prices(tables.pricing), "model_id")
        .join(tables.models, "model_id", "left_semi")
        .select("model_id", *(ratio(name, COST).alias(name) for name in scenarios))
        .filter(isnotnull(_NO_EXCLUSION))
    )
    values = materialize(values).unpivot("model_id", scenarios, "left_out", VALUE)
    is_baseline = col("left_out") == _NO_EXCLUSION
    return (
        with_rank(values, round_for_comparison(VALUE), "value_rank", by=["left_out"])
        .select(
            "left_out",
            "model_id",
            _value_rank_where(is_baseline).alias("base_rank"),
            VALUE,
            when(isnotnull(VALUE), col("value_rank")).alias("value_rank"),
        )
        .filter(~is_baseline)
        .withColumn("rank_change", col("base_rank") - col("value_rank"))
    )


def rank_by_token_mix(
    rated: DataFrame, input_pcts: Sequence[int] = TOKEN_MIXES
) -> DataFrame:
    """Compute cost, value, rank and rank gain over the 50/50 mix for each model and input token percentage."""
    prices = materialize(
        rated.select("model_id", SCORE, "input_cost_per_1m", "output_cost_per_1m")
    )
    input_pct = col("input_pct")
    cost = (
        col("input_cost_per_1m") * input_pct
        + col("output_cost_per_1m") * (100 - input_pct)
    ) / 100
    exploded_pcts = explode(lit(sorted({EVEN_MIX, *input_pcts})).cast("array<bigint>"))
    values = prices.withColumn("input_pct", exploded_pcts).select(
        "model_id",
        input_pct,
        cost.alias("blended_cost"),
        ratio(SCORE, cost).alias(VALUE),
    )
    return (
        with_rank(values, round_for_comparison(VALUE), "value_rank", by=["input_pct"])
        .withColumn(
            "rank_change", _value_rank_where(input_pct == EVEN_MIX) - col("value_rank")
        )
        .filter(input_pct.isin(list(input_pcts)))
    )


def rank_by_composite(rated: DataFrame, cap_percentile: float = 90) -> DataFrame:
    """Rank paid models by the mean of their min-max normalized quality, value and speed per dollar.

    The two ratios are capped first, because a few nearly free outliers would otherwise compress the scale.
    """
    paid = rated.filter(is_paid_model()).select(
        "model_id", SCORE, VALUE, ratio(SPEED, COST).alias("speed_per_dollar")
    )
    paid = materialize(paid)
    for name in (VALUE, "speed_per_dollar"):
        paid = with_percentile_cap(paid, name, name, cap_percentile)
    components = {
        "quality_norm": SCORE,
        "value_norm": VALUE,
        "speed_norm": "speed_per_dollar",
    }
    composite = sum(map(col, components)) / len(components)
    scaled = with_minmax(paid, components, computed=True).select(
        "model_id", *components, composite.alias("composite")
    )
    return with_rank(scaled, round_for_comparison("composite"), "composite_rank")


def _value_rank_where(condition: Column) -> Column:
    """Return the model's ``value_rank`` in the single scenario that matches ``condition``.

    Each model has only a few scenarios, so the window partitions are small.
    """
    return F.max(when(condition, col("value_rank"))).over(
        Window.partitionBy("model_id")
    )


def leave_one_benchmark_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each model's value rank depends on any single benchmark."""
    return rank_without_each_benchmark(read_tables(spark, data_dir))


def token_mix_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the value ranking for input-heavy and output-heavy workloads with the 50/50 token mix."""
    return rank_by_token_mix(read_rated_models(spark, data_dir))


def composite_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paid models by a composite index of quality, value and speed per dollar."""
    return rank_by_composite(read_rated_models(spark, data_dir))
