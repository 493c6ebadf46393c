"""Historical and point-in-time analyses of model prices, scores and rankings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    exp,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from valuerank.functions.dates import month_end, epoch_month
from valuerank.functions.market import blended_cost
from valuerank.functions.numbers import round_for_comparison, stable_sum
from valuerank.operators.ranking import with_rank
from valuerank.operators.selection import top_n_per_group, top_ranked
from valuerank.plans.metrics import (
    COST,
    SCORE,
    VALUE,
    is_paid_model,
    mean_scores,
    rated_models,
    with_value,
)
from valuerank.plans.prices import with_provider
from valuerank.scratch import materialize
from valuerank.session import run_concurrently
from valuerank.sources.tables import Tables, read_table, read_tables


class Months(NamedTuple):
    """An inclusive range of calendar months, from the month of ``first`` to the month of ``last``."""

    first: date
    last: date

    def numbers(self) -> tuple[Column, Column]:
        return epoch_month(lit(self.first)), epoch_month(lit(self.last))


REPORTED_MONTHS = Months(date(2022, 1, 1), date(2025, 12, 1))
COMPARISON_DAY = date(2024, 12, 31)
QUALITY_LEVELS = (50, 60, 70, 80)


def filter_tables_as_of(tables: Tables, as_of_date: date) -> Tables:
    """Filter the tables to scores recorded and prices effective on or before ``as_of_date``."""
    return tables._replace(
        benchmarks=tables.benchmarks.filter(col("recorded_date") <= as_of_date),
        pricing=tables.pricing.filter(col("effective_date") <= as_of_date),
    )


def compare_with_past_ranking(
    tables: Tables, as_of_date: date = COMPARISON_DAY
) -> DataFrame:
    """Compare each rated model's value and rank now and on ``as_of_date``.

    A positive ``rank_change`` means the rank improved.
    """

    def build_ranking(snapshot: Tables, value_col: str, rank_col: str) -> DataFrame:
        values = materialize(
            rated_models(snapshot).select("model_id", col(VALUE).alias(value_col))
        )
        return with_rank(values, round_for_comparison(value_col), rank_col)

    past_ranking, current_ranking = run_concurrently(
        tables.models.sparkSession,
        lambda: build_ranking(
            filter_tables_as_of(tables, as_of_date), "past_value_score", "past_rank"
        ),
        lambda: build_ranking(tables, VALUE, "value_rank"),
    )
    joined = past_ranking.join(current_ranking, "model_id", "right")
    return joined.withColumn("rank_change", col("past_rank") - col("value_rank"))


def select_monthly_leaders(
    tables: Tables, months: Months = REPORTED_MONTHS, max_rank: int = 10
) -> DataFrame:
    """Return the paid models with a value rank of ``max_rank`` or better, using data as of each month end."""
    scores = tables.benchmarks.select(
        "model_id", _first_month("recorded_date", months), "score"
    )
    prices = tables.pricing.select(
        "model_id",
        _first_month("effective_date", months),
        "effective_date",
        blended_cost().alias(COST),
    )
    monthly_updates = (
        scores.unionByName(prices, allowMissingColumns=True)
        .groupBy("model_id", "month")
        .agg(
            stable_sum("score").alias("total"),
            count("score").alias("scores"),
            max_by(COST, "effective_date").alias(COST),
        )
    )
    running_window = Window.partitionBy("model_id").orderBy("month")
    running_metrics = monthly_updates.withColumns(
        {
            SCORE: try_divide(
                F.sum("total").over(running_window),
                F.sum("scores").over(running_window),
            ),
            COST: F.last(COST, ignorenulls=True).over(running_window),
        }
    )
    spans = with_value(_with_last_month(running_metrics, months)).filter(
        isnotnull(VALUE)
    )
    spans = materialize(
        spans.select(
            "model_id",
            "month",
            "last_month",
            VALUE,
            round_for_comparison(VALUE).alias("key"),
        )
    )
    candidates = _explode_months(
        top_n_per_group(spans, ["month", "last_month"], [desc("key")], max_rank)
    )
    leaders = top_ranked(
        _explode_months(spans),
        col("key"),
        "value_rank",
        ["month"],
        max_rank,
        candidates,
    )
    return with_provider(leaders, tables.models).select(
        month_end("month").alias("month_end"),
        "model_id",
        "provider",
        VALUE,
        "value_rank",
    )


def compute_provider_price_index(
    pricing: DataFrame, models: DataFrame, months: Months = REPORTED_MONTHS
) -> DataFrame:
    """Compute the mean cost and price index per provider and month end.

    The index is the geometric mean of each model's cost relative to its launch cost (launch = 100).
    """
    spans = with_provider(_cost_spans(pricing, months), models)
    log_ratio = when(
        is_paid_model() & is_paid_model("launch_cost"),
        log(try_divide(COST, "launch_cost")),
    )
    return (
        _explode_months(spans.withColumn("log_ratio", log_ratio))
        .groupBy("provider", "month")
        .agg(
            count("*").alias("model_count"),
            avg(COST).alias(COST),
            (100 * exp(avg("log_ratio"))).alias("price_index"),
        )
        .select(
            "provider",
            month_end("month").alias("month_end"),
            "model_count",
            COST,
            "price_index",
        )
    )


def find_cheapest_by_quality(
    benchmarks: DataFrame,
    pricing: DataFrame,
    months: Months = REPORTED_MONTHS,
    thresholds: Sequence[int] = QUALITY_LEVELS,
) -> DataFrame:
    """Count the paid models that meet each score threshold at each month end, and find the cheapest."""
    min_score = explode(lit(list(thresholds)).cast("array<bigint>")).alias("min_score")
    offer = struct(round_for_comparison(COST).alias("key"), "model_id", COST).alias(
        "offer"
    )
    # Pre-aggregate to the cheapest model per span before exploding the spans into months.
    offers = (
        _cost_spans(pricing, months)
        .filter(is_paid_model())
        .join(
            mean_scores(benchmarks).select(
                "model_id", round_for_comparison(SCORE).alias(SCORE)
            ),
            "model_id",
        )
        .select("month", "last_month", SCORE, offer, min_score)
        .filter(col(SCORE) >= col("min_score"))
        .groupBy("month", "last_month", "min_score")
        .agg(count("*").alias("model_count"), F.min("offer").alias("offer"))
    )
    start_month, end_month = months.numbers()
    zero_counts = pricing.sparkSession.range(1).select(
        start_month.alias("month"),
        end_month.alias("last_month"),
        min_score,
        lit(0).alias("model_count"),
    )
    return (
        _explode_months(offers.unionByName(zero_counts, allowMissingColumns=True))
        .groupBy(month_end("month").alias("month_end"), "min_score")
        .agg(F.sum("model_count").alias("model_count"), F.min("offer").alias("offer"))
        .select(
            "month_end", "min_score", "model_count", "offer.model_id", f"offer.{COST}"
        )
    )


def list_record_highs(benchmarks: DataFrame) -> DataFrame:
    """Return the dates on which each benchmark reached a record high.

    Scores are aggregated to one row per benchmark and day before the window functions run.
    """
    best_score = F.min(struct((-col("score")).alias("key"), "model_id", "score"))
    daily_best = benchmarks.groupBy("benchmark_name", "recorded_date").agg(
        best_score.alias("best")
    )
    window = Window.partitionBy("benchmark_name").orderBy("recorded_date")
    days_held = datediff(lead("recorded_date").over(window), "recorded_date")
    return (
        daily_best.select(
            "benchmark_name", "recorded_date", "best.model_id", "best.score"
        )
        .withColumn(
            "previous_record",
            F.max("score").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(isnull("previous_record") | (col("score") > col("previous_record")))
        .withColumn("days_held", days_held.cast("bigint"))
    )


def _first_month(date_col: str, months: Months) -> Column:
    """Return the epoch month of ``date_col``, clamped to the start of the reporting range."""
    return greatest(epoch_month(date_col), months.numbers()[0]).alias("month")


def _with_last_month(changes: DataFrame, months: Months) -> DataFrame:
    """Add ``last_month``, the last reported month before the model's next row.

    Expects one row per model and ``month``.
    """
    end_month = months.numbers()[1]
    next_change = lead("month").over(Window.partitionBy("model_id").orderBy("month"))
    return changes.withColumn("last_month", least(next_change - 1, end_month)).filter(
        col("month") <= end_month
    )


def _explode_months(spans: DataFrame) -> DataFrame:
    return spans.withColumn("month", explode(sequence("month", "last_month"))).drop(
        "last_month"
    )


def _cost_spans(pricing: DataFrame, months: Months) -> DataFrame:
    """Return each model's month-end cost and launch cost, with the span of months that price was in effect."""
    monthly_costs = pricing.groupBy(
        "model_id", _first_month("effective_date", months)
    ).agg(
        max_by(blended_cost(), "effective_date").alias(COST),
        min_by(blended_cost(), "effective_date").alias("launch_cost"),
    )
    launch_cost = F.first("launch_cost").over(
        Window.partitionBy("model_id").orderBy("month")
    )
    return _with_last_month(
        monthly_costs.withColumn("launch_cost", launch_cost), months
    )


def value_ranking_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value ranking as of the end of 2024 and each model's rank change since then."""
    return compare_with_past_ranking(read_tables(spark, data_dir))


def monthly_value_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten models by value for each month from 2022 to 2025."""
    return select_monthly_leaders(read_tables(spark, data_dir))


def provider_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's monthly price index, relative to its models' launch prices."""
    return compute_provider_price_index(
        read_table(spark, data_dir, "pricing"), read_table(spark, data_dir, "models")
    )


def cost_of_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's lowest price among paid models with a mean score of at least 50, 60, 70 or 80."""
    benchmarks = read_table(spark, data_dir, "benchmarks")
    pricing = read_table(spark, data_dir, "pricing")
    return find_cheapest_by_quality(benchmarks, pricing)


def benchmark_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark's record highs, with the date each was set and how long it was held."""
    return list_record_highs(read_table(spark, data_dir, "benchmarks"))
