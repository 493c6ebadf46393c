"""Build and publish the six standard reports from a snapshot of the store."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from valuerank.errors import ReportError
from valuerank.functions.market import (
    CATEGORIES,
    TIER_NAMES,
    Categories,
    label_sort_key,
)
from valuerank.operators.selection import union_all
from valuerank.plans import reports
from valuerank.publish.figures import Figures
from valuerank.sources.store import Draft, Version
from valuerank.sources.tables import read_tables, create_temp_store

logger = logging.getLogger(__name__)

# Report builders by name. Each takes the model metrics; the three full ``RANKINGS`` also accept a ranker.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "value_score_ranking": lambda metrics, *ranker: reports.rank_by_value(
        metrics.rated, *ranker
    ),
    "best_per_tier": lambda metrics: reports.select_best_per_tier(
        metrics.rated, metrics.tier_bounds
    ),
    "category_rankings": lambda metrics, *ranker: reports.rank_within_categories(
        metrics.by_category, *ranker
    ),
    "price_evolution": lambda metrics: reports.list_price_changes(
        metrics.tables.pricing, metrics.tables.models
    ),
    "speed_vs_cost": lambda metrics, *ranker: reports.rank_by_speed_per_dollar(
        metrics.rated, *ranker
    ),
    "top_model_per_benchmark": lambda metrics: reports.select_top_scores(
        metrics.tables.benchmarks, metrics.tables.models
    ),
}
RANKINGS = ("value_score_ranking", "category_rankings", "speed_vs_cost")


def report_sort_order(
    name: str, categories: Categories = CATEGORIES
) -> list[Column | str]:
    """Return the sort keys for the named result, or an empty list if it has no defined order."""
    leading_keys = {
        "value_score_ranking": ["value_rank"],
        "best_per_tier": [label_sort_key("price_tier", TIER_NAMES)],
        "category_rankings": [label_sort_key("category", categories), "category_rank"],
        "price_evolution": ["provider", "model_id", "effective_date"],
        "speed_vs_cost": ["efficiency_rank"],
        "top_model_per_benchmark": ["benchmark_name"],
        "model_summary": [],
        "benchmark_matrix": [],
        "price_timeline": ["effective_date"],
        "category_top3": ["category", "category_rank"],
        "value_ranking_in_usd": ["value_rank"],
    }
    return [*leading_keys[name], "model_id"] if name in leading_keys else []


def sort_report(
    df: DataFrame, name: str, categories: Categories = CATEGORIES
) -> DataFrame:
    sort_keys = report_sort_order(name, categories)
    return df.orderBy(*sort_keys) if sort_keys else df


def publish_reports(
    metrics: Figures, draft: Draft, file_format: str = "parquet"
) -> Version:
    """Write the reports in order and publish them together. Fail fast with a ``ReportError`` naming the report.

    CSV and JSON output is sorted for human readers. Parquet output skips the sort.
    """
    for name, build in REPORTS.items():
        try:
            report = build(metrics)
            if file_format != "parquet":
                report = sort_report(report, name, metrics.categories)
            draft.replace(name, report, file_format)
        except Exception as error:
            raise ReportError(f"Report {name} failed: {error}") from error
        logger.info("Wrote report %s", name)
    return draft.publish()


def describe_reports(version: Version) -> DataFrame:
    """Return the row count and distinct model count of each saved report, including empty reports."""
    return union_all(
        version.read(name).agg(
            lit(position).cast("bigint").alias("position"),
            lit(name).alias("report"),
            count("*").alias("row_count"),
            count_distinct("model_id").alias("model_count"),
        )
        for position, name in enumerate(REPORTS, 1)
    )


def report_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six standard reports and return their row and model counts."""
    return describe_reports(
        publish_reports(
            Figures(read_tables(spark, data_dir)), create_temp_store(spark).draft()
        )
    )
