"""Running aggregates over the score feed: weekly statistics and feed health metrics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, when, window
from pyspark.sql.streaming import StreamingQuery

from valuerank.functions.dates import utc_day
from valuerank.functions.market import benchmark_category
from valuerank.ingest.checks import (
    IS_KNOWN,
    REASON,
    check_values,
    known_ids,
    select_valid_feed_rows,
)
from valuerank.plans.prices import with_provider
from valuerank.schema import BENCHMARKS
from valuerank.sources.store import Draft, Store, Version
from valuerank.streaming.runner import (
    CatalogueLoader,
    process_available_feeds,
    keeping_orphans,
    start_stream,
)

WEEKLY_CATEGORY_TOTALS = "weekly_category_totals"
FEED_HEALTH_TOTALS = "feed_health_totals"

_WEEKLY_KEY_COLUMNS = ("week_start", "provider", "category")


def start_weekly_category_scores(
    score_feed: DataFrame,
    catalogue: CatalogueLoader,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain score totals by recorded week, provider and category, deduplicating the stream on ``feed_id``."""
    scores_df = select_valid_feed_rows(score_feed, BENCHMARKS).select(
        "feed_id",
        "model_id",
        trunc("recorded_date", "week").alias("week_start"),
        benchmark_category("benchmark_name").alias("category"),
        "score",
    )

    @keeping_orphans
    def process_batch(batch_df: DataFrame, models_df: DataFrame, draft: Draft) -> None:
        model_totals_df = batch_df.groupBy("model_id", "week_start", "category").agg(
            count("*").alias("score_count"),
            F.sum("score").alias("total"),
            F.max("score").alias("best_score"),
        )
        agg_funcs = {"score_count": F.sum, "total": F.sum, "best_score": F.max}
        _upsert_totals(
            draft,
            WEEKLY_CATEGORY_TOTALS,
            with_provider(model_totals_df, models_df),
            _WEEKLY_KEY_COLUMNS,
            agg_funcs,
        )

    return start_stream(
        scores_df.dropDuplicates(["feed_id"]), catalogue, store, process_batch, every
    )


def weekly_scores(version: Version) -> DataFrame:
    avg_score = (col("total") / col("score_count")).alias("avg_score")
    return version.read(WEEKLY_CATEGORY_TOTALS).select(
        *_WEEKLY_KEY_COLUMNS, "score_count", avg_score, "best_score"
    )


def start_feed_health(
    score_feed: DataFrame,
    catalogue: CatalogueLoader,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain total and invalid score counts in 7-day sliding windows of arrival time, aligned to UTC midnight."""

    def process_batch(batch_df: DataFrame, models_df: DataFrame, draft: Draft) -> None:
        model_counts_df = batch_df.groupBy("model_id", "midnight").agg(
            count("*").alias("row_count"), count(REASON).alias("unsound_count")
        )
        invalid_count = when(col(IS_KNOWN), col("unsound_count")).otherwise(
            col("row_count")
        )
        daily_counts_df = (
            model_counts_df.join(known_ids(models_df), "model_id", "left")
            .groupBy("midnight")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum(invalid_count).alias("invalid_count"),
            )
        )
        windowed_df = daily_counts_df.withColumn(
            "window_start", utc_day(window("midnight", "7 days", "1 day").start)
        )
        _upsert_totals(
            draft,
            FEED_HEALTH_TOTALS,
            windowed_df,
            ["window_start"],
            {"row_count": F.sum, "invalid_count": F.sum},
        )

    day_start = window("received_at", "1 day").start.alias("midnight")
    checked_df = check_values(score_feed, BENCHMARKS).select(
        "model_id", day_start, REASON
    )
    return start_stream(checked_df, catalogue, store, process_batch, every)


def feed_health(version: Version) -> DataFrame:
    invalid_share = (col("invalid_count") / col("row_count")).alias("invalid_share")
    return version.read(FEED_HEALTH_TOTALS).select(
        "window_start", "row_count", "invalid_count", invalid_share
    )


def _upsert_totals(
    draft: Draft,
    name: str,
    partial_totals_df: DataFrame,
    key_columns: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> None:
    """Merge partial aggregates into the stored totals, reading and writing only the affected keys."""

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            *(agg_func(column).alias(column) for column, agg_func in agg_funcs.items())
        )

    batch_totals_df = aggregate_by_key(partial_totals_df)
    if name not in draft:
        draft.upsert(name, batch_totals_df, key_columns, clustered_by=key_columns[0])
        return
    batch_totals_df.persist()
    try:
        stored_totals_df = draft.read(
            name, among=batch_totals_df.select(*key_columns)
        ).select(batch_totals_df.columns)
        draft.upsert(
            name,
            aggregate_by_key(batch_totals_df.unionByName(stored_totals_df)),
            key_columns,
        )
    finally:
        batch_totals_df.unpersist()


def stream_weekly_category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the score feed and return weekly score statistics per provider and category."""
    return weekly_scores(
        process_available_feeds(
            spark, data_dir, start_weekly_category_scores, BENCHMARKS
        )
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the score feed and return the share of invalid scores per 7-day sliding window of arrival time."""
    return feed_health(
        process_available_feeds(spark, data_dir, start_feed_health, BENCHMARKS)
    )
