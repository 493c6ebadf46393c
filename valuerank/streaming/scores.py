"""Streaming tables built from the score feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from valuerank.functions.columns import any_of
from valuerank.ingest.checks import (
    check_rows,
    select_valid_feed_rows,
    get_latest_valid_rows,
)
from valuerank.ingest.incremental import (
    get_latest_scores,
    read_summary,
    update_summary,
    get_latest_scores_and_prices,
)
from valuerank.ingest.quarantine import quarantine_feed_rows
from valuerank.plans.prices import with_provider
from valuerank.schema import BENCHMARKS, PRICING
from valuerank.sources.store import Draft, Store
from valuerank.streaming.runner import (
    CatalogueLoader,
    process_available_feeds,
    keeping_orphans,
    start_stream,
)

SCORES = "scores"
BENCHMARK_LEADERS = "benchmark_leaders"


def start_score_ingest(
    score_feed: DataFrame,
    catalogue: CatalogueLoader,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert valid scores into ``scores`` and quarantine the rest until they are redelivered and pass validation."""
    columns = [*BENCHMARKS.key, *BENCHMARKS.value_columns, "feed_id"]

    def process_batch(batch_df: DataFrame, models_df: DataFrame, draft: Draft) -> None:
        draft.upsert(
            SCORES,
            get_latest_valid_rows(batch_df, BENCHMARKS, models_df).select(columns),
            BENCHMARKS.key,
            ["feed_id"],
        )
        quarantine_feed_rows(
            draft, BENCHMARKS, check_rows(batch_df, BENCHMARKS, models_df)
        )

    return start_stream(score_feed, catalogue, store, process_batch, every)


def start_benchmark_leaders(
    score_feed: DataFrame,
    catalogue: CatalogueLoader,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``benchmark_leaders``, the top scores per benchmark after corrections, including ties.

    Streaming state provides the latest score for each key in a batch. New leaders are selected from those scores
    and the previous leaders. A benchmark's other scores are rescanned only if a correction lowered its maximum.
    """
    columns = ["benchmark_name", "model_id", "recorded_date", "provider", "score"]

    @keeping_orphans
    def process_batch(batch_df: DataFrame, models_df: DataFrame, draft: Draft) -> None:
        latest_df = with_provider(get_latest_scores(batch_df), models_df)
        upserted_df = draft.upsert(
            SCORES, latest_df, BENCHMARKS.key, ["feed_id"]
        ).select(columns)
        leaders_df = (
            draft.read(BENCHMARK_LEADERS)
            if BENCHMARK_LEADERS in draft
            else upserted_df.limit(0)
        )
        candidates_df = upserted_df.unionByName(
            leaders_df.join(upserted_df, list(BENCHMARKS.key), "left_anti")
        )
        max_scores = _get_max_scores_by_benchmark(candidates_df)
        if benchmarks_to_rescan := [
            name
            for name, score in _get_max_scores_by_benchmark(leaders_df).items()
            if max_scores[name] < score
        ]:
            needs_rescan = col("benchmark_name").isin(benchmarks_to_rescan)
            rescanned_df = draft.read(SCORES).filter(needs_rescan).select(columns)
            candidates_df = candidates_df.filter(~needs_rescan).unionByName(
                rescanned_df
            )
            max_scores = _get_max_scores_by_benchmark(candidates_df)
        is_max_score = any_of(
            (col("benchmark_name") == name) & (col("score") == score)
            for name, score in max_scores.items()
        )
        draft.replace(BENCHMARK_LEADERS, candidates_df.filter(is_max_score))

    return start_stream(
        get_latest_scores(select_valid_feed_rows(score_feed, BENCHMARKS)),
        catalogue,
        store,
        process_batch,
        every,
    )


def start_value_scores(
    score_feed: DataFrame,
    price_feed: DataFrame,
    catalogue: CatalogueLoader,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``model_summary``, recomputing a model's summary whenever its scores or price change."""
    scores_df = select_valid_feed_rows(score_feed, BENCHMARKS)
    prices_df = select_valid_feed_rows(price_feed, PRICING)
    combined_df = scores_df.unionByName(prices_df, allowMissingColumns=True).drop(
        "source_url", "currency"
    )

    def process_batch(batch_df: DataFrame, models_df: DataFrame, draft: Draft) -> None:
        update_summary(
            *get_latest_scores_and_prices(
                batch_df.filter(isnotnull("score")),
                batch_df.filter(isnull("score")),
                models_df,
            ),
            draft,
        )

    return start_stream(combined_df, catalogue, store, process_batch, every)


def _get_max_scores_by_benchmark(scores_df: DataFrame) -> dict[str, float]:
    return dict(scores_df.groupBy("benchmark_name").agg(F.max("score")).collect())


def stream_score_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the score feed and return the validated scores with corrections applied."""
    return process_available_feeds(
        spark, data_dir, start_score_ingest, BENCHMARKS
    ).read(SCORES)


def stream_benchmark_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the score feed and return the top scores for each benchmark."""
    return process_available_feeds(
        spark, data_dir, start_benchmark_leaders, BENCHMARKS
    ).read(BENCHMARK_LEADERS)


def stream_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the score and price feeds and return each model's value score."""
    return read_summary(
        process_available_feeds(
            spark, data_dir, start_value_scores, BENCHMARKS, PRICING
        )
    )
