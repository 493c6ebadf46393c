"""Incremental updates of the per-model summary from batches of scores and prices.

Besides the summary, the store holds the latest score per key and the current price per model, each with the
``feed_id`` that set it. A batch upserts its own rows and reads back only the rows of the affected models.
Conflicts resolve to the highest ``feed_id``, so the result is independent of batch order and batch boundaries.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from valuerank.functions.columns import content_digest
from valuerank.functions.dates import utc_day
from valuerank.functions.market import blended_cost
from valuerank.ingest.checks import filter_known_models, select_valid_feed_rows
from valuerank.operators.selection import latest_per_key, union_all
from valuerank.plans.metrics import COST, SCORE, VALUE, mean_scores, with_value
from valuerank.schema import BENCHMARKS, PRICING, Table
from valuerank.scratch import materialize
from valuerank.session import run_concurrently, map_concurrently
from valuerank.sources.store import Draft, Store, Version
from valuerank.sources.tables import Tables, read_table, read_tables, create_temp_store

logger = logging.getLogger(__name__)

SUMMARY = "model_summary"
PRICE_ORDER = ("effective_date", "feed_id")

_SCORES = "surviving_scores"
_PRICES = "current_prices"
_SCORE_COLUMNS = [*BENCHMARKS.key, "feed_id", "score"]
_MIN_FEED_ID = -(2**63)


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return the blended cost of each model's latest price, breaking date ties by highest ``feed_id``."""
    costs = prices.select("model_id", *PRICE_ORDER, blended_cost().alias(COST))
    return latest_per_key(costs, ["model_id"], PRICE_ORDER)


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the score with the highest ``feed_id`` for each model, benchmark and date."""
    return latest_per_key(scores.select(_SCORE_COLUMNS), BENCHMARKS.key, ["feed_id"])


def get_latest_scores_and_prices(
    scores: DataFrame, prices: DataFrame, models: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the latest scores and prices of known models. Expects validated, typed feed rows."""
    return filter_known_models(get_latest_scores(scores), models), filter_known_models(
        get_latest_prices(prices), models
    )


def update_summary(scores: DataFrame, prices: DataFrame, draft: Draft) -> None:
    """Upsert a batch's latest scores and prices into the draft and recompute the summary for the affected models."""
    upserted_dfs = run_concurrently(
        draft.spark,
        lambda: draft.upsert(
            _SCORES,
            scores.select(_SCORE_COLUMNS),
            BENCHMARKS.key,
            ["feed_id"],
            "model_id",
        ),
        lambda: draft.upsert(_PRICES, prices, ["model_id"], PRICE_ORDER, "model_id"),
    )
    affected_ids = (
        union_all(df.select("model_id") for df in upserted_dfs).distinct()
        if SUMMARY in draft
        else None
    )
    metrics = mean_scores(draft.read(_SCORES, affected_ids)).join(
        draft.read(_PRICES, affected_ids), "model_id"
    )
    draft.upsert(
        SUMMARY,
        with_value(metrics).select("model_id", "score_count", SCORE, COST, VALUE),
        ["model_id"],
    )


def read_summary(version: Version) -> DataFrame:
    return version.read(SUMMARY).drop("revision")


def apply_batch(name: str, scores: DataFrame, prices: DataFrame, store: Store) -> None:
    """Apply a batch to the summary and record its name in the same commit. Skip batches already applied."""
    draft = store.draft()
    applied_batches = draft.marks.setdefault("applied_batches", [])
    if name in applied_batches:
        logger.info("Batch %s is already applied", name)
        return
    update_summary(scores, prices, draft)
    applied_batches.append(name)
    draft.publish()


def catch_up_by_year(
    tables: Tables,
    score_feed: DataFrame,
    price_feed: DataFrame,
    store: Store,
    tables_version: str = "",
) -> None:
    """Bootstrap the summary from the stored tables, then apply the feeds in one batch per UTC year of arrival.

    Batches are named by year and content digest, so a rerun resumes after an interruption and reprocesses changed
    years. The summary is rebuilt if ``tables_version`` differs from the version it was bootstrapped from.
    """
    _bootstrap_summary(tables, f"stored tables {tables_version}".strip(), store)
    year = F.year(utc_day("received_at")).alias("year")
    feeds = {
        BENCHMARKS: score_feed.select("*", year),
        PRICING: price_feed.select("*", year),
    }
    feed_ids = union_all(
        feeds[table].select("year", "feed_id", lit(table.name).alias("feed"))
        for table in feeds
    )
    year_digests = sorted(
        feed_ids.groupBy("year").agg(content_digest("feed", "feed_id")).collect()
    )
    applied_batches = store.latest().marks["applied_batches"]
    pending_batches = {
        year: name
        for year, digest in year_digests
        if (name := f"{year} ({digest})") not in applied_batches
    }
    if not pending_batches:
        return

    def partition_by_year(table: Table) -> DataFrame:
        valid_rows = select_valid_feed_rows(
            feeds[table].filter(col("year").isin(*pending_batches)), table, "year"
        )
        return materialize(valid_rows.drop("source_url", "currency"), "year")

    partitioned_feeds = map_concurrently(store.spark, feeds, partition_by_year)
    for year, name in pending_batches.items():
        scores, prices = (
            df.filter(col("year") == year) for df in partitioned_feeds.values()
        )
        apply_batch(
            name, *get_latest_scores_and_prices(scores, prices, tables.models), store
        )


def _bootstrap_summary(tables: Tables, name: str, store: Store) -> None:
    draft = store.draft()
    if name in draft.marks.get("applied_batches", ()):
        return
    draft.clear()
    draft.marks["applied_batches"] = [name]
    sentinel_feed_id = {"feed_id": lit(_MIN_FEED_ID)}
    scores = tables.benchmarks.withColumns(sentinel_feed_id)
    prices = tables.pricing.withColumns(sentinel_feed_id)
    update_summary(scores, get_latest_prices(prices), draft)
    draft.publish()


def incremental_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-model value summary after applying the score and price feeds year by year."""
    store = create_temp_store(spark)
    feeds = (read_table(spark, data_dir, name) for name in ("score_feed", "price_feed"))
    catch_up_by_year(read_tables(spark, data_dir), *feeds, store)
    return read_summary(store.latest())
