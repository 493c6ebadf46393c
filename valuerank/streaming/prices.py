"""Streaming tables built from the price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.streaming import StreamingQuery

from valuerank.functions.market import price_tier
from valuerank.functions.numbers import round_for_comparison, pct_change
from valuerank.ingest.checks import (
    filter_known_models,
    select_valid_feed_rows,
    get_latest_valid_rows,
)
from valuerank.ingest.incremental import PRICE_ORDER, get_latest_prices
from valuerank.operators.selection import latest_per_key
from valuerank.plans.metrics import COST, is_paid_model
from valuerank.plans.prices import price_moves
from valuerank.schema import PRICING
from valuerank.sources.store import Draft, Store, Version
from valuerank.streaming.runner import (
    CatalogueLoader,
    process_available_feeds,
    keeping_orphans,
    start_stream,
)

CURRENT_PRICES = "current_prices"
PRICES = "prices"
ALERTS = "price_cut_alerts"

ALERT_PCT_CHANGE_THRESHOLD = -20

_ALERT_DETAIL_COLUMNS = ("cost", "previous_date", "previous_cost", "pct_change")


def start_latest_pricing(
    price_feed: DataFrame,
    catalogue: CatalogueLoader,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``current_prices``. Streaming state holds one price per model; a batch upserts only its own models."""

    @keeping_orphans
    def process_batch(batch_df: DataFrame, models_df: DataFrame, draft: Draft) -> None:
        latest_df = filter_known_models(
            latest_per_key(batch_df, ["model_id"], PRICE_ORDER), models_df
        )
        draft.upsert(
            CURRENT_PRICES,
            latest_df.withColumn("price_tier", price_tier(COST)),
            ["model_id"],
            PRICE_ORDER,
        )

    return start_stream(
        get_latest_prices(select_valid_feed_rows(price_feed, PRICING)),
        catalogue,
        store,
        process_batch,
        every,
    )


def start_price_cut_alerts(
    price_feed: DataFrame,
    catalogue: CatalogueLoader,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``price_cut_alerts`` by upserting the alerts that each batch raises, revises or withdraws.

    A late or corrected price affects both its own price change and the next one, so alerts are recomputed from
    the full history of each model in the batch and compared with that model's active alerts.
    """

    def process_batch(batch_df: DataFrame, models_df: DataFrame, draft: Draft) -> None:
        latest_df = get_latest_valid_rows(batch_df, PRICING, models_df).drop(
            "source_url", "currency"
        )
        affected_ids_df = (
            draft.upsert(PRICES, latest_df, PRICING.key, ["feed_id"], "model_id")
            .select("model_id")
            .distinct()
        )
        price_cuts_df = _find_steep_price_cuts(draft.read(PRICES, affected_ids_df))
        active_alerts_df = (
            standing_alerts(draft, affected_ids_df)
            if ALERTS in draft
            else price_cuts_df.limit(0)
        )
        draft.upsert(
            ALERTS,
            _diff_alerts(active_alerts_df, price_cuts_df),
            PRICING.key,
            clustered_by="model_id",
        )

    return start_stream(price_feed, catalogue, store, process_batch, every)


def standing_alerts(version: Version, among: DataFrame | None = None) -> DataFrame:
    """Return the active (not withdrawn) alerts."""
    alerts_df = version.read(ALERTS, among).filter(col("status") != "withdrawn")
    return alerts_df.select(*PRICING.key, *_ALERT_DETAIL_COLUMNS)


def _find_steep_price_cuts(prices_df: DataFrame) -> DataFrame:
    changes_df = price_moves(prices_df).withColumns(
        {"cost": col(COST), "pct_change": pct_change(COST, "previous_cost")}
    )
    return changes_df.filter(
        is_paid_model("previous_cost")
        & (round_for_comparison("pct_change") <= ALERT_PCT_CHANGE_THRESHOLD)
    )


def _diff_alerts(active_alerts_df: DataFrame, price_cuts_df: DataFrame) -> DataFrame:
    join_keys = list(PRICING.key)
    details = struct(*_ALERT_DETAIL_COLUMNS)
    old, new = col("old"), col("new")
    status = (
        when(old.isNull(), "raised")
        .when(new.isNull(), "withdrawn")
        .otherwise("revised")
    )
    return (
        active_alerts_df.select(*join_keys, details.alias("old"))
        .join(price_cuts_df.select(*join_keys, details.alias("new")), join_keys, "full")
        .filter(~old.eqNullSafe(new))
        .withColumns({"details": coalesce(new, old), "status": status})
        .select(*join_keys, "details.*", "status")
    )


def stream_latest_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price feed and return each model's current price and tier."""
    return process_available_feeds(spark, data_dir, start_latest_pricing, PRICING).read(
        CURRENT_PRICES
    )


def stream_price_cut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price feed and return the active alerts for price cuts of 20% or more."""
    return standing_alerts(
        process_available_feeds(spark, data_dir, start_price_cut_alerts, PRICING)
    )
