"""Resumable pipeline from raw input to the store, reports, chart datasets and site export."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from valuerank.functions.columns import content_digest
from valuerank.functions.market import CATEGORIES, TIER_BOUNDS, Categories, TierBounds
from valuerank.ingest.reload import reload_from_feeds, reload_good_lines
from valuerank.operators.selection import union_all
from valuerank.publish.charts import publish_charts
from valuerank.publish.figures import Figures
from valuerank.publish.reports import publish_reports
from valuerank.publish.site import publish_site
from valuerank.scratch import scratch_path
from valuerank.sources.store import Draft, Store, Version
from valuerank.sources.tables import (
    Tables,
    read_delivered_lines,
    read_feeds,
    read_stored_tables,
)

logger = logging.getLogger(__name__)

_PRIMARY_METRICS = {
    "value_score_ranking": "value_score",
    "best_per_tier": "value_score",
    "category_rankings": "category_score",
    "price_evolution": "pct_change_from_prev",
    "speed_vs_cost": "speed_per_dollar",
    "top_model_per_benchmark": "score",
}


def refresh(
    feeds: Tables,
    output_dir: str,
    run_id: str,
    categories: Categories = CATEGORIES,
    tier_bounds: TierBounds = TIER_BOUNDS,
) -> Version:
    """Publish ``store``, ``reports``, ``charts`` and ``site`` under ``output_dir``, and return the site version.

    Each stage records ``run_id`` with its published output. Rerunning with the same id therefore resumes
    at the first incomplete stage, while a new id triggers a full refresh.
    """
    run_stage = partial(_run_stage, feeds.models.sparkSession, output_dir, run_id)
    snapshot = run_stage("store", lambda draft: reload_from_feeds(feeds, draft))
    metrics = Figures(read_stored_tables(snapshot), categories, tier_bounds)
    reports = run_stage("reports", lambda draft: publish_reports(metrics, draft))
    run_stage("charts", lambda draft: publish_charts(metrics, draft))
    return run_stage("site", lambda draft: publish_site(metrics, draft, reports))


def refresh_from_csv(
    lines: Tables,
    output_dir: str,
    categories: Categories = CATEGORIES,
    tier_bounds: TierBounds = TIER_BOUNDS,
) -> Version:
    """Load valid CSV lines into ``store``, publish the other outputs at fixed paths, and return the site version.

    The outputs are ``reports/NAME`` (sorted CSV), ``charts/NAME`` (Parquet) and ``site/NAME`` (JSON). Runs are keyed
    by the input's content hash: identical input resumes at the first incomplete stage; changed input starts a new run.
    """
    run_stage = partial(_run_stage, lines.models.sparkSession, output_dir)
    digest = " ".join(df.agg(content_digest(*df.columns)).first()[0] for df in lines)
    snapshot = run_stage(digest, "store", lambda draft: reload_good_lines(lines, draft))
    metrics = Figures(read_stored_tables(snapshot), categories, tier_bounds)
    export = partial(
        run_stage,
        f"{digest} {snapshot.number} {categories} {tier_bounds}",
        begin=Store.fixed_path_draft,
    )
    export("reports", lambda draft: publish_reports(metrics, draft, "csv"))
    export("charts", lambda draft: publish_charts(metrics, draft))
    return export("site", lambda draft: publish_site(metrics, draft))


def _run_stage(
    spark: SparkSession,
    output_dir: str,
    run_id: str,
    name: str,
    publish: Callable[[Draft], object],
    begin: Callable[[Store], Draft] = Store.draft,
) -> Version:
    store = Store(spark, f"{output_dir}/{name}")
    if store.draft().marks.get("refresh_run") == run_id:
        logger.info("Stage %s of run %s is already finished", name, run_id)
    else:
        draft = begin(store)
        draft.marks["refresh_run"] = run_id
        publish(draft)
    return store.latest()


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three feeds into a new store, publish every output, and return the exported value ranking."""
    site = refresh(
        read_feeds(spark, data_dir), scratch_path(spark, "refresh"), run_id="first"
    )
    ranking = site.read("value_score_ranking").select("record.*")
    return ranking.select(
        "model_id", "provider", "model_name", "value_score", "value_rank"
    )


def csv_to_site_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input CSV files, publish every output, and return the exported records with their primary metric."""
    site = refresh_from_csv(
        read_delivered_lines(spark, data_dir), scratch_path(spark, "refresh")
    )
    return union_all(
        site.read(section).select(
            lit(section).alias("section"),
            "position",
            "record.model_id",
            "record.provider",
            col("record")[metric].alias("figure"),
        )
        for section, metric in _PRIMARY_METRICS.items()
    )
