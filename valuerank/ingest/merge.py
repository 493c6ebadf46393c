"""Upsert a feed of new and corrected rows into a stored table."""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from valuerank.ingest.checks import select_valid_feed_rows
from valuerank.ingest.quarantine import update_feed_quarantine
from valuerank.ingest.reconcile import ACTION, reconcile, get_rejected_feed_rows
from valuerank.operators.joins import can_broadcast
from valuerank.operators.ranking import with_row_number
from valuerank.operators.selection import union_all
from valuerank.schema import BENCHMARKS, MODELS, PRICING, Table
from valuerank.scratch import materialize
from valuerank.session import ROWS_PER_TASK, run_concurrently, map_concurrently
from valuerank.sources.store import FILE, Draft, list_source_files
from valuerank.sources.tables import get_max_id, read_table, create_temp_store_from_dir

logger = logging.getLogger(__name__)


def merge_feed(feed: DataFrame, table: Table, draft: Draft) -> DataFrame:
    """Upsert the latest valid feed row for each key and quarantine the invalid rows.

    Nothing is deleted, existing rows keep their ids and new rows get higher ones. Returns the merged table with
    the ``action`` taken on each row: inserted, updated or unchanged. Only the files that contain an
    updated row are rewritten.
    """
    stored = draft.read_located(table.name)
    models = draft.read(MODELS.name)
    reconciled = materialize(
        reconcile(feed, table, models, _read_affected_files(stored, feed, table))
    )
    action_counts = (
        reconciled.filter(isnotnull(ACTION)).groupBy(ACTION, FILE).count().collect()
    )
    stale_files = {file for action, file, _ in action_counts if action == "updated"}
    in_stale_file = col(FILE).isin(stale_files)
    write_counts = Counter()
    for action, file, count in action_counts:
        if action == "inserted" or file in stale_files:
            write_counts[action] += count

    def write_rows(action: str) -> DataFrame:
        df = reconciled.filter(col(ACTION) == action)
        if action == "unchanged":
            df = df.filter(in_stale_file)
        if action == "inserted" and table.is_fact:
            # Assign ids in key order when the rows fit in one task and can be sorted without a shuffle.
            if write_counts[action] <= ROWS_PER_TASK:
                df = df.coalesce(1).sortWithinPartitions(*table.key)
            df = with_row_number(
                df.select(table.columns), [], "id", after=get_max_id(stored)
            )
        return draft.append(table.name, df.select(table.stored_columns)).withColumn(
            ACTION, lit(action)
        )

    draft.leave_out_files(table.name, stale_files)
    written_by_action, _ = run_concurrently(
        draft.spark,
        lambda: map_concurrently(draft.spark, write_counts, write_rows),
        lambda: update_feed_quarantine(
            draft, table, get_rejected_feed_rows(reconciled, feed, table), feed
        ),
    )
    draft.publish()
    logger.info(
        "Merged %s into %s, writing %s", table.feed_name, table.name, dict(write_counts)
    )
    unaffected_rows = (
        stored.filter(~in_stale_file).drop(FILE).withColumn(ACTION, lit("unchanged"))
    )
    key_columns = ["id", *table.key] if table.is_fact else table.key
    return union_all([unaffected_rows, *written_by_action.values()]).select(
        *key_columns, *table.value_columns, ACTION
    )


def mark_current_prices(pricing: DataFrame) -> DataFrame:
    """Add ``is_current``, true on each model's latest date. Each window partition has at most one row per day."""
    latest_date = F.max("effective_date").over(Window.partitionBy("model_id"))
    return pricing.withColumn("is_current", col("effective_date") == latest_date)


def _read_affected_files(stored: DataFrame, feed: DataFrame, table: Table) -> DataFrame:
    """Return the rows of the files the feed may change. A small feed prunes most files of a large table."""
    if can_broadcast(stored) or not can_broadcast(feed):
        return stored
    feed_keys = broadcast(select_valid_feed_rows(feed, table).select(*table.key))
    return stored.filter(
        col(FILE).isin(
            list_source_files(stored.join(feed_keys, list(table.key), "left_semi"))
        )
    )


def _merge_into_copy(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return merge_feed(
        read_table(spark, data_dir, table.feed_name),
        table,
        create_temp_store_from_dir(spark, data_dir).draft(),
    )


def upsert_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new catalogue snapshot into a copy of the store. Returns the merged models."""
    return _merge_into_copy(spark, data_dir, MODELS)


def upsert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and corrected scores into a copy of the store. Returns the merged scores."""
    return _merge_into_copy(spark, data_dir, BENCHMARKS)


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, corrected and back-dated prices into a copy of the store, marking each current price."""
    return mark_current_prices(_merge_into_copy(spark, data_dir, PRICING).drop("id"))
