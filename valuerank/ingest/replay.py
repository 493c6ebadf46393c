"""Reprocess quarantined scores and prices after the catalogue has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from valuerank.functions.market import blended_cost
from valuerank.ingest.checks import (
    REASON,
    violated_rule_name,
    check_rows,
    check_values,
    filter_rejected,
    filter_valid,
    select_valid_feed_rows,
)
from valuerank.ingest.merge import merge_feed
from valuerank.ingest.quarantine import feed_quarantine_name, read_feed_quarantine
from valuerank.operators.joins import join_dimension
from valuerank.operators.ranking import with_row_number
from valuerank.operators.selection import latest_per_key, union_all
from valuerank.schema import BENCHMARKS, FACT_TABLES, MODELS, Table
from valuerank.scratch import materialize
from valuerank.session import map_concurrently
from valuerank.sources.store import FILE, Draft, list_source_files
from valuerank.sources.tables import get_max_id, read_feeds, create_temp_store_from_dir


def replay_quarantine(draft: Draft) -> DataFrame:
    """Revalidate the quarantined scores and prices, then merge and release those that now pass.

    Returns each row's ``outcome``: ``held`` with the rule it still violates, ``merged``, or ``superseded`` by a
    later feed row with the same key. An existing stored row was merged after its model was added, so it is newer
    and takes precedence. Tables and quarantines are published atomically.
    """
    outcomes = map_concurrently(
        draft.spark, FACT_TABLES, lambda table: _replay(table, draft)
    )
    draft.publish()
    return union_all(outcomes.values())


def _replay(table: Table, draft: Draft) -> DataFrame:
    keys = list(table.key)
    stored = draft.read(table.name)
    quarantine_name = feed_quarantine_name(table)
    if quarantine_name in draft:
        quarantined = draft.read_located(quarantine_name)
    else:
        quarantined = read_feed_quarantine(draft, table).withColumn(FILE, lit(""))
    value_checked = check_values(
        quarantined.withColumnRenamed(REASON, "earlier_reason"), table
    )
    # A catalogue change cannot fix invalid values, so only join the rows that pass the value checks.
    catalogue_checked = materialize(
        check_rows(filter_valid(value_checked), table, draft.read(MODELS.name))
    )
    checked_rows = filter_rejected(value_checked).unionByName(catalogue_checked)
    recovered = select_valid_feed_rows(filter_valid(catalogue_checked), table)

    value = col("score") if table is BENCHMARKS else blended_cost()
    existing = _filter_to_recovered_models(stored, recovered).select(
        *keys, value.alias("stored_value"), lit(True).alias("is_stored")
    )
    latest = materialize(
        latest_per_key(recovered, keys, ["feed_id"]).join(existing, keys, "left")
    )
    is_new = isnull("is_stored")
    if stale_files := list_source_files(
        checked_rows.filter(~col(REASON).eqNullSafe(col("earlier_reason")))
    ):
        inserts = with_row_number(
            latest.filter(is_new).select(table.columns),
            [],
            "id",
            after=get_max_id(stored),
        )
        draft.append(table.name, inserts.select(table.stored_columns))
        draft.leave_out_files(quarantine_name, stale_files)
        draft.append(
            quarantine_name,
            filter_rejected(checked_rows)
            .filter(col(FILE).isin(stale_files))
            .drop("earlier_reason", FILE),
        )

    final_value = (
        when(is_new, value).otherwise(col("stored_value")).alias("stored_value")
    )
    merge_results = latest.select(
        *keys, final_value, when(is_new, col("feed_id")).alias("winner")
    )
    outcome = when(col("feed_id") == col("winner"), "merged").otherwise("superseded")
    released = join_dimension(recovered, merge_results, keys).select(
        "feed_id", "model_id", outcome.alias("outcome"), "stored_value"
    )
    still_rejected = filter_rejected(checked_rows).select(
        "feed_id",
        "model_id",
        lit("held").alias("outcome"),
        violated_rule_name().alias(REASON),
    )
    return still_rejected.unionByName(released, allowMissingColumns=True).select(
        lit(table.feed_name).alias("table_name"), "*"
    )


def _filter_to_recovered_models(stored: DataFrame, recovered: DataFrame) -> DataFrame:
    """Filter ``stored`` to models with recovered rows. Their ids are computed first to avoid shuffling the table."""
    common_ids = (
        stored.select("model_id")
        .distinct()
        .join(recovered.select("model_id").distinct(), "model_id")
    )
    return join_dimension(stored, materialize(common_ids), ["model_id"], "left_semi")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge scores and prices into a copy of the store, then the new catalogue, and replay the rejected rows."""
    store = create_temp_store_from_dir(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    for table, feed in feeds.by_table((*FACT_TABLES, MODELS)):
        merge_feed(feed, table, store.draft())
    return replay_quarantine(store.draft())
