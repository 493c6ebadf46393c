"""Archive models that are no longer in the catalogue, along with their scores and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from valuerank.operators.selection import union_all
from valuerank.schema import BENCHMARKS, MODELS, PRICING, TABLES, Table
from valuerank.scratch import materialize
from valuerank.session import map_concurrently
from valuerank.sources.store import Draft, Version
from valuerank.sources.tables import read_table, create_temp_store_from_dir


def archive_name(table: Table) -> str:
    return f"{table.name}_archive"


def retire_unlisted(snapshot: DataFrame, draft: Draft) -> Version:
    """Archive every stored model missing from a full catalogue ``snapshot``. Invalid rows still count as listed.

    The archive tables are in the same store and are published atomically with the active tables, so each row is
    always in exactly one of the two. Only the files that contained a retired row are rewritten.
    """
    listed_ids = snapshot.select("model_id").distinct()
    unlisted_ids = materialize(
        draft.read(MODELS.name)
        .select("model_id")
        .join(listed_ids, "model_id", "left_anti")
    )

    def archive_rows(table: Table) -> None:
        retired_rows = draft.read(table.name).join(
            unlisted_ids, "model_id", "left_semi"
        )
        draft.append(archive_name(table), retired_rows.select(table.stored_columns))
        draft.remove(table.name, unlisted_ids)

    if archive_name(MODELS) not in draft or not unlisted_ids.isEmpty():
        map_concurrently(draft.spark, TABLES, archive_rows)
    return draft.publish()


def describe_retirements(version: Version) -> DataFrame:
    """Count the active and archived scores and prices of each model, whether kept or retired."""
    table_names = {
        "scores_stored": BENCHMARKS.name,
        "prices_stored": PRICING.name,
        "scores_archived": archive_name(BENCHMARKS),
        "prices_archived": archive_name(PRICING),
    }
    facts = union_all(
        version.read(name).select("model_id", lit(name).alias("place"))
        for name in table_names.values()
    )
    counts = facts.groupBy("model_id").agg(
        *(
            count_if(col("place") == table_names[column]).alias(column)
            for column in table_names
        )
    )
    models = union_all(
        version.read(name).select("model_id", "provider", lit(action).alias("action"))
        for name, action in ((MODELS.name, "kept"), (archive_name(MODELS), "retired"))
    )
    return models.join(counts, "model_id", "left").fillna(0, list(table_names))


def retire_delisted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive models missing from the new snapshot in a copy of the store. Returns active and archived row counts."""
    snapshot = read_table(spark, data_dir, MODELS.feed_name)
    return describe_retirements(
        retire_unlisted(snapshot, create_temp_store_from_dir(spark, data_dir).draft())
    )
