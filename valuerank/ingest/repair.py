"""Suggest corrections for rows rejected because of a mistyped model id."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, translate, trim

from valuerank.functions.text import has_text
from valuerank.operators.spelling import find_closest_entries
from valuerank.scratch import materialize
from valuerank.sources.tables import read_table


def normalized_id(model_id: Column | str) -> Column:
    """Trim an id, lowercase its ASCII letters and replace underscores with hyphens."""
    return translate(
        trim(model_id), string.ascii_uppercase + "_", string.ascii_lowercase + "-"
    )


def suggest_model_ids(feed: DataFrame, models: DataFrame) -> DataFrame:
    """Return each unknown ``model_id``, its row count and the catalogue id within one edit after normalization."""
    id_counts = (
        feed.filter(has_text("model_id"))
        .groupBy("model_id")
        .agg(count("*").alias("row_count"))
    )
    match_key = normalized_id("model_id").alias("text")
    orphans = materialize(
        id_counts.join(models, "model_id", "left_anti").select("*", match_key)
    )
    matches = find_closest_entries(
        orphans, models.select(match_key, col("model_id").alias("entry"))
    )
    return orphans.join(matches, "text", "left").select(
        col("model_id").alias("orphan_id"),
        "row_count",
        col("entry").alias("suggested_model_id"),
        "distance",
    )


def orphan_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely catalogue match for each unknown model id in the score and price feeds."""
    scores, prices = (
        read_table(spark, data_dir, name).select("model_id")
        for name in ("score_feed", "price_feed")
    )
    return suggest_model_ids(
        scores.union(prices), read_table(spark, data_dir, "models")
    )
