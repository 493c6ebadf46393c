"""Shared helpers for document classifiers: fold assignment, bounded training samples and the prediction schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

MAX_TRAINING_DOCUMENTS = 20_000


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row belongs to ``fold``, based on the CRC-32 of its ``doc_id`` cast to a string."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for the ``max_documents`` labelled documents with the lowest id hash.

    Labels other than 0 and 1 are ignored. Duplicate ids are resolved by taking the maximum label and maximum text.
    """
    valid_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    ordered_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(xxhash64("doc_id"))
    texts = documents.select("doc_id", "text").join(
        broadcast(ordered_labels.limit(max_documents)), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def select_predictions(
    scored: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
