"""Document quality classifier using gradient-boosted trees on full-text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from valuerank.llm.batches import list_array, map_texts
from valuerank.llm.boosting import GradientBoosting, TreeEnsemble
from valuerank.llm.labelled import (
    MAX_TRAINING_DOCUMENTS,
    select_predictions,
    in_fold,
    labelled_sample,
)
from valuerank.llm.tables import read_corpus_table
from valuerank.llm.text_statistics import STATISTICS, compute_text_statistics


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, using a model trained with one third of the labels held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return select_predictions(
        documents.withColumn(
            "score", quality_score(fit_model_from_dir(spark, data_dir))
        ),
        _is_held_out(),
    )


def fit_model_from_dir(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Train a quality model on the documents in ``data_dir``, excluding held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    boosting: GradientBoosting = GradientBoosting(),
) -> TreeEnsemble:
    """Train on ``labels`` (doc_id, quality), collecting features for at most ``max_documents`` texts to the driver.

    Null labels are skipped and duplicate rows count once. Without labels, every text with words scores 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return list_array(
            compute_text_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTICS),
        )

    sample = labelled_sample(documents, labels, "quality", max_documents)
    featurized = sample.select(
        "doc_id",
        "label",
        map_texts("text", extract_features, "array<double>").alias("statistics"),
    )
    table = featurized.toArrow().sort_by("doc_id")
    features = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return boosting.fit(features, table["label"].to_numpy())


def quality_score(model: TreeEnsemble, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality, or 0 if it is null or has no words."""

    def score_batch(texts: pa.Array) -> pa.Array:
        features = compute_text_statistics(texts)
        return pa.array(model.predict(features) * features.any(axis=1))

    return map_texts(text, score_batch, "double")


def keep_good_documents(
    documents: DataFrame, model: TreeEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose text scores at least ``min_score``. Rows are scored independently and left unchanged."""
    return documents.filter(quality_score(model) >= lit(min_score))


def _is_held_out() -> Column:
    return in_fold(3, 1)
