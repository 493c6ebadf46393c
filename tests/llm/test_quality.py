import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_corpus_df,
    held_out_precision_recall,
    random_text,
    read_rows,
    with_clashing_columns,
    write_data_dir,
)
from tests.support import collect_tuples
from valuerank.llm import quality
from valuerank.llm.boosting import GradientBoosting
from valuerank.llm.labelled import labelled_sample
from valuerank.llm.text_statistics import STATISTICS, compute_text_statistics


def test_boosting_learns_xor_and_matches_naive_tree_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    model = GradientBoosting().fit(features[:3000], labels[:3000].astype(int))
    assert np.mean((model.predict(features[3000:]) >= 0.5) == labels[3000:]) > 0.97

    for row in features[:20]:
        log_odds = model.base
        for split_features, thresholds, leaf_values in zip(
            model.feature, model.threshold, model.leaf, strict=True
        ):
            node = 0
            while node < len(split_features):
                node = 2 * node + (
                    2 if row[split_features[node]] > thresholds[node] else 1
                )
            log_odds += leaf_values[node - len(split_features)]
        assert model.predict(row[None])[0] == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_computes_text_statistics():
    _, text_stats, blank_stats = compute_text_statistics(
        pa.array(["other", "Ab cé.\nAb cé.\n#1234", " \n"])
    )
    expected = {
        "upper_case_share": 2 / 19,
        "digit_share": 4 / 19,
        "symbol_share": 1 / 19,
        "words": 5,
        "mean_word_length": 3,
        "distinct_word_share": 3 / 5,
        "repeated_pair_share": 1 / 5,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {
        name: text_stats[STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not blank_stats.any()


def test_classifies_held_out_documents_without_label_or_metadata_leakage(
    spark, sample_dir, tmp_path
):
    predictions = sorted(quality.quality_predictions(spark, sample_dir).collect())
    assert min(held_out_precision_recall(predictions, sample_dir, "quality")) >= 0.98
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )

    held_out_ids = {row.doc_id for row in predictions if row.held_out}
    flipped_labels = [
        (row["doc_id"], row["quality"] ^ (row["doc_id"] in held_out_ids))
        for row in read_rows(sample_dir, "labels")
    ]
    text_only_docs = [
        (row["doc_id"], row["text"])
        for row in reversed(read_rows(sample_dir, "documents"))
    ]
    modified_dir = write_data_dir(
        tmp_path, documents=text_only_docs, labels=flipped_labels
    )
    assert (
        sorted(quality.quality_predictions(spark, modified_dir).collect())
        == predictions
    )


def test_filter_keeps_high_quality_rows_unchanged(spark):
    clean_docs = [(index, random_text(index, 30 + index)) for index in range(30)]
    spam_docs = [(index + 30, "BUY!!! " * (30 + index)) for index in range(30)]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(60)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    model = quality.fit_quality_model(
        create_corpus_df(spark, "documents", clean_docs + spam_docs + clean_docs),
        create_corpus_df(spark, "labels", labels),
    )
    rows = [
        clean_docs[0],
        clean_docs[0],
        (None, random_text(99, 200_000)),
        spam_docs[0],
        (70, None),
        (71, ""),
        (72, " "),
    ]
    documents = with_clashing_columns(create_corpus_df(spark, "documents", rows))
    assert (
        collect_tuples(quality.keep_good_documents(documents, model))
        == collect_tuples(documents)[:3]
    )


def test_training_sample_respects_max_documents(spark):
    documents = create_corpus_df(
        spark, "documents", [(index % 50, "a") for index in range(200)]
    )
    labels = create_corpus_df(spark, "labels", [(doc_id, 1) for doc_id in range(999)])
    assert labelled_sample(documents, labels, "quality", max_documents=20).count() == 20


@pytest.mark.parametrize("documents", [[], [(1, "some words")]])
def test_accepts_documents_when_no_labels_exist(spark, tmp_path, documents):
    predictions_df = quality.quality_predictions(
        spark, write_data_dir(tmp_path, documents=documents)
    )
    assert collect_tuples(predictions_df.select("score", "predicted")) == [
        (0.5, 1)
    ] * len(documents)
