from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    create_corpus_df,
    held_out_precision_recall,
    random_text,
    read_rows,
    with_clashing_columns,
    random_words,
    write_data_dir,
)
from tests.support import collect_tuples
from valuerank.llm import toxicity
from valuerank.llm.chain_field import fit_linear_chain_crf, forward_backward


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 9, size=120)
    scores = rng.normal(0, 4, lengths.sum())
    transition_scores = np.full(lengths.sum(), 1.7)
    transition_scores[np.cumsum(lengths) - lengths] = 0
    unary_marginals, pairwise_marginals = forward_backward(scores, transition_scores)
    for end, length in zip(np.cumsum(lengths), lengths, strict=True):
        tags = np.array(list(product((0, 1), repeat=length)))
        pair_indicators = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(
            tags @ scores[end - length : end] + 1.7 * pair_indicators.sum(axis=1)
        )
        np.testing.assert_allclose(
            unary_marginals[end - length : end],
            weights @ tags / weights.sum(),
            rtol=1e-9,
        )
        np.testing.assert_allclose(
            pairwise_marginals[end - length + 1 : end],
            weights @ pair_indicators / weights.sum(),
            rtol=1e-9,
        )


def test_forward_backward_is_stable_on_long_chain_with_extreme_scores():
    scores = np.repeat([500.0, -500.0, 500.0], 300_000)
    np.testing.assert_allclose(
        forward_backward(scores, np.full(len(scores), 5.0))[0], scores > 0, atol=1e-9
    )


def test_crf_learns_context_dependent_toxicity():
    neutral, insult, ambiguous = 0, 1, 2
    tokens = np.tile([neutral, insult, ambiguous, neutral, ambiguous, neutral], 200)
    tags = np.tile([0, 1, 1, 0, 0, 0], 200).astype(bool)
    has_previous = np.arange(len(tokens)) % 6 > 0
    probabilities = fit_linear_chain_crf(
        tokens[None], has_previous, tags, size=3
    ).marginals(tokens[None], has_previous)
    np.testing.assert_allclose(probabilities, tags, atol=0.1)


def test_classifies_held_out_documents_without_label_or_metadata_leakage(
    spark, sample_dir, tmp_path
):
    predictions = sorted(toxicity.toxicity_predictions(spark, sample_dir).collect())
    assert min(held_out_precision_recall(predictions, sample_dir, "toxic")) >= 0.8

    held_out_ids = {row.doc_id for row in predictions if row.held_out}
    labels = read_rows(sample_dir, "labels")
    flipped_labels = [
        (row["doc_id"], 0, row["toxic"] ^ (row["doc_id"] in held_out_ids))
        for row in labels
    ]
    text_only_docs = [
        (row["doc_id"], row["text"])
        for row in reversed(read_rows(sample_dir, "documents"))
    ]
    rerun_df = toxicity.toxicity_predictions(
        spark, write_data_dir(tmp_path, documents=text_only_docs, labels=flipped_labels)
    )
    assert [row.score for row in sorted(rerun_df.collect())] == pytest.approx(
        [row.score for row in predictions]
    )


def test_spans_cover_toxic_words(spark):
    # "Grumpox" and "snarfle" are made-up insults used as test data.
    def make_text(doc_id):
        words = random_words(doc_id, 40, vocabulary=300)
        return " ".join(
            [*words[:9], "grumpox", *words[9:], "snarfle"] if doc_id % 4 == 0 else words
        )

    train_df = create_corpus_df(
        spark,
        "documents",
        [(doc_id, make_text(doc_id)) for doc_id in range(400)] * 2 + [(400, None)],
    )
    labels = create_corpus_df(
        spark,
        "labels",
        [(doc_id, None, int(doc_id % 4 == 0)) for doc_id in range(401)]
        + [(1, 1, None)],
    )
    model = toxicity.fit_toxicity_model(train_df, labels)
    toxic_text = "İ \U0001f600 w1 “GRUMPOX, snarfle”! w2 w3 (Grumpox)"
    rows = [
        (1, toxic_text),
        (1, toxic_text),
        (None, make_text(999)),
        (2, None),
        (3, "?!"),
        (4, random_text(0, 300_000, 300) + " snarfle"),
    ]
    predictions = toxicity.with_toxicity(
        with_clashing_columns(create_corpus_df(spark, "documents", rows)), model
    ).collect()
    span_texts = [
        [row.text[span.start : span.end] for span in row.spans] for row in predictions
    ]
    assert span_texts == [["GRUMPOX, snarfle", "Grumpox"]] * 2 + [
        [],
        [],
        [],
        ["snarfle"],
    ]
    assert [round(row.score) for row in predictions[:5]] == [1, 1, 0, 0, 0]
    assert {row.result for row in predictions} == {"own"}


@pytest.mark.parametrize("documents", [[], [(1, "")], [(2, "some words")]])
def test_predicts_non_toxic_without_toxic_training_tokens(spark, tmp_path, documents):
    predictions_df = toxicity.toxicity_predictions(
        spark, write_data_dir(tmp_path, documents=documents, labels=[(1, 1, 1)])
    )
    assert collect_tuples(predictions_df.select("predicted", "spans")) == [
        (0, [])
    ] * len(documents)
