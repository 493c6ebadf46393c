"""Toxic span detection with a conditional random field (CRF), and document scoring from its marginals.

The CRF is trained on token-level tags. These are derived from document-level labels by a noisy-OR model, which
attributes each document's toxicity to the tokens that best explain the labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from valuerank.llm.batches import (
    lengths_to_offsets,
    find_runs,
    list_array,
    map_texts,
    sorted_distinct,
    struct_array,
)
from valuerank.llm.chain_field import LinearChainCRF, fit_linear_chain_crf
from valuerank.llm.fitting import fit_logistic, sigmoid
from valuerank.llm.labelled import (
    MAX_TRAINING_DOCUMENTS,
    select_predictions,
    in_fold,
    labelled_sample,
)
from valuerank.llm.shingles import shingle_set
from valuerank.llm.tables import read_corpus_table, with_struct_fields
from valuerank.llm.tokens import FEATURE_BITS, tokenize
from valuerank.scratch import Workspace

MAX_TRAINING_BYTES = 16 * 2**20

_PREDICTION_SCHEMA = (
    "score double, toxic_tokens double, spans array<struct<start: bigint, end: bigint>>"
)
_FEATURES = 2**FEATURE_BITS
_TEXTS_PER_BATCH = 256

# Toxic documents are the minority class, so they may use up to this fraction of the training byte budget.
_TOXIC_BYTES_FRACTION = 1 / 3

# The CRF is trained on fixed-size token windows: all that contain a candidate token, plus a strided sample of the rest.
_WINDOW_TOKENS = 8
_CLEAN_WINDOW_STRIDE = 12

# Noisy-OR smoothing: a pseudocount of clean documents added to every feature.
_ATTRIBUTION_SMOOTHING = 4.0
_EM_ITERATIONS = 8

# A token is a toxicity candidate if its feature attributions sum to at least this value.
_MIN_ATTRIBUTION = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights that map its marginals to a document score."""

    tagger: LinearChainCRF
    document_weights: np.ndarray

    def assess(self, texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        batch = _Batch(tokens.features(), tokens.owners(), len(texts))
        marginals = self.tagger.marginals(batch.features, batch.follows())
        spans = find_runs(marginals >= 0.5, tokens.runs.bounds)
        text_indices = batch.owners[spans.starts]
        offsets = struct_array(
            start=tokens.code_points(tokens.runs.starts[spans.starts], text_indices),
            end=tokens.code_points(tokens.runs.ends[spans.ends - 1], text_indices),
        )
        return struct_array(
            score=sigmoid(batch.evidence(marginals) @ self.document_weights)
            * (np.diff(tokens.runs.bounds) > 0),
            toxic_tokens=batch.per_text(marginals),
            spans=list_array(offsets, spans.bounds),
        )


class _Batch(NamedTuple):
    features: np.ndarray
    owners: np.ndarray
    texts: int

    def follows(self) -> np.ndarray:
        return np.diff(self.owners, prepend=-1) == 0

    def per_text(self, values: np.ndarray | None) -> np.ndarray:
        return np.bincount(self.owners, values, self.texts).astype(float)

    def evidence(self, marginals: np.ndarray) -> np.ndarray:
        """Build per-text features: an intercept and log-scaled toxic token count, rate per 100 tokens and length.

        Marginals are squared so that small probabilities on thousands of non-toxic tokens do not accumulate.
        """
        toxic_count = self.per_text(marginals**2)
        length = self.per_text(None)
        return np.column_stack(
            [
                np.ones(self.texts),
                *np.log1p([toxic_count, toxic_count / (1 + length / 100), length]),
            ]
        )


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's toxicity score and spans, training with one fifth of the labels held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return select_predictions(
        with_toxicity(documents.select("doc_id", "text"), model),
        held_out,
        "toxic_tokens",
        "spans",
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each ``text``'s ``score``, expected number of ``toxic_tokens`` and predicted toxic ``spans``.

    Spans are zero-based ``[start, end)`` ranges in code points. A text that is null or has no tokens scores 0.
    Rows are scored independently, and the new columns replace any existing columns with the same names.
    """
    return with_struct_fields(
        documents, map_texts("text", model.assess, _PREDICTION_SCHEMA)
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train on ``labels`` (doc_id, toxic) using at most ``max_documents`` full texts and ``max_bytes`` in total.

    Texts are deduplicated by label and minimum shingle hash; otherwise a heavily duplicated toxic document would
    make all its words appear toxic. Null labels are skipped. Without toxic examples, nothing is predicted toxic.
    """
    with Workspace(documents.sparkSession) as space:
        sample = labelled_sample(documents, labels, "toxic", max_documents).filter(
            octet_length("text") <= max_bytes
        )
        sample = space.save(sample.withColumn("family", array_min(shingle_set("text"))))
        doc_metadata = struct(
            xxhash64("doc_id"), "doc_id", "label", octet_length("text").alias("bytes")
        )
        representatives = sorted(
            row[-1]
            for row in sample.groupBy("label", "family")
            .agg(F.min(doc_metadata))
            .collect()
        )
        toxic, clean = (
            [row for row in representatives if row.label == label] for label in (1, 0)
        )
        toxic_sample = _take_within_budget(toxic, _TOXIC_BYTES_FRACTION * max_bytes)
        clean_sample = _take_within_budget(
            clean, max_bytes - sum(row.bytes for row in toxic_sample)
        )
        sampled_ids = documents.sparkSession.createDataFrame(
            [(row.doc_id,) for row in toxic_sample + clean_sample], "id long"
        )
        texts = sample.join(broadcast(sampled_ids), col("doc_id") == col("id"))
        table = (
            texts.select("doc_id", "label", make_valid_utf8("text").alias("text"))
            .toArrow()
            .sort_by("doc_id")
        )
    oversampling = (
        (len(toxic_sample) + 1)
        / (len(toxic) + 1)
        * (len(clean) + 1)
        / (len(clean_sample) + 1)
    )
    return fit_on_texts(
        table["text"].combine_chunks(),
        table["label"].to_numpy().astype(bool),
        oversampling,
    )


def _take_within_budget(rows: list[Row], byte_budget: float) -> list[Row]:
    selected = []
    for row in rows:
        if row.bytes <= byte_budget:
            selected.append(row)
            byte_budget -= row.bytes
    return selected


def fit_on_texts(
    texts: pa.Array, is_toxic: np.ndarray, oversampling: float = 1.0
) -> ToxicityModel:
    """Train on in-memory texts, correcting for toxic texts being oversampled by a factor of ``oversampling``."""
    if not is_toxic.any():
        return ToxicityModel(
            LinearChainCRF(np.zeros(_FEATURES, np.float32), -20.0, 0.0),
            np.array([-20.0, 0, 0, 0]),
        )
    chunks = (
        texts[start : start + _TEXTS_PER_BATCH]
        for start in range(0, len(texts), _TEXTS_PER_BATCH)
    )
    batches = [
        _Batch((tokens := tokenize(chunk)).features(), tokens.owners(), len(chunk))
        for chunk in chunks
    ]
    labels = np.split(
        is_toxic, lengths_to_offsets([batch.texts for batch in batches])[1:-1]
    )
    attribution = _estimate_feature_attribution(batches, labels)
    windows = (
        _build_training_windows(batch, batch_labels, attribution)
        for batch, batch_labels in zip(batches, labels, strict=True)
    )
    tagger = fit_linear_chain_crf(
        *(np.concatenate(parts, axis=-1) for parts in zip(*windows, strict=True)),
        _FEATURES,
    )
    doc_features = np.vstack(
        [
            batch.evidence(tagger.marginals(batch.features, batch.follows()))
            for batch in batches
        ]
    )
    return ToxicityModel(
        tagger,
        fit_logistic(doc_features, is_toxic, penalty=0.1)
        - [np.log(oversampling), 0, 0, 0],
    )


def _estimate_feature_attribution(
    batches: list[_Batch], labels: list[np.ndarray]
) -> np.ndarray:
    """Estimate the probability that each feature alone makes a document toxic, using expectation maximization.

    Features that occur in only one toxic document get zero attribution, since that document may be mislabelled.
    """
    doc_freqs, toxic_pairs = np.zeros(_FEATURES), []
    for batch_index, (batch, is_toxic) in enumerate(zip(batches, labels, strict=True)):
        pairs = sorted_distinct(
            (batch.owners.astype(np.int64) * _FEATURES + batch.features).ravel()
        )
        doc_freqs += np.bincount(pairs % _FEATURES, minlength=_FEATURES)
        toxic_pairs.append(
            pairs[is_toxic[pairs // _FEATURES]]
            + batch_index * _TEXTS_PER_BATCH * _FEATURES
        )
    text_indices, feature_ids = np.divmod(np.concatenate(toxic_pairs), _FEATURES)
    toxic_doc_freqs = np.bincount(feature_ids, minlength=_FEATURES)
    probs = (toxic_doc_freqs / (doc_freqs + _ATTRIBUTION_SMOOTHING)) ** 4
    for _ in range(_EM_ITERATIONS):
        doc_probs = -np.expm1(np.bincount(text_indices, np.log1p(-probs[feature_ids])))
        probs = np.bincount(
            feature_ids, probs[feature_ids] / doc_probs[text_indices], _FEATURES
        ) / (doc_freqs + _ATTRIBUTION_SMOOTHING)
    return probs * (toxic_doc_freqs > 1)


def _build_training_windows(
    batch: _Batch, is_toxic: np.ndarray, attribution: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return training token features, continuation flags and tags. Candidates in clean documents are tagged clean."""
    is_candidate = attribution[batch.features].sum(axis=0) >= _MIN_ATTRIBUTION
    window_ids = np.arange(len(is_candidate)) // _WINDOW_TOKENS
    is_selected = np.isin(window_ids, window_ids[is_candidate]) | (
        window_ids % _CLEAN_WINDOW_STRIDE == 0
    )
    is_continuation = batch.follows() & np.roll(is_selected, 1)
    return (
        batch.features[:, is_selected],
        is_continuation[is_selected],
        (is_candidate & is_toxic[batch.owners])[is_selected],
    )
