"""Turn raw documents into training tokens: quality filtering, deduplication, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. All stages except the last preserve the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from valuerank.llm import bpe, line_dedup, mixing, near_duplicates, quality
from valuerank.llm.tables import pack_rows, read_corpus_table, unpack_rows
from valuerank.scratch import Workspace, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labels in ``sf_dir``. Null and blank texts are dropped."""
    return quality.keep_good_documents(docs, quality.fit_model_from_dir(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and recompute ``n_chars``. Documents that lose all their words are dropped."""
    deduped_df = line_dedup.remove_repeated_lines(pack_rows(docs, "doc_id", "text"))
    should_keep = (size("removed_lines") == 0) | col("text").rlike(r"\S")
    return unpack_rows(
        deduped_df.filter(should_keep),
        {"text": col("text"), "n_chars": length("text").cast("bigint")},
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with round-robin weights of 1, 2 and 3, returning one row per sampled copy of a document."""
    plan_df = mixing.plan_mix(
        pack_rows(docs, "doc_id", "text", "source"),
        mixing.assign_round_robin_weights(docs),
    )
    return unpack_rows(mixing.explode_epochs(plan_df), {})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and the decoded text."""
    return bpe.with_token_digests(
        docs.select("doc_id", "text"), bpe.default_vocabulary(), keep_ids=True
    ).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to shared storage as Parquet."""
    *intermediate_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for stage_index, (_, stage) in enumerate(intermediate_stages):
            previous_docs, docs = docs, workspace.save(stage(spark, docs, sf_dir))
            if stage_index:
                workspace.discard(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir))
