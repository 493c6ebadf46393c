"""Write the bootstrap stability report for the value ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuerank.plans.stability import REPLICATES, ValueBootstrap, summarize_correlations
from valuerank.sources.store import Draft, Version
from valuerank.sources.tables import Tables, read_tables, create_temp_store

BOOTSTRAP_REPORT = "bootstrap_report"


def publish_evaluation(
    tables: Tables, draft: Draft, replicates: int = REPLICATES, seed: int | None = 0
) -> Version:
    """Bootstrap the scores and write the one-row summary as a single CSV file with a header."""
    summary = summarize_correlations(
        ValueBootstrap(tables, seed).correlations(replicates)
    )
    draft.replace(BOOTSTRAP_REPORT, summary, "csv")
    return draft.publish()


def bootstrap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the value ranking's stability over 200 bootstrap replicates and return the saved summary."""
    return publish_evaluation(
        read_tables(spark, data_dir), create_temp_store(spark).draft()
    ).read(BOOTSTRAP_REPORT)
