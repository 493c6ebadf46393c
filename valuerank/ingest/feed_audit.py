"""Data quality audits that run on the feeds before loading."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from valuerank.errors import ConstraintError
from valuerank.functions.columns import all_of
from valuerank.functions.dates import parse_day, utc_day
from valuerank.functions.text import has_text, url_host
from valuerank.ingest.checks import (
    IS_KNOWN,
    REASON,
    check_values,
    known_ids,
    build_row_rules,
)
from valuerank.operators.joins import join_dimension
from valuerank.operators.selection import union_all
from valuerank.schema import BENCHMARKS, FACT_TABLES, Table
from valuerank.scratch import materialize
from valuerank.sources.tables import Tables, read_feeds, read_table

logger = logging.getLogger(__name__)

LATE_AFTER_DAYS = 30


def count_violations(
    feeds: Tables, models: DataFrame, strict: bool = False
) -> DataFrame:
    """Count constraint violations by feed, column and rule. Each feed is scanned once.

    With ``strict``, any violation raises ``ConstraintError``.
    """
    audit_df = union_all(
        _audit_feed(feed, table, models) for table, feed in feeds.by_table()
    )
    if strict and (failed_checks := audit_df.filter(col("violations") > 0).collect()):
        messages = (
            f"{row.violations} rows of {row.table_name} break {row.rule} on {row.column_name}"
            for row in failed_checks
        )
        raise ConstraintError("; ".join(messages))
    return audit_df


def list_duplicate_keys(feed: DataFrame, table: Table) -> DataFrame:
    """Find a feed's duplicate keys by exact string match. A ``variant_count`` above 1 means the values conflict."""
    keyed_df = feed.filter(all_of(map(has_text, table.key)))
    variants = keyed_df.groupBy(*table.columns).agg(
        F.count("*").alias("rows"),
        count_distinct("feed_id").alias("deliveries"),
        F.max("feed_id").alias("last"),
    )

    def key_column_or_null(name: str) -> Column:
        return col(name) if name in table.key else lit(None).cast("string")

    return (
        variants.groupBy(
            lit(table.feed_name).alias("table_name"),
            "model_id",
            key_column_or_null("benchmark_name").alias("benchmark_name"),
            key_column_or_null(table.date_column).alias("key_date"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("deliveries").alias("delivery_count"),
            F.count("*").alias("variant_count"),
            F.max("last").alias("last_feed_id"),
        )
        .filter(col("row_count") > 1)
    )


def list_orphans(feeds: Tables, models: DataFrame) -> DataFrame:
    """List score and price records with no matching stored model, flagging models pending in the model feed."""
    orphans = join_dimension(
        select_model_references(feeds),
        models.select("model_id"),
        ["model_id"],
        "left_anti",
    )
    orphans = materialize(
        orphans.groupBy("table_name", "feed_id", "model_id").agg(
            F.count("*").alias("copies")
        )
    )
    counts = dict(orphans.groupBy("table_name").agg(F.sum("copies")).collect())
    for table in FACT_TABLES:
        logger.info(
            "%s has %d orphan rows", table.feed_name, counts.get(table.feed_name, 0)
        )
    pending_models = feeds.models.filter(has_text("model_id")).select(
        "model_id", lit(True).alias("model_pending")
    )
    return join_dimension(
        orphans, pending_models.distinct(), ["model_id"], "left"
    ).fillna({"model_pending": False})


def count_orphans(feeds: Tables, models: DataFrame, strict: bool = False) -> DataFrame:
    """Per score and price feed, the rows that name no stored model. With ``strict``, any raises."""
    counts = union_all(
        feed.groupBy("model_id")
        .count()
        .join(models, "model_id", "left_anti")
        .agg(
            lit(table.feed_name).alias("table_name"),
            _sum_or_zero("count").alias("orphan_count"),
        )
        for table, feed in feeds.by_table(FACT_TABLES)
    )
    if strict and (failed_check := counts.filter(col("orphan_count") > 0).first()):
        raise ConstraintError(
            f"{failed_check.orphan_count} rows of {failed_check.table_name} name no stored model."
        )
    return counts


def select_model_references(feeds: Tables) -> DataFrame:
    """Select the ``model_id`` foreign key from each row of the score and price feeds."""
    return union_all(
        feed.select(lit(table.feed_name).alias("table_name"), "feed_id", "model_id")
        for table, feed in feeds.by_table(FACT_TABLES)
    )


def summarize_source_quality(
    score_feed: DataFrame, models: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Compute total and valid record counts, and the arrival lag of valid records, for each source host."""
    is_valid = isnull(REASON)
    records = check_values(score_feed, BENCHMARKS).select(
        "feed_id",
        url_host("source_url").alias("host"),
        when(is_valid, col("model_id")).alias("model_id"),
        datediff(utc_day("received_at"), parse_day("recorded_date")).alias("lag"),
    )
    host_model_stats = (
        records.distinct()
        .groupBy("host", "model_id")
        .agg(
            F.count("*").alias("rows"),
            count_if(col("lag") > late_after_days).alias("late"),
            F.sum("lag").alias("lag"),
        )
    )

    def sum_valid(name: str) -> Column:
        return _sum_or_zero(when(col(IS_KNOWN), col(name)))

    return (
        join_dimension(
            materialize(host_model_stats), known_ids(models), ["model_id"], "left"
        )
        .groupBy("host")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_valid("rows").alias("valid_count"),
            F.count(IS_KNOWN).alias("model_count"),
            sum_valid("late").alias("late_count"),
            try_divide(sum_valid("lag"), sum_valid("rows")).alias("avg_lag_days"),
        )
    )


def _audit_feed(feed: DataFrame, table: Table, models: DataFrame) -> DataFrame:
    count_exprs = {
        (rule.column, rule.name): count_if(rule.is_broken)
        for rule in build_row_rules(feed, table)
    }
    # Pre-aggregate by model so the join sees one row per model, however skewed the feed is.
    partial_counts = feed.groupBy(["model_id"] if table.is_fact else []).agg(
        F.count("*").alias("rows"),
        *(count.alias("_".join(rule)) for rule, count in count_exprs.items()),
    )
    violations = {rule: _sum_or_zero("_".join(rule)) for rule in count_exprs}
    if table.is_fact:
        partial_counts = partial_counts.join(known_ids(models), "model_id", "left")
        is_orphan = has_text("model_id") & isnull(IS_KNOWN)
        violations["model_id", "reference"] = _sum_or_zero(when(is_orphan, col("rows")))
    results = (
        struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            count.alias("violations"),
        )
        for (column, rule), count in violations.items()
    )
    totals = partial_counts.agg(
        array(*results).alias("results"), _sum_or_zero("rows").alias("rows_checked")
    )
    return totals.select(
        lit(table.feed_name).alias("table_name"), inline("results"), "rows_checked"
    )


def _sum_or_zero(counts: Column | str) -> Column:
    return coalesce(F.sum(counts), lit(0))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows that violate each required-value, range, domain, date and foreign key constraint."""
    return count_violations(
        read_feeds(spark, data_dir), read_table(spark, data_dir, "models")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed keys that violate a uniqueness constraint, distinguishing exact duplicates from conflicts."""
    return union_all(
        list_duplicate_keys(feed, table)
        for table, feed in read_feeds(spark, data_dir).by_table()
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List score and price feed rows with no matching model in the catalogue."""
    return list_orphans(
        read_feeds(spark, data_dir), read_table(spark, data_dir, "models")
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count score and price feed rows with no matching model in the catalogue."""
    return count_orphans(
        read_feeds(spark, data_dir), read_table(spark, data_dir, "models")
    )


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize score validity and arrival lag for each source host."""
    return summarize_source_quality(
        read_table(spark, data_dir, "score_feed"), read_table(spark, data_dir, "models")
    )
