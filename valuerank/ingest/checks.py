"""Validation of incoming rows against the store's constraints.

Each checked row has a rejection ``reason``: null if it is valid, otherwise the first of these that applies.

=========  ================================================================
header     the file header is missing a required column
malformed  parsing failed: invalid quoting, field count, number or date
missing    a value is null, NaN or empty
range      a number is outside its column's range
domain     the benchmark is not one of the allowed values
orphan     a score or price references a model that is not in the catalogue
duplicate  an earlier valid line, or a stored row, has the same key
=========  ================================================================
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from valuerank.functions.dates import parse_day
from valuerank.functions.numbers import nan_to_null
from valuerank.functions.text import has_text
from valuerank.operators.joins import join_dimension
from valuerank.operators.selection import latest_per_key
from valuerank.schema import Table
from valuerank.scratch import materialize

REASON = "reason"
IS_KNOWN = "is_known"

_REASON_OF_FLAG = {"bad_header": "header", "malformed": "malformed"}
_REASON_OF_RULE = {
    "date": "malformed",
    "required": "missing",
    "range": "range",
    "domain": "domain",
}


class Rule(NamedTuple):
    column: str
    name: str
    is_broken: Column


def build_row_rules(df: DataFrame, table: Table) -> Iterator[Rule]:
    """Yield the row-level validation rules. A missing value violates only ``required``."""
    input_types = dict(df.dtypes)
    for field in table.fields:
        value = col(field.name)
        input_type = input_types[field.name]
        if input_type == "string":
            is_present = has_text(value)
        else:
            is_present = isnotnull(
                nan_to_null(value) if input_type == "double" else value
            )
        yield Rule(field.name, "required", ~is_present)
        if field.in_range:
            yield Rule(field.name, "range", is_present & ~field.in_range(value))
        if field.domain:
            yield Rule(field.name, "domain", is_present & ~value.isin(*field.domain))
        if field.type == "date" and input_type == "string":
            yield Rule(field.name, "date", is_present & parse_day(value).isNull())


def check_values(df: DataFrame, table: Table) -> DataFrame:
    """Add a ``reason`` column from row-level checks on feed rows or CSV records. Supports streaming DataFrames."""
    reason_exprs = [
        when(col(flag), reason)
        for flag, reason in _REASON_OF_FLAG.items()
        if flag in df.columns
    ]
    rules = list(build_row_rules(df, table))
    for name, reason in _REASON_OF_RULE.items():
        reason_exprs += [
            when(rule.is_broken, reason) for rule in rules if rule.name == name
        ]
    return df.withColumn(REASON, coalesce(*reason_exprs))


def violated_rule_name() -> Column:
    """Map a feed row's ``reason`` to the rule name used in audits."""
    rule_by_reason = {reason: rule for rule, reason in _REASON_OF_RULE.items()} | {
        "orphan": "reference"
    }
    return coalesce(
        *(when(col(REASON) == reason, rule) for reason, rule in rule_by_reason.items())
    )


def known_ids(models: DataFrame) -> DataFrame:
    """Select the model ids with a match flag, which is null for unmatched rows after a left join."""
    return models.select("model_id", lit(True).alias(IS_KNOWN))


def flag_orphans(joined_df: DataFrame) -> DataFrame:
    """Set ``reason`` to ``orphan`` for otherwise valid rows left unmatched by a left join to ``known_ids``."""
    return joined_df.withColumn(
        REASON, coalesce(REASON, when(isnull(IS_KNOWN), "orphan"))
    ).drop(IS_KNOWN)


def check_rows(df: DataFrame, table: Table, models: DataFrame | None) -> DataFrame:
    """Add a ``reason`` column covering all constraints except uniqueness. Fact tables require ``models``."""
    checked_df = check_values(df, table)
    return (
        flag_orphans(
            join_dimension(checked_df, known_ids(models), ["model_id"], "left")
        )
        if table.is_fact
        else checked_df
    )


def check_records(
    records: DataFrame,
    table: Table,
    models: DataFrame | None,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Add a ``reason`` column covering all constraints. Per key, the valid record with the lowest ``line_id`` passes."""
    checked_df = materialize(check_rows(records, table, models))
    first_occurrences = (
        filter_valid(checked_df)
        .groupBy(*table.key)
        .agg(F.min("line_id").alias("line_id"))
    )
    if existing_df is not None:
        first_occurrences = first_occurrences.join(
            existing_df, list(table.key), "left_anti"
        )
    flagged_df = checked_df.join(
        first_occurrences.select("line_id", lit(True).alias("_first")),
        "line_id",
        "left",
    )
    reason = coalesce(REASON, when(isnull("_first"), "duplicate"))
    return materialize(flagged_df.withColumn(REASON, reason).drop("_first"))


def filter_valid(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(isnull(REASON))


def filter_rejected(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(isnotnull(REASON))


def select_valid_feed_rows(
    feed: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Select ``feed_id``, the table's typed columns and ``extra_columns`` from rows that pass row-level checks."""
    valid_df = filter_valid(check_values(feed, table)).select(
        "feed_id", *table.columns, *extra_columns
    )
    return valid_df.withColumn(
        table.date_column, col(table.date_column).try_cast("date")
    )


def filter_known_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Keep rows whose ``model_id`` is in ``models``. Assumes a bounded number of rows per model."""
    return df.join(models, "model_id", "left_semi").select(df.columns)


def get_latest_valid_rows(
    feed: DataFrame, table: Table, models: DataFrame | None
) -> DataFrame:
    """Return the valid feed row with the highest ``feed_id`` for each key.

    Deduplicating before the join to ``models`` avoids skew from frequently resubmitted models.
    """
    latest_df = latest_per_key(
        select_valid_feed_rows(feed, table), table.key, ["feed_id"]
    )
    return filter_known_models(latest_df, models) if table.is_fact else latest_df
