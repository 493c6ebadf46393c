"""Append-only ingestion. Existing rows are never modified, and their files are not rewritten."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from valuerank.errors import ConstraintError
from valuerank.ingest.checks import REASON, check_records, filter_rejected, filter_valid
from valuerank.ingest.quarantine import quarantine_lines
from valuerank.operators.ranking import with_row_number
from valuerank.schema import BENCHMARKS, MODELS, PRICING, Table
from valuerank.session import run_concurrently
from valuerank.sources.csv import (
    parse_records_by_header,
    parse_by_position,
    build_typed_records,
)
from valuerank.sources.store import Draft
from valuerank.sources.tables import get_max_id, read_table, create_temp_store_from_dir

logger = logging.getLogger(__name__)

_LINE_KEY = ["file_name", "line_no", "line_hash"]


def append_lines(
    lines: DataFrame, table: Table, draft: Draft, by_name: bool = False
) -> DataFrame:
    """Append the valid CSV lines and quarantine the rest. Return the new rows with their ``line_id``.

    Fields map to columns by position, or by each file's header with ``by_name``. Appended lines are tracked in
    the store and skipped when a file is reprocessed, while rejected lines are revalidated.
    """
    ledger_name = f"{table.lines_name}_appended"
    lines = lines.withColumn("line_hash", xxhash64("line_text"))
    if ledger_name in draft:
        lines = lines.join(draft.read(ledger_name), _LINE_KEY, "left_anti")
    records = (
        parse_records_by_header(lines, table)
        if by_name
        else parse_by_position(lines, table)
    )
    checked_df = check_records(
        records, table, draft.read(MODELS.name), draft.read(table.name)
    )
    appended_df, _ = run_concurrently(
        draft.spark,
        lambda: _append(
            filter_valid(checked_df).select("line_id", *_LINE_KEY, *table.columns),
            table,
            draft,
        ),
        lambda: quarantine_lines(draft, table, checked_df),
    )
    draft.append(ledger_name, appended_df.select(_LINE_KEY))
    draft.publish()
    logger.info("Appended %d rows to %s", appended_df.count(), table.name)
    return appended_df.select(*table.stored_columns, "line_id")


def append_frame(
    df: DataFrame, table: Table, draft: Draft, columns: Sequence[str] | None = None
) -> int:
    """Append all rows of ``df`` and return the row count, or raise ``ConstraintError`` and append nothing.

    Columns map by position unless ``columns`` selects them by name, in which case the rest use their defaults.
    """
    if columns is None:
        df, columns = df.toDF(*table.columns), table.columns
    if unknown_columns := set(columns) - set(table.columns):
        raise ConstraintError(
            f"{table.name} has no column {', '.join(sorted(unknown_columns))}."
        )
    values = (
        col(field.name) if field.name in columns else lit(field.default)
        for field in table.fields
    )
    indexed_df = df.withColumn("line_id", monotonically_increasing_id())
    records = build_typed_records(
        indexed_df,
        table,
        [value.cast("string") for value in values],
        lit(True),
        ["line_id"],
    )
    checked_df = check_records(
        records, table, draft.read(MODELS.name), draft.read(table.name)
    )
    if rejection_counts := sorted(
        filter_rejected(checked_df).groupBy(REASON).count().collect()
    ):
        summary = ", ".join(f"{count} {reason}" for reason, count in rejection_counts)
        raise ConstraintError(f"The rows for {table.name} were refused: {summary}.")
    appended_df = _append(checked_df, table, draft)
    draft.publish()
    return appended_df.count()


def _append(valid_df: DataFrame, table: Table, draft: Draft) -> DataFrame:
    if table.is_fact:
        valid_df = with_row_number(
            valid_df, ["line_id"], "id", after=get_max_id(draft.read(table.name))
        )
    draft.append(table.name, valid_df.select(table.stored_columns))
    return valid_df


def csv_positional_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the input score files to a copy of the store, mapping fields by position. Return the new rows."""
    lines = read_table(spark, data_dir, BENCHMARKS.lines_name)
    return append_lines(
        lines, BENCHMARKS, create_temp_store_from_dir(spark, data_dir).draft()
    ).drop("line_id")


def csv_named_column_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the input price files to a copy of the store, mapping fields by name. Return the new rows."""
    lines = read_table(spark, data_dir, PRICING.lines_name)
    return append_lines(
        lines,
        PRICING,
        create_temp_store_from_dir(spark, data_dir).draft(),
        by_name=True,
    ).drop("id")
