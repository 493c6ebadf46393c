"""Full reloads of all three stored tables. They are published atomically, so a failed load changes nothing."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from valuerank.errors import ConstraintError
from valuerank.ingest.checks import (
    REASON,
    check_records,
    check_values,
    flag_orphans,
    known_ids,
    filter_valid,
)
from valuerank.ingest.quarantine import update_feed_quarantine, quarantine_lines
from valuerank.ingest.reconcile import reconcile, get_rejected_feed_rows
from valuerank.operators.ranking import with_row_number
from valuerank.operators.selection import union_all
from valuerank.schema import FACT_TABLES, MODELS, TABLES, Table
from valuerank.scratch import materialize
from valuerank.session import run_concurrently, map_concurrently
from valuerank.sources.csv import parse_by_position
from valuerank.sources.store import Draft
from valuerank.sources.tables import Tables, read_delivered_lines, create_temp_store


@dataclass(frozen=True)
class LoadReport:
    """Per-table record counts for a load, keyed by rejection reason. Valid records are counted under None."""

    outcomes: dict[str, Counter[str | None]]

    @property
    def rows_read(self) -> dict[str, int]:
        return {name: counts.total() for name, counts in self.outcomes.items()}

    @property
    def faults(self) -> dict[str, dict[str, int]]:
        return {
            name: {reason: count for reason, count in counts.items() if reason}
            for name, counts in self.outcomes.items()
        }

    @property
    def loaded(self) -> bool:
        return not any(self.faults.values())

    def raise_if_refused(self) -> None:
        violations = [
            f"{count} {reason} in {name}"
            for name, counts in self.faults.items()
            for reason, count in sorted(counts.items())
        ]
        if violations:
            raise ConstraintError(f"The load was refused: {', '.join(violations)}.")


def reload_atomically(records: Tables, draft: Draft) -> LoadReport:
    """Replace the tables with the CSV records if all of them are valid; otherwise publish nothing.

    Each record is parsed once, staged in the draft and validated there. Ids start at 1 and increase in read
    order, but may have gaps.
    """

    def stage_table(table: Table) -> DataFrame:
        checked_rows = check_values(records.of(table), table)
        if table.is_fact:
            min_line_id = checked_rows.agg(F.min("line_id")).first()[0] or 0
            checked_rows = checked_rows.withColumn(
                "id", col("line_id") - min_line_id + 1
            )
        draft.replace(table.name, checked_rows.select(*table.stored_columns, REASON))
        return draft.read(table.name)

    draft.clear()
    staged = map_concurrently(draft.spark, TABLES, stage_table)
    outcomes = map_concurrently(
        draft.spark,
        TABLES,
        lambda table: _count_outcomes(staged[table], table, staged[MODELS]),
    )
    report = LoadReport({table.name: counts for table, counts in outcomes.items()})
    if report.loaded:
        for table in TABLES:
            draft.keep_columns(table.name, table.stored_columns)
        draft.publish()
    return report


def reload_good_lines(lines: Tables, draft: Draft) -> DataFrame:
    """Replace the tables with the valid CSV lines and quarantine the rest. Returns each line's outcome."""

    def load_table(table: Table) -> DataFrame:
        checked_rows = check_records(
            parse_by_position(lines.of(table), table),
            table,
            _catalogue_for(table, draft),
        )
        _replace(
            draft,
            table,
            _with_ids(
                filter_valid(checked_rows).select("line_id", *table.columns),
                table,
                "line_id",
            ),
        )
        quarantine_lines(draft, table, checked_rows)
        outcome = coalesce(REASON, lit("loaded")).alias("outcome")
        return checked_rows.select(
            lit(table.name).alias("table_name"), "line_id", outcome
        )

    draft.clear()
    outcomes = [
        load_table(MODELS),
        *map_concurrently(draft.spark, FACT_TABLES, load_table).values(),
    ]
    draft.publish()
    return union_all(outcomes)


def reload_from_feeds(feeds: Tables, draft: Draft) -> None:
    """Replace the tables with the latest valid feed row for each key, and quarantine the invalid rows."""

    def load_table(table: Table) -> None:
        feed = feeds.of(table)
        reconciled = materialize(reconcile(feed, table, _catalogue_for(table, draft)))
        run_concurrently(
            draft.spark,
            lambda: _replace(
                draft,
                table,
                _with_ids(filter_valid(reconciled).select(table.columns), table),
            ),
            lambda: update_feed_quarantine(
                draft, table, get_rejected_feed_rows(reconciled, feed, table), feed
            ),
        )

    draft.clear()
    load_table(MODELS)
    map_concurrently(draft.spark, FACT_TABLES, load_table)
    draft.publish()


def _replace(draft: Draft, table: Table, df: DataFrame) -> None:
    draft.replace(table.name, df.select(table.stored_columns))


def _catalogue_for(table: Table, draft: Draft) -> DataFrame | None:
    return draft.read(MODELS.name) if table.is_fact else None


def _with_ids(df: DataFrame, table: Table, *order_by: str) -> DataFrame:
    return with_row_number(df, order_by, "id") if table.is_fact else df


def _count_outcomes(
    checked_rows: DataFrame, table: Table, models: DataFrame
) -> Counter[str | None]:
    """Count records by outcome. Aggregating by key, then model, finds duplicates and orphans with no row-level join."""
    key_counts = checked_rows.groupBy(*table.key, REASON).count()
    model_counts = key_counts.groupBy("model_id", REASON).agg(
        F.sum("count").alias("rows"), F.count("*").alias("keys")
    )
    if table.is_fact:
        model_counts = flag_orphans(
            model_counts.join(known_ids(models).distinct(), "model_id", "left")
        )
    outcomes = Counter()
    for reason, num_rows, num_keys in (
        model_counts.groupBy(REASON).agg(F.sum("rows"), F.sum("keys")).collect()
    ):
        outcomes += Counter(
            {reason: num_rows}
            if reason
            else {None: num_keys, "duplicate": num_rows - num_keys}
        )
    return outcomes


def full_reload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new store from dirty CSV lines. Returns each line's outcome: loaded, or its rejection reason."""
    return reload_good_lines(
        read_delivered_lines(spark, data_dir), create_temp_store(spark).draft()
    )
