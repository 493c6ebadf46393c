"""Per-table quarantines that store rejected rows as received, with the rejection reason, for later repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from valuerank.ingest.checks import REASON, filter_rejected
from valuerank.schema import Table
from valuerank.scratch import materialize
from valuerank.sources.store import Draft, Version


def feed_quarantine_name(table: Table) -> str:
    return f"{table.feed_name}_quarantine"


def line_quarantine_name(table: Table) -> str:
    return f"{table.lines_name}_quarantine"


def read_feed_quarantine(version: Version, table: Table) -> DataFrame:
    """Return a table's quarantined feed rows, or an empty DataFrame if no feed has been merged yet."""
    if feed_quarantine_name(table) in version:
        return version.read(feed_quarantine_name(table))
    return version.spark.createDataFrame([], f"{table.feed_schema}, {REASON} string")


def quarantine_feed_rows(draft: Draft, table: Table, checked_rows: DataFrame) -> None:
    """Quarantine the rejected rows of a feed. Each ``feed_id`` is stored once, even if it is redelivered."""
    update_feed_quarantine(
        draft, table, filter_rejected(checked_rows).distinct(), checked_rows
    )


def update_feed_quarantine(
    draft: Draft, table: Table, rejected: DataFrame, feed: DataFrame
) -> None:
    """Quarantine a feed's ``rejected`` rows, which must already be deduplicated, and release its other rows."""
    _update_quarantine(
        draft,
        feed_quarantine_name(table),
        rejected,
        judged=feed.select("feed_id").distinct(),
    )


def quarantine_lines(draft: Draft, table: Table, checked_rows: DataFrame) -> None:
    """Quarantine rejected CSV lines. Each line is stored once, even if its file is redelivered."""
    line_key = ["file_name", "line_no", "line_text"]
    _update_quarantine(
        draft,
        line_quarantine_name(table),
        filter_rejected(checked_rows).select(*line_key, REASON),
        judged=checked_rows.select(line_key),
    )


def _update_quarantine(
    draft: Draft, quarantine_name: str, rejected: DataFrame, judged: DataFrame
) -> None:
    """Delete entries matching the ``judged`` keys and append ``rejected``, releasing rows that now pass validation."""
    if quarantine_name in draft:
        judged, leading_key = materialize(judged), col(judged.columns[0])
        min_key, max_key = judged.agg(F.min(leading_key), F.max(leading_key)).first()
        draft.remove(
            quarantine_name,
            judged,
            within=leading_key.between(lit(min_key), lit(max_key)),
        )
    draft.append(quarantine_name, rejected)
