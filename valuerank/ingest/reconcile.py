"""Validate a feed, select its latest row per key and compare it with the stored rows, in one shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnotnull,
    isnull,
    lag,
    lit,
    nullif,
    pmod,
    row_number,
    struct,
    when,
)

from valuerank.functions.columns import named
from valuerank.ingest.checks import REASON, check_values
from valuerank.operators.joins import salt_count
from valuerank.operators.selection import latest_per_key
from valuerank.schema import Table
from valuerank.session import repartition_by_row_count

ACTION = "action"

# The raw date value, kept only when it does not round-trip through a cast to date.
_INVALID_DATE = "_odd_date"

_SOURCE, _LANE = "_source", "_lane"
_CATALOGUE, _FEED, _STORE = range(3)
_UNBOUNDED_FRAME = Window.unboundedPreceding, Window.unboundedFollowing


def reconcile(
    feed: DataFrame,
    table: Table,
    models: DataFrame | None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return the merged table rows with their ``action``, plus the rejected feed rows with their ``reason``.

    The action is inserted, updated or unchanged. The valid feed row with the highest ``feed_id`` sets a key's
    values, and stored rows keep their other columns. ``models`` is required for fact tables.

    Each model's catalogue entry, feed rows and stored rows are unioned and sorted together to avoid a join.
    """
    combined = _prepare_feed(feed, table, models).withColumn(_SOURCE, lit(_FEED))
    row_count = feed.count()
    if stored is not None:
        combined = combined.unionByName(
            stored.withColumn(_SOURCE, lit(_STORE)), allowMissingColumns=True
        )
        row_count += stored.count()
    if table.is_fact:
        combined = combined.unionByName(
            models.select("model_id", lit(_CATALOGUE).alias(_SOURCE)),
            allowMissingColumns=True,
        )

    # The two windows have compatible partitioning and ordering, so they share a single sort.
    feed_columns = dict.fromkeys(
        ["feed_id", *table.value_columns, *feed.columns, _INVALID_DATE]
    )
    payload_columns = [
        named(name) for name in feed_columns if name not in (*table.key, REASON)
    ]
    latest_first = [_SOURCE, *(column.desc() for column in payload_columns)]
    other_keys = [name for name in table.key if name != "model_id"]
    model_window = Window.partitionBy("model_id", _LANE).orderBy(
        *other_keys, *latest_first
    )
    key_window = Window.partitionBy("model_id", _LANE, *other_keys).orderBy(
        *latest_first
    )

    source = col(_SOURCE)
    values = struct(*table.value_columns)
    combined = repartition_by_row_count(combined, row_count, "model_id", _LANE)
    if table.is_fact:
        is_orphan = (source == _FEED) & (
            F.min(source).over(model_window.rowsBetween(*_UNBOUNDED_FRAME))
            != _CATALOGUE
        )
        combined = combined.withColumn(
            REASON, coalesce(REASON, when(is_orphan, "orphan"))
        )
    is_valid = (source == _FEED) & isnull(REASON)
    rejected_payload = when(isnotnull(REASON), struct(*payload_columns))
    annotated = combined.withColumns(
        {
            "_newest": first(when(is_valid, values)).over(
                key_window.rowsBetween(*_UNBOUNDED_FRAME)
            ),
            "_is_stored": F.max(source).over(key_window.rowsBetween(*_UNBOUNDED_FRAME))
            == _STORE,
            "_is_first": row_number().over(key_window) == 1,
            "_is_copy": lag(rejected_payload)
            .over(key_window)
            .eqNullSafe(rejected_payload),
        }
    )
    latest_values = coalesce("_newest", values)
    action = (
        when((source == _STORE) & (latest_values == values), "unchanged")
        .when(source == _STORE, "updated")
        .when(is_valid & col("_is_first") & ~col("_is_stored"), "inserted")
    )
    # Null out the feed metadata on valid rows, since only the quarantine needs it.
    feed_metadata = {
        name: when(~is_valid, named(name))
        for name in feed_columns
        if name not in table.columns
    }
    return (
        annotated.withColumns(
            {
                ACTION: action,
                **{name: latest_values[name] for name in table.value_columns},
            }
        )
        .withColumns(feed_metadata)
        .filter(isnotnull(ACTION) | (isnotnull(REASON) & ~col("_is_copy")))
        .drop(_SOURCE, _LANE, "_newest", "_is_stored", "_is_first", "_is_copy")
    )


def get_rejected_feed_rows(
    reconciled: DataFrame, feed: DataFrame, table: Table
) -> DataFrame:
    """Return the rows rejected by ``reconcile``, with their original feed values and their ``reason``."""
    raw_date = coalesce(
        _INVALID_DATE,
        col(table.date_column).cast(feed.schema[table.date_column].dataType),
    )
    rejected = reconciled.filter(isnotnull(REASON)).withColumn(
        table.date_column, raw_date
    )
    return rejected.select(*map(named, feed.drop(REASON).columns), REASON)


def _prepare_feed(feed: DataFrame, table: Table, models: DataFrame | None) -> DataFrame:
    """Validate the feed's values, parse its dates and mitigate skew on ``model_id``.

    The few skewed models are looked up in the catalogue eagerly, and their valid rows are deduplicated by key.
    Rejected rows only need to be co-located with their own duplicates, so they are salted. Other rows get a null salt.
    """
    num_salts = salt_count(feed, ["model_id"])
    parsed_date = col(table.date_column).try_cast("date")
    invalid_date = nullif(
        col(table.date_column),
        parsed_date.cast(feed.schema[table.date_column].dataType),
    )
    df = check_values(feed, table).withColumns(
        {_INVALID_DATE: invalid_date, table.date_column: parsed_date}
    )
    if table.is_fact:
        known_skewed_ids = [
            row.model_id
            for row in models.filter(num_salts > 1)
            .select("model_id")
            .dropna()
            .collect()
        ]
        is_orphan = (num_salts > 1) & ~col("model_id").isin(known_skewed_ids)
        df = df.withColumn(REASON, coalesce(REASON, when(is_orphan, "orphan")))
    needs_dedup = (num_salts > 1) & isnull(REASON)
    df = df.filter(~needs_dedup).unionByName(
        latest_per_key(df.filter(needs_dedup), table.key, ["feed_id"])
    )
    return df.withColumn(
        _LANE, when(isnotnull(REASON), pmod(F.hash("feed_id"), num_salts))
    )
