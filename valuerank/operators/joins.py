"""Skew-aware joins for large tables in which a few hot keys may hold most of the rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from valuerank.functions.columns import all_of, named
from valuerank.operators.slicing import estimate_partition_bounds
from valuerank.session import estimate_size_in_bytes, limit_partitions, parallelism

_SALT = "_salt"

# Each salt of a hot key holds roughly 1 / _SPLITS_PER_TASK of an average task's rows.
_SPLITS_PER_TASK = 8


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``fact_df`` to a dimension that has few rows per join key, using null-safe equality.

    The dimension is broadcast only if its size is within the session's broadcast threshold; materialize a
    computed dimension first so that its size is known. Otherwise, an extra scan of ``fact_df`` detects hot
    keys, which are salted. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if can_broadcast(dim_df):
        dim_df = broadcast(dim_df)
    else:
        fact_df, dim_df = salt_hot_keys(fact_df, dim_df, on)
        on = [*on, _SALT]
    key_aliases = {name: f"_matched_{name}" for name in on}
    condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    )
    return fact_df.join(dim_df.withColumnsRenamed(key_aliases), condition, how).drop(
        _SALT, *key_aliases.values()
    )


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    event_time_col: str,
    history_time_col: str,
) -> DataFrame:
    """Left-join each event to the latest ``history`` row for its key at or before the event time.

    Both sides are unioned, ordered by time and forward-filled, so an event never matches more than one
    history row. Hot keys are salted, with their history replicated to each salt.
    """
    history_cols = [name for name in history.columns if name not in on]
    salted_events, salted_history = salt_hot_keys(events, history, on)
    changes = salted_history.select(
        *on,
        _SALT,
        col(history_time_col).alias(event_time_col),
        struct(*history_cols).alias("_change"),
    )
    is_event = isnull("_change")
    forward_fill_window = (
        Window.partitionBy(*on, _SALT)
        .orderBy(event_time_col, is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salted_events.unionByName(changes, allowMissingColumns=True)
        .withColumn(
            "_in_force", last("_change", ignorenulls=True).over(forward_fill_window)
        )
        .filter(is_event)
        .select(*events.columns, "_in_force.*")
    )


def salt_hot_keys(
    fact_df: DataFrame, dim_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the fact rows of hot keys, and replicate only those keys' dimension rows to each salt."""
    num_salts = salt_count(fact_df, on)
    fact_salt = when(num_salts > 1, row_salt(fact_df, num_salts)).otherwise(0)
    all_salts = sequence(lit(0), num_salts - 1)
    return fact_df.withColumn(_SALT, fact_salt), dim_df.withColumn(
        _SALT, explode(all_salts)
    )


def salt_count(fact_df: DataFrame, on: Sequence[str]) -> Column:
    """Return the number of salts per key: proportional to frequency for hot keys, otherwise 1.

    Frequency is estimated from how many quantiles of the key hashes equal the key's hash. The total across
    all hot keys is therefore a few salts per task, regardless of how many hot keys there are.
    """
    num_quantiles = _SPLITS_PER_TASK * parallelism(fact_df.sparkSession)
    key_hash = F.hash(*on)
    hashes_by_salt_count = defaultdict(list)
    for hash_value, occurrences in Counter(
        estimate_partition_bounds(fact_df, key_hash, num_quantiles)
    ).items():
        if occurrences > 1:
            hashes_by_salt_count[2 ** occurrences.bit_length()].append(hash_value)
    return coalesce(
        *(when(key_hash.isin(hashes), n) for n, hashes in hashes_by_salt_count.items()),
        lit(1),
    )


def row_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return an evenly distributed salt in ``[0, num_salts)`` that is stable across task retries.

    The source partition ID is hashed in to spread out duplicate rows. Floating-point columns are excluded
    because a recomputed sum may differ in its last digit.
    """
    stable_cols = (
        named(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "bigint", "int", "date")
    )
    return pmod(xxhash64(spark_partition_id(), *stable_cols), num_salts).cast("int")


def find_frequent_values(df: DataFrame, value: Column, support: float) -> list:
    """Return at most ``1 / support`` values, including all whose relative frequency exceeds ``support``."""
    return (
        limit_partitions(df.select(value.alias("value")))
        .freqItems(["value"], support)
        .first()[0]
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``df`` is within the broadcast threshold."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
