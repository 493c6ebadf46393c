"""Exact ranks and row numbers over a whole table, or within groups too large for one task.

A global or low-cardinality window shuffles each window partition to a single task. These operators instead
range-partition the rows into slices, rank within each slice, and add the row count of the preceding slices as
an offset. They scan their input up to three times, so an expensive input should be materialized first.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from valuerank.functions.columns import column, number_array
from valuerank.functions.numbers import nan_to_null
from valuerank.operators.joins import join_dimension, row_salt
from valuerank.operators.slicing import ALL_TIES, SLICE, cut_points, with_slice
from valuerank.scratch import materialize
from valuerank.session import parallelism

# Maximum number of distinct values per group to sort in a single task.
MAX_WINDOW_VALUES = 100_000

# Salts are hash-partitioned across tasks, so an even load requires several salts per task.
_SALTS_PER_TASK = 8

_KEY = "_key"
_SALT = "_lane"
_SLICE_ROWS = "_slice_rows"
_ROWS_BEFORE = "_rows_before"
_GROUP_ROWS = "_group_rows"


def with_rank(
    rows: DataFrame, value: Column | str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based rank by descending value. Ties share a rank and leave gaps; nulls tie for last."""
    sliced = _slice(rows, -column(value), by)
    rank = col(_ROWS_BEFORE) + F.rank().over(_slice_window(by))
    return sliced.select(*rows.columns, rank.alias(name))


def with_average_rank(
    rows: DataFrame, value: Column | str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based rank by ascending value. Ties get their average rank; nulls get a null rank."""
    sliced = _slice(rows, column(value), by)
    window = _slice_window(by)
    max_rank = when(isnull(_SALT), F.count("*").over(window)).otherwise(
        col(_SLICE_ROWS)
    )
    rank = col(_ROWS_BEFORE) + (F.rank().over(window) + max_rank) / 2
    return sliced.select(*rows.columns, when(isnotnull(_KEY), rank).alias(name))


def with_running_total(
    rows: DataFrame, order_col: str, count: str, name: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``count``, ordered by ``order_col``, a column of distinct numbers."""
    sliced = _slice(rows, col(order_col), [], weight=col(count))
    running_total = col(_ROWS_BEFORE) + F.sum(count).over(_slice_window([]))
    return sliced.select(*rows.columns, running_total.alias(name))


def value_distribution(
    rows: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``frequency`` of each distinct non-null value per group.

    ``below`` counts the group's rows with a smaller value, and ``total`` counts all its non-null rows.
    """
    non_null_rows = rows.filter(nan_to_null(value).isNotNull())
    counts = materialize(
        non_null_rows.groupBy(*by, value).agg(F.count("*").alias("frequency"))
    )
    frequency = col("frequency")
    if (
        by
        and counts.groupBy(*by)
        .count()
        .filter(col("count") > MAX_WINDOW_VALUES)
        .isEmpty()
    ):
        cumulative = F.sum(frequency).over(Window.partitionBy(*by).orderBy(value))
        total = F.sum(frequency).over(Window.partitionBy(*by))
    else:
        counts = _slice(counts, col(value), by, weight=frequency)
        cumulative = col(_ROWS_BEFORE) + F.sum(frequency).over(_slice_window(by))
        total = col(_GROUP_ROWS)
    return counts.select(
        *by,
        value,
        frequency,
        (cumulative - frequency).alias("below"),
        total.alias("total"),
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``.

    The sort keys may be of any type but should not have large groups of ties. An empty ``order_by`` skips
    the sort and numbers the rows in their current order.
    """
    return with_row_number_and_count(rows, order_by, name, after)[0]


def with_row_number_and_count(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Return the result of ``with_row_number`` and its row count."""
    ordered = rows.orderBy(*order_by) if order_by else rows
    # Within a partition, these IDs are consecutive from partition_id * 2 ** 33.
    local_row_number = monotonically_increasing_id() % 2**33 + 1
    numbered = materialize(
        ordered.withColumns({SLICE: spark_partition_id(), name: local_row_number})
    )
    sizes = _collect_slice_sizes(numbered, lit(1))
    row_number = col(_ROWS_BEFORE) + col(name) + after
    return _with_global_offsets(numbered, sizes).select(
        *rows.columns, row_number.alias(name)
    ), sum(sizes)


def with_rank_and_position(
    rows: DataFrame,
    value: Column,
    name: str,
    by: Sequence[str] = (),
    *,
    groups: Sequence[Column] = (),
    ties: str,
) -> DataFrame:
    """Add the same rank as ``with_rank`` and a global row number, ``position``, using a single sort.

    Expects few groups, which are sorted by ``groups``. The ``ties`` column is the tiebreaker for ``position``.
    """
    keyed = rows.withColumn(_KEY, nan_to_null(value))
    numbered = with_row_number(
        keyed, [*groups, desc_nulls_last(_KEY), ties], "position"
    )
    tie_groups = numbered.groupBy(*by, _KEY).agg(
        F.min("position").alias("_first_tie"), F.count("*").alias("_ties")
    )
    ranked = join_dimension(
        numbered, materialize(tie_groups.filter("_ties > 1")), [*by, _KEY], "left"
    )
    rank = coalesce("_first_tie", "position")
    if by:
        group_starts = numbered.groupBy(*by).agg(
            F.min("position").alias("_first_of_group")
        )
        ranked = join_dimension(ranked, materialize(group_starts), by)
        rank = rank - col("_first_of_group") + 1
    return ranked.select(*rows.columns, rank.alias(name), "position")


def _slice(
    rows: DataFrame, key: Column, by: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Add each row's slice ID in ascending ``key`` order, along with the slice's size and offset.

    Single-value slices need not be co-located, so they are salted to avoid skew. Other rows get a null salt.
    """
    key = nan_to_null(key.cast("double"))
    weight = lit(1) if weight is None else weight
    sliced = with_slice(rows.withColumn(_KEY, key), _KEY, cut_points(rows, key))
    if by:
        sliced = _with_group_offsets(sliced, weight, by)
    else:
        sliced = _with_global_offsets(sliced, _collect_slice_sizes(sliced, weight))
    num_salts = lit(_SALTS_PER_TASK * parallelism(rows.sparkSession))
    return sliced.withColumn(_SALT, when(col(ALL_TIES), row_salt(rows, num_salts)))


def _slice_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by, SLICE, _SALT).orderBy(_KEY)


def _collect_slice_sizes(sliced: DataFrame, weight: Column) -> list[int]:
    """Collect each slice's size to the driver. The number of slices scales with parallelism, not row count."""
    size_by_slice = dict(sliced.groupBy(SLICE).agg(F.sum(weight)).collect())
    return [
        size_by_slice.get(slice_id, 0)
        for slice_id in range(max(size_by_slice, default=0) + 1)
    ]


def _with_global_offsets(sliced: DataFrame, sizes: Sequence[int]) -> DataFrame:
    return sliced.withColumns(
        {
            _SLICE_ROWS: number_array(sizes, "bigint")[col(SLICE)],
            _ROWS_BEFORE: number_array(accumulate(sizes, initial=0), "bigint")[
                col(SLICE)
            ],
            _GROUP_ROWS: lit(sum(sizes)).cast("bigint"),
        }
    )


def _with_group_offsets(
    sliced: DataFrame, weight: Column, by: Sequence[str]
) -> DataFrame:
    sizes = sliced.groupBy(*by, SLICE).agg(F.sum(weight).alias(_SLICE_ROWS))
    group_window = Window.partitionBy(*by)
    offsets = sizes.withColumns(
        {
            _ROWS_BEFORE: F.sum(_SLICE_ROWS).over(group_window.orderBy(SLICE))
            - col(_SLICE_ROWS),
            _GROUP_ROWS: F.sum(_SLICE_ROWS).over(group_window),
        }
    )
    return join_dimension(sliced, materialize(offsets), [*by, SLICE])
