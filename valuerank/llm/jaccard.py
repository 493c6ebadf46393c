"""Jaccard similarity threshold, with lossless candidate filters and candidate pair verification.

The filters follow Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
They assume that all sets are sorted by the same global ordering. All arithmetic uses integers, so a pair exactly
at the threshold counts as a match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    col,
    greatest,
    least,
    lit,
)

from valuerank.operators.joins import join_dimension


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets are similar if their intersection is at least ``percent`` of their union."""

    percent: int

    def __post_init__(self) -> None:
        if self.percent not in range(1, 101):
            raise ValueError("The similarity must be a whole percentage from 1 to 100.")

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap.cast("bigint") * (100 + self.percent)
            >= (size.cast("bigint") + other_size) * self.percent
        )

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length guaranteed to include the first element shared with any similar set."""
        return _scale_to_int(size, 100 - self.percent, 100) + 1

    def prefix_length_for(self, size: Column, min_other_size: Column) -> Column:
        """Return the prefix length needed to find similar sets with at least ``min_other_size`` elements."""
        slack = size.cast("bigint") * 100 - min_other_size.cast("bigint") * self.percent
        return _scale_to_int(greatest(slack, lit(0)), 1, 100 + self.percent) + 1

    def lengths_allow(self, size: Column, other_size: Column) -> Column:
        return self.reached(least(size, other_size), size, other_size)

    def positions_allow(
        self, size: Column, position: Column, other_size: Column, other_position: Column
    ) -> Column:
        """Check whether the threshold is reachable given the zero-based positions of the first shared element."""
        return self.reached(
            least(size - position, other_size - other_position), size, other_size
        )

    def differences_allow(
        self, difference_size: Column, size: Column, other_size: Column
    ) -> Column:
        """Check whether the threshold allows a symmetric difference of ``difference_size`` elements."""
        total_size = size.cast("bigint") + other_size
        return difference_size.cast("bigint") * (100 + self.percent) <= total_size * (
            100 - self.percent
        )

    def verify(
        self,
        pairs: DataFrame,
        sets: DataFrame,
        intersect: Callable[[str, str], Column] = array_intersect,
    ) -> DataFrame:
        """Return the ``pairs`` (id, other_id) whose ``sets`` (id, size, elements) meet the threshold.

        The pairs may be skewed on ``other_id``. Elements can use any representation that ``intersect`` accepts.
        """
        joined = join_dimension(pairs, with_other_prefix(sets), ["other_id"]).join(
            sets, "id"
        )
        overlap = F.size(intersect("elements", "other_elements"))
        return joined.filter(
            self.reached(overlap, col("size"), col("other_size"))
        ).select("id", "other_id")


def with_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix every column except the join keys with ``other_``, for use as the other side of a pair."""
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name not in join_keys}
    )


def _scale_to_int(size: Column, numerator: int, denominator: int) -> Column:
    return call_function("div", size.cast("bigint") * numerator, lit(denominator)).cast(
        "int"
    )
