"""Numeric expressions that keep rounding and null handling consistent across reports."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    format_string,
    isnotnull,
    lit,
    nanvl,
    try_divide,
    when,
)

from valuerank.functions.columns import column

COMPARISON_PLACES = 9

# Adding and then subtracting this quantizes a double to a multiple of 2 ** -20.
_QUANTIZATION_SCALE = 2.0**32


def round_for_comparison(value: Column | str) -> Column:
    """Round a computed value before comparing it, so floating-point error cannot break a tie."""
    return F.round(value, COMPARISON_PLACES)


def round_for_display(value: Column | str, places: int) -> Column:
    """Round half away from zero with decimal semantics, so a mean of 70.975 always displays as 70.98."""
    return F.round(round_for_comparison(value), places)


def label(value: Column | str, places: int) -> Column:
    """Format the rounded value with exactly ``places`` decimals, preserving nulls."""
    return when(
        isnotnull(value),
        format_string(f"%.{places}f", round_for_display(value, places)),
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning null on division by zero."""
    return try_divide(numerator, denominator)


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is null or 0."""
    return ratio(100 * (column(current) - column(previous)), previous)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Use before comparisons, since Spark sorts NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    return F.abs(value) < math.inf


def stable_sum(value: Column | str) -> Column:
    """Compute a deterministic sum that does not depend on row order.

    Each value is split into a quantized part and a remainder, both of which sum without rounding error at the
    magnitudes of scores and prices. Two models with the same scores therefore tie exactly, regardless of
    partitioning or task retries.
    """
    quantized = (column(value) + _QUANTIZATION_SCALE) - _QUANTIZATION_SCALE
    return F.sum(quantized) + F.sum(nanvl(column(value) - quantized, lit(0.0)))


def stable_mean(value: Column | str) -> Column:
    return try_divide(stable_sum(value), count(value))


def weighted_sum(values: Iterable[Column | str], weights: Iterable[float]) -> Column:
    return sum(
        column(value) * float(weight)
        for value, weight in zip(values, weights, strict=True)
    )
