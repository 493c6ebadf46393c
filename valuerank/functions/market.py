"""Business definitions for the model market: blended cost, price tiers and benchmark categories."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from valuerank.functions.columns import column
from valuerank.functions.numbers import round_for_comparison

Categories = Mapping[str, str | Sequence[str]]

# The benchmarks that make up each category, in report order.
CATEGORIES: Categories = {
    "coding": "HumanEval",
    "reasoning": ("MMLU", "GPQA"),
    "math": "MATH",
}
OTHER_CATEGORY = "other"

# Price tiers in ascending order of cost.
TIER_NAMES = ("budget", "mid", "premium")


class TierBounds(NamedTuple):
    """Inclusive upper bounds on blended cost per million tokens for the budget and mid tiers."""

    budget: float = 1.50
    mid: float = 5.00


TIER_BOUNDS = TierBounds()


def blended_cost() -> Column:
    """Average the input and output costs per million tokens. Currencies are not converted."""
    return (col("input_cost_per_1m") + col("output_cost_per_1m")) / 2


def price_tier(cost: Column | str, bounds: TierBounds = TIER_BOUNDS) -> Column:
    budget, mid, premium = TIER_NAMES
    cost = round_for_comparison(cost)
    return (
        when(cost <= bounds.budget, budget)
        .when(cost <= bounds.mid, mid)
        .otherwise(premium)
    )


def benchmark_category(
    name: Column | str, categories: Categories = CATEGORIES
) -> Column:
    """Return the first category that contains the benchmark, or ``other`` if none does."""
    matches = (
        when(
            column(name).isin(
                [benchmarks] if isinstance(benchmarks, str) else list(benchmarks)
            ),
            category,
        )
        for category, benchmarks in categories.items()
    )
    return coalesce(*matches, lit(OTHER_CATEGORY))


def label_sort_key(value: Column | str, labels: Iterable[str]) -> Column:
    """Return the value's 1-based position in ``labels`` as a sort key. Unlisted values sort last."""
    positions = [
        when(column(value) == name, position) for position, name in enumerate(labels, 1)
    ]
    return coalesce(*positions, lit(len(positions) + 1))


def is_valid_score(score: Column | str = "score") -> Column:
    """Return true for scores from 0 to 100 inclusive, and false or null for anything else, including NaN."""
    return column(score).between(0, 100)
