"""Exact quantiles, column scaling and rank correlation over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)

from valuerank.functions.numbers import round_for_comparison, nan_to_null
from valuerank.operators.joins import join_dimension
from valuerank.operators.ranking import value_distribution, with_average_rank
from valuerank.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``value_count`` and one linearly interpolated quantile per entry in ``probabilities``, by group.

    Spark's ``percentile`` holds all distinct values of a group in a single task's memory. This derives the
    same result from distributed ranks. Nulls are ignored, and all-null groups are omitted.
    """
    distribution = value_distribution(df, value_col, by)

    def quantile(probability: float) -> Column:
        position = (col("total") - 1) * probability
        lower = F.max(when(col("below") <= floor(position), col(value_col)))
        upper = F.max(when(col("below") <= ceil(position), col(value_col)))
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(position % 1)
        )

    quantiles = (
        quantile(probability).alias(name) for name, probability in probabilities.items()
    )
    return distribution.groupBy(*by).agg(
        F.sum("frequency").alias("value_count"), *quantiles
    )


def exact_percentile(df: DataFrame, value_col: str, percentile: float) -> float | None:
    """Return the exact percentile (0 to 100) of a column, or None if it has no values."""
    if not 0 <= percentile <= 100:
        raise ValueError(f"A percentile lies from 0 to 100, not at {percentile}.")
    return exact_quantiles(df, value_col, {"wanted": percentile / 100}).first()[
        "wanted"
    ]


def with_percentile_cap(
    df: DataFrame,
    value_col: str,
    output_col: str,
    percentile: float = 90,
    cap_name: str = "",
) -> DataFrame:
    """Add ``value_col`` capped at its exact percentile, plus the cap itself if ``cap_name`` is set."""
    cap = lit(exact_percentile(df, value_col, percentile)).cast("double")
    value = nan_to_null(value_col)
    df = df.withColumn(cap_name, cap) if cap_name else df
    return df.withColumn(output_col, when(value > cap, cap).otherwise(value))


def with_minmax(
    df: DataFrame,
    output_to_source: Mapping[str, str],
    by: Sequence[str] = (),
    computed: bool = False,
) -> DataFrame:
    """Add one column per entry in ``output_to_source``, min-max scaled to [0, 1] within each group.

    A constant column yields 0.5 for every row in its group, including rows where it is null. Set ``computed``
    for derived source columns, so values that differ only by floating-point error are treated as constant.
    """
    bound_exprs = {
        f"_{name}_{suffix}": agg_func(nan_to_null(source))
        for name, source in output_to_source.items()
        for suffix, agg_func in (("low", F.min), ("high", F.max))
    }
    bounds_df = df.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in bound_exprs.items())
    )
    if by:
        df = join_dimension(df, materialize(bounds_df), by)
    else:
        global_bounds = bounds_df.first().asDict()
        df = df.withColumns(
            {name: lit(bound).cast("double") for name, bound in global_bounds.items()}
        )
    for name, source in output_to_source.items():
        low = col(f"_{name}_low")
        high = col(f"_{name}_high")
        scaled_value = try_divide(nan_to_null(source) - low, high - low)
        is_constant = (
            round_for_comparison(low) == round_for_comparison(high)
            if computed
            else low == high
        )
        df = df.withColumn(name, when(is_constant, 0.5).otherwise(scaled_value))
    return df.drop(*bound_exprs)


def pearson(a: str, b: str) -> Column:
    """Return the Pearson correlation aggregate; null for fewer than two complete pairs or a constant column."""

    def has_variance(col_name: str) -> Column:
        paired_value = when(isnotnull(a) & isnotnull(b), col(col_name))
        return F.min(paired_value) < F.max(paired_value)

    return when(
        has_variance(a) & has_variance(b),
        try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b) * regr_syy(a, b))),
    )


def spearman_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Spearman rank correlation for every pair of ``columns``.

    Each column is ranked over all its values before incomplete pairs are dropped.
    Returns ``a``, ``b``, ``pair_count``, ``spearman`` and ``both_occur`` (each column has at least one value).
    """
    columns = sorted(columns)
    indexed = materialize(
        df.select(monotonically_increasing_id().alias("_row"), *columns)
    )
    unpivoted = indexed.unpivot("_row", columns, "_series", "_value").dropna()
    ranked = with_average_rank(unpivoted, "_value", "_rank", by=["_series"])
    rank_exprs = (
        F.max(when(col("_series") == name, col("_rank"))).alias(name)
        for name in columns
    )
    pair_exprs = [
        struct(
            lit(a).alias("a"),
            lit(b).alias("b"),
            regr_count(a, b).alias("pair_count"),
            pearson(a, b).alias("spearman"),
            (least(count(a), count(b)) > 0).alias("both_occur"),
        )
        for a, b in combinations(columns, 2)
    ]
    return (
        ranked.groupBy("_row")
        .agg(*rank_exprs)
        .agg(array(*pair_exprs).alias("pairs"))
        .select(inline("pairs"))
    )


def spearman(df: DataFrame, a: str, b: str) -> float | None:
    """Return the Spearman rank correlation of two columns, or None if it is undefined."""
    return spearman_pairs(df, [a, b]).first()["spearman"]
