"""Per-group deduplication and top-N selection. Input is reduced before the shuffle, so groups can be any size."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, max_by, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row with the highest ``version_cols``.

    Rows with the same key and version must be exact duplicates. Supports streaming DataFrames.
    """
    value_cols = [
        name for name in df.columns if name not in key_cols and name not in version_cols
    ]
    if len(version_cols) == 1 and not any(
        dtype == "string" for name, dtype in df.dtypes if name in value_cols
    ):
        # Fixed-width columns allow hash aggregation, whereas a struct forces sort-based aggregation.
        (version_col,) = version_cols
        agg_exprs = (max_by(name, version_col).alias(name) for name in value_cols)
        return (
            df.groupBy(*key_cols)
            .agg(F.max(version_col).alias(version_col), *agg_exprs)
            .select(df.columns)
        )
    latest = df.groupBy(*key_cols).agg(
        F.max(struct(*version_cols, *value_cols)).alias("_row")
    )
    return latest.select(*key_cols, "_row.*").select(df.columns)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark applies this limit in every task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def top_ranked(
    df: DataFrame,
    value: Column,
    name: str,
    by: Sequence[str],
    worst_rank: int,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose descending rank in their group is at most ``worst_rank``, with the rank as ``name``.

    The qualifying values come from each group's top rows, read from ``candidates`` if given, which must contain
    them. A second scan finds all tied rows without a shuffle. It broadcasts up to ``worst_rank`` values per
    group, so the grouping columns must have bounded cardinality, such as categories or months.
    """
    values = (df if candidates is None else candidates).select(
        *by, value.alias("_value")
    )
    if worst_rank == 1:
        top_values = values.groupBy(*by).agg(
            F.max("_value").alias("_value"), lit(1).alias(name)
        )
    else:
        rank = F.rank().over(Window.partitionBy(*by).orderBy(desc("_value")))
        top_values = (
            top_n_per_group(values, by, [desc("_value")], worst_rank)
            .withColumn(name, rank)
            .distinct()
        )
    top_rows = df.withColumn("_value", value).join(
        broadcast(top_values), [*by, "_value"]
    )
    return top_rows.select(*df.columns, col(name).cast("bigint"))
