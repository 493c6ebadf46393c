"""Data profiling: exact statistics for every stored column, for tables too large to assess from sample rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_samp, when

from valuerank.operators.selection import union_all
from valuerank.operators.statistics import exact_quantiles
from valuerank.sources.tables import Tables, read_tables

_COLUMN_KEY = ["table_name", "column_name"]
_NUMERIC_TYPES = ("bigint", "double")


def profile_columns(tables: Tables) -> DataFrame:
    """Compute counts for every column, min/max for strings and dates, and summary statistics for numbers."""
    dtypes = [
        (table.name, name, dtype)
        for table, df in tables.by_table()
        for name, dtype in df.dtypes
    ]
    columns = tables.models.sparkSession.createDataFrame(
        dtypes, "table_name string, column_name string, type string"
    )
    frequencies = (
        _unpivot_tables(tables, "string").groupBy(*_COLUMN_KEY, "value").count()
    )
    counts = frequencies.groupBy(*_COLUMN_KEY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_count"),
        F.max("count").alias("top_count"),
        F.min("value").alias("min_text"),
        F.max("value").alias("max_text"),
    )
    numeric_values = _unpivot_tables(tables, "double")
    agg_funcs = {
        "min_value": F.min,
        "max_value": F.max,
        "mean_value": avg,
        "std_value": stddev_samp,
    }
    stats = numeric_values.groupBy(*_COLUMN_KEY).agg(
        *(func("value").alias(name) for name, func in agg_funcs.items())
    )
    medians = exact_quantiles(
        numeric_values, "value", {"median_value": 0.5}, _COLUMN_KEY
    )
    profile = (
        columns.join(counts, _COLUMN_KEY, "left")
        .join(stats, _COLUMN_KEY, "left")
        .join(medians, _COLUMN_KEY, "left")
    )
    return profile.select(
        *_COLUMN_KEY,
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("row_count", "distinct_count", "top_count")
        ),
        *(
            when(~col("type").isin(*_NUMERIC_TYPES), col(name)).alias(name)
            for name in ("min_text", "max_text")
        ),
        *("min_value", "max_value", "mean_value", "median_value", "std_value"),
    )


def _unpivot_tables(tables: Tables, target_type: str) -> DataFrame:
    """Unpivot to one row per cell, casting all columns to ``string`` or only the numeric columns to ``double``."""

    def unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0; otherwise they would be cast to different strings.
        value_cols = [
            (col(column) + 0.0 if dtype == "double" else col(column))
            .cast(target_type)
            .alias(column)
            for column, dtype in df.dtypes
            if target_type == "string" or dtype in _NUMERIC_TYPES
        ]
        return df.unpivot(
            [lit(table_name).alias("table_name")], value_cols, "column_name", "value"
        )

    return union_all(unpivot_table(table.name, df) for table, df in tables.by_table())


def store_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all twenty columns of the three stored tables."""
    return profile_columns(read_tables(spark, data_dir))
