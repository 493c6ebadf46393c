"""Exploratory queries and ad hoc SQL over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
)

from valuerank.operators.ranking import with_row_number
from valuerank.operators.selection import union_all
from valuerank.sources.tables import Tables, read_table, read_tables

CATALOGUE_COVERAGE_SQL = """
WITH scored AS (SELECT model_id, count(*) AS row_count, sum(score) AS total FROM benchmarks GROUP BY model_id),
     priced AS (SELECT model_id, count(*) AS row_count FROM pricing GROUP BY model_id)
SELECT provider,
       CAST(year(release_date) AS BIGINT) AS release_year,
       count(*) AS model_count,
       count(*) - count(scored.row_count) AS unscored_models,
       count(*) - count(priced.row_count) AS unpriced_models,
       coalesce(sum(scored.row_count), 0) AS score_rows,
       coalesce(sum(priced.row_count), 0) AS price_rows,
       sum(scored.total) / sum(scored.row_count) AS avg_score
FROM models LEFT JOIN scored USING (model_id) LEFT JOIN priced USING (model_id)
GROUP BY provider, release_year
"""


def run_sql(tables: Tables, statement: str) -> DataFrame:
    """Register ``models``, ``benchmarks`` and ``pricing`` as temporary views and run a Spark SQL statement."""
    for name, df in tables._asdict().items():
        df.createOrReplaceTempView(name)
    return tables.models.sparkSession.sql(statement)


def count_rows(tables: Tables) -> DataFrame:
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables._asdict().items()
    )


def show_edges(tables: Tables, num_rows: int = 5) -> DataFrame:
    """Return the head and tail of each table by id, with row numbers, without a full-table sort."""
    previews = []
    for table, df in tables.by_table():
        sort_key = "id" if table.is_fact else "model_id"
        row_id = col("id") if table.is_fact else lit(None).cast("bigint")
        row_struct = struct(
            row_id.alias("id"), "model_id", col(table.date_column).alias("row_date")
        )
        total_rows = df.select(count("*")).scalar()
        for section, ascending, row_number in (
            ("head", True, col("pos") + 1),
            ("tail", False, total_rows - col("pos")),
        ):
            preview_df = df.orderBy(sort_key, ascending=ascending).limit(num_rows)
            previews.append(
                preview_df.agg(
                    sort_array(collect_list(row_struct), ascending).alias("rows")
                )
                .select(posexplode("rows"))
                .select(
                    lit(table.name).alias("table_name"),
                    lit(section).alias("edge"),
                    row_number.cast("bigint").alias("row_no"),
                    "col.*",
                )
            )
    return union_all(previews)


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = CATALOGUE_COVERAGE_SQL
) -> DataFrame:
    """Run ad hoc SQL over the stored tables. The default query reports the catalogue's score and price coverage."""
    return run_sql(read_tables(spark, data_dir), statement)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table."""
    return count_rows(read_tables(spark, data_dir))


def table_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of each stored table."""
    return show_edges(read_tables(spark, data_dir))


def distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct providers with their model counts, numbered in alphabetical order."""
    providers = (
        read_table(spark, data_dir, "models")
        .groupBy("provider")
        .agg(count("*").alias("model_count"))
    )
    return with_row_number(providers, ["provider"], "position")
