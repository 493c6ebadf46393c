"""Profiling and schema audits that run on input CSV files before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from valuerank.operators.selection import union_all
from valuerank.schema import MODELS, Table
from valuerank.sources.csv import parse_headers, parse_by_position, parse_data_lines
from valuerank.sources.tables import read_delivered_lines, read_table

# Patterns that classify field values by type. The first match takes precedence.
_TYPE_PATTERNS = {
    "empty_count": r"\A\z",
    "integer_count": r"\A-?[0-9]++\z",
    "decimal_count": r"\A-?[0-9]++\.[0-9]++\z",
}
_TEXT_COUNT_COLUMN = "text_count"


def profile_files(lines: DataFrame, table: Table) -> DataFrame:
    """Infer each file's column types and check each header field against the column expected at that position.

    Only lines with as many fields as their header are counted. Lines are pre-aggregated by field count before
    the join to the headers, to avoid shuffling raw lines.
    """
    count_columns = [*_TYPE_PATTERNS, _TEXT_COUNT_COLUMN]
    matches = (
        when(col("field").rlike(pattern), name)
        for name, pattern in _TYPE_PATTERNS.items()
    )
    join_keys = ["file_name", "width", "index"]
    type_counts = (
        parse_data_lines(lines)
        .select(
            "file_name",
            size("fields").alias("width"),
            posexplode_outer("fields").alias("index", "field"),
        )
        .withColumn("form", coalesce(*matches, lit(_TEXT_COUNT_COLUMN)))
        .groupBy(*join_keys)
        .agg(*(count_if(col("form") == name).alias(name) for name in count_columns))
    )
    header_fields = parse_headers(lines).select(
        "file_name",
        size("header").alias("width"),
        posexplode("header").alias("index", "column_name"),
    )
    inferred_type = (
        when(col("text_count") > 0, "string")
        .when(col("decimal_count") > 0, "double")
        .when(col("integer_count") > 0, "bigint")
        .otherwise("string")
    )
    return (
        header_fields.join(type_counts, join_keys, "left")
        .fillna(0, count_columns)
        .select(
            lit(table.name).alias("table_name"),
            "file_name",
            (col("index") + 1).cast("bigint").alias("column_no"),
            "column_name",
            col("column_name")
            .eqNullSafe(get(lit(table.columns), col("index")))
            .alias("as_expected"),
            *count_columns,
            inferred_type.alias("inferred_type"),
        )
    )


def csv_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred column types of each input file and flag schema drift in its header."""
    raw_lines = read_delivered_lines(spark, data_dir)
    return union_all(
        profile_files(lines, table) for table, lines in raw_lines.by_table()
    )


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the input catalogue files into typed rows, flagging lines that do not match the schema."""
    records = parse_by_position(read_table(spark, data_dir, MODELS.lines_name), MODELS)
    return records.select("file_name", "line_no", *MODELS.columns, "malformed")
