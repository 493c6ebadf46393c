"""Helpers for reading corpus tables with explicit schemas and passing input columns through a job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from valuerank.functions.columns import named
from valuerank.sources.tables import require_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        require_table_path(spark, data_dir, name)
    )


def text_variant_key() -> Column:
    """Return a hash that distinguishes rows with the same ``doc_id`` but different text."""
    return xxhash64("text").alias("variant")


def pack_rows(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions, and select it with ``working_cols``."""
    return df.select(struct(*map(named, df.columns)).alias("row"), *working_cols)


def unpack_rows(packed: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the input columns and add ``results``, replacing any columns with the same name."""
    input_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    return packed.select(
        *(
            input_cols | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    packed = pack_rows(df, struct_col.alias("result"))
    return unpack_rows(
        packed,
        {name: col("result")[name] for name in packed.schema["result"].dataType.names},
    )
