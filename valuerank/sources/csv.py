"""Parse raw CSV text into typed records.

A record has the table's columns, its ``line_id`` and a ``malformed`` flag. Only empty fields are parsed as null, and
nothing is trimmed or case-folded. In a malformed record, all of the table's columns are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from valuerank.errors import ConstraintError
from valuerank.functions.columns import any_of
from valuerank.functions.text import has_text, parse_value, split_record, strip_bom
from valuerank.operators.joins import join_dimension
from valuerank.operators.ranking import with_row_number, with_running_total
from valuerank.schema import Table
from valuerank.scratch import materialize
from valuerank.sources.files import Location
from valuerank.sources.store import CSV_OPTIONS


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file, directory or glob, numbering them per file and globally in file name order.

    Lines are counted per file block, so only the blocks need to be sorted.
    """
    block_keys = ["file_name", "block"]
    lines = materialize(
        spark.read.text(_require_input_path(spark, path)).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    blocks = lines.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    blocks = with_running_total(
        with_row_number(blocks, block_keys, "block_no"), "block_no", "lines", "last_id"
    )
    blocks = blocks.withColumn(
        "last_no", F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    )
    offset_from_end = col("last_place") - col("place")
    return join_dimension(lines, materialize(blocks), block_keys).select(
        (col("last_id") - offset_from_end).alias("line_id"),
        "file_name",
        (col("last_no") - offset_from_end).alias("line_no"),
        "line_text",
    )


def read_records(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read records from CSV files whose quoted fields may contain line breaks. These files are not splittable."""
    schema = ", ".join(f"{name}_text string" for name in (*table.columns, "corrupt"))
    raw_df = (
        spark.read.schema(schema)
        .options(
            **CSV_OPTIONS,
            columnNameOfCorruptRecord="corrupt_text",
            unescapedQuoteHandling="RAISE_ERROR",
        )
        .csv(_require_input_path(spark, path))
        .withColumn("line_id", monotonically_increasing_id())
    )
    fields = [col(f"{name}_text") for name in table.columns]
    return build_typed_records(
        raw_df, table, fields, isnull("corrupt_text"), keep=["line_id"]
    )


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV with a header. With a schema, fail on a mismatched header or value; otherwise infer the types."""
    reader = spark.read.options(
        **CSV_OPTIONS, mode="FAILFAST", enforceSchema=False, inferSchema=schema is None
    )
    return reader.csv(_require_input_path(spark, path), schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, using options that round-trip every value."""
    df.write.options(**CSV_OPTIONS).csv(path)


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's ``header`` into an array of column names, omitting files without a parsable header."""
    header_text = strip_bom("line_text")
    header_lines = lines.filter((col("line_no") == 1) & has_text(header_text))
    return header_lines.select(
        "file_name", split_record(header_text).alias("header")
    ).dropna()


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines after each header, with their values split into a ``fields`` array."""
    data_lines = lines.filter((col("line_no") > 1) & has_text("line_text"))
    return data_lines.withColumn("fields", split_record("line_text"))


def parse_by_position(
    lines: DataFrame, table: Table, strict: bool = False
) -> DataFrame:
    """Parse records by mapping fields to the table's columns by position, ignoring the header.

    With ``strict``, a malformed line raises ``ConstraintError``.
    """
    fields = [get("fields", index) for index in range(len(table.fields))]
    is_complete = array_size("fields") == len(fields)
    records = build_typed_records(
        parse_data_lines(lines), table, fields, is_complete, keep=lines.columns
    )
    if strict and (
        bad_record := records.filter("malformed").orderBy("line_id").first()
    ):
        raise ConstraintError(
            f"Line {bad_record.line_no} of {bad_record.file_name} is not a record of {table.name}."
        )
    return records


def parse_records_by_header(lines: DataFrame, table: Table) -> DataFrame:
    """Parse records by mapping fields to columns using each file's header. Missing columns take their defaults.

    ``bad_header`` flags records from files that are missing a column with no default.
    """
    indices = (array_position("header", name).cast("int") - 1 for name in table.columns)
    layouts = parse_headers(lines).select(
        "file_name", size("header").alias("width"), array(*indices).alias("places")
    )
    fields = []
    is_valid_header = isnotnull("places")
    for index, field in enumerate(table.fields):
        header_index = col("places")[index]
        fields.append(
            when(header_index < 0, lit(field.default)).otherwise(
                get("fields", header_index)
            )
        )
        if field.default is None:
            is_valid_header &= header_index >= 0
    data_lines = join_dimension(
        parse_data_lines(lines), materialize(layouts), ["file_name"], "left"
    )
    is_complete = array_size("fields") == col("width")
    keep = [*lines.columns, "bad_header"]
    return build_typed_records(
        data_lines.withColumn("bad_header", ~is_valid_header),
        table,
        fields,
        is_complete,
        keep,
    )


def build_typed_records(
    df: DataFrame,
    table: Table,
    raw_values: Sequence[Column],
    is_complete: Column,
    keep: Sequence[str],
) -> DataFrame:
    """Parse one raw string per table column into typed records, passing through the ``keep`` columns of ``df``."""
    # Add raw and parsed values in separate projections, so each is computed once and the generated code stays small.
    df = df.withColumns(
        {
            f"_{name}_text": text
            for name, text in zip(table.columns, raw_values, strict=True)
        }
    )
    df = df.withColumns(
        {
            f"_{field.name}": parse_value(col(f"_{field.name}_text"), field.type)
            for field in table.fields
        }
    )
    has_parse_error = any_of(
        has_text(f"_{name}_text") & isnull(f"_{name}") for name in table.columns
    )
    df = df.withColumn(
        "malformed", ~coalesce(is_complete, lit(False)) | has_parse_error
    )
    values = (
        when(~col("malformed"), col(f"_{name}")).alias(name) for name in table.columns
    )
    return df.select(*keep, *values, "malformed")


def _require_input_path(spark: SparkSession, path: str) -> str:
    return str(Location(spark, path).require("CSV input"))
