"""Strict parsing of raw input text.

Spark's CSV parser and casts are permissive: they trim, repair malformed quotes and accept ``1d`` as a number.
Ingestion must distinguish such lines from valid ones, so these expressions validate the exact format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from valuerank.functions.columns import column
from valuerank.functions.dates import parse_day
from valuerank.functions.numbers import is_finite

UNKNOWN_HOST = "(unknown)"

# One RFC 4180 field. Possessive quantifiers keep matching linear on long lines.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]++\z",
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
}


def has_text(value: Column | str) -> Column:
    return coalesce(column(value) != "", lit(False))


def split_record(line: Column | str) -> Column:
    """Split an RFC 4180 record into unquoted fields, returning null if its quoting is malformed."""
    line = column(line)
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"),
        transform(raw_fields, _unquote),
    )


def strip_bom(line: Column | str) -> Column:
    return regexp_replace(line, r"\A\uFEFF", "")


def parse_value(text: Column, sql_type: str) -> Column:
    """Parse a field as ``sql_type``, returning null if it is empty or invalid for that type."""
    if sql_type == "string":
        return when(text != "", text)
    if sql_type == "date":
        return parse_day(text)
    number = text.try_cast(sql_type)
    return when(
        text.rlike(_NUMBER_PATTERNS[sql_type]) & is_finite(number.cast("double")),
        number,
    )


def url_host(url: Column | str) -> Column:
    """Extract the host of an HTTP(S) URL, including any user info and port, or return ``UNKNOWN_HOST``."""
    host_pattern = r"\Ahttps?://([^/?#]*)"
    return when(
        column(url).rlike(host_pattern), regexp_extract(url, host_pattern, 1)
    ).otherwise(UNKNOWN_HOST)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
