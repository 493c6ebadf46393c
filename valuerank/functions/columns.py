"""Small helpers for building column expressions."""

from __future__ import annotations

import functools
import json
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, from_json, lit, xxhash64


def column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions, lit(False))


def number_array(values: Iterable[float], element_type: str = "double") -> Column:
    """Build a constant array of finite numbers, passed to Spark as a single literal regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def content_digest(*values: Column | str) -> Column:
    """Aggregate the row count and row hashes into an order-independent checksum string."""
    return concat_ws(":", count("*"), F.sum(xxhash64(*values).cast("decimal(38, 0)")))
