"""Schemas and constraints for the three stored tables, and the schemas of their inputs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from valuerank.functions.market import is_valid_score

# The benchmarks that the store accepts, in display order.
BENCHMARK_NAMES = ("MMLU", "HumanEval", "MATH", "GPQA")

# Raw CSV input, one row per line. line_id orders lines across all files; line_no 1 is a file's header.
LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"

CATEGORY_MAP_SCHEMA = "category string, benchmark_names array<string>"

EXCHANGE_RATES_SCHEMA = (
    "rate_id bigint, currency string, rate_date date, usd_per_unit double"
)


@dataclass(frozen=True)
class Field:
    """A required column and its value constraints."""

    name: str
    type: str
    in_range: Callable[[Column], Column] | None = None
    domain: tuple[str, ...] = ()
    default: str | None = None


@dataclass(frozen=True)
class Table:
    """A stored table's definition. Fact rows have a surrogate key, ``id``, and must reference an existing model."""

    name: str
    feed_name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    is_fact: bool

    @property
    def lines_name(self) -> str:
        return f"{self.name}_csv"

    @property
    def columns(self) -> list[str]:
        """The input column names, in file order."""
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def stored_columns(self) -> list[str]:
        return ["id", *self.columns] if self.is_fact else self.columns

    @property
    def date_column(self) -> str:
        return next(field.name for field in self.fields if field.type == "date")

    @property
    def stored_schema(self) -> str:
        fields = ", ".join(f"{field.name} {field.type}" for field in self.fields)
        return f"id bigint, {fields}" if self.is_fact else fields

    @property
    def feed_schema(self) -> str:
        """The feed's DDL schema: typed numeric columns, dates as strings, plus arrival order and timestamp."""
        fields = (
            f"{field.name} {'string' if field.type == 'date' else field.type}"
            for field in self.fields
        )
        return f"feed_id bigint, {', '.join(fields)}, received_at timestamp"


MODELS = Table(
    name="models",
    feed_name="model_feed",
    fields=(
        Field("model_id", "string"),
        Field("provider", "string"),
        Field("model_name", "string"),
        Field("version", "string"),
        Field("release_date", "date"),
        Field("context_window_tokens", "bigint", in_range=lambda tokens: tokens > 0),
        Field("tokens_per_second", "double", in_range=lambda speed: speed > 0),
    ),
    key=("model_id",),
    is_fact=False,
)

BENCHMARKS = Table(
    name="benchmarks",
    feed_name="score_feed",
    fields=(
        Field("model_id", "string"),
        Field("benchmark_name", "string", domain=BENCHMARK_NAMES),
        Field("score", "double", in_range=is_valid_score),
        Field("source_url", "string"),
        Field("recorded_date", "date"),
    ),
    key=("model_id", "benchmark_name", "recorded_date"),
    is_fact=True,
)

PRICING = Table(
    name="pricing",
    feed_name="price_feed",
    fields=(
        Field("model_id", "string"),
        Field("input_cost_per_1m", "double", in_range=lambda price: price >= 0),
        Field("output_cost_per_1m", "double", in_range=lambda price: price >= 0),
        Field("currency", "string", default="USD"),
        Field("effective_date", "date"),
        Field("source_url", "string"),
    ),
    key=("model_id", "effective_date"),
    is_fact=True,
)

# Load order: models come first so that the fact tables' foreign keys can be validated against them.
TABLES = (MODELS, BENCHMARKS, PRICING)
FACT_TABLES = (BENCHMARKS, PRICING)
