"""Typed access to the tables in a data directory, each stored as a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuerank.schema import (
    CATEGORY_MAP_SCHEMA,
    EXCHANGE_RATES_SCHEMA,
    LINES_SCHEMA,
    TABLES,
    Table,
)
from valuerank.scratch import scratch_path
from valuerank.sources.files import Location
from valuerank.sources.store import Store, Version

SCHEMAS = {
    **{table.name: table.stored_schema for table in TABLES},
    **{table.feed_name: table.feed_schema for table in TABLES},
    **{table.lines_name: LINES_SCHEMA for table in TABLES},
    "category_map": CATEGORY_MAP_SCHEMA,
    "exchange_rates": EXCHANGE_RATES_SCHEMA,
}


class Tables(NamedTuple):
    """One DataFrame per table, holding its stored rows, its feed or its raw input lines."""

    models: DataFrame
    benchmarks: DataFrame
    pricing: DataFrame

    def of(self, table: Table) -> DataFrame:
        return getattr(self, table.name)

    def by_table(
        self, tables: Iterable[Table] = TABLES
    ) -> list[tuple[Table, DataFrame]]:
        return [(table, self.of(table)) for table in tables]


def require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return str(Location(spark, f"{data_dir}/{name}.parquet").require(f"Table {name}"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        require_table_path(spark, data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(*(read_table(spark, data_dir, table.name) for table in TABLES))


def read_feeds(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(*(read_table(spark, data_dir, table.feed_name) for table in TABLES))


def read_delivered_lines(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(*(read_table(spark, data_dir, table.lines_name) for table in TABLES))


def read_stored_tables(version: Version) -> Tables:
    """Read the three tables from one store version. The returned DataFrames are unaffected by later loads."""
    return Tables(*(version.read(table.name) for table in TABLES))


def get_max_id(fact_df: DataFrame) -> int:
    """Return a fact table's maximum ID, or 0 if it is empty. New rows are assigned IDs above this value."""
    return fact_df.agg(F.max("id")).first()[0] or 0


def register_tables(store: Store, data_dir: str) -> Store:
    """Publish a data directory's validated tables as the store's content, without copying or modifying them."""
    draft = store.draft()
    draft.clear()
    for table in TABLES:
        draft.adopt(
            table.name,
            require_table_path(store.spark, data_dir, table.name),
            table.stored_schema,
        )
    draft.publish()
    return store


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty temporary store that lasts until the application ends."""
    return Store(spark, scratch_path(spark, "store"))


def create_temp_store_from_dir(spark: SparkSession, data_dir: str) -> Store:
    """Create a temporary store seeded with the tables in ``data_dir``. Writes to it do not modify ``data_dir``."""
    return register_tables(create_temp_store(spark), data_dir)
