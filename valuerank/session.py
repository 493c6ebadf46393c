"""Spark session setup, partitioning and concurrency helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A task can sort and group this many table rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing comes from the cluster configuration and ``settings``."""
    builder = SparkSession.builder.appName("valuerank").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, value: str | int | bool
) -> Iterator[None]:
    """Override a Spark config value for the queries that run inside a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. It is close for stored tables but far too high after joins."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to the session's parallelism, bounding the number of sketches to merge while keeping all cores busy."""
    return df.coalesce(parallelism(df.sparkSession))


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by key with a fixed partition count, so that AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(parallelism(df.sparkSession), *keys).groupBy(*keys)


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by key, using the approximate ``row_count`` to keep partition size bounded as the table grows.

    AQE sizes partitions by compressed bytes, but short, similar rows take many times that space in memory.
    """
    if row_count <= ROWS_PER_TASK:
        return df.repartition(*keys)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(row_count / ROWS_PER_TASK), num_cores), *keys)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent functions in separate threads, so that their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(max(len(funcs), 1)) as pool:
        # Wrap each function separately: reusing one wrapper would share Spark's thread-local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Collection[Item], func: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``func`` concurrently to a few items, such as tables or reports, and return the results keyed by item."""
    return dict(
        zip(
            items,
            run_concurrently(spark, *(partial(func, item) for item in items)),
            strict=True,
        )
    )
