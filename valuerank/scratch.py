"""Shared scratch storage for intermediate results."""

from __future__ import annotations

import functools
import tempfile
import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from valuerank.errors import ValueRankError
from valuerank.session import temporary_setting
from valuerank.sources.files import Location, TemporaryFolder

# Small row groups let a file be split across tasks and limit memory use when reading long arrays.
_ROW_GROUP_BYTES = 2**23

_PLAIN_ENCODING = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is accessible to all executors and is cleaned up when the application exits."""
    return f"{_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so that it is computed only once.

    The table survives executor loss. Unlike a checkpoint, it also supports column pruning and gives the
    optimizer accurate size statistics. ``split_by`` sets the partition column, enabling partition pruning.
    """
    return _written(df, scratch_path(df.sparkSession, "step"), split_by=split_by)


class Workspace:
    """Context manager that holds a long job's intermediate tables and frees disk space as the job runs.

    Inside the ``with`` block, Spark deletes each query's shuffle files when the query finishes. Saved tables are
    deleted on exit. Use ``materialize`` for results that must outlive the block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, TemporaryFolder] = {}
        self._settings = ExitStack()

    def __enter__(self) -> Workspace:
        self._settings.enter_context(
            temporary_setting(self._spark, _SHUFFLE_CLEANUP, True)
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._settings.close()
        self.discard(*self._folders)

    def save(self, df: DataFrame, compressed: bool = True) -> DataFrame:
        """Materialize ``df`` until the workspace closes. Use ``compressed=False`` for hashes, which compress poorly."""
        temp_dir = TemporaryFolder(_scratch_folder(self._spark), "step")
        saved_df = _written(df, f"{temp_dir}/rows", compressed)
        self._folders[saved_df] = temp_dir
        return saved_df

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``save``. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueRankError(
        "Set spark.checkpoint.dir to a folder that all executors share."
    )


@functools.cache
def _scratch_folder(spark: SparkSession) -> Location:
    return TemporaryFolder(Location(spark, shared_folder(spark)), "valuerank")


def _written(
    df: DataFrame, path: str, compressed: bool = True, split_by: str | None = None
) -> DataFrame:
    encoding = {} if compressed else _PLAIN_ENCODING
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).options(**encoding).parquet(
        path, partitionBy=split_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
