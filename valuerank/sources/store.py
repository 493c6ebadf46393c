"""Versioned storage that publishes multiple datasets atomically, so readers always see a consistent snapshot.

Every write goes to a new directory (a part). A version is a small JSON manifest that lists the parts of each
dataset. The manifest is written last, so a job that fails earlier leaves only unreferenced directories. Nothing
is overwritten or deleted, so a reader can finish on the version it started with.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod

from valuerank.errors import ConcurrentWriteError, MissingInputError
from valuerank.functions.columns import any_of
from valuerank.operators.joins import can_broadcast
from valuerank.operators.selection import latest_per_key
from valuerank.session import estimate_size_in_bytes, repartition_by_row_count
from valuerank.sources.files import Location

# RFC 4180 CSV: quotes are escaped by doubling, whitespace is preserved and quoted fields may contain line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": CSV_OPTIONS,
    "json": {"ignoreNullFields": False},
}

# Column that holds each row's source file name.
FILE = "_file"

# Once a dataset has this many parts, the next upsert compacts the most recent ones into one.
MAX_UPSERT_PARTS = 16

# A clustered dataset is sorted by a hash bucket of one column to enable data skipping on Parquet statistics.
# Reads that need more than _MAX_LISTED_BUCKETS buckets fall back to a full scan.
_BUCKET_COLUMN = "_bucket"
_NUM_BUCKETS = 2**20
_MAX_LISTED_BUCKETS = 1000


@dataclass
class Dataset:
    """A dataset's manifest entry. If ``key`` is set, reads keep the latest row per key, ordered by ``newest_by``."""

    schema: str
    parts: list[str]
    format: str = "parquet"
    key: list[str] = field(default_factory=list)
    newest_by: list[str] = field(default_factory=list)
    clustered_by: str | None = None


class Store:
    """A directory of named datasets that are versioned together. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.manifests = self.location / "_manifests"

    def latest(self) -> Version:
        version = self._latest_or_empty()
        if version.number == 0:
            raise MissingInputError(
                f"No store at {self.location}: nothing has been loaded there yet."
            )
        return version

    def draft(self) -> Draft:
        """Start a draft of the next version. Unmodified datasets and marks carry over."""
        base_version = self._latest_or_empty()
        return Draft(
            self, base_version.number + 1, base_version.datasets, base_version.marks
        )

    def fixed_path_draft(self) -> Draft:
        """Start a draft that replaces the whole store directory, with each dataset at ``<store>/<name>``."""
        return _FixedPathDraft(self)

    def _latest_or_empty(self) -> Version:
        manifest_file = self.manifests.last_match("*.json")
        if manifest_file is None:
            return Version(self, 0, {}, {})
        manifest = json.loads(manifest_file.read_text())
        datasets = {
            name: Dataset(**entry) for name, entry in manifest["datasets"].items()
        }
        return Version(self, manifest["version"], datasets, manifest["marks"])


@dataclass
class Version:
    """A snapshot of a store. ``marks`` holds job progress metadata, such as which batches have been applied."""

    store: Store
    number: int
    datasets: dict[str, Dataset]
    marks: dict[str, Any]

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def __contains__(self, name: str) -> bool:
        return name in self.datasets

    def paths(self, name: str) -> list[str]:
        if name not in self:
            available = ", ".join(sorted(self.datasets)) or "none"
            raise MissingInputError(
                f"The store at {self.store.location} has no dataset {name}. It has: {available}."
            )
        parts = self.datasets[name].parts
        return [
            part if ":/" in part else f"{self.store.location}/{part}" for part in parts
        ]

    def read(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Read a dataset, optionally keeping only the rows that match the join keys in ``among``.

        If the dataset is clustered by one of those key columns, the scan skips most non-matching rows.
        """
        paths = self.paths(name)
        dataset = self.datasets[name]
        if among is None:
            df = self._scan(dataset, paths)
        else:
            bucket_ids = _collect_bucket_ids(among, dataset.clustered_by)
            df = self._scan(dataset, paths, bucket_ids)
            if dataset.key and bucket_ids is None and not can_broadcast(df):
                df = _repartition_matching_rows(df, among)
            else:
                df = df.join(among, among.columns, "left_semi").select(df.columns)
        if dataset.key and len(paths) > 1:
            df = latest_per_key(df, dataset.key, dataset.newest_by)
        return df

    def read_located(self, name: str) -> DataFrame:
        """Read an unkeyed dataset, adding each row's source file name as ``FILE``."""
        return self.read(name).withColumn(FILE, col("_metadata.file_name"))

    def _scan(
        self, dataset: Dataset, paths: list[str], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        if bucket_ids is None:
            return self.spark.read.load(
                paths, dataset.format, dataset.schema, **FORMAT_OPTIONS[dataset.format]
            )
        df = self.spark.read.schema(f"{dataset.schema}, {_BUCKET_COLUMN} int").parquet(
            *paths
        )
        # Parquet skips pages using each value of a short IN list, but only the min and max of a long one.
        bucket_chunks = (
            bucket_ids[start : start + 10] for start in range(0, len(bucket_ids), 10)
        )
        return df.filter(any_of(map(col(_BUCKET_COLUMN).isin, bucket_chunks))).drop(
            _BUCKET_COLUMN
        )


class Draft(Version):
    """An uncommitted version. Its writes are visible only to the draft itself until it is published."""

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        self.datasets[name] = Dataset(
            _to_nullable_ddl(df), [self._write(name, df, file_format)], file_format
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to an unkeyed dataset and return the written rows, read back from storage."""
        part = self._write(name, df)
        dataset = self.datasets.setdefault(name, Dataset(_to_nullable_ddl(df), []))
        dataset.parts.append(part)
        return self._scan(dataset, [f"{self.store.location}/{part}"])

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        clustered_by: str | None = None,
    ) -> DataFrame:
        """Upsert ``df`` as a new part (merge-on-read) and return the written rows, read back from storage.

        ``df`` must be unique on ``key``. Without ``newest_by``, each row gets the version number as ``revision``
        and the highest revision takes precedence.
        """
        if not newest_by:
            df = df.withColumn("revision", lit(self.number).cast("bigint"))
            newest_by = ["revision"]
        dataset = self.datasets.setdefault(
            name,
            Dataset(
                _to_nullable_ddl(df), [], "parquet", [*key], [*newest_by], clustered_by
            ),
        )
        if len(dataset.parts) >= MAX_UPSERT_PARTS:
            self._fold_recent_parts(name)
        dataset.parts.append(
            self._write(name, _cluster_by_bucket(df, dataset.clustered_by))
        )
        return self._scan(dataset, self.paths(name)[-1:])

    def remove(
        self, name: str, keys_df: DataFrame, within: Column | None = None
    ) -> None:
        """Delete the rows of an unkeyed dataset that match ``keys_df`` on all columns of ``keys_df``.

        Only files with matching rows are rewritten. The optional ``within`` predicate narrows the search and
        must hold for every row to be deleted.
        """
        candidates_df = self.read_located(name).filter(
            lit(True) if within is None else within
        )
        if not (
            affected_files := list_source_files(
                candidates_df.join(keys_df, keys_df.columns, "left_semi")
            )
        ):
            return
        df = self._scan(self.datasets[name], self.leave_out_files(name, affected_files))
        self.append(
            name, df.join(keys_df, keys_df.columns, "left_anti").select(df.columns)
        )

    def leave_out_files(self, name: str, file_names: Iterable[str]) -> list[str]:
        """Exclude files from an unkeyed dataset and return their paths. Earlier versions can still read them."""
        dataset = self.datasets[name]
        excluded_names = set(map(unquote, file_names))
        retained_parts, excluded_paths = [], []
        for part, path in zip(dataset.parts, self.paths(name), strict=True):
            files = {
                unquote(uri.rpartition("/")[2]): unquote(uri)
                for uri in self._scan(dataset, [path]).inputFiles()
            }
            excluded_paths += [files[file] for file in excluded_names & set(files)]
            retained_parts += (
                [part]
                if excluded_names.isdisjoint(files)
                else [f"{part}/{file}" for file in set(files) - excluded_names]
            )
        dataset.parts = retained_parts
        return excluded_paths

    def keep_columns(self, name: str, columns: Sequence[str]) -> None:
        """Restrict a dataset's read schema to ``columns`` without rewriting its files."""
        self.datasets[name].schema = _to_nullable_ddl(self.read(name).select(*columns))

    def adopt(self, name: str, uri: str, schema: str) -> None:
        """Register existing external Parquet files as a dataset."""
        self.datasets[name] = Dataset(schema, [uri])

    def clear(self) -> None:
        """Drop all datasets from this version. Their files are retained for readers of earlier versions."""
        self.datasets.clear()

    def publish(self) -> Version:
        manifest = {
            "version": self.number,
            "published_at": datetime.now(UTC).isoformat(timespec="seconds"),
            "datasets": {
                name: asdict(dataset) for name, dataset in self.datasets.items()
            },
            "marks": self.marks,
        }
        manifest_file = self.store.manifests / f"{self.number:012d}.json"
        if not manifest_file.create_text(json.dumps(manifest, indent=2)):
            raise ConcurrentWriteError(
                f"Version {self.number} of {self.store.location} already exists."
            )
        return Version(self.store, self.number, self.datasets, self.marks)

    def _fold_recent_parts(self, name: str) -> None:
        """Compact the most recent parts into one.

        Leading parts larger than all later parts combined are skipped, so most of the data is rarely rewritten.
        """
        dataset = self.datasets[name]
        paths = self.paths(name)
        sizes = [estimate_size_in_bytes(self._scan(dataset, [path])) for path in paths]
        start_index = 0
        while start_index < len(paths) - 2 and sizes[start_index] > sum(
            sizes[start_index + 1 :]
        ):
            start_index += 1
        compacted_df = latest_per_key(
            self._scan(dataset, paths[start_index:]), dataset.key, dataset.newest_by
        )
        dataset.parts[start_index:] = [
            self._write(name, _cluster_by_bucket(compacted_df, dataset.clustered_by))
        ]

    def _write(self, name: str, df: DataFrame, file_format: str = "parquet") -> str:
        part = self._new_part(name)
        df.write.options(**FORMAT_OPTIONS[file_format]).save(
            f"{self.store.location}/{part}", file_format
        )
        return part

    def _new_part(self, name: str) -> str:
        return f"{name}/v{self.number:06d}-{uuid.uuid4().hex[:8]}"


class _FixedPathDraft(Draft):
    """The first version of a staging store next to the target. Publishing it replaces the target directory."""

    def __init__(self, target: Store) -> None:
        super().__init__(
            Store(target.spark, str(target.location.staging_folder())), 1, {}, {}
        )
        self._target = target

    def publish(self) -> Version:
        super().publish()
        self.store.location.take_place_of(self._target.location)
        return self._target.latest()

    def _new_part(self, name: str) -> str:
        return name


def list_source_files(df: DataFrame) -> list[str]:
    """Return the distinct source file names in a DataFrame derived from ``read_located``."""
    return [row[0] for row in df.select(FILE).distinct().collect()]


def _repartition_matching_rows(df: DataFrame, among: DataFrame) -> DataFrame:
    """Return the rows that match ``among``, shuffled once into partitions small enough to aggregate in memory."""
    row_count, join_keys = df.count(), among.columns
    if can_broadcast(among):
        return repartition_by_row_count(
            df.join(broadcast(among), join_keys, "left_semi"), row_count, *join_keys
        ).select(df.columns)
    # Use an inner join: Spark would push a semi-join below the repartition and add a second shuffle.
    return (
        repartition_by_row_count(df, row_count, *join_keys)
        .join(
            repartition_by_row_count(among, row_count, *join_keys).distinct(), join_keys
        )
        .select(df.columns)
    )


def _bucket(column: str) -> Column:
    return pmod(F.hash(column), lit(_NUM_BUCKETS))


def _cluster_by_bucket(df: DataFrame, column: str | None) -> DataFrame:
    if column is None:
        return df
    return (
        df.withColumn(_BUCKET_COLUMN, _bucket(column))
        .repartitionByRange(_BUCKET_COLUMN)
        .sortWithinPartitions(_BUCKET_COLUMN)
    )


def _collect_bucket_ids(among: DataFrame, column: str | None) -> list[int] | None:
    if column not in among.columns:
        return None
    bucket_rows = among.select(_bucket(column)).distinct().take(_MAX_LISTED_BUCKETS + 1)
    return (
        [row[0] for row in bucket_rows]
        if len(bucket_rows) <= _MAX_LISTED_BUCKETS
        else None
    )


def _to_nullable_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
