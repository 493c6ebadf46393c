"""File utilities built on the Hadoop FileSystem that Spark resolves for a path."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from valuerank.errors import ConcurrentWriteError, MissingInputError


class Location:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def require(self, description: str) -> Location:
        """Return this location, or raise ``MissingInputError`` if the path or glob matches nothing."""
        if not self._files.globStatus(self._path):
            raise MissingInputError(f"{description} not found at {self}")
        return self

    def last_match(self, pattern: str) -> Location | None:
        """Return the last child in name order that matches a glob pattern, or None if there is no match."""
        matches = self._files.globStatus((self / pattern)._path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create the file atomically by writing ``text`` to a temp file and renaming it. Return False if it exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists() and self._files.rename(temp_path, self._path)

    def change_extensions(self, old: str, new: str) -> None:
        """Change the extension of the part files that Spark has just written to this directory."""
        for status in self._files.globStatus((self / f"part-*{old}")._path):
            self._files.rename(
                status.getPath(),
                (self / (status.getPath().getName().removesuffix(old) + new))._path,
            )

    def staging_folder(self) -> Location:
        """Return a unique path on the same file system for staging this location's replacement."""
        return self._unused_beside("_staging")

    def take_place_of(self, target: Location) -> None:
        """Move this directory to ``target``, backing up any existing target in the sibling ``_replaced`` directory."""
        if target.exists():
            self._files.rename(target._path, target._unused_beside("_replaced")._path)
        if target.exists() or not self._files.rename(self._path, target._path):
            raise ConcurrentWriteError(f"Could not move {self} to {target}.")

    def _unused_beside(self, dir_name: str) -> Location:
        sibling_dir = (
            Location(self._spark, self._path.getParent().toString()) / dir_name
        )
        self._files.mkdirs(sibling_dir._path)
        return sibling_dir / f"{self._path.getName()}-{uuid.uuid4().hex}"


class TemporaryFolder(Location):
    """A new, uniquely named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
