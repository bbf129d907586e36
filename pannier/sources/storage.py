"""Listing, renaming and small control file I/O on any file system Spark is configured for. Not for table data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from pannier.workspace import unique_name

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


class DirectoryEntry(NamedTuple):
    """An entry in a directory listing."""

    name: str
    is_folder: bool


class StorageUsage(NamedTuple):
    """The file count and total size of a directory."""

    files: int
    bytes: int


class StoragePath:
    """A fully qualified Hadoop path with the subset of the ``pathlib.Path`` API that the jobs need."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified = getattr(spark._jvm, _HADOOP_PATH)(str(path))
        self._files = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self._spark, self._path.getParent().toString())

    @property
    def name(self) -> str:
        return self._path.getName()

    def as_uri(self) -> str:
        """Return the percent-encoded URI, as it appears in a file source's ``_metadata.file_path``."""
        return getattr(self._spark._jvm, _HADOOP_PATH)(str(self)).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_dir(self) -> bool:
        return self._files.isDirectory(self._path)

    def usage(self) -> StorageUsage:
        """Return the file count and total size under this path, which must exist."""
        summary = self._files.getContentSummary(self._path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def resolve(self) -> StoragePath:
        """Resolve symlinks and mount points. The path must exist."""
        return StoragePath(self._spark, self._files.resolvePath(self._path).toString())

    def has_match(self) -> bool:
        """Return whether the path, interpreted as a glob pattern, matches anything."""
        return bool(self._files.globStatus(self._path))

    def mkdir(self) -> None:
        self._files.mkdirs(self._path)

    def entries(self) -> list[DirectoryEntry]:
        """List files and subdirectories in code point order. Return an empty list if the directory doesn't exist."""
        listing = self._files.listStatus(self._path) if self.exists() else []
        return sorted(
            DirectoryEntry(status.getPath().getName(), status.isDirectory())
            for status in listing
        )

    def walk(self) -> Iterator[str]:
        """Recursively yield the relative paths of all files in this directory, including hidden files."""
        for name, is_dir in self.entries():
            if is_dir:
                yield from (f"{name}/{subpath}" for subpath in (self / name).walk())
            else:
                yield name

    def rename(self, target: StoragePath) -> None:
        """Move to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}.")

    def take_place_of(self, target: StoragePath, archive: StoragePath) -> None:
        """Move ``target`` to ``archive``, then this path to ``target``. Restore ``target`` if the second move fails."""
        target.rename(archive)
        try:
            self.rename(target)
        except BaseException:
            archive.rename(target)
            raise

    def read_text(self) -> str:
        # Skip checksum verification for local files, since manual edits don't update Hadoop's sidecar checksum file.
        fs = (
            self._files.getRawFileSystem()
            if str(self).startswith("file:")
            else self._files
        )
        with closing(fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def write_text(self, text: str) -> None:
        """Atomically write ``text`` to this file, which must not already exist."""
        temp_file = self.parent / unique_name("_draft")
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.rename(self)

    @contextmanager
    def staging(self) -> Iterator[StoragePath]:
        """Yield a new staging subdirectory hidden from readers of this directory, and delete it on exit."""
        staging_dir = self / unique_name("_staging")
        staging_dir.mkdir()
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._path, True)
