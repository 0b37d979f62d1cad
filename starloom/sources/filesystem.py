"""File operations for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Codec for persistent data. Scratch files use the session's codec because their size determines
# whether they are broadcast in joins.
COMPRESSION = "zstd"

# Data folders created by this application, keyed by table folder.
_owned_folders: dict[str, set[str]] = {}


class StorageUsage(NamedTuple):
    files: int
    size: int


def write_parquet(
    df: DataFrame,
    output_path: str,
    *partition_by: str,
    compression: str | None = COMPRESSION,
) -> None:
    """Write ``df`` to a new folder as Parquet.

    The ``_SUCCESS`` marker is skipped because the folder is only read after this call returns.
    """
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(
        output_path, partitionBy=list(partition_by) or None, compression=compression
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a streaming reader that picks up new files regardless of their age.

    By default, Spark skips files more than a week older than the newest file.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``: local, HDFS or an object store."""

    def __init__(self, sc: SparkContext, location: str):
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def usage(self, folders: Iterable[str]) -> StorageUsage:
        """Return the total file count and size in bytes of ``folders``."""
        summaries = [
            self._fs.getContentSummary(self._path(folder)) for folder in folders
        ]
        return StorageUsage(
            sum(s.getFileCount() for s in summaries),
            sum(s.getLength() for s in summaries),
        )

    def new_data_folder(self, parent: str, suffix: str = "") -> str:
        """Return a unique path under ``parent`` and register it as owned by this application."""
        folder = f"{parent}/data-{uuid.uuid4().hex[:16]}{suffix}"
        _owned_folders.setdefault(parent, set()).add(folder)
        return folder

    def remove_own_folders(self, parent: str, unused_paths: Collection[str]) -> None:
        """Delete this application's data folders, or their partitions, listed in ``unused_paths``.

        Folders created by users or other applications are never deleted.
        """
        for folder in list(_owned_folders.get(parent, ())):
            candidate_paths = (
                [folder] if folder in unused_paths else self.matches(f"{folder}/*=*")
            )
            for path in candidate_paths:
                if path in unused_paths:
                    self._fs.delete(self._path(path), True)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str) -> str:
        """Create a temporary folder under ``parent`` that is deleted when the application exits."""
        path = self.qualified(posixpath.join(parent, f"starloom-{uuid.uuid4().hex}"))
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder under ``parent`` that is deleted when the context exits."""
        path = self.make_temporary_folder(parent)
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)
            self._fs.cancelDeleteOnExit(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)
