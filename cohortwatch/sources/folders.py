"""Folder inspection and safe write helpers for any file system that Spark supports."""

from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession


class DiskUsage(NamedTuple):
    """A folder's recursive file count and total size in bytes."""

    files: int
    size: int


class Folder:
    """A read-only folder view using Hadoop's FileSystem API, which PySpark does not wrap."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._file_system.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._file_system.exists(self._path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def feeds(self, df: DataFrame) -> bool:
        """Return whether any input file of ``df`` is under this folder."""
        folder_uri = _normalize_uri(
            self._file_system.makeQualified(self._path).toUri().toString()
        )
        return any(
            _normalize_uri(file).startswith(f"{folder_uri}/")
            for file in df.inputFiles()
        )

    def usage(self) -> DiskUsage:
        """Return the folder's file count and total size in bytes."""
        summary = self._file_system.getContentSummary(self._path)
        return DiskUsage(summary.getFileCount(), summary.getLength())


def _normalize_uri(uri: str) -> str:
    """Normalize a URI's slashes and percent-encoding for comparison."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(
        target, False
    )
    try:
        stream.write(content)
    finally:
        stream.close()


def get_safe_output_path(df: DataFrame, folder: str, name: str) -> str:
    """Return ``folder/name`` after checking that it is safe to overwrite with ``df``.

    Spark clears a path before writing to it. Raise ``FileExistsError`` if that would delete
    files that Spark did not write, or input files of ``df``.
    """
    path = f"{folder}/{name}"
    target = Folder(df.sparkSession, path)
    entries = target.names()
    if not all(entry.startswith(("part-", "_", ".part-", "._")) for entry in entries):
        raise FileExistsError(
            f"will not replace {path}: it holds more than an earlier result"
        )
    if entries and target.feeds(df):
        raise FileExistsError(f"will not replace {path}: it is this job's own input")
    return path


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Overwrite ``folder/name`` with ``df`` as Parquet and return the path."""
    path = get_safe_output_path(df, folder, name)
    df.write.parquet(path, mode="overwrite")
    return path
