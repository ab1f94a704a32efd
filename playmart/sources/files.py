"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

from contextlib import closing
from copy import copy
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Use zstd because the tables consist mostly of random IDs, which Snappy cannot compress.
# Parquet v2 pages delta-encode ascending keys and timestamps.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def write_parquet(
    df: DataFrame, path: SharedPath | str, partition_by: str | None = None
) -> None:
    """Write ``df`` as Parquet to a new directory, optionally partitioned by ``partition_by``."""
    df.write.options(**_PARQUET_OPTIONS).parquet(str(path), partitionBy=partition_by)


class SharedPath:
    """A ``pathlib.Path``-like file or directory path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._text = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return self._extended(f"/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def children(self) -> list[SharedPath]:
        """List the directory's entries, sorted by name."""
        entries = self._file_system.listStatus(self._path)
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return [self / name for name in sorted(names)]

    def data_files(self) -> list[int]:
        """Return the size in bytes of each Parquet file under this directory, recursively."""
        entries = self._file_system.listStatus(self._path)
        sizes = []
        for entry in (entries[index] for index in range(len(entries))):
            name = entry.getPath().getName()
            if entry.isDirectory():
                sizes += (self / name).data_files()
            elif name.endswith(".parquet"):
                sizes.append(entry.getLen())
        return sizes

    def mkdir(self) -> None:
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        self._file_system.create(self._path, False).close()

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = self._extended(f".{uuid4().hex}")
        with closing(self._file_system.create(temp_path._path, False)) as stream:
            stream.write(text.encode())
        temp_path.rename(self)

    def rename(self, target: SharedPath) -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def delete(self) -> None:
        """Recursively delete a directory. Only called on directories created by the same run."""
        self._file_system.delete(self._path, True)

    @property
    def _path(self):
        return self._path_class(self._text)

    def _extended(self, suffix: str) -> SharedPath:
        new_path = copy(self)
        new_path._text += suffix
        return new_path
