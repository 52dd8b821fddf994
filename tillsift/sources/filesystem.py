"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class StorageUsage(NamedTuple):
    """File count and total size in bytes."""

    files: int
    size: int


class Location:
    """A file or folder identified by a path or URI, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def usage(self) -> StorageUsage:
        """Return the file count and total size of this path, including subfolders."""
        summary = self._files.getContentSummary(self._path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def parquet_files(self) -> dict[str, int]:
        """Return the names and sizes of the Parquet files directly in this folder, if it exists."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return {
            name: entry.getLen()
            for entry in entries
            if (name := entry.getPath().getName()).endswith(".parquet")
        }

    def move_to(self, target: "Location") -> None:
        """Move the file with a single rename. Does nothing if `target` exists, so retries are safe."""
        self._files.mkdirs(target._path.getParent())
        if not target.exists() and not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self._path.toString()}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create a small file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def make_folder_until_exit(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        self._make_new_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def folder_for_a_block(self) -> Iterator[None]:
        """Create a temporary folder that is deleted when the `with` block exits."""
        cleanup = self.make_removable_folder()
        try:
            yield
        finally:
            cleanup()

    def make_removable_folder(self) -> Callable[[], object]:
        """Create a new folder and return a callback that deletes it."""
        self._make_new_folder()
        return lambda: self._files.delete(self._path, True)

    def _make_new_folder(self) -> None:
        """Create the folder, failing if the path exists so that cleanup never deletes pre-existing data."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)


def file_count(df: DataFrame) -> int:
    """Count the input files of `df` without copying the file list out of the JVM."""
    return len(df._jdf.inputFiles())
