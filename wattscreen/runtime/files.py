"""Hadoop file system operations that Spark's readers and writers do not provide."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    path: str
    name: str
    is_folder: bool


class Location:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or ``None`` if the location is in remote storage."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a change-detection fingerprint built from the path, modification time, file count and total size."""
        status = self._system.getFileStatus(self._path)
        summary = self._system.getContentSummary(self._path)
        return f"{status.getPath()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"

    def entries(self) -> list[FileEntry]:
        """List this directory, sorted by name. A file returns its own entry and a missing path an empty list."""
        if not self.exists():
            return []
        entries = []
        for status in self._system.listStatus(self._path):
            path = status.getPath().toString()
            entries.append(
                FileEntry(path, path.rpartition("/")[2], status.isDirectory())
            )
        return sorted(entries)

    def walk(self, suffix: str) -> Iterator[FileEntry]:
        """Recursively yield entries whose name ends in ``suffix``, without descending into matching directories."""
        for entry in self.entries():
            if entry.name.endswith(suffix):
                yield entry
            elif entry.is_folder:
                yield from Location(self.spark, entry.path).walk(suffix)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically create a small JSON file, raising if it already exists."""
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"Could not create {self.path}")

    def create_folder(self) -> str:
        """Create the directory if it does not exist, and return its fully qualified URI."""
        self._system.mkdirs(self._path)
        return self.uri()

    def create_new_folder(self) -> None:
        """Create the directory, raising if the path already exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")
        self._system.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self.create_new_folder()
        self._system.deleteOnExit(self._path)

    @contextmanager
    def new_folder_kept_on_success(self) -> Iterator[None]:
        """Create a new directory, and delete it if the ``with`` block raises."""
        self.create_new_folder()
        try:
            yield
        except BaseException:
            self.remove()
            raise

    def remove(self) -> None:
        """Recursively delete a directory that the caller created earlier in this run."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
