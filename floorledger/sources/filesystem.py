"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession


class ListedFile(NamedTuple):
    """A file's path, URI, modification time (UTC) and length in bytes."""

    path: str
    uri: str
    changed_at: datetime
    length: int


class FileSystem:
    """Wrapper for the Hadoop file system of ``location``, which PySpark exposes only through the JVM gateway."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether the path or glob matches an existing file or folder."""
        return bool(self._hadoop.globStatus(self._path(path)))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """List the names of a folder's entries."""
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        ]

    def files_at(self, pattern: str) -> Iterator[ListedFile]:
        """Yield the files that match a glob or are in a matching folder. Unlike Spark, this includes hidden files.

        Like Spark, it recurses only into partition folders (``name=value``).
        """
        for status in self._hadoop.globStatus(self._path(pattern)) or ():
            yield from self._files_of(status)

    def _files_of(self, status) -> Iterator[ListedFile]:
        if status.isFile():
            path = status.getPath().toString()
            modified_at = datetime(1970, 1, 1) + timedelta(
                milliseconds=status.getModificationTime()
            )
            yield ListedFile(
                path, self._path(path).toUri().toString(), modified_at, status.getLen()
            )
            return
        entries = self._hadoop.listStatusIterator(status.getPath())
        while entries.hasNext():
            if (entry := entries.next()).isFile() or "=" in entry.getPath().getName():
                yield from self._files_of(entry)

    def create_folder(self, path: str) -> None:
        """Create a folder if it does not exist."""
        self._hadoop.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a folder. If the target folder already exists, its entries are not overwritten."""
        self._hadoop.rename(self._path(source), self._path(target))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder under ``parent`` and delete it on exit."""
        temp_folder = f"{parent}/temporary-{uuid.uuid4().hex}"
        self.create_folder(temp_folder)
        try:
            yield temp_folder
        finally:
            self._hadoop.delete(self._path(temp_folder), True)
