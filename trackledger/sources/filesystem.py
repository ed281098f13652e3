"""File operations that DataFrame readers and writers do not provide, for any file system Spark supports."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import SparkSession

# By default, a file stream silently skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class Entry(NamedTuple):
    name: str
    is_folder: bool


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system. Path arguments are relative to this folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(root).toString()

    def locate(self, path: str) -> str:
        """Return the fully qualified location of ``path``."""
        return f"{self.location}/{path}" if path else self.location

    def _path(self, path: str):
        return self._path_class(self.locate(path))

    def exists(self, path: str = "") -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._path(""))

    def entries(self, path: str = "") -> list[Entry]:
        """List a folder's entries sorted by name, excluding those that Spark's readers treat as hidden."""
        if not self.exists(path):
            return []
        listing = (
            Entry(status.getPath().getName(), status.isDirectory())
            for status in self._fs.listStatus(self._path(path))
        )
        return sorted(
            entry for entry in listing if not entry.name.startswith(("_", "."))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the other matches from the JVM."""
        matches = self._fs.globStatus(
            self._path_class(f"{escape_glob(self.location)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(self.locate(target))
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(
                f"could not move {self.locate(source)} to {self.locate(target)}"
            )
