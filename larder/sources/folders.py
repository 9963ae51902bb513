"""Folder utilities for any file system accessible to the Spark session."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection

from pyspark.sql import SparkSession


class Folder:
    """Lists a folder and manages its small metadata files, without reading its data files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_path = self._class("org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def create(self) -> "Folder":
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._at())
        return self

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or a path relative to it, exists."""
        return self._files.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names that fully match a regular expression."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to avoid a round trip per entry.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._at())
        )
        listing = (
            self._class("scala.collection.mutable.ArraySeq").make(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(name for name in names if re.fullmatch(pattern, name))

    def read_note(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        tmp_path = self._at(f".{uuid.uuid4().hex}.tmp")
        stream = self._files.create(tmp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(tmp_path, self._at(name)):
            raise OSError(f"Could not write {self.path}/{name}")

    def _at(self, name: str = ""):
        return self._to_path(f"{self.path}/{name}")

    def _class(self, name: str):
        return getattr(self.spark._jvm, name)


class VersionedFolder(Folder):
    """A folder of versioned subfolders, each visible only once a pointer references it.

    Pointers are small, immutable, consecutively numbered files. Publishing is therefore atomic on
    every store, and a binary search finds the latest pointer without listing the history.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._pointers = Folder(spark, f"{self.path}/_published")
        self._seen = 0

    def next_version(self) -> str:
        """Generate a subfolder name that sorts after all published versions."""
        return f"v{self._count() + 1:010d}-{uuid.uuid4().hex[:8]}"

    def publish(self, **pointer: object) -> None:
        """Write a new pointer with the given JSON values, which ``current`` then returns."""
        self._pointers.write_note(_pointer_name(self._count() + 1), json.dumps(pointer))

    def current(self) -> dict:
        """Return the latest pointer, or an empty dict if nothing has been published."""
        count = self._count()
        return (
            json.loads(self._pointers.read_note(_pointer_name(count))) if count else {}
        )

    def paths_other_than(self, active: Collection[str]) -> list[str]:
        """Return the paths of inactive versions, complete or not, excluding any in progress."""
        next_prefix = f"v{self._count() + 1:010d}"
        inactive = (name for name in self.names(r"v[0-9]{10}-.*") if name not in active)
        return [f"{self.path}/{name}" for name in inactive if name < next_prefix]

    def _count(self) -> int:
        def is_missing(offset: int) -> bool:
            return not self._pointers.exists(_pointer_name(start + offset))

        start, bound = self._seen, 1
        while not is_missing(bound):
            bound *= 2
        self._seen = (
            start
            + bisect_left(range(bound), True, lo=bound // 2 + 1, key=is_missing)
            - 1
        )
        return self._seen


def _pointer_name(version: int) -> str:
    return f"{version:010d}.json"


class ScratchFolder(Folder):
    """A uniquely named temporary folder, deleted on ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._at())

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._at(), True)
        self._files.cancelDeleteOnExit(self._at())
