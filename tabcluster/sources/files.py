"""Utilities for small state files on any Hadoop-compatible file system. Files are never deleted or overwritten."""

import json
import uuid
from copy import copy
from typing import Any

from pyspark.sql import SparkSession

# Transfer files to and from the JVM in chunks, since each chunk is copied several times in transit.
_CHUNK_BYTES = 2**20


class Location:
    """A path on a Hadoop file system that supports joining with ``/``, like ``pathlib.Path``."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a path is required")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child._path = self._new_path(f"{self}/{name}")
        return child

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        """Read this file as UTF-8 text."""
        stream = self._system.open(self._path)
        try:
            return b"".join(
                iter(lambda: bytes(stream.readNBytes(_CHUNK_BYTES)), b"")
            ).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not already exist."""
        data = text.encode()
        stream = self._system.create(self._path, False)
        try:
            for offset in range(0, len(data), _CHUNK_BYTES):
                stream.write(data[offset : offset + _CHUNK_BYTES])
        finally:
            stream.close()


class CommitLog:
    """An append-only directory of versioned JSON records, where the latest record is the current state.

    Each record is committed with a single atomic rename, so readers never see a partial write. Used for models,
    table pointers and checkpoints of long-running fits. Each log assumes a single writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path)

    def _entry(self, version: int) -> Location:
        return self.folder / f"{version:010d}.json"

    def length(self) -> int:
        """Return the number of records, using binary search to avoid listing a large log directory."""
        low, high = 0, 1
        while self._entry(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._entry(mid).exists() else (low, mid)
        return low

    def latest(self) -> dict[str, Any] | None:
        """Return the latest record, or ``None`` if the log is empty."""
        length = self.length()
        return json.loads(self._entry(length).read_text()) if length else None

    def append(self, record: dict[str, Any]) -> None:
        """Commit ``record`` as the latest version."""
        temp_file = self.folder / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(record))
        temp_file.move_to(self._entry(self.length() + 1))
