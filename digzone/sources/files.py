"""Read and write small metadata files on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The normalized, fully qualified path."""
        return self._files.makeQualified(self._folder).toString()

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._at(pattern))
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._at(name))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file by writing to a temporary path and renaming, to hide partial writes."""
        temp_path = self._at(f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(
                f"{self._at(name).toString()} exists; is another run writing here?"
            )

    def _at(self, name: str):
        return self._path(self._folder, name)


class Journal:
    """An append-only log of numbered JSON records in one directory. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def __len__(self) -> int:
        """Count records by exponential search. Numbering has no gaps, so no listing is needed."""
        low, high = 0, 1
        while self._folder.has(_file_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.has(_file_name(mid)):
                low = mid
            else:
                high = mid
        return low

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        count = len(self)
        return json.loads(self._folder.read(_file_name(count))) if count else None

    def append(self, record: dict) -> None:
        self._folder.create(
            _file_name(len(self) + 1), json.dumps(record, indent=1).encode()
        )


def _file_name(number: int) -> str:
    return f"{number:010}.json"
