"""Metadata file I/O and directory listings on any file system that Spark supports."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def footprint(self) -> tuple[int, int]:
        """Return the total size in bytes and the last modification time."""
        size = self._fs.getContentSummary(self._path).getLength()
        return size, self._fs.getFileStatus(self._path).getModificationTime()

    def last_record(self) -> dict[str, Any] | None:
        """Return the latest JSON record, or ``None`` if there are no records."""
        sequence_number = self._last_number()
        if not sequence_number:
            return None
        stream = self._fs.open(self._record(sequence_number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append_record(self, record: dict[str, Any]) -> None:
        """Append a numbered JSON record via a temporary file, renamed once fully written."""
        temp_path = self._child(f"{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        final_path = self._record(self._last_number() + 1)
        if not self._fs.rename(temp_path, final_path):
            raise OSError(
                f"could not publish {final_path.toString()}; is another writer running?"
            )

    def _last_number(self) -> int:
        """Binary search the contiguous sequence numbers for the latest, avoiding a file listing."""

        def is_unused(sequence_number: int) -> bool:
            return not self._fs.exists(self._record(sequence_number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _record(self, sequence_number: int) -> Any:
        return self._child(f"{sequence_number:09d}.json")

    def _child(self, name: str) -> Any:
        return self._new_path(self._path, name)


class ManagedFolder(Folder):
    """A subdirectory with a unique, random name. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
