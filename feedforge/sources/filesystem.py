"""Read and write small metadata files on any file system that Spark is configured for."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system that Spark resolves the path to."""
        return self._fs.makeQualified(self._new_path(self.path)).toString()

    def _child(self, name: str) -> Any:
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def measure(self) -> tuple[int, int]:
        """Return the number of files at or under this path and their total size in bytes."""
        summary = self._fs.getContentSummary(self._new_path(self.path))
        return summary.getFileCount(), summary.getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob, or None if nothing matches."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names(self, pattern: str) -> list[str]:
        """Return the names that match a glob."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        ]

    def rename(self, src: str, dst: str) -> None:
        """Atomically rename a file or folder without overwriting the destination.

        Raises:
            FileExistsError: If the destination already exists.
        """
        self._fs.mkdirs(self._child(dst).getParent())
        if self.has(dst) or not self._fs.rename(self._child(src), self._child(dst)):
            raise FileExistsError(f"{self.path}/{dst}")

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, value: Any) -> None:
        """Atomically create a JSON file by writing a temporary file and renaming it.

        Raises:
            FileExistsError: If the destination already exists.
        """
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(json.dumps(value).encode() + b"\n"))
        finally:
            stream.close()
        self.rename(temp_name, name)
