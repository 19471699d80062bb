"""File utilities for any file system accessible to Spark."""

import json
import os
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __fspath__(self) -> str:
        return self.path

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def fresh(self, label: str) -> "Location":
        """Return a unique child path whose name starts with ``label``."""
        return self / f"{label}-{uuid4().hex}"

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._resolved
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolved
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        fs, path = self._resolved
        return fs.getContentSummary(path).getLength()

    def read_json(self) -> Any:
        fs, path = self._resolved
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically write a new JSON file."""
        temp_file = Location(self.spark, self.path.rpartition("/")[0]).fresh("_draft")
        fs, path = temp_file._resolved
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(content, ensure_ascii=False, indent=2).encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def create_folder(self) -> None:
        fs, path = self._resolved
        fs.mkdirs(path)

    def is_writable(self) -> bool:
        """Return whether a subfolder can be created here."""
        probe_folder = ManagedFolder(self, "_trial")
        probe_folder.create_folder()
        was_created = probe_folder.exists()
        probe_folder.remove()
        return was_created

    def rename(self, target: "Location") -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        fs, path = self._resolved
        if target.exists() or not fs.rename(path, target._resolved[1]):
            raise FileExistsError(
                f"cannot rename {self} to {target}; is another job writing there?"
            )

    @cached_property
    def _resolved(self):
        """The Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Location):
    """A uniquely named folder owned by this process. These are the only paths this package can delete."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, parent.fresh(label))
        self._system, self._own_path = self._resolved

    def remove(self) -> None:
        """Delete the folder recursively. Works even after the Spark session has been stopped."""
        self._system.delete(self._own_path, True)
