"""Hadoop path wrapper for file system operations that the DataFrame API does not provide."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        jvm_path = self._hadoop("Path")(str(path))
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(jvm_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self._path.getParent().toString())

    @property
    def depth(self) -> int:
        """The number of path components below the root."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def child_names(self, pattern: str = "*") -> list[str]:
        """Return sorted child names matching a glob, or ``[]`` if the directory does not exist."""
        return sorted(status.getPath().getName() for status in self._list(pattern))

    def files(self, pattern: str) -> list[SharedPath]:
        """Return child files matching a glob, or ``[]`` if the directory does not exist."""
        matches = (status for status in self._list(pattern) if status.isFile())
        return [
            SharedPath(self.spark, status.getPath().toString()) for status in matches
        ]

    def copy(self, target: SharedPath) -> None:
        """Copy this file, bypassing its local checksum file, which cannot handle colons in names."""
        source_fs = (
            self._fs.getRawFileSystem() if str(self).startswith("file:") else self._fs
        )
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        self._hadoop("FileUtil").copy(
            source_fs, self._path, target._fs, target._path, False, hadoop_conf
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename(self, target: SharedPath) -> None:
        """Move to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not target.parent.exists():
            target.parent.make_folder()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Recursively delete a scratch or staging directory that the caller created."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark a scratch directory that the caller created for deletion on application exit."""
        self._fs.deleteOnExit(self._path)

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(json.dumps(value).encode()))
        finally:
            stream.close()

    def _list(self, pattern: str) -> Any:
        if not self.exists():
            return []
        return self._fs.listStatus(self._path, self._hadoop("GlobFilter")(pattern))

    def _hadoop(self, name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")
