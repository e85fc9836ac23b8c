"""Directory operations used by tables, for any Hadoop-compatible file system."""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, which PySpark has no API for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._paths_of = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
        self._as_text = jvm.org.apache.commons.lang3.ArrayUtils.toString
        self._hadoop = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str, prefix: str) -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if ``folder`` does not exist."""
        statuses = (
            self._hadoop.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        if not len(statuses):
            return []
        # Fetch all paths as a single string to avoid one JVM call per path.
        paths = self._as_text(self._paths_of(statuses))
        names = (
            paths[1:-1]
            .replace(f"{statuses[0].getPath().getParent().toString()}/", "")
            .split(",")
        )
        return sorted(name for name in names if name.startswith(prefix))

    def files(self, folder: str) -> Iterator[tuple[str, int]]:
        """Recursively yield the path and size in bytes of every file under ``folder``, including hidden files."""
        for status in self._hadoop.listStatus(self._path(folder)):
            path = f"{folder}/{status.getPath().getName()}"
            yield from (
                self.files(path) if status.isDirectory() else [(path, status.getLen())]
            )

    def modified_us(self, path: str) -> int:
        """Return the modification time of a file or directory in epoch microseconds."""
        return self._hadoop.getFileStatus(self._path(path)).getModificationTime() * 1000

    def order_by_name(self, folder: str, prefix: str) -> int:
        """Set increasing modification times, in name order, on files starting with ``prefix``; return their count."""
        names = self.names(folder, prefix)
        now = int(time.time())
        for mtime_seconds, name in enumerate(names, now - len(names)):
            self._hadoop.setTimes(
                self._path(f"{folder}/{name}"), mtime_seconds * 1000, -1
            )
        if (
            names
            and self.modified_us(f"{folder}/{names[0]}")
            != (now - len(names)) * 1_000_000
        ):
            raise OSError(
                f"the file system of {folder} cannot set times of modification"
            )
        return len(names)

    def make_folder(self, folder: str) -> None:
        """Create a directory and any missing parents."""
        self._hadoop.mkdirs(self._path(folder))

    def publish(self, staging_dir: str, target_dir: str) -> None:
        """Commit a staging directory by renaming it to ``target_dir``, which must not exist."""
        target = self._path(target_dir)
        self._hadoop.mkdirs(target.getParent())
        if self.exists(target_dir) or not self._hadoop.rename(
            self._path(staging_dir), target
        ):
            raise OSError(
                f"could not publish {target_dir}; is another job writing this table?"
            )
