"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import SparkSession

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_MIN_LISTING_PARALLELISM = 32


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to about one task per core instead of one per folder, unless already configured."""
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM_KEY,
            max(spark.sparkContext.defaultParallelism, _MIN_LISTING_PARALLELISM),
        )


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def find(self, pattern: str) -> list[str]:
        """Return the entries matching a glob pattern, as sorted paths relative to this folder."""
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in self._glob(pattern)
        ]

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._file_system.exists(self._hadoop_path(self._root, name))

    def count_numbered(self, template: str) -> int:
        """Count files named by ``template`` and numbered consecutively from 1, using binary search instead of listing."""
        upper_bound = 1
        while self.has(template.format(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self.has(template.format(n)),
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._file_system.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self._root, f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._hadoop_path(self._root, name)
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _glob(self, pattern: str) -> Sequence:
        return (
            self._file_system.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or ()
        )


class TemporaryFolder(Folder):
    """A new, uniquely named folder inside ``parent``, kept until it is removed or the session ends.

    It is the only kind of folder that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._root)
        self._file_system.deleteOnExit(self._root)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._file_system.cancelDeleteOnExit(self._root)
        self._file_system.delete(self._root, True)
