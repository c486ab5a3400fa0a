"""Materialize intermediate results in the cluster's shared checkpoint folder.

A result used by several steps is written once as Parquet. This truncates its lineage, survives
executor loss and allows column pruning for each reader.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barsmith.storage.files import TemporaryFolder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted when the enclosing :func:`scratch_scope`, or else the session, ends."""
    return _create_temp_folder(spark, purpose).path


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch space and read it back. Row order is not preserved."""
    return _store(frame, create_scratch_folder(frame.sparkSession, "rows"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate scratch data."""
    path = create_scratch_folder(spark, "rows")
    with scratch_scope(spark):
        return _store(compute(), path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data created inside the block. Required for long-running streams."""
    folder = _create_temp_folder(spark, "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _store(frame: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read back. The write's shuffle files are never reused, so they are cleaned up eagerly."""
    spark = frame.sparkSession
    previous = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.mode("append").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, previous)
    return spark.read.schema(frame.schema).parquet(escape_glob(path))


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(
        spark, _scope.get() or get_shared_folder(spark), f"barsmith-{purpose}"
    )
