"""Parquet sources for bars: plain folders and snapshot stores versioned by ``snapshot_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barsmith.contracts.bars import BAR_CONTRACT
from barsmith.storage.layouts import partition_by_snapshot, label_of
from barsmith.storage.tables import StoredTable


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a published warehouse table, or a plain Parquet file or folder."""
    table = StoredTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def read_feature_sets(spark: SparkSession, path: str) -> list[DataFrame]:
    """Like :func:`read_table`, but return one DataFrame per distinct feature set schema in a published table."""
    table = StoredTable(spark, path)
    return table.read_by_schema() if table.exists() else [spark.read.parquet(path)]


def read_bars_parquet(
    spark: SparkSession, path: str, snapshot_id: str | None = None
) -> DataFrame:
    """Read bars with :func:`read_table`, validate the schema and optionally filter to one snapshot."""
    bars = read_table(spark, path)
    BAR_CONTRACT.require_schema(bars)
    return (
        bars if snapshot_id is None else bars.filter(col("snapshot_id") == snapshot_id)
    )


class BarSnapshots:
    """Raw exports stored as delivered, partitioned by ``snapshot_id``. Values are not validated."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, partition_by_snapshot())

    def store(self, bars: DataFrame) -> None:
        """Write each snapshot in ``bars``, overwriting any existing snapshot with the same ID."""
        BAR_CONTRACT.require_schema(bars)
        self._table.publish(bars)

    def load(self, snapshot_id: str | None) -> DataFrame:
        """Read one snapshot without listing or opening other partitions. An unknown ID returns no rows."""
        bars = self._table.read(
            self._table.partitions(by_snapshot_id=label_of(snapshot_id))
        )
        BAR_CONTRACT.require_schema(bars)
        return bars
