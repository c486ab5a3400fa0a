"""Read bars from a stable view in the Spark catalog or an external database. Views have no defined row order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from barsmith.contracts.bars import BAR_CONTRACT


def read_bars_view(spark: SparkSession, name: str) -> DataFrame:
    """Read bars from a catalog table or view and validate the schema."""
    bars = spark.table(name)
    BAR_CONTRACT.require_schema(bars)
    return bars


def register_jdbc_view(
    spark: SparkSession,
    name: str,
    *,
    url: str,
    remote_view: str,
    period: tuple[str, str],
    connections: int,
    options: Mapping[str, str] | None = None,
) -> None:
    """Register a JDBC view as the temporary view ``name`` for use with :func:`read_bars_view`.

    The read is split on ``event_ts`` into ``connections`` partitions, each covering an equal range of ``period``
    (two ``YYYY-MM-DD HH:MM:SS`` bounds). Bars outside the period go to the first or last partition.
    """
    reader = spark.read.format("jdbc").options(
        url=url,
        dbtable=remote_view,
        partitionColumn="event_ts",
        lowerBound=period[0],
        upperBound=period[1],
        numPartitions=connections,
        fetchsize=10_000,
    )
    reader.options(**(options or {})).load().createOrReplaceTempView(name)
