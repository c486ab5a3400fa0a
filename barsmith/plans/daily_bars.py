"""Resample intraday bars to daily bars, so "one day" in a feature or label means a trading date for every symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by

from barsmith.contracts.acceptance import (
    get_accepted_bars,
    invalid_bars,
    rejection_reason,
)
from barsmith.contracts.verdicts import validate_market_bars
from barsmith.functions.times import utc_midnight
from barsmith.plans.intake import BAR_QUARANTINE
from barsmith.schemas import BAR_COLUMNS, BAR_KEY
from barsmith.storage.scratch import materialize, scratch_scope
from barsmith.storage.warehouse import Warehouse

DAILY_BARS = "bars/daily"
DAY_QUARANTINE = "quarantine/daily_bars"


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per symbol and UTC date, timestamped at midnight, with the input count in ``n_bars``.

    ``volume`` is a wide decimal to avoid overflow. Partial aggregation avoids shuffling all of a day's rows to one task.
    """
    return (
        bars.withColumnRenamed("event_ts", "bar_ts")
        .groupBy(utc_midnight(col("bar_ts")).alias("event_ts"), "symbol")
        .agg(
            min_by("open", "bar_ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            *(
                max_by(name, "bar_ts").alias(name)
                for name in ("close", "source", "snapshot_id")
            ),
            F.sum(col("volume").cast("decimal(38, 0)")).alias("volume"),
            F.max("ingested_at").alias("ingested_at"),
            count("*").alias("n_bars"),
        )
        .select(*BAR_COLUMNS, "n_bars")
    )


def store_daily_bars(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Aggregate the accepted bars to daily bars and publish them once the sorted files pass the full contract.

    Invalid bars are quarantined, as are daily bars whose volume overflows a 64-bit integer.
    """
    volume = col("volume").try_cast("long")
    with scratch_scope(warehouse.spark):
        warehouse.save(BAR_QUARANTINE, invalid_bars(deliveries))
        daily_bars = materialize(aggregate_daily_bars(get_accepted_bars(deliveries)))
        warehouse.save(
            DAY_QUARANTINE,
            daily_bars.filter(volume.isNull()).withColumn(
                "reasons", rejection_reason("volume_overflow")
            ),
        )
        valid_daily_bars = daily_bars.filter(volume.isNotNull()).withColumn(
            "volume", volume
        )
        return warehouse.table(DAILY_BARS, order=BAR_KEY).overwrite(
            valid_daily_bars, check=validate_market_bars
        )
