"""Column names, types and keys of the tables that the library reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BAR_SCHEMA = _build_schema(
    event_ts=TimestampType(),
    symbol=StringType(),
    open=DoubleType(),
    high=DoubleType(),
    low=DoubleType(),
    close=DoubleType(),
    volume=LongType(),
    source=StringType(),
    snapshot_id=StringType(),
    ingested_at=TimestampType(),
)
BAR_COLUMNS = tuple(BAR_SCHEMA.names)
BAR_KEY = ("symbol", "event_ts")
BAR_TIMESTAMP_COLUMNS = ("event_ts", "ingested_at")
BAR_STRING_COLUMNS = ("symbol", "source", "snapshot_id")
PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")

# Delivered bars also include their load position and source export ID.
DELIVERED_BAR_SCHEMA = StructType(
    [*_build_schema(row_id=LongType(), export_id=LongType()), *BAR_SCHEMA]
)

# Source file and line number of a bar read from CSV.
CSV_POSITION_COLUMNS = ("file_id", "line_no")

# Deduplication order: the version of a bar that sorts highest on these columns is current.
BAR_PRECEDENCE = ("ingested_at", "row_id")

SNAPSHOT_METADATA_COLUMNS = (
    "event_ts",
    "symbol",
    "snapshot_id",
    "feature_set_version",
    "generated_at",
)
SNAPSHOT_KEY = ("event_ts", "symbol", "snapshot_id", "feature_set_version")
SNAPSHOT_VERSION_COLUMNS = ("snapshot_id", "feature_set_version")
SNAPSHOT_TIMESTAMP_COLUMNS = ("event_ts", "generated_at")
SNAPSHOT_STRING_COLUMNS = ("symbol", "snapshot_id", "feature_set_version")
SNAPSHOT_PRECEDENCE = ("generated_at", "row_id")

_LOAD_COLUMN_METADATA_KEY = "barsmith.load_column"

ABS_RETURN_LABEL = "target_next_day_abs_return"
DIRECTION_LABEL = "target_next_day_direction"

PREDICTION_SCHEMA = _build_schema(
    prediction_id=LongType(),
    model_id=LongType(),
    event_ts=TimestampType(),
    symbol=StringType(),
    predicted=DoubleType(),
    scored_at=TimestampType(),
)
PREDICTION_KEY = ("model_id", "symbol", "event_ts")
PREDICTION_PRECEDENCE = ("scored_at", "prediction_id")


def tag_load_columns(df: DataFrame, *names: str) -> DataFrame:
    """Tag the named columns, if present, as load columns, which record a row's provenance.

    The tag is stored in column metadata, so it survives projections and Parquet round trips.
    """
    for name in set(names) & set(df.columns) - set(load_columns(df.schema)):
        df = df.withMetadata(
            name, {**df.schema[name].metadata, _LOAD_COLUMN_METADATA_KEY: True}
        )
    return df


def load_columns(schema: StructType) -> list[str]:
    """Return the names of the columns tagged by :func:`tag_load_columns`."""
    return [
        field.name for field in schema if field.metadata.get(_LOAD_COLUMN_METADATA_KEY)
    ]


def feature_columns(schema: StructType) -> list[str]:
    """Return a snapshot's feature columns: all columns except metadata and load columns."""
    return [
        name
        for name in schema.names
        if name not in (*SNAPSHOT_METADATA_COLUMNS, *load_columns(schema))
    ]
