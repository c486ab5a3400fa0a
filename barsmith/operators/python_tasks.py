"""Helpers for the few operators that run NumPy code on executors."""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module's functions to be pickled by value, so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def to_utc(table: pa.Table) -> pa.Table:
    """Convert timezone-aware timestamps to UTC. Spark passes them in the session time zone but expects UTC back."""
    timezones = [
        pa.types.is_timestamp(field.type) and field.type.tz for field in table.schema
    ]
    if all(tz in (False, None, "UTC") for tz in timezones):
        return table
    utc_type = pa.timestamp("us", "UTC")
    return table.cast(
        pa.schema(
            field.with_type(utc_type) if tz else field
            for field, tz in zip(table.schema, timezones)
        )
    )


register_pickle_by_value(__name__)
