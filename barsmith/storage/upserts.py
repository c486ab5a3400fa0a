"""Key-based upserts and deletes on a stored table. Only partitions with changed rows are rewritten."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from barsmith.functions.scalar import all_of
from barsmith.operators.joins import bloom_prefilter, anti_join_keys
from barsmith.operators.keys import latest_per_key
from barsmith.storage.scratch import materialize
from barsmith.storage.tables import StoredTable

_OTHER = "_other"
_IS_STORED = "_is_stored"


def select_newer_rows(
    table: StoredTable, df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the latest incoming row per key, unless the stored row has equal or higher ``precedence``.

    Only the key and precedence columns are read from the table.
    """
    return _select_upsert_rows(
        table.read(table.partitions_of(df)), df, key, precedence
    ).drop(_IS_STORED)


def upsert_latest(
    table: StoredTable, df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> None:
    """Upsert ``df``, keeping the stored or incoming row with the highest ``precedence`` for each key.

    The upsert is idempotent and independent of delivery order. All versions of a key must belong to the same
    partition, so rows for new partitions skip the comparison with stored data.
    """
    incoming_counts = table.sizes_of(df, key)
    existing = set(table.partitions())
    if not table.exists():
        table.rewrite(latest_per_key(df, key, precedence), incoming_counts)
        return
    overlapping = sorted(existing.intersection(incoming_counts))
    in_overlap = table.in_partitions(overlapping)
    upserts = materialize(
        _select_upsert_rows(
            table.read(overlapping), df.filter(in_overlap), key, precedence
        )
    )
    if counts := {
        name: n for name, n in incoming_counts.items() if name not in existing
    } | table.sizes_of(upserts):
        changes = upserts.drop(_IS_STORED).unionByName(
            latest_per_key(df.filter(~in_overlap), key, precedence)
        )
        _rewrite_partitions(
            table, counts, upserts.filter(_IS_STORED).select(*key), changes, note=None
        )


def replace_keys(
    table: StoredTable,
    keys: DataFrame,
    df: DataFrame,
    note: Mapping[str, Any] | None = None,
    *,
    stored_keys: DataFrame | None = None,
) -> None:
    """Delete the stored rows that match ``keys`` and insert ``df``, whose keys must be a subset of ``keys``.

    This applies inserts, updates and deletes in one call. ``keys`` must include the columns used by the partition
    layout. If the keys already in the table are known, pass them as ``stored_keys`` to limit the lookup to those.
    """
    if not table.exists():
        table.publish(df, note=note)
    elif incoming_counts := table.sizes_of(keys):
        _rewrite_partitions(
            table,
            incoming_counts,
            keys if stored_keys is None else stored_keys,
            df,
            note,
        )


def _select_upsert_rows(
    target: DataFrame, source: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the rows of :func:`select_newer_rows`, flagging those that update a stored row."""
    candidates = bloom_prefilter(target, source, key).select(
        struct(*key, *precedence).alias(_OTHER)
    )
    is_stale = struct(*precedence) <= struct(
        *(f"{_OTHER}.{name}" for name in precedence)
    )
    return (
        latest_per_key(source, key, precedence)
        .join(candidates, _null_safe_key_match(key), "left")
        .withColumn(_IS_STORED, col(_OTHER).isNotNull())
        .filter(~(col(_IS_STORED) & is_stale))
        .drop(_OTHER)
    )


def _rewrite_partitions(
    table: StoredTable,
    incoming_counts: Mapping[str, int],
    delete_keys: DataFrame,
    df: DataFrame,
    note: Mapping | None,
) -> None:
    table.rewrite(
        df.unionByName(anti_join_keys(table.read(incoming_counts), delete_keys)),
        incoming_counts,
        note,
    )


def _null_safe_key_match(key: Sequence[str]) -> Column:
    return all_of(col(name).eqNullSafe(col(_OTHER)[name]) for name in key)
