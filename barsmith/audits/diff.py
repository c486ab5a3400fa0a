"""Row-by-row comparison of two builds of a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from barsmith.functions.scalar import (
    all_of,
    as_double,
    column,
    first_name_where,
    null_to_false,
    is_finite,
    names_where,
)
from barsmith.schemas import BAR_KEY, feature_columns

_CHECKSUM_BUCKETS = 4096
# Rows with a null key column never match in the join, so their bucket is always treated as mismatched.
_NULL_KEY_BUCKET = -1


@dataclass(frozen=True)
class Tolerance:
    """The maximum allowed difference between an old and a new value: ``absolute + relative * abs(old)``."""

    absolute: float
    relative: float

    def exceeded(self, old: Column, new: Column) -> Column:
        """True if two values differ by more than the tolerance. Null, NaN and infinities equal only themselves."""
        old, new = old.cast("double"), new.cast("double")
        within_tolerance = is_finite(old) & null_to_false(
            F.abs(new - old) <= self.absolute + self.relative * F.abs(old)
        )
        return ~(old.eqNullSafe(new) | within_tolerance)


ROUNDING_TOLERANCE = Tolerance(absolute=1e-8, relative=1e-5)


def changed_columns(
    numeric_columns: Sequence[str],
    exact: Sequence[str] = (),
    tolerance: Tolerance = ROUNDING_TOLERANCE,
) -> Column:
    """Return the names of the fields that differ between the ``old`` and ``new`` struct columns."""
    old, new = col("old"), col("new")
    return names_where(
        {name: ~old[name].eqNullSafe(new[name]) for name in exact}
        | {name: tolerance.exceeded(old[name], new[name]) for name in numeric_columns}
    )


def diff_snapshots(
    old: DataFrame,
    new: DataFrame,
    tolerance: Tolerance = ROUNDING_TOLERANCE,
    *,
    metadata: Sequence[str] = (),
) -> DataFrame:
    """Return the keys of ``added``, ``removed`` and ``changed`` rows, with their ``changed_features``.

    Each snapshot must have one row per symbol and timestamp. Metadata is ignored unless listed in ``metadata``.
    """
    features = feature_columns(old.schema)
    if unmatched := set(features) ^ set(feature_columns(new.schema)):
        raise ValueError(
            f"only one of the snapshots has these features: {sorted(unmatched)}"
        )
    values = struct(*map(column, [*metadata, *features]))
    joined = old.select(*BAR_KEY, values.alias("old")).join(
        new.select(*BAR_KEY, values.alias("new")), list(BAR_KEY), "full"
    )
    changed_names = changed_columns(features, metadata, tolerance)
    change_type = first_name_where(
        {
            "added": col("old").isNull(),
            "removed": col("new").isNull(),
            "changed": size(changed_names) > 0,
        }
    )
    differences = joined.withColumn("change", change_type).filter(
        col("change").isNotNull()
    )
    changed_features = when(col("change") == "changed", changed_names).otherwise(
        array()
    )
    return differences.select(
        "event_ts", "symbol", "change", changed_features.alias("changed_features")
    )


def drop_matching_buckets(
    old: DataFrame, new: DataFrame, metadata: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Drop the hash buckets that match in two materialized snapshots, so :func:`diff_snapshots` can skip them.

    A bucket matches if its row count and the sum of its 64-bit row hashes are equal on both sides.
    The comparison does not shuffle the input rows.
    """
    has_key = all_of(col(name).isNotNull() for name in BAR_KEY)
    bucket = when(has_key, pmod(xxhash64(*BAR_KEY), lit(_CHECKSUM_BUCKETS))).otherwise(
        _NULL_KEY_BUCKET
    )

    def collect_checksums(snapshot: DataFrame) -> set[tuple]:
        values = [
            *map(column, [*BAR_KEY, *metadata]),
            *map(as_double, sorted(feature_columns(snapshot.schema))),
        ]
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*values, *(value.isNull() for value in values)).cast(
            "decimal(28,0)"
        )
        return set(
            map(
                tuple,
                snapshot.groupBy(bucket).agg(count("*"), F.sum(row_hash)).collect(),
            )
        )

    if old.select(*BAR_KEY).dtypes != new.select(*BAR_KEY).dtypes:
        return old, new
    in_mismatched_bucket = bucket.isin(
        sorted(
            {
                _NULL_KEY_BUCKET,
                *(
                    bucket_id
                    for bucket_id, _, _ in collect_checksums(old)
                    ^ collect_checksums(new)
                ),
            }
        )
    )
    return old.filter(in_mismatched_bucket), new.filter(in_mismatched_bucket)
