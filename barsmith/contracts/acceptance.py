"""Split raw deliveries into accepted and rejected rows, with rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, lit, max_by, struct

from barsmith.contracts.bars import BAR_CONTRACT, is_invalid_bar, is_valid_bar
from barsmith.contracts.rules import violated_rule_names
from barsmith.contracts.snapshots import SNAPSHOT_CONTRACT, is_valid_feature_row
from barsmith.functions.scalar import null_to_false
from barsmith.functions.times import TimestampLike, timestamp_literal
from barsmith.operators.joins import join_lookup
from barsmith.operators.keys import VersionedRows, earliest_per_key, latest_per_key
from barsmith.schemas import (
    BAR_KEY,
    BAR_PRECEDENCE,
    SNAPSHOT_KEY,
    SNAPSHOT_PRECEDENCE,
    tag_load_columns,
)
from barsmith.storage.scratch import materialize

SUPERSEDED = "superseded"


def filter_valid_bars(deliveries: DataFrame) -> DataFrame:
    """Return rows that pass row-level validation. A bar may still have multiple versions."""
    BAR_CONTRACT.require_schema(deliveries)
    return deliveries.filter(is_valid_bar())


def get_bar_versions(deliveries: DataFrame) -> VersionedRows:
    """Return valid bar versions. As window input, they match :func:`get_accepted_bars` but save one shuffle."""
    return VersionedRows(filter_valid_bars(deliveries), BAR_KEY, BAR_PRECEDENCE)


def get_accepted_bars(deliveries: DataFrame) -> DataFrame:
    """Return the latest valid version of each bar. An invalid row never supersedes an older valid one."""
    return get_bar_versions(deliveries).latest()


def get_bars_as_of(deliveries: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Apply :func:`get_accepted_bars` to the rows ingested at or before ``as_of``."""
    return get_accepted_bars(
        deliveries.filter(col("ingested_at") <= timestamp_literal(as_of))
    )


def get_first_bar_versions(deliveries: DataFrame) -> DataFrame:
    """Return the earliest valid version of each bar."""
    return earliest_per_key(filter_valid_bars(deliveries), BAR_KEY, BAR_PRECEDENCE)


def invalid_bars(deliveries: DataFrame) -> DataFrame:
    """Return rows that fail row-level validation, with the violated rule types in ``reasons``."""
    reasons = violated_rule_names(
        BAR_CONTRACT.row_rules(deliveries), {"negative": "negative_volume"}
    )
    return deliveries.filter(is_invalid_bar()).withColumn("reasons", reasons)


def get_rejected_bars(deliveries: DataFrame) -> DataFrame:
    """Return all rejected rows: invalid rows, and superseded versions with their ``kept_row_id``."""
    superseded = _find_superseded_rows(
        filter_valid_bars(deliveries), BAR_KEY, BAR_PRECEDENCE
    )
    return invalid_bars(deliveries).unionByName(superseded, allowMissingColumns=True)


def filter_valid_feature_rows(deliveries: DataFrame) -> DataFrame:
    """Return feature rows with complete metadata and finite values, treating ``row_id`` as the load position."""
    deliveries = tag_load_columns(deliveries, "row_id")
    SNAPSHOT_CONTRACT.require_schema(deliveries)
    return deliveries.filter(is_valid_feature_row(deliveries.schema))


def get_accepted_feature_rows(deliveries: DataFrame) -> DataFrame:
    """Return the latest valid row per bar, snapshot and feature set."""
    return latest_per_key(
        filter_valid_feature_rows(deliveries), SNAPSHOT_KEY, SNAPSHOT_PRECEDENCE
    )


def current_features(deliveries: DataFrame) -> DataFrame:
    """Return the latest valid row per bar and feature set, across all snapshots."""
    return latest_per_key(
        filter_valid_feature_rows(deliveries),
        [*BAR_KEY, "feature_set_version"],
        SNAPSHOT_PRECEDENCE,
    )


def get_rejected_feature_rows(deliveries: DataFrame) -> DataFrame:
    """Return invalid and superseded feature rows, in the same format as :func:`get_rejected_bars`."""
    deliveries = tag_load_columns(deliveries, "row_id")
    reasons = violated_rule_names(SNAPSHOT_CONTRACT.row_rules(deliveries))
    invalid = deliveries.filter(
        ~null_to_false(is_valid_feature_row(deliveries.schema))
    ).withColumn("reasons", reasons)
    superseded = _find_superseded_rows(
        filter_valid_feature_rows(deliveries), SNAPSHOT_KEY, SNAPSHOT_PRECEDENCE
    )
    return invalid.unionByName(superseded, allowMissingColumns=True)


def rejection_reason(reason: str) -> Column:
    """Return a ``reasons`` array containing a single rejection reason."""
    return array(lit(reason))


def _find_superseded_rows(
    valid: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the superseded versions of duplicate keys. Only key and precedence columns are shuffled to find them."""
    version_counts = valid.groupBy(*key).agg(
        count("*").alias("n_versions"),
        max_by("row_id", struct(*precedence)).alias("kept_row_id"),
    )
    duplicate_keys = materialize(
        version_counts.filter(col("n_versions") > 1).drop("n_versions")
    )
    superseded = join_lookup(valid, duplicate_keys, key).filter(
        col("row_id") != col("kept_row_id")
    )
    return superseded.withColumn("reasons", rejection_reason(SUPERSEDED))
