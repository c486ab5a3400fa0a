"""Build feature snapshots from bars. Each row depends only on the current and earlier bars."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from barsmith.contracts.order import Position
from barsmith.contracts.verdicts import validate_feature_snapshot, validate_market_bars
from barsmith.features.definitions import (
    BASIC_FEATURES,
    POINT_IN_TIME_FEATURES,
    FeatureSet,
)
from barsmith.functions.scalar import all_of, column, is_finite, nan_to_null
from barsmith.functions.times import TimestampLike, timestamp_literal
from barsmith.operators.keys import KeyedRows
from barsmith.operators.windows import with_neighbours
from barsmith.schemas import BAR_KEY, SNAPSHOT_METADATA_COLUMNS
from barsmith.storage.scratch import materialize


def build_basic_feature_snapshot(
    market_bars: DataFrame,
    *,
    feature_set_version: str = BASIC_FEATURES.version,
    generated_at: TimestampLike | None = None,
    **options,
) -> DataFrame:
    """Build the four basic features, skipping each symbol's first bar. See :func:`build_snapshot` for options."""
    feature_set = BASIC_FEATURES.as_version(feature_set_version)
    return build_snapshot(
        market_bars, feature_set, generated_at=generated_at, **options
    )


def build_feature_snapshot(
    market_bars: DataFrame,
    *,
    feature_set_version: str = POINT_IN_TIME_FEATURES.version,
    generated_at: TimestampLike | None = None,
    **options,
) -> DataFrame:
    """Build the eight point-in-time features from each symbol's tenth bar on. See :func:`build_snapshot` for options."""
    feature_set = POINT_IN_TIME_FEATURES.as_version(feature_set_version)
    return build_snapshot(
        market_bars, feature_set, generated_at=generated_at, **options
    )


def build_snapshot(
    market_bars: DataFrame,
    feature_set: FeatureSet,
    *,
    generated_at: TimestampLike | None = None,
    validate: bool = True,
    position: Position = None,
    on_infinite: Literal["fail", "drop"] = "fail",
    ordered: bool = True,
) -> DataFrame:
    """Validate the bars, compute a feature set, drop rows with null or NaN features, and validate the result.

    Args:
        generated_at: the timestamp written to every row; defaults to the current time.
        validate: whether to check both contracts and raise ``ContractViolation`` at the first failure.
        position: the row order of ``market_bars``, used to reject unsorted input. It does not affect
            feature values.
        on_infinite: how to handle infinite features, which violate the snapshot contract and occur when
            trading resumes after zero volume. ``"drop"`` removes these rows instead of failing the build.
        ordered: whether to sort the result by symbol and time, which costs an extra shuffle.
    """
    if on_infinite not in ("fail", "drop"):
        raise ValueError(f"on_infinite must be 'fail' or 'drop', not {on_infinite!r}")
    if validate:
        validate_market_bars(market_bars, position=position)
    build_rows = finite_feature_rows if on_infinite == "drop" else feature_rows
    snapshot = build_rows(market_bars, feature_set, generated_at)
    if validate:
        snapshot = materialize_and_validate_snapshot(snapshot)
    return snapshot.orderBy(*BAR_KEY) if ordered else snapshot


def materialize_and_validate_snapshot(snapshot: DataFrame) -> DataFrame:
    """Materialize and validate a snapshot, so the returned rows are exactly those that were validated."""
    materialized_df = materialize(snapshot)
    validate_feature_snapshot(materialized_df, position=None)
    return materialized_df


def with_features(
    bars: KeyedRows, feature_set: FeatureSet, within: Sequence[str] = ()
) -> DataFrame:
    """Add features to every bar, keeping undefined values. Windows are partitioned by ``within`` and symbol."""
    return with_neighbours(bars, [*within, "symbol"], ["event_ts"], feature_set.columns)


def feature_rows(
    bars: KeyedRows,
    feature_set: FeatureSet,
    generated_at: TimestampLike | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return unvalidated snapshot rows for bars with no null or NaN features. Infinite values are kept."""
    all_defined = all_of(
        nan_to_null(column(name)).isNotNull() for name in feature_set.names
    )
    features_df = with_features(bars, feature_set, within).filter(all_defined)
    return features_df.select(*within, *snapshot_columns(feature_set, generated_at))


def finite_feature_rows(
    bars: KeyedRows, feature_set: FeatureSet, generated_at: TimestampLike | None = None
) -> DataFrame:
    """Return unvalidated snapshot rows for bars whose features are all finite."""
    features_df = with_features(bars, feature_set).filter(all_finite(feature_set))
    return features_df.select(*snapshot_columns(feature_set, generated_at))


def all_finite(feature_set: FeatureSet) -> Column:
    """Return a non-null predicate that is true when all of a row's features are finite."""
    return all_of(is_finite(column(name)) for name in feature_set.names)


def snapshot_columns(
    feature_set: FeatureSet, generated_at: TimestampLike | None
) -> list[Column]:
    """Return the snapshot projection: bar identifiers, build metadata, then the computed features."""
    build_metadata = {
        "feature_set_version": lit(feature_set.version),
        "generated_at": timestamp_literal(generated_at),
    }
    return [
        build_metadata.get(name, column(name)).alias(name)
        for name in (*SNAPSHOT_METADATA_COLUMNS, *feature_set.names)
    ]
