"""Feature definitions and versioned feature sets.

Window lengths are in bars, not days: weekends, trading halts and snapshot changes do not interrupt a series.
A feature is null or NaN where it is undefined, such as before its window is full.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import try_divide

from barsmith.functions.neighbours import WindowAccessor
from barsmith.functions.scalar import as_double, divide
from barsmith.schemas import BAR_COLUMNS, BAR_PRECEDENCE, SNAPSHOT_METADATA_COLUMNS

Feature = Callable[[WindowAccessor], Column]
"""A function that builds an expression over the current and earlier bars of a symbol."""


@dataclass(frozen=True)
class FeatureSet:
    """A versioned set of named features. The same name may have different definitions in different sets."""

    version: str
    features: Mapping[str, Feature]

    def __post_init__(self) -> None:
        if not self.features:
            raise ValueError("a feature set needs at least one feature")
        reserved = {*BAR_COLUMNS, *SNAPSHOT_METADATA_COLUMNS, *BAR_PRECEDENCE}
        if conflicts := [name for name in self.features if name.lower() in reserved]:
            raise ValueError(
                f"these names are taken by bar or metadata columns: {conflicts}"
            )

    @property
    def names(self) -> tuple[str, ...]:
        """The feature column names, in output order."""
        return tuple(self.features)

    @cached_property
    def lookback(self) -> int:
        """The number of preceding bars the features need. Raises ``ValueError`` if a feature looks ahead."""
        accessor = WindowAccessor()
        for name, feature in self.features.items():
            feature(accessor)
            if accessor.after:
                raise ValueError(
                    f"{name} looks ahead, so it is a label and not a feature"
                )
        return accessor.before

    def columns(self, accessor: WindowAccessor) -> dict[str, Column]:
        """Return each feature's column expression, cast to double and keyed by name."""
        accessor.reach(self.lookback, 0)
        return {
            name: feature(accessor).cast("double")
            for name, feature in self.features.items()
        }

    def as_version(self, version: str | None) -> FeatureSet:
        """Return a copy with the given version, or this feature set if ``version`` is ``None``."""
        return self if version is None else replace(self, version=version)


def trailing_return(length: int) -> Feature:
    """Compute the simple close-to-close return over ``length`` bars."""
    _require_min_length(length, 1)
    return lambda accessor: accessor.history("close").returns(length).now


def volume_change(length: int) -> Feature:
    """Compute the relative volume change over ``length`` bars; infinite from zero volume, or NaN for 0/0."""
    _require_min_length(length, 1)
    return (
        lambda accessor: divide(
            as_double("volume"), accessor.history("volume").at(length)
        )
        - 1
    )


def close_to_average(length: int) -> Feature:
    """Compute the ratio of the close to its ``length``-bar moving average, typically near 1."""
    _require_min_length(length, 1)
    return lambda accessor: try_divide(
        as_double("close"), accessor.history("close").mean(length)
    )


def volatility(length: int) -> Feature:
    """Compute the sample standard deviation of the last ``length`` one-bar returns, not annualised."""
    _require_min_length(length, 2)
    return lambda accessor: accessor.history("close").returns().deviation(length)


def volume_zscore(length: int) -> Feature:
    """Compute the volume z-score over the last ``length`` bars; undefined if all volumes are equal."""
    _require_min_length(length, 2)
    return lambda accessor: accessor.history("volume").zscore(length)


def intrabar_feature(build_column: Callable[[], Column]) -> Feature:
    """Wrap a single-bar expression as a feature with no lookback."""
    return lambda accessor: build_column()


def intraday_return() -> Column:
    """Compute the open-to-close return, ``close / open - 1``."""
    return try_divide(as_double("close"), as_double("open")) - 1


def absolute_range() -> Column:
    """Compute the price range, ``high - low``."""
    return as_double("high") - as_double("low")


def relative_range() -> Column:
    """Compute the high-low range as a fraction of the close."""
    return try_divide(absolute_range(), as_double("close"))


def _require_min_length(length: int, min_length: int) -> None:
    if length < min_length:
        raise ValueError(
            f"this feature needs a length of at least {min_length}, not {length}"
        )


BASIC_FEATURES = FeatureSet(
    "basic_v1",
    {
        "return_1d": trailing_return(1),
        "volume_change_1d": volume_change(1),
        "intraday_return": intrabar_feature(intraday_return),
        "high_low_range": intrabar_feature(relative_range),
    },
)

POINT_IN_TIME_FEATURES = FeatureSet(
    "pit_features_v1",
    {
        "return_1d": trailing_return(1),
        "return_5d": trailing_return(5),
        "close_to_ma_5d": close_to_average(5),
        "close_to_ma_10d": close_to_average(10),
        "rolling_volatility_5d": volatility(5),
        "high_low_range": intrabar_feature(absolute_range),
        "volume_change_1d": volume_change(1),
        "volume_zscore_5d": volume_zscore(5),
    },
)
