"""Data contracts, point-in-time features and labels for price bars, on Spark."""

from barsmith.contracts.order import RowOrder
from barsmith.contracts.rules import ContractViolation
from barsmith.contracts.verdicts import validate_feature_snapshot, validate_market_bars
from barsmith.features.builders import (
    build_basic_feature_snapshot,
    build_feature_snapshot,
    build_snapshot,
)
from barsmith.features.definitions import (
    BASIC_FEATURES,
    POINT_IN_TIME_FEATURES,
    Feature,
    FeatureSet,
)
from barsmith.features.labels import (
    build_next_day_direction_labels,
    build_next_day_volatility_labels,
)
from barsmith.sources.csv_bars import read_bars_csv
from barsmith.sources.parquet import read_bars_parquet
from barsmith.sources.views import read_bars_view
from barsmith.storage.warehouse import Warehouse

__all__ = [
    "BASIC_FEATURES",
    "POINT_IN_TIME_FEATURES",
    "ContractViolation",
    "Feature",
    "FeatureSet",
    "RowOrder",
    "Warehouse",
    "build_basic_feature_snapshot",
    "build_feature_snapshot",
    "build_next_day_direction_labels",
    "build_next_day_volatility_labels",
    "build_snapshot",
    "read_bars_csv",
    "read_bars_parquet",
    "read_bars_view",
    "validate_feature_snapshot",
    "validate_market_bars",
]
