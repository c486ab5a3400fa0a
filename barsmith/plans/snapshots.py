"""Jobs that build a feature set from a single source type. They differ in how they handle an invalid row:

Parquet jobs quarantine the row, CSV jobs reject the whole file, and view jobs fail without publishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barsmith.contracts.acceptance import rejection_reason
from barsmith.contracts.csv_exports import ValidatedExports
from barsmith.contracts.snapshots import SNAPSHOT_CONTRACT
from barsmith.contracts.verdicts import validate_market_bars, verdicts
from barsmith.features.builders import all_finite, feature_rows
from barsmith.features.definitions import FeatureSet
from barsmith.functions.times import TimestampLike
from barsmith.operators.joins import join_lookup
from barsmith.operators.keys import KeyedRows
from barsmith.plans.feature_store import FeatureStore
from barsmith.plans.intake import validate_and_filter_bars
from barsmith.schemas import BAR_KEY
from barsmith.sources.csv_bars import CsvExports
from barsmith.sources.views import read_bars_view
from barsmith.storage.scratch import materialize, scratch_scope
from barsmith.storage.warehouse import Warehouse


def features_from_deliveries(
    deliveries: DataFrame,
    warehouse: Warehouse,
    feature_set: FeatureSet,
    *,
    feature_set_version: str | None = None,
    generated_at: TimestampLike | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build a feature set from raw bars and overwrite it in the feature store.

    Invalid bars and rows with a non-finite feature are quarantined. In ``strict`` mode either raises
    ``ContractViolation`` instead, and nothing is published.
    """
    feature_set = feature_set.as_version(feature_set_version)
    store = FeatureStore(warehouse)
    with scratch_scope(warehouse.spark):
        bars = validate_and_filter_bars(deliveries, warehouse, strict=strict)
        if strict:
            store.replace_feature_set(
                feature_set.version,
                materialize(feature_rows(bars, feature_set, generated_at)),
            )
        else:
            publish_finite_features(bars, warehouse, feature_set, generated_at)
    return store.read(feature_set.version)


def publish_finite_features(
    bars: KeyedRows,
    warehouse: Warehouse,
    feature_set: FeatureSet,
    generated_at: TimestampLike | None = None,
) -> None:
    """Overwrite a stored feature set with features computed from valid bars, quarantining non-finite rows."""
    features = materialize(feature_rows(bars, feature_set, generated_at))
    nonfinite_rows = features.filter(~all_finite(feature_set)).withColumn(
        "reasons", rejection_reason("nonfinite")
    )
    warehouse.save_part("quarantine/features", feature_set.version, nonfinite_rows)
    FeatureStore(warehouse).replace_feature_set(
        feature_set.version, features.filter(all_finite(feature_set))
    )


def features_from_view(
    view_name: str,
    warehouse: Warehouse,
    feature_set: FeatureSet,
    *,
    feature_set_version: str | None = None,
    generated_at: TimestampLike | None = None,
) -> DataFrame:
    """Build a feature set from a stable view. The first failure raises ``ContractViolation`` and nothing is published."""
    feature_set = feature_set.as_version(feature_set_version)
    store = FeatureStore(warehouse)
    bars = read_bars_view(warehouse.spark, view_name)
    with scratch_scope(warehouse.spark):
        validate_market_bars(bars, position=None)
        store.replace_feature_set(
            feature_set.version, feature_rows(bars, feature_set, generated_at)
        )
    return store.read(feature_set.version)


def features_from_csv(
    exports: CsvExports,
    warehouse: Warehouse,
    feature_set: FeatureSet,
    *,
    feature_set_version: str | None = None,
    generated_at: TimestampLike | None = None,
) -> DataFrame:
    """Build one snapshot per CSV export in a single run, and store them sorted by file, symbol and time.

    An export whose bars or features violate their contract is listed in ``rejected_files`` instead.
    """
    feature_set = feature_set.as_version(feature_set_version)
    with scratch_scope(warehouse.spark):
        validated = ValidatedExports(exports)
        features = materialize(
            feature_rows(
                validated.passing_bars(), feature_set, generated_at, within=["file_id"]
            )
        )
        snapshot_checks = verdicts(
            features, SNAPSHOT_CONTRACT, position=None, by=["file_id"]
        )
        failures = (
            validated.verdicts.unionByName(snapshot_checks)
            .filter(~col("passed"))
            .select("file_id", "message")
        )
        rejected_files = warehouse.save_part(
            "rejected_files", feature_set.version, failures
        )
        valid_features = join_lookup(
            features, rejected_files.select("file_id"), ["file_id"], "left_anti"
        )
        return warehouse.save_part(
            "features/by_file",
            feature_set.version,
            valid_features,
            order=["file_id", *BAR_KEY],
        )
