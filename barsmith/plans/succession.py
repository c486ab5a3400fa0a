"""Champion/challenger promotion over walk-forward folds: each retrained model is compared with the production model.

A model's id is its fold id. The decision is written first, then a single registry commit adds the model and updates
the stages. A fold is therefore complete once its model is registered, and a rerun processes only pending folds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from barsmith.features.definitions import POINT_IN_TIME_FEATURES, FeatureSet
from barsmith.models.examples import TEST, assign_folds, has_role, join_labels
from barsmith.models.inference import ARCHIVED, PRODUCTION, score
from barsmith.models.linear import fit_ridge
from barsmith.operators.small_tables import create_local_table
from barsmith.plans.registry import RegistryEntry, ModelRegistry, volatility_candidate
from barsmith.schemas import ABS_RETURN_LABEL
from barsmith.storage.layouts import label, label_of
from barsmith.storage.scratch import materialize, scratch_scope
from barsmith.storage.warehouse import Warehouse

DECISIONS = "succession/decisions"

_DECISION_SCHEMA = (
    "fold_id bigint, champion_fold_id bigint, n_test bigint, candidate_mse double, champion_mse double, "
    "promoted boolean, candidate_new_stage string, champion_new_stage string"
)


@dataclass(frozen=True)
class ChampionChallenger:
    """Applies the promotion criteria to each fold and stores the registry and decisions in a warehouse."""

    warehouse: Warehouse
    feature_set: FeatureSet = POINT_IN_TIME_FEATURES
    penalty: float = 0.01
    min_test_examples: int = 30
    max_error_ratio: float = 0.999999
    """A challenger's MSE must be below this fraction of the champion's, so ties do not trigger a promotion."""

    @property
    def registry(self) -> ModelRegistry:
        """The model registry, with one entry per evaluated fold."""
        return ModelRegistry(self.warehouse, "succession/registry")

    def run(
        self, features: DataFrame, labels: DataFrame, folds: DataFrame
    ) -> DataFrame:
        """Evaluate pending folds in ``test_start`` order, and return all decisions with each model's ``final_stage``.

        ``features`` are the published rows scored in production. Folds without training or test examples are
        skipped, and the first model is promoted without a comparison.
        """
        self.warehouse.start_parts(DECISIONS, _DECISION_SCHEMA)
        pending_folds = folds.join(
            self.registry.read(), col("fold_id") == col("model_id"), "left_anti"
        )
        if (
            ordered_folds := pending_folds.select("fold_id", "test_start")
            .orderBy("test_start", "fold_id")
            .toArrow()
            .to_pylist()
        ):
            with scratch_scope(self.warehouse.spark):
                fold_examples = assign_folds(
                    materialize(join_labels(features, labels)), pending_folds
                )
                self._take_turns(
                    fold_examples,
                    {fold["fold_id"]: fold["test_start"] for fold in ordered_folds},
                )
        stages = self.registry.read().select(
            col("model_id").alias("fold_id"), col("stage").alias("final_stage")
        )
        return self.warehouse.read(DECISIONS).join(stages, "fold_id")

    def _take_turns(
        self, fold_examples: DataFrame, test_starts: dict[int, datetime]
    ) -> None:
        """Fit all models together, then evaluate them in order.

        Test examples are partitioned by fold, so each evaluation reads only its own partition.
        """
        version = self.feature_set.version
        models = fit_ridge(
            fold_examples, self.feature_set.names, ABS_RETURN_LABEL, self.penalty
        )
        test_table = Warehouse.temporary(self.warehouse.spark).table(
            "tests", {"by_fold": label(col("fold_id"))}
        )
        test_examples = test_table.overwrite(
            fold_examples.filter(has_role(TEST)).withColumn(
                "feature_set_version", lit(version)
            )
        )
        test_counts = dict(test_examples.groupBy("fold_id").count().collect())
        for fold_id, test_start in test_starts.items():
            if fold_id in models and fold_id in test_counts:
                examples = test_table.read(
                    test_table.partitions(by_fold=label_of(str(fold_id)))
                )
                self._challenge(
                    volatility_candidate(fold_id, models[fold_id], version, test_start),
                    examples,
                    test_counts[fold_id],
                )

    def _challenge(
        self, challenger: RegistryEntry, examples: DataFrame, n_test: int
    ) -> None:
        """Compare the challenger's MSE with the champion's, record the decision and register the challenger.

        Both are scored with the serving logic. A model that cannot be scored has no MSE and cannot win.
        """
        models = self.registry.production().unionByName(self.registry.rows(challenger))
        squared_error = (col("predicted") - col(ABS_RETURN_LABEL)) ** 2
        predictions = score(examples, models, self.feature_set.names)
        mse_by_model = dict(
            predictions.groupBy("model_id").agg(avg(squared_error)).collect()
        )
        challenger_mse = mse_by_model.pop(challenger.model_id, math.nan)
        champion_id, champion_mse = next(iter(mse_by_model.items()), (None, None))

        if champion_id is None:
            should_promote = not math.isnan(challenger_mse)
            champion_stage = None
        else:
            should_promote = (
                n_test >= self.min_test_examples
                and challenger_mse < self.max_error_ratio * champion_mse
            )
            champion_stage = ARCHIVED if should_promote else PRODUCTION
        challenger = challenger.promoted() if should_promote else challenger
        decision = (
            challenger.model_id,
            champion_id,
            n_test,
            challenger_mse,
            champion_mse,
            should_promote,
            challenger.stage,
            champion_stage,
        )
        decision_df = create_local_table(
            self.warehouse.spark, [decision], _DECISION_SCHEMA
        )
        self.warehouse.save_part(DECISIONS, challenger.model_id, decision_df)
        self.registry.register(challenger)
