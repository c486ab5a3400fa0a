"""Training examples: point-in-time features joined with their labels and assigned to folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    first,
    greatest,
    least,
    lit,
    month,
    sequence,
    struct,
    year,
)

from barsmith.features.builders import all_finite
from barsmith.features.definitions import POINT_IN_TIME_FEATURES, FeatureSet
from barsmith.features.labels import (
    LABEL_METADATA,
    LABEL_VALUES,
    has_labels,
    label_columns,
)
from barsmith.functions.scalar import column, first_name_where
from barsmith.functions.times import time_span, utc_date
from barsmith.operators.joins import join_lookup
from barsmith.operators.keys import KeyedRows
from barsmith.operators.slices import SLICE
from barsmith.operators.windows import with_neighbours, with_neighbours_per_set
from barsmith.schemas import BAR_KEY, feature_columns

TRAIN, TEST, PURGED = "train", "test", "purged"


def join_labels(snapshot: DataFrame, labels: DataFrame) -> DataFrame:
    """Build examples by joining a feature snapshot with a separately built label table."""
    features = snapshot.select(
        *LABEL_METADATA, *map(column, feature_columns(snapshot.schema))
    )
    return features.join(labels.select(*BAR_KEY, *LABEL_VALUES), ["event_ts", "symbol"])


def build_examples_isolated(
    bars: KeyedRows, feature_set: FeatureSet = POINT_IN_TIME_FEATURES
) -> DataFrame:
    """Build examples, computing features and labels in isolation so that neither can read the other.

    Both sides share the same slicing. A join would reshuffle them on the full join key; a union preserves their
    partitioning, so grouping it pairs the rows without another shuffle.
    """
    features, labels = with_neighbours_per_set(
        bars, ["symbol"], ["event_ts"], feature_set.columns, label_columns
    )
    keys = ["symbol", SLICE, "event_ts"]
    feature_struct = struct("snapshot_id", *map(column, feature_set.names)).alias(
        "features"
    )
    unioned = (
        features.filter(all_finite(feature_set))
        .select(*keys, feature_struct)
        .unionByName(
            labels.filter(has_labels()).select(
                *keys, struct(*LABEL_VALUES).alias("labels")
            ),
            True,
        )
    )
    pairs = unioned.groupBy(*keys).agg(
        *(first(name, ignorenulls=True).alias(name) for name in ("features", "labels"))
    )
    return pairs.dropna(subset=["features", "labels"]).select(
        "event_ts", "symbol", "features.*", "labels.*"
    )


def build_examples_single_pass(
    bars: KeyedRows,
    feature_set: FeatureSet = POINT_IN_TIME_FEATURES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build the same examples in one pass over the bars, when separate feature and label tables are not needed.

    ``within`` lists extra partition columns; each group is treated as an independent set of series.
    """
    examples = with_neighbours(
        bars,
        [*within, "symbol"],
        ["event_ts"],
        lambda window: feature_set.columns(window) | label_columns(window),
    )
    valid_examples = examples.filter(all_finite(feature_set) & has_labels())
    return valid_examples.select(
        *within, *LABEL_METADATA, *map(column, feature_set.names), *LABEL_VALUES
    )


def assign_folds(examples: DataFrame, folds: DataFrame) -> DataFrame:
    """Return one row per example and fold it belongs to, adding ``fold_id`` and ``role``.

    An example from the training period is ``purged`` if its label only became known in the test period.
    Folds are exploded by month to turn the range join into an equi-join.
    """
    train_start = col("train_start")
    test_start = col("test_start")
    test_end = col("test_end")
    fold_start = least(train_start, test_start)
    fold_end = greatest(test_start, test_end)
    months = sequence(_month_number(fold_start), _month_number(fold_end))
    fold_months = folds.select(
        "fold_id", train_start, test_start, test_end, explode(months).alias("_month")
    )

    event_ts = col("event_ts")
    in_training_period = (event_ts >= train_start) & (event_ts < test_start)
    role = first_name_where(
        {
            TRAIN: in_training_period & (col("label_ts") < test_start),
            PURGED: in_training_period,
            TEST: (event_ts >= test_start) & (event_ts < test_end),
        }
    )
    joined = join_lookup(
        examples.withColumn("_month", _month_number(event_ts)), fold_months, ["_month"]
    )
    return joined.select(
        "fold_id", role.alias("role"), *map(column, examples.columns)
    ).filter(col("role").isNotNull())


def assign_single_training_fold(examples: DataFrame) -> DataFrame:
    """Assign all examples to the training set of fold 0, for a final fit."""
    return examples.withColumns({"fold_id": lit(0).cast("long"), "role": lit(TRAIN)})


def has_role(role: str) -> Column:
    """Return a predicate matching examples with the given role in their fold."""
    return col("role") == role


def summarize_folds(fold_examples: DataFrame) -> DataFrame:
    """Return row counts, symbol counts and time spans per fold and role."""
    return fold_examples.groupBy("fold_id", "role").agg(
        count("*").alias("n_rows"),
        count_distinct("symbol").alias("n_symbols"),
        *time_span(),
        F.max("label_ts").alias("last_label_ts"),
    )


def _month_number(timestamp: Column) -> Column:
    day = utc_date(timestamp)
    return year(day) * 12 + month(day)
