"""Tests for physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest

from barsmith import build_feature_snapshot
from barsmith.models.examples import assign_folds, build_examples_single_pass
from barsmith.queries import bar_quality, feature_quality, indicators, intake, labels
from barsmith.queries.inputs import InputTables
from tests.building import configured, get_physical_plan


@pytest.fixture
def inputs(spark, medium_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield InputTables(spark, medium_dir)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_features_use_one_shuffle_and_one_sort_with_sliced_series(inputs, tiny_slices):
    plan = get_physical_plan(
        build_feature_snapshot(
            inputs.table("curated_bars"), validate=False, ordered=False
        )
    )

    assert re.search(r"hashpartitioning\(symbol#\d+, _slice", plan)
    assert (count_shuffles(plan), plan.count("Sort [")) == (1, 1)
    assert "source" not in plan and "Python" not in plan


def test_deduplication_shares_window_shuffle_and_sort(inputs, tiny_slices):
    plan = get_physical_plan(build_examples_single_pass(inputs.bars()))
    assert (count_shuffles(plan), plan.count("Sort [")) == (1, 1)


def test_latest_bars_push_down_filters_and_partially_deduplicate_before_shuffle(inputs):
    _, pre_shuffle_plan = get_physical_plan(inputs.bars().latest()).split("Exchange")

    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert re.search(r"PushedFilters: .*GreaterThan\(low,0.0\)", pre_shuffle_plan)


@pytest.mark.parametrize(
    "query",
    [
        bar_quality.bar_bad_cells,
        bar_quality.bar_invalid_ohlc,
        feature_quality.feature_bad_metadata,
        feature_quality.feature_nonfinite_values,
        indicators.bar_shape_features,
    ],
)
def test_row_level_reports_do_not_shuffle(inputs, query):
    assert count_shuffles(get_physical_plan(query(inputs.spark, inputs.data_dir))) == 0


def test_as_of_filter_is_pushed_down_to_scan(inputs):
    plan = get_physical_plan(intake.bars_as_of(inputs.spark, inputs.data_dir))
    assert (
        re.search(r"PushedFilters: .*LessThanOrEqual\(ingested_at", plan)
        and count_shuffles(plan) == 1
    )


@pytest.mark.parametrize("is_cut", [False, True])
def test_features_and_labels_are_combined_without_extra_shuffle(
    inputs, request, is_cut
):
    if is_cut:
        request.getfixturevalue("tiny_slices")
    post_union_plan, window_plans = get_physical_plan(
        labels.labelled_features(inputs.spark, inputs.data_dir)
    ).split("Union")
    assert (count_shuffles(post_union_plan), count_shuffles(window_plans)) == (0, 2)


def test_folds_are_assigned_by_equi_join(inputs):
    plan = get_physical_plan(
        assign_folds(
            build_examples_single_pass(inputs.table("curated_bars")), inputs.folds()
        )
    )
    assert (
        "BroadcastHashJoin" in plan
        and "NestedLoop" not in plan
        and count_shuffles(plan) == 1
    )
