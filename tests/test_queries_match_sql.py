"""Every query with reference SQL returns the same rows as that SQL, on tables with hot keys and edge-case rows."""

from __future__ import annotations

import pytest

from barsmith import settings
from barsmith.queries.catalog import all_queries, sql_of
from tests.building import configured
from tests.comparing import assert_same_rows, run_sql

QUERIES = {name: query for name, query in all_queries().items() if sql_of(query)}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, tiny_slices, odd_dir, name):
    expected = run_sql(sql_of(QUERIES[name]), odd_dir)
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = QUERIES[name](spark, odd_dir).toArrow()

    assert actual.column_names == expected.column_names
    assert len(expected) > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", ["pit_feature_snapshot", "labelled_features"])
def test_query_matches_reference_sql_without_hot_keys(
    spark, tiny_slices, medium_dir, name
):
    assert_same_rows(
        QUERIES[name](spark, medium_dir), run_sql(sql_of(QUERIES[name]), medium_dir)
    )


@pytest.mark.parametrize(
    "name",
    ["promotion_gate", "bar_quarantine", "csv_type_errors", "walk_forward_splits"],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, tiny_slices, odd_dir, name
):
    with configured(
        spark,
        {
            settings.MAX_BROADCAST_ROWS: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert_same_rows(
            QUERIES[name](spark, odd_dir), run_sql(sql_of(QUERIES[name]), odd_dir)
        )
