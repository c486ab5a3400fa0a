"""Tests for stored tables, the feature store and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from barsmith.operators.small_tables import create_local_table
from barsmith.plans.feature_store import FeatureStore
from barsmith.storage.layouts import partition_by_snapshot, label, label_of
from barsmith.storage.scratch import materialize, scratch_scope, get_shared_folder
from barsmith.storage.upserts import replace_keys, upsert_latest
from tests.building import (
    SNAPSHOT_SCHEMA,
    raises_contract_violation,
    feature_row,
    make_dataframe,
)
from tests.comparing import assert_same_rows

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "007",
    "7",
    "a/b=c ü",
    "..",
    "_hidden",
    "~null",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
]


@pytest.fixture
def table(warehouse):
    return warehouse.table("odd [name]", partition_by_snapshot(), ["key"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_table(
        spark, values, "snapshot_id string, key int, version int"
    )


def test_edge_case_ids_round_trip_in_separate_partitions(table, rows):
    df = rows(*((snapshot_id, 1, 1) for snapshot_id in EDGE_CASE_IDS))

    assert_same_rows(table.overwrite(df), df)
    assert len(table.partitions()) == len(EDGE_CASE_IDS)
    assert [row[0] for row in df.select(label(col("snapshot_id"))).collect()] == list(
        map(label_of, EDGE_CASE_IDS)
    )


def test_unpublished_table_raises_but_empty_table_is_readable(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.overwrite(rows()).columns == ["snapshot_id", "key", "version"]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.publish(rows(("a", 1, 1)))
    failing_df = (
        rows(("a", 1, 2), ("b", 2, 2))
        .repartition(2)
        .withColumn("version", raise_error("lost").cast("int"))
    )

    with pytest.raises(PySparkException):
        table.publish(failing_df)
    assert_same_rows(table.read(), [("a", 1, 1)])


def test_reads_are_snapshot_isolated_and_unused_folders_are_listed_not_deleted(
    table, rows
):
    first_version_df = table.overwrite(rows(("a", 1, 1), ("b", 1, 1)))
    table.publish(rows(("a", 1, 2)))

    assert_same_rows(first_version_df, [("a", 1, 1), ("b", 1, 1)])
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "by_snapshot_id=a"
    ]


def test_upserts_are_order_independent_and_do_not_rewrite_other_partitions(table, rows):
    upsert_latest(table, rows(("a", 1, 5), ("b", 2, 1)), ["key"], ["version"])
    partition_b_files = table.read(["by_snapshot_id=b"]).inputFiles()
    for _ in range(2):
        upsert_latest(table, rows(("a", 1, 4), ("a", 3, 1)), ["key"], ["version"])

    assert_same_rows(table.read(), [("a", 1, 5), ("b", 2, 1), ("a", 3, 1)])
    assert table.read(["by_snapshot_id=b"]).inputFiles() == partition_b_files


def test_replace_keys_drops_emptied_partition(table, rows):
    table.publish(rows(("a", 1, 1), ("b", 2, 1), ("b", 3, 1)))
    replace_keys(
        table, rows(("a", 1, 0), ("b", 2, 0)).drop("version"), rows(("b", 2, 9))
    )

    assert_same_rows(table.read(), [("b", 2, 9), ("b", 3, 1)])
    assert table.partitions() == ["by_snapshot_id=b"]


def test_save_part_overwrites_existing_part(warehouse, rows):
    for part_id, records in [
        (0, [("a", 1, 1)]),
        (1, [("a", 2, 1)]),
        (1, [("a", 2, 1)]),
        (0, []),
    ]:
        warehouse.save_part("log", part_id, rows(*records))
    assert_same_rows(warehouse.read("log"), [("a", 2, 1)])


def test_feature_store_replaces_versions_and_feature_sets_independently(
    spark, warehouse
):
    def make_snapshot(*row_specs: tuple):
        rows = [
            feature_row(day, snapshot_id=snapshot_id, feature_set_version=version)
            for snapshot_id, version, day in row_specs
        ]
        return make_dataframe(spark, rows, SNAPSHOT_SCHEMA)

    store = FeatureStore(warehouse)
    store.replace_versions(
        make_snapshot(
            ("s1", "v1", 0), ("s1", "v1", 1), ("s2", "v1", 2), ("s1", "007", 3)
        )
    )
    original_files = store.read("007").inputFiles()

    store.replace_versions(make_snapshot(("s1", "v1", 9)))
    assert_same_rows(store.read("v1"), make_snapshot(("s1", "v1", 9), ("s2", "v1", 2)))
    store.replace_feature_set("v1", make_snapshot(("s3", "v1", 4)))
    with raises_contract_violation("duplicate primary keys"):
        store.replace_versions(make_snapshot(("s1", "007", 5), ("s1", "007", 5)))

    assert_same_rows(store.read(), make_snapshot(("s3", "v1", 4), ("s1", "007", 3)))
    assert store.read("007").inputFiles() == original_files


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def get_first_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_path = get_first_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_path = get_first_file(materialize(spark.range(1)))
        assert scoped_path.exists()

    assert outer_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_path.exists() and not scoped_path.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
