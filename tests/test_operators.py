"""Skew-aware operators return the same results as their single-task equivalents."""

from __future__ import annotations

import math
import random
import re
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    create_map,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StructType

from barsmith import settings
from barsmith.functions.neighbours import MAX_UNROLLED_LENGTH
from barsmith.operators import windows
from barsmith.operators.decay import map_slices_with_state, with_decayed_sum
from barsmith.operators.joins import join_as_of, join_lookup
from barsmith.operators.keys import VersionedRows
from barsmith.operators.predecessors import with_known_predecessor
from barsmith.operators.slices import IS_COPY, SLICE, Slicing, plan_slices
from barsmith.operators.small_tables import create_local_table
from tests.building import configured, day, get_physical_plan
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("tiny_slices")

SERIES_LENGTHS = {
    "hot": 1200,
    None: 500,
    'qu"oté': 300,
    **{f"cold{length}": length for length in range(1, 30)},
}
UNBOUNDED_PRECEDING = Window.unboundedPreceding


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Rows of (series, time, value), sorted within each series; times differ by microseconds."""
    rng = random.Random(3)
    return [
        (series, day(0) + timedelta(microseconds=offset), rng.randint(1, 999))
        for series, length in SERIES_LENGTHS.items()
        for offset in sorted(rng.sample(range(3000), length))
    ]


@pytest.fixture
def rows(spark, points):
    return create_local_table(
        spark,
        random.Random(4).sample(points, len(points)),
        "series string, time timestamp, value long",
    )


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 1), (9, 3)])
def test_with_neighbours_matches_native_window(rows, before, after):
    collect_values = collect_list("value")
    native_window = (
        Window.partitionBy("series").orderBy("time").rowsBetween(-before, after)
    )
    actual_df = windows.with_neighbours(
        rows,
        ["series"],
        ["time"],
        lambda window: {
            "seen": window.over(collect_values, before=before, after=after)
        },
    )

    assert plan_slices(rows, ["series"], ["time"], before=before, after=after).marks
    assert_same_rows(
        actual_df, rows.withColumn("seen", collect_values.over(native_window))
    )


@pytest.mark.parametrize(
    ("copies", "shuffles"), [(3, 1), (1500, 2)], ids=["few versions", "crowded key"]
)
def test_window_over_versioned_rows_uses_only_latest_version(
    spark, rows, points, copies, shuffles
):
    def build_columns(window):
        return {"earlier": window.back("value", 3), "later": window.ahead("value", 2)}

    stale_rows = [(series, time, -value) for series, time, value in points[::2]]
    stale_rows += [(*points[600][:2], -1000 - i) for i in range(copies)]
    versions = VersionedRows(
        rows.union(create_local_table(spark, stale_rows, rows.schema)),
        ["series", "time"],
        ["value"],
    )
    actual_df = windows.with_neighbours(versions, ["series"], ["time"], build_columns)

    assert get_physical_plan(actual_df).count("Exchange ") == shuffles
    assert_same_rows(
        actual_df, windows.with_neighbours(rows, ["series"], ["time"], build_columns)
    )


@pytest.mark.parametrize("length", [2, MAX_UNROLLED_LENGTH, MAX_UNROLLED_LENGTH + 1])
def test_rolling_statistics_match_exact_arithmetic(rows, points, length):
    def build_columns(window):
        values = window.history("value")
        return {
            "mean": values.mean(length),
            "deviation": values.returns().deviation(length),
        }

    history, expected = defaultdict(list), []
    for series, time, value in points:
        history[series].append(float(value))
        values = history[series][-length:]
        returns = [
            current / previous - 1
            for previous, current in pairwise(history[series][-length - 1 :])
        ]
        mean = statistics.mean(values) if len(values) == length else None
        expected.append(
            (
                series,
                time,
                value,
                mean,
                statistics.stdev(returns) if len(returns) == length else None,
            )
        )
    assert_same_rows(
        windows.with_neighbours(rows, ["series"], ["time"], build_columns), expected
    )


@pytest.mark.parametrize(
    "order",
    [
        "CASE WHEN id = 0 THEN double('NaN') WHEN id = 1 THEN NULL ELSE 1 / id - 0.01 END",
        "date_add(DATE '1500-01-01', int(id) * 400)",
        "timestampadd(MICROSECOND, id, TIMESTAMP_NTZ '2025-03-09 02:30:00')",
        "concat(chr(id % 250), id)",
    ],
)
def test_single_series_can_be_sliced_on_any_sort_key_type(spark, order):
    keys_df = spark.range(600).select("id", expr(order).alias("key"))
    ids = [row.id for row in keys_df.orderBy("key").collect()]
    actual_df = windows.with_previous(keys_df, [], ["key"], ["id"]).select(
        "id", "previous_id"
    )
    assert_same_rows(actual_df, zip(ids, [None, *ids]))


def test_window_aggregates_match_native_window(rows):
    value = when(col("value") % 50 == 0, col("value"))
    native_window = Window.partitionBy("series").orderBy("time")
    cases = {
        "so_far": (windows.running_sum(value), F.sum(value).over(native_window)),
        "whole": (
            windows.series_sum(value),
            F.sum(value).over(Window.partitionBy("series")),
        ),
        "peak": (windows.running_max(value), F.max(value).over(native_window)),
        "earlier": (
            windows.preceding_max(value),
            F.max(value).over(native_window.rowsBetween(UNBOUNDED_PRECEDING, -1)),
        ),
        "later": (
            windows.following_min(value),
            F.min(value).over(native_window.rowsBetween(1, Window.unboundedFollowing)),
        ),
    }
    actual_df = windows.with_window_aggregates(
        rows, ["series"], ["time"], {name: case[0] for name, case in cases.items()}
    )
    assert_same_rows(
        actual_df, rows.withColumns({name: case[1] for name, case in cases.items()})
    )


def test_skewed_series_is_split_into_balanced_slices(spark):
    skewed_df = spark.range(600_000).select(
        "id", when(col("id") % 3 > 0, col("id") % 997).alias("series")
    )
    with configured(
        spark, {settings.MIN_SLICE_ROWS: "4096", "spark.sql.shuffle.partitions": "32"}
    ):
        slicing = plan_slices(skewed_df, ["series"], ["id"], before=9)
    sliced_df = slicing.assign_with_overlap(skewed_df)
    slice_counts = (
        sliced_df.groupBy("series", SLICE).agg(count("*"), count_if(IS_COPY)).collect()
    )

    assert len(slicing.cut_series) == 1
    assert max(row[2] for row in slice_counts) < 1.5 * 600_000 / 32
    assert sum(row[3] for row in slice_counts) < 0.2 * 200_000


def test_slice_filter_does_not_duplicate_binary_search_expressions(spark):
    df = spark.range(30_000)
    boundaries = tuple(
        f'{{"id":{boundary}}}' for boundary in range(10, 30_000, 10) for _ in range(3)
    )
    filtered_df = (
        Slicing((), ("id",), df.schema, boundaries)
        .assign(df)
        .filter(col(SLICE) == 1234)
    )

    comparisons = re.findall(r"[<>]=", get_physical_plan(filtered_df))
    assert len(comparisons) == len(boundaries).bit_length()
    assert [row.id for row in filtered_df.collect()] == list(range(12_340, 12_350))


@pytest.mark.parametrize("decay", [0.0, 0.999])
def test_decayed_sums_match_recurrence(rows, points, decay):
    sums, expected = defaultdict(float), []
    for series, time, value in points:
        sums[series] = decay * sums[series] + value
        expected.append((series, time, value, sums[series]))
    with configured(
        rows.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_same_rows(
            with_decayed_sum(rows, ["series"], "time", "value", decay, "sum"), expected
        )


def test_large_slice_is_streamed_in_arrow_batches(spark):
    series_df = spark.range(3000).select(
        lit("one").alias("series"), "id", lit(1.0).alias("value")
    )
    schema = StructType.fromDDL("size bigint")
    with configured(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
            settings.MIN_SLICE_ROWS: "9999",
        },
    ):
        batch_sizes_df = map_slices_with_state(
            series_df,
            ["series"],
            "id",
            "value",
            np.ones(1),
            lambda batch, _: pa.table({"size": [len(batch)]}),
            schema,
        )
        assert_same_rows(batch_sizes_df, [(100,)] * 30)


@pytest.mark.parametrize(
    "arrival",
    [
        lambda _, value: value // 10,
        lambda index, _: -index,
        lambda index, _: int(99 * math.cos(index / 70)),
    ],
    ids=["at random", "newest first", "in waves"],
)
def test_known_predecessors_match_brute_force(spark, points, arrival):
    records = [
        (series or "", time, day(arrival(index, value)))
        for index, (series, time, value) in enumerate(points)
    ]
    expected = []
    for key, event_time, known_at in records:
        candidates = (
            time
            for series, time, arrived_at in records
            if series == key and time < event_time and arrived_at <= known_at
        )
        expected.append((key, event_time, known_at, max(candidates, default=None)))
    df = create_local_table(
        spark, records, "series string, time timestamp, known timestamp"
    )
    actual_df = with_known_predecessor(
        df, "series", ["time"], known="known", name="previous"
    )
    assert_same_rows(actual_df.withColumn("previous", col("previous.time")), expected)


def test_as_of_join_matches_brute_force(spark, rows, points):
    left_rows = (
        [(series, time) for series, time, _ in points[::7]]
        + [("hot", day(-1))] * 40
        + [("absent", day(1))]
    )
    expected = []
    for key, as_of in left_rows:
        candidates = (
            value
            for series, time, value in points
            if key and series == key and time <= as_of
        )
        expected.append((key, as_of, max(candidates, default=None)))
    left_df = create_local_table(spark, left_rows, "series string, then timestamp")
    joined_df = join_as_of(
        left_df,
        rows,
        ["series"],
        time="then",
        known_from="time",
        best=["value"],
        name="best",
    )
    assert_same_rows(joined_df.select("series", "then", "best.value"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_oversized_lookup_is_salted_instead_of_broadcast(spark, rows, how):
    lookup_df = create_local_table(
        spark,
        [("hot", 1), ("hot", 2), ("cold7", 3), (None, 4)],
        "series string, found int",
    )
    rows = rows.withColumn("tags", create_map(lit("size"), "value"))
    with configured(
        spark,
        {
            settings.MAX_BROADCAST_ROWS: "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = join_lookup(rows, lookup_df, ["series"], how)

        assert "_salt" in get_physical_plan(
            joined_df
        ) and "Broadcast" not in get_physical_plan(joined_df)
        assert_same_rows(joined_df, rows.join(lookup_df, "series", how))
