"""Tests for min-cost flow against exhaustive search, and for resharding Parquet files on disk."""

from __future__ import annotations

import itertools
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barsmith.llm.min_cost_flow import Arc, min_cost_flow
from barsmith.llm.queries import balanced_shards
from barsmith.llm.resharding import Shards, document_bytes, reshard
from barsmith.llm.shard_plan import compute_byte_capacities, plan_transfers
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    collect_row_counts,
    documents,
    make_documents,
)

small_ints = st.integers(0, 3)


def stored(spark, output_dir: Path, rows_by_shard: list[list[Document]]) -> Shards:
    for rows in rows_by_shard:
        documents(spark, rows).coalesce(1).write.mode("append").parquet(str(output_dir))
    return Shards.one_per_file(spark, str(output_dir))


def make_filler_documents(count: int, first_id: int) -> list[Document]:
    return make_documents([f"{first_id + i:092d}" for i in range(count)], first_id)


def bytes_by_shard(shards: Shards) -> dict[int, int]:
    return dict(
        shards.read(size=document_bytes()).groupBy("shard").sum("size").collect()
    )


@given(
    st.lists(
        st.builds(Arc, small_ints, small_ints, st.integers(1, 2), small_ints),
        max_size=7,
    )
)
@search(deadline=None, database=None)
def test_finds_maximum_flow_at_minimum_cost(arcs):
    def net_outflow(flows, node):
        return sum(
            flow * ((arc.tail == node) - (arc.head == node))
            for arc, flow in zip(arcs, flows)
        )

    def objective(flows):
        return net_outflow(flows, 0), -sum(
            arc.cost * flow for arc, flow in zip(arcs, flows)
        )

    candidates = itertools.product(*(range(arc.capacity + 1) for arc in arcs))
    feasible = [
        flows
        for flows in candidates
        if net_outflow(flows, 1) == net_outflow(flows, 2) == 0
    ]
    actual = tuple(min_cost_flow(arcs, 0, 3))
    assert actual in feasible and objective(actual) == max(map(objective, feasible))


@given(
    st.lists(st.integers(1, 999), max_size=9),
    st.lists(st.integers(1, 5), min_size=1, max_size=9),
)
@search(deadline=None, database=None)
def test_plan_moves_only_excess_bytes(sizes, shares):
    capacities = compute_byte_capacities(shares, sum(sizes))
    transfers = plan_transfers(
        dict(enumerate(sizes)),
        capacities,
        sites={shard: shard % 2 for shard in range(6)},
    )
    assert [allocation.total() for allocation in transfers.values()] == sizes
    assert all(
        sum(allocation[target] for allocation in transfers.values()) <= capacity
        for target, capacity in enumerate(capacities)
    )
    assert sum(allocation[source] for source, allocation in transfers.items()) == sum(
        map(min, sizes, capacities)
    )


def test_plan_prefers_same_site_transfers():
    transfers = plan_transfers(
        {0: 20, 1: 20}, [10] * 4, sites={0: "east", 1: "west", 2: "west", 3: "east"}
    )
    assert transfers == {0: {0: 10, 3: 10}, 1: {1: 10, 2: 10}}
    with pytest.raises(ValueError, match="cannot hold"):
        plan_transfers({0: 20}, [19])


def test_rewrites_only_files_with_moved_rows(spark, tmp_path):
    old_shards = stored(
        spark,
        tmp_path / "old shards",
        [
            make_filler_documents(500, 0),
            make_filler_documents(200, 1000),
            make_filler_documents(100, 2000),
        ],
    )
    new_shards = reshard(old_shards, [1] * 4, str(tmp_path / "new"))
    assert sorted(
        file.n_rows for file in set(old_shards.files) & set(new_shards.files)
    ) == [100, 200]
    assert bytes_by_shard(new_shards) == pytest.approx(
        dict.fromkeys(range(4), 20_000), abs=100
    )
    before, after = (
        collect_row_counts(shards.read().select("row.doc_id", "shard"))
        for shards in (old_shards, new_shards)
    )
    assert (after - before).total() == pytest.approx(300, abs=1)
    assert reshard(new_shards, [1] * 4, str(tmp_path / "again")) == new_shards
    assert bytes_by_shard(
        reshard(new_shards, [3, 0, 1], str(tmp_path / "fewer"))
    ) == pytest.approx({0: 6e4, 2: 2e4}, abs=100)


def test_preserves_edge_case_rows_and_splits_oversized_group(
    spark, tmp_path, nothing_broadcast
):
    rows_by_shard = [
        EDGE_CASE_DOCUMENTS[:-2] + [(7, "hot" * 30)] * 300,
        EDGE_CASE_DOCUMENTS[:-2] + make_filler_documents(300, 100),
    ]
    old_shards = stored(spark, tmp_path / "old", rows_by_shard)
    new_shards = reshard(
        old_shards, [1] * 5, str(tmp_path / "new"), together=col("text")
    )
    result_df = new_shards.read().select("row.*")
    assert result_df.dtypes == documents(spark, []).dtypes
    assert collect_row_counts(
        result_df.select("doc_id", "text", "by_shard")
    ) == Counter((*row, "extra") for row in sum(rows_by_shard, []))
    sizes = bytes_by_shard(new_shards).values()
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 200
    shards_per_text = Counter(
        text
        for text, _ in collect_row_counts(new_shards.read().select("row.text", "shard"))
    )
    assert {text for text, n_shards in shards_per_text.items() if n_shards > 1} == {
        "hot" * 30
    }


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_DOCUMENTS[-2:]], ids=["empty", "two long texts"]
)
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    new_shards = reshard(
        stored(spark, tmp_path / "old", [rows]), [1] * 5, str(tmp_path / "new")
    )
    assert collect_row_counts(
        new_shards.read().select("row.doc_id", "row.text")
    ) == Counter(rows) and len(bytes_by_shard(new_shards)) == len(rows)


def test_query_balances_shards_with_contiguous_slots(
    spark, small_dir, stored_documents
):
    assignments = balanced_shards(spark, small_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in stored_documents
    ]
    assert sorted(row[:3] for row in assignments) == sorted(expected)
    rows_by_shard = defaultdict(list)
    for row in assignments:
        rows_by_shard[row.shard].append(row)
    sizes = [sum(row.size for row in rows_by_shard[shard]) for shard in range(24)]
    assert len(rows_by_shard) == 24 and max(sizes) - min(sizes) <= max(
        row.size for row in assignments
    )
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
