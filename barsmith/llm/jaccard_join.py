"""Near-duplicate detection using a Jaccard similarity self-join on word n-grams (shingles).

1. Texts with identical word sequences are deduplicated into one *node* with a MinHash signature.
2. Nodes that match on an entire LSH band become candidate pairs.
3. Candidate signatures are compared incrementally, and a pair is pruned as soon as the posterior
   probability that it meets the threshold falls below a tolerance.
4. The remaining pairs are verified by comparing their shingle sets exactly.

Pairs are never materialized as rows. Candidates are compared within *groups*; a large group is split into
blocks, and each task processes a *tile* of two blocks, returning a link count and a spanning edge per node.
Near duplicates match on most bands, so they would be compared in dozens of groups. To avoid that, each node
is assigned a ``home``, the smallest node ID in any of its buckets. Pairs with the same home are compared
only in that home's group, and all other pairs only in their first matching band.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from barsmith.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    to_list_array,
    chunk_by_bytes,
    get_byte_buffer,
)
from barsmith.llm.components import connected_components
from barsmith.llm.documents import (
    KEY,
    KEY_SCHEMA,
    ROW,
    select_keyed_rows,
    select_keyed_texts,
)
from barsmith.llm.shingles import (
    N_BANDS,
    compute_match_cutoffs,
    meets_jaccard_threshold,
    hash_shingles,
    compute_minhash_signatures,
    prune_candidate_pairs,
)
from barsmith.operators.joins import join_lookup, join_salted
from barsmith.storage.scratch import materialize, materialize_result

_HOME_BAND = -1
_GROUP_KEY = ["band", "bucket"]
_TILE_KEY = [*_GROUP_KEY, "low", "high"]
_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and per-task size limits for the join.

    A pair with similarity 0.8 shares no band with a probability of 5 in 100 million. At 0.7 this false
    negative rate is 2 in 10,000, so the join is not intended for lower thresholds.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    block_nodes: int = 2048
    block_shingles: int = 1_000_000


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings | None = None
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``class_id`` and ``n_links`` for every row.

    ``n_links`` counts the other rows whose similarity to the row meets the threshold, including exact
    duplicates. A cluster is a connected component of linked rows, and ``class_id`` is its smallest ID (null
    if it has none). Words are split on ASCII whitespace and are case-sensitive; a text shorter than the
    shingle width forms one shingle. Null, empty and whitespace-only texts have no links. Texts are never
    truncated, and other columns are ignored.
    """
    return _cluster_documents(docs, settings or JoinSettings()).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings | None = None
) -> DataFrame:
    """Keep the row with the smallest ID in each :func:`cluster_near_duplicates` cluster, with all its columns.

    Null IDs sort last. Rows with the same ID and text are deduplicated to one.
    """
    canonical_keys = (
        _cluster_documents(docs, settings or JoinSettings())
        .filter("is_first")
        .select(*KEY)
    )
    return (
        select_keyed_rows(docs)
        .dropDuplicates(KEY)
        .join(canonical_keys, KEY, "left_semi")
        .select(f"{ROW}.*")
    )


def _cluster_documents(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    def assign_clusters() -> DataFrame:
        texts = select_keyed_texts(docs)
        schema = f"doc_id bigint, {KEY_SCHEMA}, content binary, n_shingles bigint, bands array<bigint>"
        signatures = materialize(
            texts.mapInArrow(
                partial(_compute_signature_batches, settings.shingle_words), schema
            )
        )
        nodes = materialize(_build_nodes(signatures))
        candidates = _find_candidate_pairs(
            _assign_tiles(_build_candidate_groups(nodes), settings), nodes, settings
        )
        links = materialize(_verify_candidate_pairs(candidates, texts, settings))
        return _join_clusters_to_rows(signatures, _build_clusters(nodes, links))

    return materialize_result(docs.sparkSession, assign_clusters)


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Build one node per content hash, with its smallest document key. IDs are stable only once materialized."""
    deduplicated = (
        signatures.filter("n_shingles > 0")
        .groupBy("content")
        .agg(
            count("*").alias("copies"),
            F.min(struct(*KEY, "doc_id", "n_shingles", "bands")).alias("first"),
        )
    )
    return deduplicated.select(
        monotonically_increasing_id().alias("node"), "content", "copies", "first.*"
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return the members of every multi-node LSH bucket and every home group, each with its ``home``."""
    members = nodes.select("node", "n_shingles", posexplode("bands").alias(*_GROUP_KEY))
    buckets = members.groupBy(*_GROUP_KEY).agg(
        F.min("node").alias("smallest"), count("*").alias("n_nodes")
    )
    collisions = materialize(
        join_salted(
            members,
            materialize(buckets.filter("n_nodes > 1").drop("n_nodes")),
            _GROUP_KEY,
        )
    )
    homes = materialize(
        collisions.groupBy("node", "n_shingles").agg(F.min("smallest").alias("home"))
    )
    home_members = homes.withColumns({"band": lit(_HOME_BAND), "bucket": col("home")})
    return materialize(
        collisions.drop("smallest")
        .join(homes.drop("n_shingles"), "node")
        .unionByName(home_members)
    )


def _assign_tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Hash-partition each group into blocks and replicate each member to every tile containing its block.

    A tile is identified by a group and two of its blocks, ``low`` and ``high``. A bucket whose members all
    share a home gets no tiles, because its pairs are compared in the home group.
    """
    n_blocks = ceil(
        greatest(
            count("*") / settings.block_nodes,
            F.sum("n_shingles") / settings.block_shingles,
        )
    )
    has_pairs = when(col("band") == _HOME_BAND, count("*") > 1).otherwise(
        F.min("home") < F.max("home")
    )
    block_counts = members.groupBy(*_GROUP_KEY).agg(
        when(has_pairs, least(n_blocks, count("*"))).alias("n_blocks")
    )
    blocks = (
        join_lookup(members, materialize(block_counts.dropna()), _GROUP_KEY)
        .withColumn("block", pmod(xxhash64("node"), "n_blocks"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
    )
    low = least("block", "other").alias("low")
    high = greatest("block", "other").alias("high")
    return blocks.select(*_GROUP_KEY, low, high, "block", "node", "home")


def _find_candidate_pairs(
    tiles: DataFrame, nodes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each tile's nodes that remain paired after pruning, with a bitmap of their higher-ID ``partners``."""
    cutoffs = compute_match_cutoffs(settings.threshold, settings.tolerance)
    signatures = tiles.join(nodes.select("node", "copies", *KEY, "bands"), "node")
    output_cols = [*_TILE_KEY, "node", "copies", *KEY]

    def prune(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        candidate_mask = _prune_tile(tile, cutoffs)
        slots = np.flatnonzero(candidate_mask.any(axis=0) | candidate_mask.any(axis=1))
        bitmaps = np.packbits(candidate_mask[slots], axis=1)
        partners = to_binary_array(
            bitmaps.ravel(), np.arange(len(slots) + 1) * bitmaps.shape[1]
        )
        return (
            tile.select(output_cols)
            .take(slots)
            .append_column("slot", [slots])
            .append_column("partners", [partners])
        )

    schema = f"{signatures.select(*output_cols).schema.toNullable().toDDL()}, slot bigint, partners binary"
    return materialize(signatures.groupBy(*_TILE_KEY).applyInArrow(prune, schema))


def _verify_candidate_pairs(
    candidates: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Verify pairs exactly, returning each node's linked row count and smallest reachable node (``other``) per tile."""
    candidate_texts = join_lookup(
        texts, materialize(candidates.select(*KEY).distinct()), KEY, "left_semi"
    ).dropDuplicates(KEY)
    shingle_sets = candidate_texts.mapInArrow(
        partial(_compute_shingle_sets, settings.shingle_words),
        f"{KEY_SCHEMA}, shingles binary",
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile.sort_by("slot"), settings.threshold)

    return (
        candidates.join(shingle_sets, KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(verify, "node bigint, other bigint, n_links bigint")
    )


def _build_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and the cluster's canonical document (``first``) per content hash with duplicates or links."""
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    linked_nodes = materialize(
        nodes.join(
            connected_components(links).join(link_counts, "node"), "node", "left"
        )
        .withColumns({"component": coalesce("component", "node"), "n_links": n_links})
        .filter("n_links > 0")
        .select(
            "content", "component", "n_links", struct(*KEY, "doc_id").alias("document")
        )
    )
    canonical_docs = materialize(
        linked_nodes.groupBy("component").agg(F.min("document").alias("first"))
    )
    return materialize(
        join_lookup(linked_nodes, canonical_docs, ["component"]).select(
            "content", "n_links", "first"
        )
    )


def _join_clusters_to_rows(signatures: DataFrame, clusters: DataFrame) -> DataFrame:
    canonical_doc = coalesce("first", struct(*KEY, "doc_id"))
    return join_lookup(
        signatures.select("doc_id", *KEY, "content"), clusters, ["content"], "left"
    ).select(
        "doc_id",
        *KEY,
        canonical_doc["doc_id"].alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (canonical_doc.dropFields("doc_id") == struct(*KEY)).alias("is_first"),
    )


def _compute_signature_batches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_bytes(batches, MEGABYTE // 2):
        shingles, offsets = hash_shingles(chunk["text"], width)
        content_hashes = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets)
        ]
        bands = to_list_array(
            compute_minhash_signatures(shingles, offsets).ravel(),
            np.arange(len(offsets)) * N_BANDS,
        )
        columns = {
            "content": pa.array(content_hashes, pa.binary()),
            "n_shingles": np.diff(offsets),
            "bands": bands,
        }
        yield pa.record_batch(
            {name: chunk[name] for name in ("doc_id", *KEY)} | columns
        )


def _compute_shingle_sets(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_bytes(batches, MEGABYTE):
        shingles, offsets = hash_shingles(chunk["text"], width)
        sorted_shingles = (
            np.sort(shingles[start:stop]) for start, stop in pairwise(offsets)
        )
        shingle_sets = [
            hashes[np.append(True, hashes[1:] != hashes[:-1])].tobytes()
            for hashes in sorted_shingles
        ]
        yield chunk.select(KEY).append_column(
            "shingles", pa.array(shingle_sets, pa.binary())
        )


def _prune_tile(tile: pa.Table, cutoffs: list[int]) -> np.ndarray:
    """Return an upper triangular mask of the candidate pairs assigned to this tile that remain after pruning."""
    band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
    homes = tile["home"].to_numpy()
    blocks = tile["block"].to_numpy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(-1, N_BANDS)
    slots = np.arange(len(tile))
    candidate_mask = np.zeros((len(tile), len(tile)), bool)
    for rows in np.array_split(
        slots, min(len(tile), 1 + len(tile) ** 2 // _PAIR_BATCH_SIZE)
    ):
        in_tile = (rows[:, None] < slots) & (
            (low == high) | (blocks[rows, None] != blocks)
        )
        left, right = np.nonzero(
            in_tile if band == _HOME_BAND else in_tile & (homes[rows, None] != homes)
        )
        band_matches = bands[rows[left]] == bands[right]
        is_candidate = (
            band_matches.any(axis=1)
            if band == _HOME_BAND
            else band_matches.argmax(axis=1) == band
        )
        candidate_mask[
            prune_candidate_pairs(
                bands, rows[left][is_candidate], right[is_candidate], cutoffs
            )
        ] = True
    return candidate_mask


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    bitmaps, _ = get_byte_buffer(tile["partners"].combine_chunks())
    candidate_mask = (
        np.unpackbits(bitmaps.reshape(len(tile), -1), axis=1)
        .take(tile["slot"].to_numpy(), axis=1)
        .view(bool)
    )
    data, offsets = get_byte_buffer(tile["shingles"].combine_chunks())
    adjacency = meets_jaccard_threshold(
        data.view(np.uint64), offsets // 8, candidate_mask, threshold
    )
    adjacency |= adjacency.T

    roots = np.full(len(tile), -1)
    for row in range(len(tile)):
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.array([copies[neighbours].sum() for neighbours in adjacency])
    return pa.table({"node": nodes, "other": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )
