"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from barsmith.operators.joins import join_lookup
from barsmith.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` ID to each ``node`` in a (``node``, ``other``) edge list, ignoring self-loops.

    Each iteration labels every node with the lowest-ranked among itself and its neighbours, then contracts
    nodes that share a label. The first iteration ranks by node ID, which immediately collapses stars centred
    on their smallest node. Later iterations each rank by a new hash, so even a long chain converges in a
    logarithmic number of iterations.
    """
    labels = None
    for iteration in count():
        edges = materialize(
            edges.filter(col("node") != col("other")).select("node", "other").distinct()
        )
        if edges.isEmpty():
            break
        endpoints = array("node", "other")
        neighbours = edges.select(
            explode(endpoints).alias("old"), endpoints.alias("ends")
        ).withColumn("new", explode("ends"))
        priority = xxhash64("new", lit(iteration)) if iteration else col("new")
        mapping = materialize(
            neighbours.groupBy("old").agg(min_by("new", priority).alias("new"))
        )
        n_nodes = mapping.count()
        edges = _relabel_nodes(
            _relabel_nodes(edges, "node", mapping, n_nodes), "other", mapping, n_nodes
        )
        labels = (
            materialize(_relabel_nodes(labels, "component", mapping, n_nodes))
            if iteration
            else mapping.toDF("node", "component")
        )
    return edges.toDF("node", "component") if labels is None else labels


def _relabel_nodes(
    df: DataFrame, col_name: str, mapping: DataFrame, n_nodes: int
) -> DataFrame:
    joined = join_lookup(
        df, mapping.withColumnRenamed("old", col_name), [col_name], "left", size=n_nodes
    )
    return joined.withColumn(col_name, coalesce("new", col_name)).select(*df.columns)
