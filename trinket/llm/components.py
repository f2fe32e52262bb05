"""Distributed connected components for graphs too large for a single machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, pmod

from trinket.functions.common import seeded_hash
from trinket.storage.scratch import checkpoint

EDGES_PER_TASK = 250_000

_EDGES = "node bigint, component bigint"


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest id in its ``component``.

    The smallest node of each component is omitted from the result.

    Edges point from a node to a smaller one. Each iteration splits them into partitions of bounded
    size, reduces each partition to star graphs, and then applies pointer jumping. The first
    iteration partitions randomly to spread out high-degree nodes; later ones partition by node.
    After a logarithmic number of iterations the whole graph consists of stars and the loop ends.
    """
    edges = checkpoint(edge_list.toDF("node", "component"))
    partition_cols = ["node", "component"]
    num_partitions = max(math.ceil(edges.count() / EDGES_PER_TASK), 1)
    while True:
        grouped = edges.withColumn(
            "part", pmod(seeded_hash(0, *partition_cols), num_partitions)
        ).groupBy("part")
        edges = checkpoint(grouped.applyInArrow(_reduce_to_stars, _EDGES))
        partition_cols = ["node"]
        if (
            num_partitions == 1
            or (unconverged := checkpoint(_find_unconverged_nodes(edges))).isEmpty()
        ):
            return edges
        joined = edges.join(unconverged, "component", "left")
        edges = joined.select(
            "node", coalesce("further", "component").alias("component")
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes with an outgoing edge and degree above one, with their smallest target."""
    endpoints = edges.union(edges.select("component", lit(None))).toDF(
        "component", "further"
    )
    nodes = endpoints.groupBy("component").agg(
        F.min("further").alias("further"), count("*").alias("edges")
    )
    return nodes.filter(isnotnull("further") & (col("edges") > 1)).drop("edges")


def _reduce_to_stars(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["node"].to_numpy(), edges["component"].to_numpy()])
    nodes, (left, right) = np.unique(endpoints, return_inverse=True)
    node_indices = np.arange(len(nodes))
    roots = node_indices.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    is_leaf = roots != node_indices
    return pa.table({"node": nodes[is_leaf], "component": nodes[roots[is_leaf]]})
