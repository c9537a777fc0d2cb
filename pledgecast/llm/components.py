"""Distributed connected components for graphs that may not fit on one machine.

Alternates large-star and small-star rounds (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) with partition-local contraction, which eliminates most of the rounds.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pledgecast.llm.batches import Batches, map_batches
from pledgecast.operators.joins import LookupTable
from pledgecast.sources.scratch import checkpoint, checkpoint_with_metric

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node, component` for each node in `edges`, which must have two columns of non-null integer node ids.

    The component id is its smallest node id. Edge direction, duplicate edges and self-loops are
    ignored. Each task holds at most about `links_per_task` edges, even with high-degree nodes.
    """
    edges = edges.toDF("node", "parent").filter("node != parent")
    while True:
        edges, n_edges = checkpoint_with_metric(edges, count("*"))
        partitioned_edges = edges.repartition(
            max(1, math.ceil(n_edges / links_per_task))
        )
        forest = checkpoint(
            map_batches(partitioned_edges, _contract_edges, "node long, parent long")
        )
        if _is_star_forest(forest):
            roots = forest.select("parent").distinct().select("parent", "parent")
            return forest.union(roots).toDF("node", "component")
        edges = _small_star(checkpoint(_large_star(forest)))


def _contract_edges(batches: Batches) -> Batches:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    roots = nodes[parents]
    yield pa.record_batch(
        {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
    )


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = forest.selectExpr("node", "true AS is_child").union(
        forest.selectExpr("parent", "false")
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_child) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _get_min_parents(forest: DataFrame) -> LookupTable:
    return LookupTable.computed(
        forest.groupBy("node").agg(F.min("parent").alias("smallest")), "node"
    )


def _large_star(forest: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    child_edges = _get_min_parents(forest).join(forest.toDF("child", "node"), "left")
    return child_edges.selectExpr(
        "child AS node", "coalesce(smallest, node) AS parent"
    ).distinct()


def _small_star(forest: DataFrame) -> DataFrame:
    """Reattach each node and its other parents to its smallest parent."""
    parent_edges = _get_min_parents(forest).join(forest)
    return parent_edges.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()
