"""Connected components for graphs of any size, using repeated graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from fairlot.operators.keys import Lookup, join_lookup
from fairlot.workspace import materialize, materialize_with_metrics

# The graph is contracted until a single task can solve it in a few tens of megabytes.
EDGES_PER_TASK = 500_000


def min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node reachable via the given edges for each node from 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def _solve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := list(batches):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(edges).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = min_reachable_nodes(*np.split(indices, 2), len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the (``left``, ``right``) edges with the smallest node in its ``component``.

    Self-loops are ignored. Each round merges every node into the neighbour with the lowest hash, which shrinks any
    graph by a constant fraction of its nodes (Łącki, Mirrokni and Włodarczyk, 2018). Neighbours are aggregated
    map-side and never collected into lists, so high-degree nodes do not cause skew.
    """
    edges, metrics = materialize_with_metrics(
        edges.select("left", "right").filter("left != right"), n=count("*")
    )
    if metrics["n"] <= edges_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _solve_components_locally, "node long, component long"
            )
        )

    endpoints = explode(array("left", "right"))
    neighbours = edges.withColumn("node", endpoints).withColumn("other", endpoints)
    min_hash_neighbour = min_by("other", xxhash64("other", lit(metrics["n"])))
    leaders = Lookup.measured(
        neighbours.groupBy("node").agg(min_hash_neighbour.alias("leader"))
    )
    for endpoint in ("left", "right"):
        edges = leaders.attach(edges.withColumnRenamed(endpoint, "node"), ["node"])
        edges = materialize(edges.drop("node").withColumnRenamed("leader", endpoint))
    contracted = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )

    leader_labels = connected_components(contracted.distinct(), edges_per_task).toDF(
        "leader", "label"
    )
    node_labels = join_lookup(leaders.entries, leader_labels, ["leader"]).select(
        "node", coalesce("label", "leader").alias("label")
    )
    component_ids = node_labels.groupBy("label").agg(F.min("node").alias("component"))
    return materialize(
        join_lookup(node_labels, component_ids, ["label"]).select("node", "component")
    )
