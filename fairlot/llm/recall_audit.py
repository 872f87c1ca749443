"""Measure the recall of an embedding similarity search against brute-force ground truth.

A random sample of nodes is compared with all nodes, block by block, so that neither side is collected to the
driver and memory per task is bounded. Tasks return counts, not pairs.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
)

from fairlot.llm.batches import to_matrix, list_lengths, chunk_by_size
from fairlot.llm.proximity_graph import pairwise_cosine_similarity, to_unit_vectors
from fairlot.workspace import materialize_with_metrics, get_shuffle_partitions

# The single-precision prefilter keeps candidates up to this far below the threshold for exact verification.
ROUNDING_TOLERANCE = 1e-4
# Approximate block size. Each task holds one block of audited nodes and one block of nodes to compare against.
NODES_PER_BLOCK = 16_384
# A node with more neighbors than this is considered part of a large cluster.
LOW_DEGREE_THRESHOLD = 4
# The sample stops growing once it contains this many linked nodes outside large clusters.
MIN_AUDIT_SIZE = 200

_PROBES_PER_CHUNK = 256
_SAMPLE_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class RecallAudit:
    """The audited ``nodes``, each with a ground-truth link count ``n_true`` and a large-cluster flag ``in_group``."""

    nodes: DataFrame
    n_links: int

    @classmethod
    def of(
        cls,
        nodes: DataFrame,
        n_nodes: int,
        threshold: float,
        initial_size: int,
        max_size: int,
    ) -> Self:
        """Audit about ``initial_size`` nodes, growing the sample up to about ``max_size`` until it has enough links.

        ``nodes`` must have ``node``, ``weight``, ``vector`` and ``lot``, a 64-bit hash that sets the sampling order.
        """
        hash_fraction = shiftrightunsigned("lot", 11) / 2.0**53
        metric_exprs = {
            "links": F.sum("n_true"),
            "telling": expr("count_if(n_true > 0 AND NOT in_group)"),
        }
        audited = None
        n_sampled = 0
        n_links = 0
        n_low_degree = 0
        max_size = min(max(initial_size, max_size), n_nodes)
        while n_sampled < max_size and n_low_degree < MIN_AUDIT_SIZE:
            target_size = min(
                max(initial_size, _SAMPLE_GROWTH_FACTOR * n_sampled), max_size
            )
            probes = nodes.filter(
                (hash_fraction >= n_sampled / n_nodes)
                & (hash_fraction < target_size / n_nodes)
            )
            ground_truth = _compute_ground_truth(
                probes, target_size - n_sampled, nodes, n_nodes, threshold
            )
            batch = probes.join(ground_truth, "node", "left").fillna(
                {"n_true": 0, "in_group": False}
            )
            batch, metrics = materialize_with_metrics(batch, **metric_exprs)
            audited = batch if audited is None else audited.union(batch)
            n_sampled = target_size
            n_links = n_links + (metrics["links"] or 0)
            n_low_degree = n_low_degree + metrics["telling"]
        return cls(audited, n_links)

    def sample(self, in_group: bool, size: int) -> pa.ChunkedArray:
        """Return the vectors of at most ``size`` audited nodes, from either inside or outside the large clusters."""
        return (
            self.nodes.filter(col("in_group") == in_group)
            .orderBy("lot")
            .limit(size)
            .toArrow()["vector"]
        )

    def recall(self, link_counts: DataFrame) -> float | None:
        """Return the mean recall (``n_links / n_true``) of the audited nodes, or None if there are no true links.

        Large clusters would mask misses on other nodes, so the two strata are averaged separately and the lower is used.
        """
        joined = self.nodes.filter("n_true > 0").join(link_counts, "node", "left")
        recalls = joined.groupBy("in_group").agg(
            expr("avg(coalesce(n_links, 0) / n_true) AS recall")
        )
        return recalls.agg(F.min("recall")).first()[0]


def _compute_ground_truth(
    probes: DataFrame, n_probes: int, nodes: DataFrame, n_nodes: int, threshold: float
) -> DataFrame:
    """Compute ``n_true`` and ``in_group`` for each probe that has at least one neighbor in ``nodes``."""
    n_blocks = {
        "row": math.ceil(n_probes / NODES_PER_BLOCK),
        "column": math.ceil(n_nodes / NODES_PER_BLOCK),
    }

    def group_by_tile(
        df: DataFrame, block_axis: str, replication_axis: str
    ) -> GroupedData:
        df = df.select(
            "node",
            "weight",
            "vector",
            pmod("lot", lit(n_blocks[block_axis])).cast("int").alias(block_axis),
        )
        df = df.withColumn(
            replication_axis,
            explode(sequence(lit(0), lit(n_blocks[replication_axis] - 1))),
        )
        return df.repartition(
            get_shuffle_partitions(df.sparkSession), *n_blocks
        ).groupBy(*n_blocks)

    def count_links(probe_block: pa.Table, node_block: pa.Table) -> pa.Table:
        return _count_links(probe_block, node_block, threshold)

    tiles = group_by_tile(probes, "row", "column").cogroup(
        group_by_tile(nodes, "column", "row")
    )
    tile_counts = tiles.applyInArrow(count_links, "node long, n long, peers long")
    return tile_counts.groupBy("node").agg(
        F.sum("n").alias("n_true"),
        (F.sum("peers") > LOW_DEGREE_THRESHOLD).alias("in_group"),
    )


def _count_links(probes: pa.Table, block: pa.Table, threshold: float) -> pa.Table:
    probe_ids, (link_counts, degrees) = probes["node"].to_numpy(), np.zeros(
        (2, len(probes)), np.int64
    )
    if len(probes) and len(block):
        n_dims = max(
            int(list_lengths(table["vector"]).max()) for table in (probes, block)
        )
        probe_vectors, block_vectors = (
            to_matrix(table["vector"], n_dims).astype(np.float64)
            for table in (probes, block)
        )
        unit_probes = to_unit_vectors(probe_vectors)
        unit_block_t = to_unit_vectors(block_vectors).T
        node_ids = block["node"].to_numpy()
        weights = block["weight"].to_numpy()
        for chunk in chunk_by_size(np.ones(len(probe_ids)), _PROBES_PER_CHUNK):
            is_candidate = (
                unit_probes[chunk] @ unit_block_t >= threshold - ROUNDING_TOLERANCE
            ).any(axis=0)
            if is_candidate.any():
                is_neighbor = (
                    pairwise_cosine_similarity(
                        probe_vectors[chunk], block_vectors[is_candidate]
                    )
                    >= threshold
                ) & (probe_ids[chunk, None] != node_ids[is_candidate])
                link_counts[chunk], degrees[chunk] = is_neighbor @ weights[
                    is_candidate
                ], is_neighbor.sum(axis=1)
    return pa.table({"node": probe_ids, "n": link_counts, "peers": degrees}).filter(
        link_counts > 0
    )
