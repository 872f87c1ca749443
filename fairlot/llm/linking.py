"""Connected components within groups, computed without materializing all pairs of a group.

Each group is split into chunks of bounded load, and a task processes one tile (a pair of chunks) at a time. It skips
pairs that are already connected and emits at most one edge per member. The first pass compares adjacent chunks on a
ring, which connects a group of near-duplicates at linear cost. The second pass compares only outliers (members outside
their group's main component) with all chunks, so the result is identical to an all-pairs comparison. When a group has
many outliers, a prefilter first removes the members that cannot have any further link.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fairlot.llm.components import connected_components
from fairlot.operators.keys import Lookup
from fairlot.workspace import materialize

# With up to three chunks, the ring pass already compares every pair of chunks.
_COMPLETE_RING = 3
# Every member is replicated to each outlier chunk. Above this many chunks, prefiltering the group is cheaper.
_MAX_OUTLIER_CHUNKS = 4

# Takes a row index and candidate row indices within a tile, and returns which candidates are linked to that row.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]


def _merge_labels(labels: np.ndarray, is_linked: LinkPredicate) -> np.ndarray:
    """Merge the labels of linked rows. The loop skips the most common label, as all other rows are compared with it."""
    labels = labels.copy()
    unvisited = np.ones(len(labels), bool)
    for row in np.flatnonzero(labels != np.bincount(labels).argmax()):
        unvisited[row] = False
        candidates = np.flatnonzero(unvisited & (labels != labels[row]))
        if len(candidates):
            should_merge = np.zeros(len(labels), bool)
            should_merge[labels[candidates[is_linked(row, candidates)]]] = True
            labels[should_merge[labels]] = labels[row]
    return labels


def _assign_chunk_id(n_chunks: str) -> Column:
    return pmod(xxhash64("node"), n_chunks)


def _explode_chunk_ids(n_chunks: str) -> Column:
    return explode(sequence(lit(0), col(n_chunks) - 1))


def _stray_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside its group's main component with every member of the group."""
    all_members = members.withColumns(
        {
            "chunk": _assign_chunk_id("n_chunks"),
            "stray_chunk": _explode_chunk_ids("n_stray_chunks"),
        }
    )
    outliers = members.filter("component != main").withColumns(
        {
            "chunk": _explode_chunk_ids("n_chunks"),
            "stray_chunk": _assign_chunk_id("n_stray_chunks"),
        }
    )
    return all_members.unionByName(outliers).withColumn(
        "tile", expr("stray_chunk * n_chunks + chunk")
    )


@dataclass(frozen=True)
class Linker:
    """Finds links between nodes. ``payloads`` has one row per ``node``; ``test_for`` builds a tile's link predicate.

    The optional ``sieve`` is a prefilter. It receives members with their current ``component`` and must keep every
    member that has a link to another component.
    """

    payloads: DataFrame
    test_for: Callable[[pa.Table], LinkPredicate]
    chunk_load: int
    sieve: Callable[[DataFrame], DataFrame] | None = None

    def components(self, members: DataFrame) -> DataFrame:
        """Return the ``connected_components`` of links within groups, for rows of ``group``, ``node`` and ``load``."""
        chunk_counts = members.groupBy("group").agg(
            ceil(F.sum("load") / self.chunk_load).alias("n_chunks")
        )
        chunk_counts = Lookup.measured(chunk_counts.filter("n_chunks > 1"))
        members = chunk_counts.attach(members, ["group"]).fillna({"n_chunks": 1})
        chunk_id = _assign_chunk_id("n_chunks")
        tile_ids = when(
            col("n_chunks") > 2, array(chunk_id, (chunk_id + 1) % col("n_chunks"))
        )
        ring_tiles = members.withColumn(
            "tile", explode(tile_ids.otherwise(array(lit(0))))
        )
        ring_components = connected_components(
            self._edges(ring_tiles.withColumn("component", col("node")))
        )

        is_large = col("n_chunks") > _COMPLETE_RING
        if chunk_counts.entries.filter(is_large).isEmpty():
            return ring_components
        large_groups = members.filter(is_large).join(ring_components, "node", "left")
        split_groups = self._in_split_groups(
            large_groups.withColumn("component", coalesce("component", "node"))
        )
        has_many_outliers = col("n_stray_chunks") > _MAX_OUTLIER_CHUNKS
        if (
            self.sieve
            and split_groups is not None
            and not split_groups.filter(has_many_outliers).isEmpty()
        ):
            prefiltered = self.sieve(
                materialize(split_groups.filter(has_many_outliers))
            )
            split_groups = self._in_split_groups(
                materialize(
                    split_groups.filter(~has_many_outliers).unionByName(prefiltered)
                )
            )
        return (
            ring_components
            if split_groups is None
            else connected_components(
                self._edges(_stray_tiles(split_groups)).union(ring_components)
            )
        )

    def _in_split_groups(self, members: DataFrame) -> DataFrame | None:
        """Return members of multi-component groups with the ``main`` component and chunk counts, or None if empty."""
        members = members.select("group", "node", "load", "component")
        component_loads = members.groupBy("group", "component").agg(
            F.sum("load").alias("load")
        )
        group_stats = component_loads.groupBy("group").agg(
            max_by("component", "load").alias("main"),
            ceil(F.sum("load") / self.chunk_load).alias("n_chunks"),
            ceil((F.sum("load") - F.max("load")) / self.chunk_load).alias(
                "n_stray_chunks"
            ),
        )
        group_stats = Lookup.measured(group_stats.filter("n_stray_chunks > 0"))
        return (
            None
            if group_stats.entries.isEmpty()
            else group_stats.attach(members, ["group"]).filter("main IS NOT NULL")
        )

    def _edges(self, tiles: DataFrame) -> DataFrame:
        build_predicate = self.test_for

        def find_spanning_edges(tile: pa.Table) -> pa.Table:
            components, labels = np.unique(
                tile["component"].to_numpy(), return_inverse=True
            )
            merged = _merge_labels(labels, build_predicate(tile))
            _, rows = np.unique(labels, return_index=True)
            rows = rows[merged[rows] != labels[rows]]
            return pa.table(
                {"left": components[labels[rows]], "right": components[merged[rows]]}
            )

        with_payloads = tiles.select("group", "tile", "node", "component").join(
            self.payloads, "node"
        )
        return with_payloads.groupBy("group", "tile").applyInArrow(
            find_spanning_edges, "left long, right long"
        )
