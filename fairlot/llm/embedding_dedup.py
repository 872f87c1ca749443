"""Near-duplicate embedding detection using range search over a flat proximity graph with robust pruning.

1. Identical vectors are deduplicated into one weighted node. Each node is assigned to the clusters of its nearest
   centroids, with enough overlap that synthetic probe pairs at the threshold share a cluster.
   Clusters spanning many shards are re-clustered independently, and all are split into shards of bounded size.
2. A pruned graph is built per shard, and each node's neighbour lists are merged across shards. Edges only guide the
   search, so they are computed from half-precision unit vectors, which are cheap to shuffle.
3. Each node greedily searches its clusters' shards, starting at their medoids and expanding all nodes in range.
   Candidates are verified in double precision. A pair counts only in the first cluster its endpoints share, so a
   task returns one count and one edge per node instead of all pairs.
4. Recall is audited against brute force, separately for nodes with few links and for nodes in large groups, which
   would otherwise mask the former's missed links. If either is too low, the search is retried with double the
   overlap and beam width.

A dense group (the ``crowd`` column) is a set of nodes, larger than a shard, within half the threshold angle of one
centroid. By the triangle inequality all its members are linked, so those links are counted by summing weights
rather than by searching.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from fairlot.llm.batches import (
    to_binary_array,
    to_list_array,
    to_matrix,
    from_binary_array,
    list_lengths,
    lengths_to_offsets,
)
from fairlot.llm.components import connected_components, min_reachable_nodes
from fairlot.llm.proximity_graph import (
    Graph,
    build_edges,
    fit_centroids,
    pairwise_cosine_similarity,
    to_unit_vectors,
    find_nearest,
    estimate_required_overlap,
)
from fairlot.llm.recall_audit import ROUNDING_TOLERANCE, RecallAudit
from fairlot.operators.keys import Lookup, join_lookup
from fairlot.workspace import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

_LOG = logging.getLogger(__name__)
_NO_DENSE_GROUP = -1
_LINKS_SCHEMA = "node long, n_links long, peer long"
# Split a cluster once doing so reduces the number of shards its members search by this factor.
_MIN_SPLIT_GAIN = 4


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building and searching the graph.

    Up to ``max_clusters`` centroids are fitted on up to ``sample_size`` vectors; all vectors are indexed. The same
    limits apply when a cluster is split, so the index can hold up to ``max_clusters`` squared subclusters.
    ``overlap`` is the minimum number of clusters per vector. The recall audit compares ``audit_size`` vectors with
    all others. While it has too few links, its sample grows up to the larger of ``wide_audit_size`` and the fraction
    ``audit_share`` of all vectors.
    """

    shard_size: int = 2048
    overlap: int = 3
    degree: int = 16
    beam: int = 16
    max_clusters: int = 16_384
    sample_size: int = 50_000
    audit_size: int = 2048
    min_recall: float = 0.95
    wide_audit_size: int = 32_768
    audit_share: float = 0.05

    def overlap_for(
        self, unit_vectors: np.ndarray, centroids: np.ndarray, threshold: float
    ) -> int:
        """Return the overlap at which clustering separates at most ``(1 - min_recall) / 2`` of pairs at the threshold."""
        return max(
            self.overlap,
            estimate_required_overlap(
                unit_vectors, centroids, threshold, (1 + self.min_recall) / 2
            ),
        )


@dataclass(frozen=True)
class EmbeddingDuplicates:
    """The result ``rows`` and their recall: the mean fraction of true links found per audited vector.

    ``recall`` is the lower of two means, over vectors with few links and over vectors in large groups. It is based
    on ``n_audited_links`` true links between distinct vectors, and is None only if there are none.
    """

    rows: DataFrame
    recall: float | None
    n_audited_links: int


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: GraphSettings | None = None,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> EmbeddingDuplicates:
    """Find near-duplicates, returning the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows are linked if the search finds a cosine similarity of at least ``threshold``; there are no false positives.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if that is the row's own id.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never linked. Shorter
    vectors are zero-padded and long ones are never truncated. Duplicate rows are linked to each other. A null id is
    never the smallest: such a row is kept only if all ids in its component are null. Other columns are ignored.
    Empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    df = embeddings.select(col(vec_id).alias("id"), col(vector).alias("vector"))
    # Single-precision vectors are shuffled as is; tasks upcast them losslessly.
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    is_valid = expr(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    df = df.withColumn(
        "key",
        when(is_valid, expr("struct(xxhash64(vector) AS a, xxhash64(1, vector) AS b)")),
    )
    agg_exprs = (
        F.min("id").alias("id"),
        count("*").alias("weight"),
        any_value("vector").alias("vector"),
    )
    nodes = df.filter("key IS NOT NULL").groupBy("key").agg(*agg_exprs)
    nodes, metrics = materialize_with_metrics(
        nodes.withColumn("node", monotonically_increasing_id()), n=count("*")
    )

    links, recall, n_audited_links = _find_and_audit_links(
        nodes, metrics["n"], threshold, settings or GraphSettings()
    )
    components = connected_components(
        links.select("node", "peer").toDF("left", "right")
    )
    linked_nodes = (
        nodes.drop("vector")
        .join(_sum_links_per_node(links), "node", "left")
        .join(components, "node", "left")
    )
    linked_nodes = linked_nodes.selectExpr(
        "key",
        "id",
        "weight - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(component, node) AS component",
    )
    linked_nodes = materialize(linked_nodes.filter("n_links > 0"))
    linked_nodes = join_lookup(
        linked_nodes,
        linked_nodes.groupBy("component").agg(F.min("id").alias("first_id")),
        ["component"],
    )

    component_id = coalesce("first_id", "id")
    result = join_lookup(
        df.drop("vector"), linked_nodes.select("key", "n_links", "first_id"), ["key"]
    ).select(
        col("id").alias(vec_id),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )
    return EmbeddingDuplicates(result, recall, n_audited_links)


def _to_vector_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    return to_matrix(vectors, max(min_width, int(list_lengths(vectors).max())))


def _units(vectors: pa.Array | pa.ChunkedArray, centroids: np.ndarray) -> np.ndarray:
    return to_unit_vectors(_to_vector_matrix(vectors, centroids.shape[1]))[
        :, : centroids.shape[1]
    ]


def _sum_links_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _sample_nodes(nodes: DataFrame, n_nodes: int, size: int, hash_col: str) -> pa.Table:
    """Randomly sample nodes by lowest ``hash_col``. Pre-filtering sends the final task little over ``size`` rows."""
    candidates = nodes.filter(
        col(hash_col) / 2.0**64 + 0.5 <= (1.1 * size + 100) / n_nodes
    )
    return (
        candidates.orderBy(hash_col, "key")
        .limit(size)
        .select("node", "vector")
        .toArrow()
    )


def _find_and_audit_links(
    nodes: DataFrame, n_nodes: int, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float | None, int]:
    """Return link rows (``node``, partial ``n_links``, ``peer``), their recall and the number of true links audited."""
    if not n_nodes:
        return nodes.selectExpr("node", "weight AS n_links", "node AS peer"), None, 0
    # Target half a shard per cluster so that most clusters fit in one shard at the minimum overlap.
    n_clusters = min(
        math.ceil(2 * settings.overlap * n_nodes / settings.shard_size),
        settings.max_clusters,
    )
    n_sampled = min(max(64 * n_clusters, settings.audit_size), settings.sample_size)
    sample = _sample_nodes(nodes, n_nodes, n_sampled, "key.a")
    centroids = fit_centroids(
        to_unit_vectors(_to_vector_matrix(sample["vector"])), n_clusters, threshold
    )

    audit_nodes = nodes.select("node", "weight", "vector", col("key.b").alias("lot"))
    max_audit_size = max(
        settings.wide_audit_size, math.ceil(settings.audit_share * n_nodes)
    )
    # Sample on a different hash to avoid bias: training nodes lie closer to the centroids and miss fewer links.
    audit = RecallAudit.of(
        audit_nodes, n_nodes, threshold, settings.audit_size, max_audit_size
    )
    strata = (audit.sample(in_group, settings.audit_size) for in_group in (False, True))
    overlaps = [
        settings.overlap_for(_units(stratum, centroids), centroids, threshold)
        for stratum in strata
        if len(stratum)
    ]
    settings = replace(settings, overlap=max(overlaps, default=settings.overlap))
    while True:
        links = materialize(_find_links(nodes, centroids, threshold, settings))
        recall = audit.recall(_sum_links_per_node(links))
        meets_target = recall is None or recall >= settings.min_recall
        if meets_target or (
            settings.overlap >= len(centroids) and settings.beam >= settings.shard_size
        ):
            break
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    level = logging.INFO if meets_target else logging.WARNING
    recall_str = "unknown" if recall is None else f"{recall:.4f}"
    _LOG.log(
        level,
        "recall %s with overlap %d and beam %d",
        recall_str,
        settings.overlap,
        settings.beam,
    )
    return links, recall, audit.n_links


def _assign_clusters(
    nodes: DataFrame, centroids: np.ndarray, threshold: float, overlap: int
) -> DataFrame:
    """Add each node's nearest ``clusters``, setting ``core`` to the closest if within half the threshold angle."""
    half_angle_cos = math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE

    @arrow_udf("clusters array<int>, core int")
    def find_clusters(vectors: pa.Array) -> pa.Array:
        unit_vectors = _units(vectors, centroids)
        clusters = find_nearest(unit_vectors, centroids, overlap).astype(np.int32)
        core = pa.array(
            clusters[:, 0],
            mask=np.einsum("nd,nd->n", unit_vectors, centroids[clusters[:, 0]])
            < half_angle_cos,
        )
        cluster_lists = to_list_array(
            clusters.ravel(), np.arange(len(unit_vectors) + 1) * clusters.shape[1]
        )
        return pa.StructArray.from_arrays([cluster_lists, core], ["clusters", "core"])

    assigned = nodes.withColumn("place", find_clusters("vector"))
    return materialize(
        assigned.select(
            "node", col("key.a").alias("draw"), "weight", "vector", "place.*"
        )
    )


def _split_large_clusters(
    members: DataFrame, n_clusters: int, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Replace each oversized cluster in a member's ``clusters`` with its nearest subclusters.

    Every member searches every shard of its clusters, so this keeps the work per node stable when the input needs
    more centroids than one task can hold. Dense groups are not searched, so they do not count towards cluster size.
    """
    assignments = members.select(
        "node", "draw", "vector", "crowd", explode("clusters").alias("cluster")
    )
    is_ungrouped = col("crowd") == _NO_DENSE_GROUP
    sizes = assignments.groupBy("cluster").agg(
        count_if(is_ungrouped).alias("n_loose"), count("*").alias("n")
    )
    n_subclusters = ceil(2 * settings.overlap * col("n_loose") / settings.shard_size)
    large_clusters = sizes.filter(
        col("n_loose") > _MIN_SPLIT_GAIN * settings.overlap * settings.shard_size
    ).select(
        "cluster",
        "n_loose",
        least(n_subclusters, lit(settings.max_clusters)).alias("n_parts"),
        ceil(col("n") / settings.sample_size).alias("n_blocks"),
    )
    large_clusters, metrics = materialize_with_metrics(large_clusters, n=count("*"))
    if not metrics["n"]:
        return members
    _LOG.info("dividing %d of %d clusters", metrics["n"], n_clusters)

    def fit_subclusters(sample: pa.Table) -> pa.Table:
        unit_vectors = to_unit_vectors(
            _to_vector_matrix(sample.sort_by("draw")["vector"])
        )
        n_centroids = sample["n_parts"][0].as_py()
        centroids = fit_centroids(
            unit_vectors[: min(64 * n_centroids, settings.sample_size)],
            n_centroids,
            threshold,
        )
        overlap = settings.overlap_for(
            unit_vectors[-settings.audit_size :], centroids, threshold
        )
        centroid_lists = to_list_array(
            centroids.ravel(), np.arange(len(centroids) + 1) * centroids.shape[1]
        )
        subcluster_ids = (
            n_clusters
            + sample["cluster"][0].as_py() * settings.max_clusters
            + np.arange(len(centroids))
        )
        metadata = sample.select(["cluster", "n_blocks"])[: len(centroids)]
        metadata = metadata.append_column(
            "overlap", pa.array([overlap] * len(centroids))
        )
        return metadata.append_column("part", pa.array(subcluster_ids)).append_column(
            "centre", centroid_lists
        )

    def assign_subclusters(block: pa.Table, subclusters: pa.Table) -> pa.Table:
        if not (len(block) and len(subclusters)):
            return pa.table(
                {"node": block["node"], "cluster": block["cluster"].cast(pa.int64())}
            )
        subclusters = subclusters.sort_by("part")
        centroids = _to_vector_matrix(subclusters["centre"])
        unit_vectors = _units(block["vector"], centroids)
        nearest = subclusters["part"].to_numpy()[
            find_nearest(unit_vectors, centroids, subclusters["overlap"][0].as_py())
        ]
        return pa.table(
            {
                "node": np.repeat(block["node"].to_numpy(), nearest.shape[1]),
                "cluster": nearest.ravel(),
            }
        )

    # Safe to broadcast: there is at most one large cluster per centroid.
    unchanged = assignments.join(
        broadcast(large_clusters), "cluster", "left_anti"
    ).select("node", "cluster")
    to_reassign = assignments.join(broadcast(large_clusters), "cluster")
    # Sample extra nodes so that probe pairs are generated from nodes held out of centroid fitting.
    fraction = (
        least(64 * col("n_parts"), lit(settings.sample_size)) + settings.audit_size
    ) / col("n_loose")
    samples = _repartition_and_group(
        to_reassign.filter(is_ungrouped & (col("draw") / 2.0**64 + 0.5 <= fraction)),
        "cluster",
    )
    schema = "cluster int, n_blocks long, overlap long, part long, centre array<float>"
    subclusters = materialize(samples.applyInArrow(fit_subclusters, schema))
    subclusters = subclusters.selectExpr(
        "cluster",
        "explode(sequence(0, n_blocks - 1)) AS block",
        "overlap",
        "part",
        "centre",
    )
    blocks = to_reassign.selectExpr(
        "cluster", "pmod(draw, n_blocks) AS block", "node", "vector"
    )
    cogrouped = _repartition_and_group(blocks, "cluster", "block").cogroup(
        _repartition_and_group(subclusters, "cluster", "block")
    )
    assignments = unchanged.union(
        cogrouped.applyInArrow(assign_subclusters, "node long, cluster long")
    )
    cluster_lists = assignments.groupBy("node").agg(
        collect_list("cluster").alias("clusters")
    )
    return materialize(members.drop("clusters").join(cluster_lists, "node"))


def _find_links(
    nodes: DataFrame, centroids: np.ndarray, threshold: float, settings: GraphSettings
) -> DataFrame:
    assigned = _assign_clusters(nodes, centroids, threshold, settings.overlap)
    agg_exprs = (
        count("*").alias("n"),
        F.sum("weight").alias("total"),
        F.min("node").alias("peer"),
    )
    core_stats = assigned.filter("core IS NOT NULL").groupBy("core").agg(*agg_exprs)
    # Safe to broadcast: there is at most one dense group per centroid.
    dense_groups = broadcast(
        materialize(core_stats.filter(col("n") > settings.shard_size).drop("n"))
    )
    assigned = assigned.join(dense_groups, "core", "left")
    dense_links = assigned.filter("peer IS NOT NULL").selectExpr(
        "node", "total - weight AS n_links", "peer"
    )

    dense_group_id = (
        when(isnotnull("peer"), col("core")).otherwise(_NO_DENSE_GROUP).alias("crowd")
    )
    members = assigned.select(
        "node", "draw", "weight", "vector", "clusters", dense_group_id
    )
    members = _split_large_clusters(members, len(centroids), threshold, settings)
    shard_counts = members.select(
        explode("clusters").alias("cluster"), "crowd"
    ).groupBy("cluster", "crowd")
    shard_counts = Lookup.measured(
        shard_counts.agg(ceil(count("*") / settings.shard_size).alias("n_shards"))
    )
    neighbour_lists = _merge_neighbour_lists(
        _assign_shards(_with_fp16_unit_vectors(members), shard_counts), settings.degree
    )

    other_groups = shard_counts.hinted().toDF("cluster", "other_crowd", "n_shards")
    # Join the neighbour lists before replicating nodes to their shards, so that join shuffles each vector once.
    tiles = _assign_shards(members.join(neighbour_lists, "node"), shard_counts).join(
        other_groups, "cluster"
    )
    tiles = tiles.filter(f"crowd != other_crowd OR crowd = {_NO_DENSE_GROUP}")
    tiles = tiles.withColumn("part", expr("explode(sequence(0, n_shards - 1))"))
    other_shard = expr("shiftleft(bigint(other_crowd), 32) + part")
    tiles = tiles.withColumns(
        {
            "asking": least("shard", other_shard),
            "searched": greatest("shard", other_shard),
        }
    )
    tiles = tiles.withColumn(
        "neighbours", when(col("shard") == col("searched"), col("neighbours"))
    )
    tiles = tiles.drop("crowd", "other_crowd", "n_shards", "part")
    beam_width = settings.beam

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("draw"), threshold, beam_width)

    return (
        _repartition_and_group(tiles, "cluster", "asking", "searched")
        .applyInArrow(search, _LINKS_SCHEMA)
        .union(dense_links)
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, so Spark does not coalesce small but CPU-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _assign_shards(members: DataFrame, shard_counts: Lookup) -> DataFrame:
    """Explode members to one row per ``cluster`` and assign each a ``shard`` within that cluster."""
    assignments = shard_counts.attach(
        members.withColumn("cluster", explode("clusters")), ["cluster", "crowd"]
    )
    return assignments.withColumn(
        "shard", expr("shiftleft(bigint(crowd), 32) + pmod(draw, n_shards)")
    ).drop("n_shards")


def _with_fp16_unit_vectors(members: DataFrame) -> DataFrame:
    """Replace ``vector`` with ``direction``, its unit vector serialized as float16 bytes."""

    @arrow_udf("binary")
    def normalize_to_fp16(vectors: pa.Array) -> pa.Array:
        unit_vectors = to_unit_vectors(_to_vector_matrix(vectors)).astype(np.float16)
        lengths = list_lengths(vectors)
        return to_binary_array(
            unit_vectors[np.arange(unit_vectors.shape[1]) < lengths[:, None]],
            lengths_to_offsets(lengths),
        )

    return members.withColumn("direction", normalize_to_fp16("vector")).drop("vector")


def _merge_neighbour_lists(members: DataFrame, degree: int) -> DataFrame:
    """Return the ``neighbours`` of each ``node`` merged across its shards, with at most ``degree`` per shard."""

    def build_neighbour_lists(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        approx_vectors = _to_vector_matrix(
            to_list_array(*from_binary_array(shard["direction"], np.float16))
        )
        sources, targets = build_edges(to_unit_vectors(approx_vectors), degree)
        neighbours = to_list_array(
            shard["node"].to_numpy()[targets],
            np.searchsorted(sources, np.arange(len(shard) + 1)),
        )
        return pa.table({"node": shard["node"], "neighbours": neighbours})

    shards = _repartition_and_group(
        members.select("cluster", "shard", "node", "draw", "direction"),
        "cluster",
        "shard",
    )
    neighbour_lists = shards.applyInArrow(
        build_neighbour_lists, "node long, neighbours array<long>"
    )
    return neighbour_lists.groupBy("node").agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours")
    )


def _build_shard_subgraph(shard: pa.Table, unit_vectors: np.ndarray) -> Graph:
    """Return the subgraph of the merged graph induced by the shard's nodes."""
    sources = np.repeat(np.arange(len(shard)), list_lengths(shard["neighbours"]))
    targets = (
        pc.index_in(pc.list_flatten(shard["neighbours"]), shard["node"])
        .fill_null(-1)
        .to_numpy()
    )
    return Graph(unit_vectors, sources[targets >= 0], targets[targets >= 0])


def _share_earlier_cluster(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the (``left``, ``right``) row pairs that share a cluster with a lower id than the tile's."""
    clusters = _to_vector_matrix(tile["clusters"])
    # Pad shorter lists with the tile's own cluster, which is ignored below.
    clusters[
        np.arange(clusters.shape[1]) >= list_lengths(tile["clusters"])[:, None]
    ] = tile["cluster"][0].as_py()
    shares_cluster = np.zeros((len(left), len(right)), bool)
    for cluster in np.intersect1d(clusters[left], clusters[right]):
        if cluster < tile["cluster"][0].as_py():
            shares_cluster[
                np.ix_(
                    *((clusters[side] == cluster).any(axis=1) for side in (left, right))
                )
            ] = True
    return shares_cluster


def _search_tile(tile: pa.Table, threshold: float, beam_width: int) -> pa.Table:
    """Find the links in a tile, which pairs a query shard with a target shard (possibly the same one)."""
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    vectors = _to_vector_matrix(tile["vector"])
    unit_vectors = to_unit_vectors(vectors)
    shards = tile["shard"].to_numpy()
    query_idx, target_idx = (
        np.flatnonzero(shards == tile[shard_col][0].as_py())
        for shard_col in ("asking", "searched")
    )
    is_same_shard = len(target_idx) == len(tile)
    graph = _build_shard_subgraph(tile.take(target_idx), unit_vectors[target_idx])
    hits = graph.within(
        None if is_same_shard else unit_vectors[query_idx],
        threshold - ROUNDING_TOLERANCE,
        beam_width,
    )
    if is_same_shard:
        hits = np.triu(hits, 1)

    query_mask = hits.any(axis=1)
    target_mask = hits.any(axis=0)
    left = query_idx[query_mask]
    right = target_idx[target_mask]
    links = hits[np.ix_(query_mask, target_mask)] & (
        pairwise_cosine_similarity(vectors[left], vectors[right]) >= threshold
    )
    links &= ~_share_earlier_cluster(tile, left, right)
    n_links = np.zeros(len(tile), np.int64)
    n_links[left] += links @ weights[right]
    n_links[right] += weights[left] @ links
    endpoints = np.nonzero(links)
    peers = nodes[
        min_reachable_nodes(left[endpoints[0]], right[endpoints[1]], len(tile))
    ]
    return pa.table({"node": nodes, "n_links": n_links, "peer": peers}).filter(
        n_links > 0
    )
