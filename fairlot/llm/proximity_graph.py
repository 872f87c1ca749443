"""Flat proximity graph over one shard of unit vectors: robust pruning (Subramanya et al., 2019) and range search."""

import math

import numpy as np

# A candidate is pruned if it is closer to a selected neighbor than to the node by this factor.
ALPHA = 1.2
N_MEDOIDS = 8

_CANDIDATES_PER_EDGE = 2
_KMEANS_ITERATIONS = 5
_PROBE_PAIRS = 4096
_CELLS_PER_CHUNK = 1 << 22


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two to near unit length: lossless and safe to square."""
    vectors = vectors.astype(np.float64, copy=False)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return L2-normalized float32 vectors for approximate search. Zero vectors stay zero."""
    vectors = rescale_vectors(vectors)
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
    ).astype(np.float32)


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the float64 cosine similarity matrix between two sets of non-zero vectors."""
    left = rescale_vectors(left)
    right = rescale_vectors(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def find_nearest(
    unit_vectors: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` nearest ``candidates`` for each unit vector, nearest first."""
    results, k = [], min(k, len(candidates))
    for chunk in np.array_split(
        unit_vectors, len(unit_vectors) * len(candidates) // _CELLS_PER_CHUNK + 1
    ):
        distances = chunk @ -candidates.T
        top_k = (
            np.argpartition(distances, k - 1)[:, :k]
            if k > 1
            else distances.argmin(axis=1, keepdims=True)
        )
        results.append(
            np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(), 1
            )
        )
    return np.concatenate(results)


def fit_centroids(
    unit_vectors: np.ndarray, k: int, max_cosine: float = 1.0
) -> np.ndarray:
    """Fit up to ``k`` centroids by spherical k-means, using seeds with pairwise similarity below ``max_cosine``."""
    centroids = np.empty((k, unit_vectors.shape[1]), np.float32)
    n_seeds = 0
    for vector in unit_vectors:
        if n_seeds == k:
            break
        if not (centroids[:n_seeds] @ vector >= max_cosine).any():
            centroids[n_seeds], n_seeds = vector, n_seeds + 1
    centroids = centroids[:n_seeds]
    for _ in range(_KMEANS_ITERATIONS):
        cluster_ids = find_nearest(unit_vectors, centroids, 1)[:, 0]
        order = np.argsort(cluster_ids)
        centroids = to_unit_vectors(
            np.add.reduceat(
                unit_vectors[order],
                np.flatnonzero(np.diff(cluster_ids[order], prepend=-1)),
            )
        )
    return centroids


def estimate_required_overlap(
    unit_vectors: np.ndarray, centroids: np.ndarray, cosine: float, target_recall: float
) -> int:
    """Estimate how many nearest ``centroids`` to assign each vector to in order to reach ``target_recall``.

    Recall is the fraction of pairs with similarity ``cosine`` that share a centroid. Each probe pair is a sampled
    vector and a copy rotated toward another sample, so the perturbation follows the distribution of the data.
    """
    anchors, directions = unit_vectors[
        np.random.default_rng(0).integers(len(unit_vectors), size=(2, _PROBE_PAIRS))
    ]
    directions = to_unit_vectors(
        directions - np.einsum("nd,nd->n", directions, anchors)[:, None] * anchors
    )
    pairs = anchors, cosine * anchors + math.sqrt(1 - cosine**2) * directions
    shares_centroid, n_ranked = np.zeros(_PROBE_PAIRS, bool), 0
    for overlap in range(1, len(centroids)):
        if overlap > n_ranked:
            n_ranked = 16 * overlap
            left, right = (find_nearest(side, centroids, n_ranked) for side in pairs)
        for ranking, other_ranking in (left, right), (right, left):
            shares_centroid |= (
                ranking[:, [overlap - 1]] == other_ranking[:, :overlap]
            ).any(axis=1)
        if shares_centroid.mean() >= target_recall:
            return overlap
    return len(centroids)


def _robust_prune(
    node_vectors: np.ndarray, candidates: np.ndarray, eligible: np.ndarray, degree: int
) -> np.ndarray:
    """Return a mask of each node's selected candidates: nearest first, pruning those covered by a selected neighbor."""
    nodes = np.arange(len(node_vectors))
    distances = 1 - np.einsum("nd,ncd->nc", node_vectors, candidates)
    selected = np.zeros_like(eligible)
    for _ in range(degree):
        nearest = np.where(eligible, distances, np.inf).argmin(axis=1)
        selected[nodes, nearest] |= eligible[nodes, nearest]
        eligible[nodes, nearest] = False
        eligible &= (
            ALPHA**2
            * (1 - np.einsum("nd,ncd->nc", candidates[nodes, nearest], candidates))
            > distances
        )
    return selected


def build_edges(unit_vectors: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Build up to ``degree`` outgoing edges per node, as source and target index arrays sorted by source.

    Candidates are a node's nearest neighbors, plus random nodes that can provide long-range edges.
    """
    nodes = np.arange(len(unit_vectors))
    random_nodes = np.random.default_rng(0).integers(
        len(unit_vectors), size=(len(unit_vectors), degree)
    )
    candidates = np.hstack(
        [
            find_nearest(unit_vectors, unit_vectors, _CANDIDATES_PER_EDGE * degree + 1),
            random_nodes,
        ]
    )
    chunks = np.array_split(
        nodes, candidates.size * unit_vectors.shape[1] // _CELLS_PER_CHUNK + 1
    )
    selected = [
        _robust_prune(
            unit_vectors[chunk],
            unit_vectors[candidates[chunk]],
            candidates[chunk] != chunk[:, None],
            degree,
        )
        for chunk in chunks
    ]
    sources, candidate_indices = np.nonzero(np.concatenate(selected))
    return sources, candidates[sources, candidate_indices]


class Graph:
    """Proximity graph over unit vectors. Edges must be sorted by source."""

    def __init__(
        self, unit_vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ):
        self._units = unit_vectors
        nodes = np.arange(len(unit_vectors))
        # Pad each adjacency list with the node itself, which a search has already visited when it reads the list.
        self._lists = np.repeat(
            nodes[:, None], np.bincount(sources).max(initial=1), axis=1
        )
        self._lists[
            sources, np.arange(len(sources)) - np.searchsorted(sources, sources)
        ] = targets
        self._medoids = np.unique(
            find_nearest(fit_centroids(unit_vectors, N_MEDOIDS), unit_vectors, 1)
        )

    def within(
        self, queries: np.ndarray | None, min_cosine: float, beam_width: int
    ) -> np.ndarray:
        """Run a range search and return a query-by-node mask of the pairs found with similarity >= ``min_cosine``.

        If ``queries`` is None, every node is a query and uses itself as an entry point in addition to the medoids.
        """
        nodes = np.arange(len(self._units))
        query_vectors = self._units if queries is None else queries
        entry_points = np.tile(self._medoids, (len(query_vectors), 1))
        hits = self._greedy(
            query_vectors,
            np.column_stack([entry_points, nodes]) if queries is None else entry_points,
            min_cosine,
            beam_width,
        )
        if queries is None:
            hits[nodes, nodes] = False
        self._expand(query_vectors, hits, min_cosine)
        return hits | hits.T if queries is None else hits

    def _greedy(
        self,
        queries: np.ndarray,
        frontier: np.ndarray,
        min_cosine: float,
        beam_width: int,
    ) -> np.ndarray:
        """Run a batched beam search, expanding the best unexpanded node in each query's beam until none remain."""
        visited, hits = np.zeros((2, len(queries), len(self._units)), bool)
        active = np.arange(len(queries))
        beam_nodes, beam_scores = np.zeros((len(queries), beam_width), int), np.full(
            (len(queries), beam_width), -np.inf, np.float32
        )
        unexpanded = np.zeros(beam_nodes.shape, bool)
        while len(active):
            unvisited = ~visited[active[:, None], frontier]
            query_ids = active[np.nonzero(unvisited)[0]]
            node_ids = frontier[unvisited]
            scores = np.full(frontier.shape, -np.inf, np.float32)
            scores[unvisited] = np.einsum(
                "nd,nd->n", queries[query_ids], self._units[node_ids]
            )
            visited[query_ids, node_ids], hits[query_ids, node_ids] = (
                True,
                scores[unvisited] >= min_cosine,
            )

            merged = [
                np.hstack(pair)
                for pair in (
                    (beam_nodes, frontier),
                    (beam_scores, scores),
                    (unexpanded, unvisited),
                )
            ]
            rows, top_k = (
                np.arange(len(active)),
                np.argpartition(-merged[1], beam_width - 1)[:, :beam_width],
            )
            beam_nodes, beam_scores, unexpanded = (
                values[rows[:, None], top_k] for values in merged
            )
            best = np.where(unexpanded, beam_scores, -np.inf).argmax(axis=1)
            still_active, unexpanded[rows, best] = unexpanded[rows, best], False
            frontier = self._lists[beam_nodes[rows, best][still_active]]
            active, beam_nodes, beam_scores, unexpanded = (
                values[still_active]
                for values in (active, beam_nodes, beam_scores, unexpanded)
            )
        return hits

    def _expand(self, queries: np.ndarray, hits: np.ndarray, min_cosine: float) -> None:
        """Extend ``hits`` in place by breadth-first search over matching nodes, with undirected edges and no beam."""
        active = np.flatnonzero(hits.any(axis=1))
        if not len(active):
            return
        adjacency = np.zeros((len(self._units),) * 2, np.float32)
        nodes = np.arange(len(self._units))[:, None]
        adjacency[nodes, self._lists] = adjacency[self._lists, nodes] = 1
        frontier = hits[active]
        while len(active):
            frontier = (frontier.astype(np.float32) @ adjacency > 0) & ~hits[active]
            reached = np.flatnonzero(frontier.any(axis=0))
            frontier[:, reached] &= (
                queries[active] @ self._units[reached].T >= min_cosine
            )
            hits[active] |= frontier
            active = active[frontier.any(axis=1)]
            frontier = frontier[frontier.any(axis=1)]
