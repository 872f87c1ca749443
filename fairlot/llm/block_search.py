"""Exact top-k search by inner product with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each document is a vector of integer term weights, and documents with consecutive ids form blocks. For a given query,
summing each term's maximum contribution within a block gives an upper bound on that block's scores. Blocks are scored
using their forward index in descending order of upper bound, until the bound drops below the k-th best score.

Spark partitions the documents into shards and the queries into batches, both of bounded size, and searches every
(shard, batch) pair. The top k results of each pair are reduced further before the shuffle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    sequence,
    transform,
    when,
)

from fairlot.llm.batches import to_matrix, list_lengths
from fairlot.operators.ordering import top_per_group, with_row_number
from fairlot.workspace import materialize_with_metrics, get_shuffle_partitions

_LONG_LIMIT = 2**63
# Dtypes, fastest first, each with the magnitude below which it represents every integer exactly.
_EXACT_DTYPE_LIMITS = (
    (np.float32, 2**24),
    (np.float64, 2**53),
    (np.int64, _LONG_LIMIT),
    (object, math.inf),
)
_FIRST_ROUND_BLOCKS = 8


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null, non-finite or overflows a bigint."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < float(_LONG_LIMIT), floor(x)))


class BlockIndex:
    """Block-max index of one shard, storing each block's document weights and per-term maximum and minimum."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_size: int):
        # Pad the last block by repeating its last document, which leaves its bounds unchanged.
        slots = np.arange(-(-len(ids) // block_size) * block_size).reshape(
            -1, block_size
        )
        row_indices = np.argsort(ids)[np.minimum(slots, len(ids) - 1)]
        self._ids = ids[row_indices]
        self._real = slots < len(ids)
        self._forward = weights[row_indices]
        self._extremes = np.hstack(
            [self._forward.max(axis=1), self._forward.min(axis=1)]
        )

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` documents, and the number of blocks scored."""
        upper_bounds = self._extremes @ np.concatenate(
            [np.maximum(query, 0), np.minimum(query, 0)]
        )
        pending = np.argsort(-upper_bounds)
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        threshold, n_scored = 1 - _LONG_LIMIT, 0
        # Score blocks in rounds of increasing size to vectorize the work and avoid a per-block Python loop.
        while len(pending := pending[upper_bounds[pending] >= threshold]):
            round_size = _FIRST_ROUND_BLOCKS + 2 * n_scored
            blocks = pending[:round_size]
            pending = pending[round_size:]
            n_scored += len(blocks)
            round_scores = (
                self._forward[blocks].reshape(-1, len(query)) @ query
            ).reshape(len(blocks), -1)
            is_candidate = (
                self._real[blocks]
                & (self._ids[blocks] != exclude_id)
                & (round_scores >= threshold)
                & (round_scores < _LONG_LIMIT)
            )
            ids = np.append(ids, self._ids[blocks][is_candidate])
            scores = np.append(scores, round_scores[is_candidate].astype(np.int64))
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(top_indices) == k:
                threshold = int(scores[-1])
        return ids, scores, n_scored


def _select_exact_dtype(documents: np.ndarray, queries: np.ndarray) -> type:
    """Select a dtype in which no score or bound rounds or overflows, with a margin for rounding in this estimate."""
    max_weights = np.maximum(np.abs(documents.astype(float)).max(axis=0), 1)
    max_magnitude = (
        1.01 * (np.maximum(np.abs(queries.astype(float)), 1) @ max_weights).max()
    )
    return next(dtype for dtype, limit in _EXACT_DTYPE_LIMITS if max_magnitude < limit)


def _filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, int]:
    df = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("weights"),
    )
    df = df.filter("id IS NOT NULL AND NOT exists(weights, weight -> weight IS NULL)")
    df, metrics = materialize_with_metrics(
        df.groupBy("id").agg(F.max("weights").alias("weights")), n=count("*")
    )
    return df, metrics["n"]


def _explode_partition_ids(n_rows: int, partition_size: int) -> Column:
    return explode(sequence(lit(0), lit(max(n_rows - 1, 0) // partition_size)))


def _parts(df: DataFrame, partition_size: int, partition_col: str) -> DataFrame:
    numbered_df = with_row_number(df, [], ["id"], "position")
    return numbered_df.select(
        "id",
        "weights",
        expr(f"int((position - 1) div {partition_size})").alias(partition_col),
    )


def top_k(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    block_size: int = 8,
    shard_size: int = 16_384,
    batch_size: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "weights",
) -> DataFrame:
    """Return up to ``k`` top documents per query as ``query_id``, 1-based ``rank``, the document id and ``score``.

    Both inputs need an id and an integer vector; other columns are ignored. Ties are broken by the smaller id.
    Rows with a null id, vector or vector element are dropped. Duplicate ids are deduplicated to the greatest vector.
    Shorter vectors are zero-padded. Pairs whose score overflows a bigint are omitted.
    """
    if min(k, block_size, shard_size, batch_size) < 1:
        raise ValueError(
            "k and the sizes of blocks, shards and batches must be at least 1"
        )
    (documents, n_documents), (queries, n_queries) = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (documents, queries)
    )
    shards = _parts(documents, shard_size, "shard").withColumn(
        "batch", _explode_partition_ids(n_queries, batch_size)
    )
    batches = _parts(queries, batch_size, "batch").withColumn(
        "shard", _explode_partition_ids(n_documents, shard_size)
    )

    def search_shard(shard: pa.Table, batch: pa.Table) -> pa.Table:
        if not len(shard) or not len(batch):
            return pa.table(
                dict.fromkeys(("query_id", "id", "score"), np.empty(0, np.int64))
            )
        width = int(
            max(1, *(list_lengths(table["weights"]).max() for table in (shard, batch)))
        )
        doc_weights, query_weights = (
            to_matrix(table["weights"], width) for table in (shard, batch)
        )
        dtype = _select_exact_dtype(doc_weights, query_weights)
        query_ids = batch["id"].to_numpy()
        index = BlockIndex(
            shard["id"].to_numpy(), doc_weights.astype(dtype), block_size
        )
        pairs = zip(query_ids, query_weights.astype(dtype), strict=True)
        results = (
            index.search(query, k, query_id if exclude_self else None)
            for query_id, query in pairs
        )
        ids, scores, _ = zip(*results, strict=True)
        query_ids = np.repeat(query_ids, list(map(len, ids)))
        return pa.table(
            {
                "query_id": query_ids,
                "id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    # Each (shard, batch) pair is small but compute-heavy, so Spark must not coalesce partitions by size.
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    group_keys = ("shard", "batch")
    shards, batches = (
        df.repartition(n_partitions, *group_keys).groupBy(*group_keys)
        for df in (shards, batches)
    )
    candidates_df = shards.cogroup(batches).applyInArrow(
        search_shard, "query_id long, id long, score long"
    )
    ranked_df = top_per_group(
        candidates_df, ["query_id"], [desc("score"), "id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", col("id").alias(id_col), "score")
