"""Prefix filtering: prune link candidates by their rarest shingles, without pairwise comparisons.

Shingles are ordered globally by ascending frequency. The first shingle shared by two linked sets precedes all their
other shared shingles, so it falls in a prefix of both, and in a shorter prefix of the smaller set (Xiao, Wang, Lin and
Yu, 2008). Texts that only share a long passage have unique shingles in their prefixes and are pruned. The filter has
no false negatives.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    explode,
    expr,
    row_number,
    xxhash64,
)

from fairlot.llm.batches import to_list_array, lengths_to_offsets, chunk_by_size
from fairlot.llm.shingles import Shingles
from fairlot.operators.keys import join_lookup
from fairlot.workspace import materialize, stage_as_parquet

_HASH_CHUNK_BYTES = 1 << 20


def _shingle_hashes(text: str, shingle_words: int) -> Column:
    @arrow_udf("array<long>")
    def hash_batch(texts: pa.Array) -> pa.Array:
        n_bytes = pc.binary_length(texts).to_numpy()
        chunks = (
            Shingles(texts[rows], shingle_words)
            for rows in chunk_by_size(n_bytes, _HASH_CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [
                to_list_array(
                    chunk.hashes().view(np.int64), lengths_to_offsets(chunk.counts)
                )
                for chunk in chunks
            ]
        )

    return array_distinct(hash_batch(text))


def filter_link_candidates(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the ``members`` that may link to a ``node`` in the same ``group`` but a different ``component``.

    Each node must belong to exactly one group, and its ``text`` in ``texts`` must contain at least one word.
    """
    shingle_sets = members.join(texts, "node").withColumn(
        "hashes", _shingle_hashes("text", shingle_words)
    )
    postings = shingle_sets.select(
        "node",
        "group",
        "component",
        F.size("hashes").alias("size"),
        explode("hashes").alias("hash"),
    )
    postings = stage_as_parquet(
        postings.select(
            "node", "component", "size", xxhash64("group", "hash").alias("shingle")
        )
    )
    with_counts = join_lookup(
        postings, postings.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )

    size = col("size").cast("long")
    suffix_length = (
        size
        + 1
        - row_number().over(Window.partitionBy("node").orderBy("count", "shingle"))
    )

    def is_in_prefix(min_overlap_ratio: Fraction) -> Column:
        return (
            suffix_length * min_overlap_ratio.denominator
            >= size * min_overlap_ratio.numerator
        )

    ranked = with_counts.withColumns(
        {
            "early": is_in_prefix(threshold),
            "leading": is_in_prefix(2 * threshold / (1 + threshold)),
        }
    )
    prefixes = materialize(
        ranked.filter("early AND count > 1").select(
            "shingle", "node", "component", "leading"
        )
    )
    spans_components = expr(
        "bool_or(leading) AND min(component) != max(component) AS bridges"
    )
    cross_component_shingles = (
        prefixes.groupBy("shingle").agg(spans_components).filter("bridges")
    )
    return members.join(
        join_lookup(prefixes, cross_component_shingles, ["shingle"]).filter("bridges"),
        "node",
        "left_semi",
    )
