"""Near-duplicate text detection with HyperMinHash.

1. Sketch each text without a shuffle. Identical texts collapse into one node, regardless of the number of copies.
2. Assign nodes that match on a band of compressed registers to the same LSH bucket.
3. Within each bucket, connect nodes into candidate clusters using collision-corrected Jaccard estimates.
4. Within each cluster, verify links against the full shingle sets. Only candidate texts are shuffled.

Buckets and clusters are processed in bounded tiles (see ``linking``), so their size is never capped. Large clusters
of similar but unlinked texts are pruned by ``prefix_filter`` to avoid an all-pairs comparison.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from fairlot.llm.batches import to_binary_array, from_binary_array, chunk_by_size
from fairlot.llm.columns import digest, pack_columns, unpack_columns
from fairlot.llm.hyperminhash import (
    N_BUCKETS,
    REGISTER,
    band_keys,
    estimate_jaccard,
    jaccard_estimate_cutoff,
    sketch,
)
from fairlot.llm.linking import Linker, LinkPredicate
from fairlot.llm.prefix_filter import filter_link_candidates
from fairlot.llm.shingles import ShingleSets
from fairlot.operators.keys import Lookup, join_lookup
from fairlot.workspace import materialize, stage_as_parquet

# Per-task memory limits: a task holds one chunk of text while sketching, and two of sketches or text while comparing.
SKETCH_CHUNK_BYTES = 1 << 20
CHUNK_SKETCHES = 2048
CHUNK_BYTES = 4 << 20


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row of ``docs``.

    Documents are linked if the Jaccard similarity of their word shingle sets is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if the row has that id.

    Texts that are null or contain no words have no shingles and are never linked. Long texts are not truncated.
    Each row is evaluated on its own text, so duplicate rows produce duplicate results. Null ids sort last: a row with
    a null id is kept only if all ids in its component are null. Other columns are ignored. Empty input returns no rows.
    """
    rows = _pack_with_digest(docs, doc_id, text)
    sketches = _build_sketches(rows, shingle_words, threshold)
    annotated = _find_duplicate_groups(rows, sketches, shingle_words, threshold).attach(
        sketches.drop("registers"), ["digest"]
    )
    component = coalesce("first_id", "id")
    is_kept = col("id").eqNullSafe(component)
    return annotated.select(
        col("id").alias(doc_id),
        "n_shingles",
        component.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per ``near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept, with ties broken arbitrarily. Rows without words are always kept.
    """
    rows = _pack_with_digest(docs, doc_id, text)
    sketches = _build_sketches(rows, shingle_words, threshold)
    join_keys = ["id", "digest"]
    annotated = _find_duplicate_groups(rows, sketches, shingle_words, threshold).attach(
        sketches.groupBy(join_keys).count(), ["digest"]
    )
    annotated = annotated.filter("is_first_text IS NOT NULL").withColumn(
        "stays", expr("is_first_text AND id <=> first_id")
    )
    # The lookup only needs rows to drop and retained rows that have exact duplicates. The latter are usually absent.
    duplicate_lookup = Lookup.measured(
        annotated.filter("NOT stays OR count > 1").select(*join_keys, "stays")
    )
    unique_docs = unpack_columns(
        duplicate_lookup.attach(rows, join_keys).filter("stays IS NULL")
    )
    repeated_keys = duplicate_lookup.entries.filter("stays")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        unpack_columns(
            join_lookup(rows, repeated_keys, join_keys)
            .filter("stays")
            .dropDuplicates(["digest"])
        )
    )


def _pack_with_digest(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return pack_columns(docs, id=col(doc_id), text=col(text), digest=digest(col(text)))


def _sketch_column(text: str, shingle_words: int) -> Column:
    @arrow_udf("n_shingles long, registers binary")
    def sketch_batch(texts: pa.Array) -> pa.Array:
        n_bytes = pc.binary_length(texts).fill_null(0).to_numpy()
        chunks = [
            sketch(texts[rows], shingle_words)
            for rows in chunk_by_size(n_bytes + N_BUCKETS, SKETCH_CHUNK_BYTES)
        ]
        sizes, registers = map(np.concatenate, zip(*chunks, strict=True))
        registers = to_binary_array(
            registers.ravel(), np.arange(len(texts) + 1) * N_BUCKETS
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), registers], ["n_shingles", "registers"]
        )

    return sketch_batch(text)


def _build_sketches(rows: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    sketched = rows.withColumns(
        {
            "n_bytes": octet_length("text"),
            "sketch": _sketch_column("text", shingle_words),
        }
    )
    return stage_as_parquet(sketched.select("id", "digest", "n_bytes", "sketch.*"))


def _find_duplicate_groups(
    rows: DataFrame, sketches: DataFrame, shingle_words: int, threshold: float
) -> Lookup:
    """Map the ``digest`` of each exact or near duplicate to its component's ``first_id`` and an ``is_first_text`` flag."""
    sketch_aggs = (
        any_value(name).alias(name) for name in ("n_bytes", "n_shingles", "registers")
    )
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    nodes = by_digest.agg(F.min("id").alias("id"), count("*").alias("n"), *sketch_aggs)
    nodes = stage_as_parquet(nodes.withColumn("node", monotonically_increasing_id()))

    components = _verify_candidate_clusters(
        rows,
        nodes,
        _find_candidate_clusters(nodes, threshold),
        shingle_words,
        threshold,
    )
    duplicates = nodes.join(components, "node", "left").filter(
        "n > 1 OR component IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.select(
            "id", "digest", coalesce("component", "node").alias("component")
        )
    )
    representative = F.min(struct(isnull("id"), "id", "digest")).alias("first")
    duplicates = join_lookup(
        duplicates, duplicates.groupBy("component").agg(representative), ["component"]
    )
    duplicates = duplicates.selectExpr(
        "digest", "first.id AS first_id", "digest = first.digest AS is_first_text"
    )
    return Lookup.measured(duplicates)


def _find_candidate_clusters(nodes: DataFrame, threshold: float) -> DataFrame:
    banded = nodes.select(
        "node", explode(band_keys("registers", threshold)).alias("bucket")
    )
    # Key each bucket by a hash of its members, so the same set of nodes is compared once rather than once per band.
    buckets = banded.groupBy("bucket").agg(
        count("*").alias("n"), bit_xor(xxhash64("node")).alias("group")
    )
    candidate_buckets = Lookup.measured(buckets.filter("n > 1").drop("n"))
    members = candidate_buckets.attach(banded, ["bucket"]).filter(isnotnull("group"))
    members = members.select("group", "node", lit(1).alias("load")).distinct()
    cutoff = jaccard_estimate_cutoff(threshold)

    def make_predicate(tile: pa.Table) -> LinkPredicate:
        sizes = tile["n_shingles"].to_numpy()
        registers = from_binary_array(tile["registers"], REGISTER)[0].reshape(
            -1, N_BUCKETS
        )

        def is_candidate(row: int, others: np.ndarray) -> np.ndarray:
            mask = np.minimum(sizes[others], sizes[row]) + 1 > threshold * np.maximum(
                sizes[others], sizes[row]
            )
            others = others[mask]
            mask[mask] = (
                estimate_jaccard(
                    registers[row], sizes[row], registers[others], sizes[others]
                )
                >= cutoff
            )
            return mask

        return is_candidate

    linker = Linker(
        nodes.select("node", "n_shingles", "registers"), make_predicate, CHUNK_SKETCHES
    )
    return linker.components(materialize(members))


def _verify_candidate_clusters(
    rows: DataFrame,
    nodes: DataFrame,
    clusters: DataFrame,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    load = (col("n_bytes") + CHUNK_BYTES // CHUNK_SKETCHES).alias("load")
    members = clusters.join(nodes, "node").select(
        col("component").alias("group"), "node", load, "id", "digest"
    )
    members = materialize(members)
    joined = join_lookup(
        rows.drop("row"), members.select("id", "digest", "node"), ["id", "digest"]
    )
    texts = (
        joined.filter("node IS NOT NULL")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()

    def make_predicate(tile: pa.Table) -> LinkPredicate:
        shingles = ShingleSets(tile["text"].combine_chunks(), shingle_words)

        def meets_threshold(row: int, others: np.ndarray) -> np.ndarray:
            overlap = shingles.intersections(row, others)
            return denominator * overlap >= numerator * (
                shingles.sizes[row] + shingles.sizes[others] - overlap
            )

        return meets_threshold

    def apply_prefix_filter(candidates: DataFrame) -> DataFrame:
        return filter_link_candidates(
            candidates, texts, shingle_words, Fraction(numerator, denominator)
        )

    return Linker(texts, make_predicate, CHUNK_BYTES, apply_prefix_filter).components(
        members.select("group", "node", "load")
    )
