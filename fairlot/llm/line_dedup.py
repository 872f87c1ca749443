"""Line-level deduplication of boilerplate shared across documents, such as menus, footers and cookie notices.

Lines are exploded, normalized and hashed, so only hashes and positions are shuffled to compute document frequencies.
A single join then attaches the positions to drop to each text, which is rebuilt from its remaining lines in order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from fairlot.functions.binding import let
from fairlot.llm.columns import (
    ascii_lower,
    ascii_trim,
    pack_columns,
    short_digest,
    unpack_columns,
)
from fairlot.operators.keys import join_lookup
from fairlot.workspace import stage_as_parquet

# The text hash distinguishes rows with the same id.
_ROW_KEY = ["doc_id", "text_hash"]


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove lines of at least ``min_length`` characters that appear in at least ``min_documents`` documents.

    Lines are split on line feeds and compared ignoring surrounding whitespace and ASCII case. Of the documents that
    contain a shared line, the one with the largest ``doc_id`` keeps all its copies, so no line disappears from the
    corpus. Returns every row with its deduplicated ``text``, its original line count ``n_lines``, and ``n_dropped``.

    A null or empty text counts as one empty line and is left unchanged. Texts are never truncated. Rows with the same
    id count as one document, duplicate rows get the same result, and a null id sorts lowest. Other columns pass
    through unless they share a name with an output column. Empty input produces empty output.
    """
    if min_documents < 2 or min_length < 1:
        raise ValueError("a shared line needs at least 2 documents and 1 character")
    packed = pack_columns(docs, doc_id=col("doc_id"), text_hash=xxhash64("text"))
    packed = join_lookup(
        packed,
        _find_positions_to_drop(
            stage_as_parquet(_explode_line_hashes(packed, min_length)), min_documents
        ),
        _ROW_KEY,
    )
    dropped_positions = col("lost")

    def rebuild_text(lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(lines) - 1), dropped_positions
        )
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    return unpack_columns(
        packed,
        text=when(dropped_positions.isNull(), col("row.text")).otherwise(
            let(_split_lines(), rebuild_text)
        ),
        n_lines=size(_split_lines()).cast("long"),
        n_dropped=coalesce(array_size(dropped_positions), lit(0)).cast("long"),
    )


def _split_lines() -> Column:
    return split(coalesce("row.text", lit("")), "\n")


def _explode_line_hashes(packed: DataFrame, min_length: int) -> DataFrame:
    """Return the ``position`` and ``line_hash`` of every line with at least ``min_length`` characters once trimmed."""
    lines = packed.select(
        *_ROW_KEY, posexplode(_split_lines()).alias("position", "line")
    )
    line = col("line")
    # For ASCII-only lines, Spark's built-in lower() gives the same result and is many times faster.
    lowercased = when(length(line) == octet_length(line), lower(line)).otherwise(
        ascii_lower(line)
    )
    eligible_lines = lines.withColumn("line", ascii_trim(line)).filter(
        length(line) >= min_length
    )
    return eligible_lines.select(
        *_ROW_KEY, "position", short_digest(lowercased).alias("line_hash")
    )


def _find_positions_to_drop(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Collect each row's positions to drop, if any, as ``lost``. Both counting steps combine hot keys map-side."""
    docs_by_line = (
        occurrences.select("line_hash", "doc_id").distinct().groupBy("line_hash")
    )
    line_stats = docs_by_line.agg(
        count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
    )
    joined = join_lookup(
        occurrences,
        line_stats.filter(col("n_documents") >= min_documents),
        ["line_hash"],
    )
    dropped = joined.filter(
        "n_documents IS NOT NULL AND doc_id IS DISTINCT FROM keeper"
    )
    return dropped.groupBy(_ROW_KEY).agg(collect_set("position").alias("lost"))
