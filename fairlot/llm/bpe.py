"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a lookup table of tokens.

1. Spark splits the texts into words. Each block of documents is dictionary-encoded and staged as a list of its
   distinct words plus a ``layout``, which maps every word position to an index (``slot``) in that list.
2. The tokenizer encodes each distinct word in the corpus once.
3. The block dictionaries are joined with the encoded words. The token ids are then grouped by block and expanded
   to the original word positions.

A word enters the join once per block regardless of its frequency, which avoids hot keys and limits the shuffles to
a small fraction of the corpus. The blocks and the word table are bucketed, so neither is shuffled.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, BinaryType

from fairlot.llm.batches import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    list_lengths,
    lengths_to_offsets,
    chunk_by_size,
    rebatch_by_size,
    limit_arrow_batch_size,
)
from fairlot.llm.columns import unpack_columns
from fairlot.llm.vocabulary import Vocabulary
from fairlot.operators.keys import Lookup
from fairlot.schemas import INT, TEXT, make_schema
from fairlot.workspace import (
    materialize,
    short_lived_shuffles,
    get_shuffle_partitions,
    stage_bucketed,
)

# Split only where Java and the tokenizer agree regardless of Unicode version: at spaces, at line breaks, and before
# this pattern (a period or comma after a Latin letter). The tokenizer handles any further splits within a word.
_TRAILING_PUNCTUATION_PATTERN = "[.,](?<=[a-zA-ZÀ-ÖØ-öø-ÿ].)"
# A sample text and the words Spark splits it into. A compatible tokenizer must encode both to the same ids.
_PRETOKENIZER_PROBE = (
    ["One,  two.\nIt's 42 cafés..."],
    ["One", ",", "", "two", ".", "It's", "42", "cafés", "..."],
)

_INT32_DTYPE = np.dtype("<i4")
_WORDS_PER_CALL = 512
_ROWS_PER_CHUNK = 1 << 18
# Per-row overhead far exceeds the cost of a lookup, so decoding joins this many consecutive ids per row.
_IDS_PER_ROW = 8


def split_into_words(text: str) -> Column:
    """Split a text into ordered words, treating null as empty. A single-character delimiter is by far the fastest."""
    normalized = regexp_replace(
        coalesce(text, lit("")), _TRAILING_PUNCTUATION_PATTERN, " $0"
    )
    for line_end in "\r\n":
        normalized = replace(normalized, lit(line_end), lit(" "))
    return split(normalized, " ")


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in ``words`` with its ``count`` and token ``ids``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = vocabulary.tokenizer()
        for batch in batches:
            id_arrays = []
            for chunk in batched(batch["word"].to_pylist(), _WORDS_PER_CALL):
                encoded = tokenizer.encode(
                    chunk, is_pretokenized=True, add_special_tokens=False
                )
                offsets = np.searchsorted(encoded.word_ids, np.arange(len(chunk) + 1))
                id_arrays.append(
                    to_list_array(np.array(encoded.ids, np.int32), offsets)
                )
            yield batch.append_column("ids", pa.concat_arrays(id_arrays))

    # Encoding is CPU-heavy on little data, so fix the partition count to stop Spark from coalescing by size.
    partitioned = words.select("word").repartition(
        get_shuffle_partitions(words.sparkSession), "word"
    )
    return (
        partitioned.groupBy("word")
        .count()
        .mapInArrow(encode_batches, "word string, count long, ids array<int>")
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = 48 << 20,
    text: str = "text",
) -> DataFrame:
    """Replace the text column with token ``ids``, equivalent to tokenizing each full text without special tokens.

    Raises ``ValueError`` unless the tokenizer drops whitespace and splits punctuation from letters. A task buffers
    ``block_bytes`` of words at a time, plus one document. Null, empty and blank texts produce no ids. Returns one
    row per input row, including duplicates, in no guaranteed order. All other columns are passed through; an
    existing ``ids`` column is overwritten.
    """
    tokenizer = vocabulary.tokenizer()
    full_text_ids, per_word_ids = (
        tokenizer.encode(probe, is_pretokenized=True, add_special_tokens=False).ids
        for probe in _PRETOKENIZER_PROBE
    )
    if full_text_ids != per_word_ids:
        raise ValueError(
            "this tokenizer does not encode words independently of their surroundings"
        )

    limit_arrow_batch_size(docs.sparkSession)
    packed = _pack_row(docs, text, split_into_words(text).alias("words"))
    blocks = stage_bucketed(_group_into_blocks(packed, block_bytes), "block")
    block_words = blocks.select("block", posexplode("words").alias("slot", "word"))
    with short_lived_shuffles(docs.sparkSession):
        word_table = stage_bucketed(encode_words(block_words, vocabulary), "word")
    # Words found in most blocks number at most twice the average block dictionary, so they need no shuffle.
    common_words = Lookup.measured(
        word_table.filter(col("count") > blocks.count() / 2)
    ).hinted()
    rare_words = block_words.join(common_words, "word", "left_anti").join(
        word_table.hint("shuffle_hash"), "word"
    )
    payloads = _pack_for_shuffle(
        block_words.join(common_words, "word")
        .union(rare_words)
        .select("block", "slot", "ids")
    )
    schema = make_schema(
        row=packed.schema["row"].dataType, ids=ArrayType(INT)
    ).toNullable()
    encoded = (
        blocks.drop("words")
        .groupBy("block")
        .cogroup(payloads.groupBy("block"))
        .applyInArrow(_assemble_documents, schema)
    )
    return _unpack_row(encoded, text, "ids")


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Replace the ids column with ``decoded``: the tokens, including special tokens, joined by spaces.

    This matches a tokenizer with no decoder; ``ValueError`` is raised if one is configured. Null and unknown ids
    are skipped, and a null or empty array decodes to an empty string. Returns one row per input row, including
    duplicates. All other columns are passed through; an existing ``decoded`` column is overwritten.
    """
    tokenizer = vocabulary.tokenizer()
    if tokenizer.decoder is not None:
        raise ValueError("this tokenizer does not decode by joining its pieces")
    token_to_id = tokenizer.get_vocab()
    tokens = pa.table(
        {
            "id": pa.array(token_to_id.values(), pa.int32()),
            "piece": pa.array(token_to_id.keys()),
        }
    )
    tokens = broadcast(materialize(encoded.sparkSession.createDataFrame(tokens)))

    packed = _pack_row(encoded, ids, coalesce(ids, array()).alias("ids"))
    offsets = range(_IDS_PER_ROW)
    starts = sequence(lit(0), size("ids"), lit(_IDS_PER_ROW))
    chunks = transform(
        starts,
        lambda start: struct(
            *(get("ids", start + i).alias(f"id_{i}") for i in offsets)
        ),
    )
    # Only a document's first chunk is zipped with its columns, which also marks the start of the document. The
    # vocabulary is broadcast, so chunks keep their partition and order and can be reassembled without a shuffle.
    joined = packed.select(
        inline(arrays_zip(array("row").alias("row"), chunks.alias("run")))
    ).select("row", "run.*")
    for i in offsets:
        joined = joined.join(
            tokens.toDF(f"id_{i}", f"piece_{i}"), f"id_{i}", "left"
        ).drop(f"id_{i}")
    joined = joined.select(
        "row", concat_ws(" ", *(f"piece_{i}" for i in offsets)).alias("pieces")
    )
    schema = make_schema(row=packed.schema["row"].dataType, decoded=TEXT).toNullable()
    return _unpack_row(joined.mapInArrow(_concat_by_document, schema), ids, "decoded")


def _pack_row(df: DataFrame, input_col: str, working_col: Column) -> DataFrame:
    """Select a ``row`` struct of all columns, with ``input_col`` replaced by a placeholder, plus ``working_col``."""
    return df.select(
        struct("*").withField(input_col, lit(False)).alias("row"), working_col
    )


def _unpack_row(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    df = unpack_columns(df, **{output_col: col(output_col)})
    return df if input_col == output_col else df.drop(input_col)


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Compress integers with zstd, first splitting them into byte planes so that small values compress well."""
    byte_planes = (
        numbers.astype(_INT32_DTYPE, copy=False)
        .view(np.uint8)
        .reshape(-1, _INT32_DTYPE.itemsize)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = pa.decompress(
        compressed[8:], int.from_bytes(compressed[:8]), "zstd", asbytes=True
    )
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(_INT32_DTYPE.itemsize, -1)
        .T.copy()
        .view(_INT32_DTYPE)
        .ravel()
    )


def _build_block(docs: pa.Table) -> pa.RecordBatch:
    words = pc.list_flatten(docs["words"]).dictionary_encode().combine_chunks()
    indices = words.indices.to_numpy()
    # Assign the lowest dictionary indices to the most frequent words.
    frequency_order = np.argsort(-np.bincount(indices), kind="stable")
    columns = {
        "rows": docs["row"].combine_chunks(),
        "n_words": pa.array(list_lengths(docs["words"])),
        "words": words.dictionary.take(frequency_order),
    }
    columns = {
        name: to_list_array(values, np.array([0, len(values)]))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {
            "layout": [
                _compress_ints(
                    np.argsort(frequency_order).astype(_INT32_DTYPE)[indices]
                )
            ],
            **columns,
        }
    )


def _group_into_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    def estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
        word_counts = list_lengths(batch["words"])
        return np.ceil(word_counts * (batch.nbytes / word_counts.sum()))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            _build_block, rebatch_by_size(batches, estimate_row_bytes, block_bytes)
        )
        # Release memory because this worker stays alive alongside those started by later stages.
        pa.default_memory_pool().release_unused()

    element_types = {"rows": df.schema["row"].dataType, "n_words": INT, "words": TEXT}
    schema = make_schema(
        layout=BinaryType(),
        **{name: ArrayType(dtype) for name, dtype in element_types.items()},
    )
    return df.mapInArrow(build_blocks, schema.toNullable()).withColumn(
        "block", monotonically_increasing_id()
    )


def _pack_for_shuffle(encoded_words: DataFrame) -> DataFrame:
    """Pack each task's encoded words into a few rows per block, which shuffles far less data than one row per word.

    A payload of ``n`` words contains their delta-encoded slots, then their token counts, then the token ids.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in rebatch_by_size(
            batches, lambda batch: list_lengths(batch["ids"]) + 1, _ROWS_PER_CHUNK
        ):
            words = words.sort_by([("block", "ascending"), ("slot", "ascending")])
            block_ids, word_counts = np.unique(
                words["block"].to_numpy(), return_counts=True
            )
            boundaries, token_counts = lengths_to_offsets(word_counts)[
                1:-1
            ], list_lengths(words["ids"])
            slot_deltas = (
                np.diff(slots, prepend=0)
                for slots in np.split(words["slot"].to_numpy(), boundaries)
            )
            ids = np.split(
                pc.list_flatten(words["ids"]).to_numpy(),
                lengths_to_offsets(token_counts)[boundaries],
            )
            payloads = map(
                np.concatenate,
                zip(slot_deltas, np.split(token_counts, boundaries), ids, strict=True),
            )
            yield pa.record_batch(
                {
                    "block": block_ids,
                    "n": word_counts,
                    "content": list(map(_compress_ints, payloads)),
                }
            )

    return encoded_words.mapInArrow(pack_batches, "block long, n long, content binary")


def _assemble_documents(block: pa.Table, parcels: pa.Table) -> pa.Table:
    """Rebuild each document's token ids from the block's layout and the packed payloads in ``parcels``."""
    unpacked = (
        np.split(_decompress_ints(payload["content"]), [payload["n"], 2 * payload["n"]])
        for payload in parcels.to_pylist()
    )
    slot_deltas, token_counts, token_ids = zip(*unpacked, strict=True)
    slots = np.concatenate([np.cumsum(deltas) for deltas in slot_deltas])
    ids_by_slot = to_binary_array(
        np.concatenate(token_ids), lengths_to_offsets(np.concatenate(token_counts))
    ).take(np.argsort(slots))

    doc_rows = block["rows"][0].values
    n_words = block["n_words"][0].values.to_numpy()
    layout = _decompress_ints(block["layout"][0].as_py())
    starts = lengths_to_offsets(n_words)
    batches = []
    for chunk in chunk_by_size(n_words, _ROWS_PER_CHUNK):
        ids, offsets = from_binary_array(
            ids_by_slot.take(layout[starts[chunk.start] : starts[chunk.stop]]),
            _INT32_DTYPE,
        )
        id_lists = to_list_array(ids, offsets[lengths_to_offsets(n_words[chunk])])
        batches.append(pa.record_batch({"row": doc_rows[chunk], "ids": id_lists}))
    return pa.Table.from_batches(batches)


def _to_decoded_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows, fragments = pa.concat_batches(batches).columns
    doc_starts = pc.indices_nonzero(rows.is_valid()).to_numpy().astype(np.int64)
    is_nonempty = pc.not_equal(fragments, "")
    offsets = lengths_to_offsets(is_nonempty.to_numpy(zero_copy_only=False))[
        np.append(doc_starts, len(rows))
    ]
    texts = pc.binary_join(to_list_array(fragments.filter(is_nonempty), offsets), " ")
    return pa.record_batch({"row": rows.take(doc_starts), "decoded": texts})


def _concat_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate fragments into one row per document. Buffer each batch's last document, as it may span batches."""
    pending = []
    for batch in batches:
        doc_starts = pc.indices_nonzero(batch["row"].is_valid())
        if len(doc_starts):
            last_start = doc_starts[-1].as_py()
            yield _to_decoded_batch([*pending, batch[:last_start]])
            pending, batch = [], batch[last_start:]
        pending.append(batch)
    if pending:
        yield _to_decoded_batch(pending)
