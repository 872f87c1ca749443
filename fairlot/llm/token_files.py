"""Store a tokenized corpus in shards that also serve as its index.

Each shard is a compressed Parquet file with a single row: the ids and lengths of consecutive documents, and the
bit planes of a wavelet matrix over their tokens. Spark's writer commits the files, so executor failures leave no
partial shards, and any file system supported by Spark can be used.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from fairlot.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    chunk_by_size,
    rebatch_by_size,
)
from fairlot.llm.vocabulary import TextEncoder, Vocabulary
from fairlot.llm.wavelet import WaveletMatrix
from fairlot.operators.keys import Lookup
from fairlot.operators.ordering import with_running_sums

_SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>"
_TOKENS_PER_BATCH = 1 << 20
# Per-document overhead in a shard, excluding the text.
_BYTES_PER_DOCUMENT = 16


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int = 0,
    shard_bytes: int = 24 << 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> "TokenFiles":
    """Tokenize each text in full, append ``end_id``, and write the documents in id order to a new ``folder``.

    A shard is closed once its text reaches ``shard_bytes``; documents are never split. A null or empty text is
    encoded as ``end_id`` only. Null ids sort first. Rows with duplicate ids are all written, ordered by text hash.
    Other columns are ignored, and empty input produces an empty corpus.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("the end id must be an int that is not negative")
    max_token_id = max(vocabulary.highest_id(), end_id, 1)
    # Workers retain broadcast values across tasks, so each worker can reuse its encoder and the encoder's word cache.
    encoder_cache = docs.sparkSession.sparkContext.broadcast([])

    def get_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _BYTES_PER_DOCUMENT
        )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_size(batches, get_row_sizes, shard_bytes):
            if not encoder_cache.value:
                encoder_cache.value.append(TextEncoder(vocabulary))
            ids, offsets = encoder_cache.value[0].encode(rows["text"])
            ids = np.insert(
                ids.astype(np.min_scalar_type(max_token_id), copy=False),
                offsets[1:],
                end_id,
            )
            planes = WaveletMatrix.build(ids, max_token_id.bit_length()).planes
            list_columns = {
                "doc_ids": rows["id"].combine_chunks(),
                "lengths": pa.array(np.diff(offsets) + 1, pa.int64()),
                "planes": pa.array([plane.words.tobytes() for plane in planes]),
            }
            list_columns = {
                name: to_list_array(values, np.array([0, len(values)]))
                for name, values in list_columns.items()
            }
            yield pa.record_batch(
                {
                    "shard": [rows["place"][0].as_py()],
                    "n_tokens": [len(ids)],
                    **list_columns,
                }
            )

    rows = docs.select(col(doc_id).cast("long").alias("id"), col(text).alias("text"))
    # Use the input partition as the last key so that heavily duplicated rows spread across range partitions.
    rows = rows.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
    sorted_rows = rows.repartitionByRange("id", "tie", "origin").sortWithinPartitions(
        "id", "tie"
    )
    indexed_rows = sorted_rows.select(
        "id", "text", monotonically_increasing_id().alias("place")
    )
    indexed_rows.mapInArrow(build_shards, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    ).parquet(folder, compression="zstd")
    return TokenFiles(docs.sparkSession, folder)


@dataclass(frozen=True)
class _Shard:
    """An in-memory shard. ``start`` is its global token offset; ``offsets`` are its shard-local document boundaries."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> Self:
        tokens = WaveletMatrix(row["planes"].as_py(), row["n_tokens"].as_py())
        return cls(
            row["start"].as_py(),
            row["doc_ids"].values,
            lengths_to_offsets(row["lengths"].values.to_numpy()),
            tokens,
        )

    def described(self, positions: np.ndarray, ids: np.ndarray) -> dict:
        """Return the corpus position, token id, document id and in-document offset for shard-local ``positions``."""
        doc_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return {
            "position": self.start + positions,
            "token_id": ids.astype(np.int32),
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.offsets[doc_indices],
        }


class TokenFiles:
    """Reader for a corpus written by ``write_token_files``. Token positions are zero-based and span all documents."""

    _TOKENS = "position long, token_id int, doc_id long, offset long"

    def __init__(self, spark: SparkSession, folder: str):
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(folder)
        end_offsets = with_running_sums(
            shards.select("shard", "n_tokens"), [], ["shard"], {"end": "n_tokens"}
        )
        start_offsets = Lookup.measured(
            end_offsets.selectExpr("shard", "end - n_tokens AS start")
        )
        self._shards = shards.join(start_offsets.hinted(), "shard")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids``, including the end token.

        ``ids`` is binary: little-endian unsigned 32-bit integers, the layout that training data loaders memory-map.
        """

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            ids = shard.tokens.decode()
            lengths = np.diff(shard.offsets)
            for doc_slice in chunk_by_size(lengths, _TOKENS_PER_BATCH):
                batch_ids = ids[
                    shard.offsets[doc_slice.start] : shard.offsets[doc_slice.stop]
                ].astype("<u4")
                yield {
                    "doc_id": shard.doc_ids[doc_slice],
                    "start": shard.start + shard.offsets[doc_slice],
                    "n_tokens": lengths[doc_slice],
                    "ids": to_binary_array(
                        batch_ids, lengths_to_offsets(lengths[doc_slice])
                    ),
                }

        return self._per_shard(
            self._shards,
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return ``position``, ``token_id``, ``doc_id`` and ``offset`` for each token in ``[start, stop)``."""

        def read_range(shard: _Shard) -> Iterator[dict]:
            end = min(stop - shard.start, shard.tokens.size)
            for batch_start in range(
                max(start - shard.start, 0), end, _TOKENS_PER_BATCH
            ):
                positions = np.arange(
                    batch_start, min(batch_start + _TOKENS_PER_BATCH, end)
                )
                yield shard.described(positions, shard.tokens.access(positions))

        overlapping_shards = self._shards.filter(
            (col("start") < stop) & (expr("start + n_tokens") > start)
        )
        return self._per_shard(overlapping_shards, read_range, self._TOKENS)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the occurrence count ``n`` of each requested ``token_id``, or no rows if the corpus is empty."""
        unique_ids = np.unique(np.array(token_ids, np.int32))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            yield {"token_id": unique_ids, "n": shard.tokens.count(unique_ids)}

        shard_counts = self._per_shard(
            self._shards, count_tokens, "token_id int, n long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every occurrence of a token, with the same schema as ``tokens_between``."""

        def locate_token(shard: _Shard) -> Iterator[dict]:
            positions = shard.tokens.locate(token_id)
            yield shard.described(positions, np.full(len(positions), token_id))

        return self._per_shard(self._shards, locate_token, self._TOKENS)

    @staticmethod
    def _per_shard(
        shards: DataFrame,
        process_shard: Callable[[_Shard], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from map(pa.record_batch, process_shard(_Shard.of(row)))

        return shards.mapInArrow(process_partition, schema)
