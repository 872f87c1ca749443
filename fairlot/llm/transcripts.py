"""Fingerprint entire conversations for comparison and deduplication."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws
from pyspark.sql.pandas.types import to_arrow_schema

from fairlot.schemas import TEXT, make_schema

_DIGESTS_PER_BATCH = 10_000


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each conversation's ``role:text`` lines, ordered by ``turn`` and joined by line feeds.

    Hashing is order-sensitive, so lines are sorted and hashed incrementally; no full transcript is held in memory.
    """
    lines = turns.select(
        "conv_id", "turn", concat_ws(":", "role", "text").cast("binary").alias("line")
    )
    schema = make_schema(conv_id=lines.schema["conv_id"].dataType, sha256=TEXT)
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(conv_rows)[1])
            for _, line in conv_rows:
                digest.update(b"\n" + line)
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    sorted_lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return sorted_lines.drop("turn").mapInArrow(hash_partition, schema)
