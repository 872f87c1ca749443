"""Test the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from fairlot.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
)


def test_batches_of_long_texts_are_split_at_byte_limit(spark):
    @arrow_udf("long")
    def batch_bytes(words: pa.Array) -> pa.Array:
        return pa.array([words.nbytes] * len(words))

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts = session.range(3000, numPartitions=1).selectExpr(
        "array_repeat(concat('word', id), 500) AS words"
    )
    sizes = (
        texts.select(batch_bytes("words").alias("size")).toArrow()["size"].to_pylist()
    )
    assert len(sizes) == 3000
    assert BATCH_BYTES / 2 < max(sizes) < 1.1 * BATCH_BYTES


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
