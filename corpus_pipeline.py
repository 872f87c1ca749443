"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage's output is
checkpointed to shared storage and read back, so losing an executor recomputes at most part of one stage, and
``resume`` can restart an interrupted run after its last completed stage.

All stages process texts of any length without truncation and return an empty result for empty input. All but the last
preserve the input columns, passing extra columns through unchanged regardless of name; the last ignores them.
"""

import hashlib
import json
import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from fairlot.llm import queries
from fairlot.llm.columns import pack_columns, unpack_columns
from fairlot.llm.mixing import mix_sources
from fairlot.llm.surrogates import replace_personal_data
from fairlot.llm.text_dedup import drop_near_duplicates
from fairlot.sources import files
from fairlot.workspace import make_staging_path, repartition_if_small

log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Duplicates are either all kept or all dropped.
    """
    docs = repartition_if_small(docs)
    return queries.train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row (the smallest id) per group. Texts without words are kept."""
    return drop_near_duplicates(
        repartition_if_small(docs), shingle_words=5, threshold=0.8
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the affected rows. Other rows are unchanged."""
    masked_df = replace_personal_data(
        pack_columns(repartition_if_small(docs), text=col("text")),
        queries.surrogate_key(spark),
    )
    n_chars = when(col("n_entities") > 0, length("text")).otherwise(col("row.n_chars"))
    return unpack_columns(masked_df, text=col("text"), n_chars=n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share. Copies keep their id."""
    packed_df = pack_columns(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    # The text is in both the packed row and the working column; blank one copy to avoid shuffling it twice.
    packed_df = packed_df.withColumn("row", col("row").withField("text", lit("")))
    return unpack_columns(
        mix_sources(packed_df, queries.SOURCE_WEIGHTS), text=col("text")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and a digest of the decoded text for every row, including duplicates.

    Null text is treated as empty.
    """
    return queries.round_trip_digests(
        repartition_if_small(docs),
        queries.vocabulary(queries.WORD_TOKENIZER),
        keep_ids=True,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("personal_data", hide_personal_data),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    return resume(spark, sf_dir, make_staging_path(spark, "corpus"))


def resume(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run the pipeline, checkpointing each stage in the shared ``folder`` and reusing existing checkpoints.

    Checkpoints are committed atomically. One is reused as long as the input files and settings of its stage and all
    upstream stages are unchanged; stale checkpoints are not deleted. Use a new folder after changing the code.
    """
    docs = queries.table(spark, sf_dir, "documents")
    for (name, stage), fingerprint in zip(
        STAGES, _stage_fingerprints(spark, sf_dir), strict=True
    ):
        checkpoint_path = f"{folder}/{name}-{fingerprint}"
        if files.exists(spark, checkpoint_path):
            log.info("reusing %s", checkpoint_path)
        else:
            files.create_atomically(
                spark, checkpoint_path, stage(spark, docs, sf_dir).write.parquet
            )
        docs = spark.read.parquet(checkpoint_path)
    return docs


def _stage_fingerprints(spark: SparkSession, sf_dir: str) -> Iterator[str]:
    """Yield a hash per stage covering its external inputs and those of all upstream stages."""
    stage_inputs = {
        "toxicity": files.fingerprint_files(spark, f"{sf_dir}/labels.parquet"),
        "personal_data": queries.surrogate_key(spark),
        "bpe": queries.vocabulary(queries.WORD_TOKENIZER).definition,
    }
    fingerprint = files.fingerprint_files(spark, f"{sf_dir}/documents.parquet")
    for name, _ in STAGES:
        fingerprint = hashlib.sha256(
            json.dumps([fingerprint, name, stage_inputs.get(name)]).encode()
        ).hexdigest()[:16]
        yield fingerprint
