"""Predefined queries that run each corpus operator with its standard settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text) as ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, crc32, lit, sha2, size, when

from fairlot.llm import alignment, block_search, bpe, embedding_dedup, text_dedup
from fairlot.llm.columns import digest
from fairlot.llm.conversation_repair import REPORT_METRICS, repair_conversations
from fairlot.llm.licenses import scan_licenses
from fairlot.llm.line_dedup import drop_shared_lines
from fairlot.llm.mixing import mix_sources, temperature_weights
from fairlot.llm.spelling import ByteLevelTokenizer, SentencePieceTokenizer
from fairlot.llm.surrogates import replace_personal_data
from fairlot.llm.token_files import write_token_files
from fairlot.llm.toxicity import ToxicityModel
from fairlot.llm.transcripts import transcript_digests
from fairlot.llm.url_filter import ALLOW, BLOCK, filter_urls
from fairlot.llm.vocabulary import Vocabulary
from fairlot.operators.frames import explode_variants, combine_summaries
from fairlot.workspace import make_staging_path, repartition_if_small

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
# Weight each source by the square root of its size, which upsamples small sources without making the mix uniform.
SOURCE_WEIGHTS = temperature_weights(0.5)
URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)
SURROGATE_SECRET_CONFIG_KEY = "spark.fairlot.surrogates.secret"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across all cores if it is small."""
    return repartition_if_small(table(spark, data_dir, "documents"))


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load the vocabulary from the file resolved by ``get_tokenizer_path``."""
    return Vocabulary.from_file(get_tokenizer_path(name, folder))


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. The default is public: override it for any externally shared corpus."""
    return spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, "example key")


def held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to measure accuracy; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, excluding the holdout labels."""
    return ToxicityModel.fit(
        docs, table(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def round_trip_digests(
    docs: DataFrame, tokenizer: Vocabulary, keep_ids: bool = False
) -> DataFrame:
    """Encode and decode each text, returning ``doc_id``, ``n_tokens`` and SHA-256 digests of the ids and decoded text.

    If ``keep_ids`` is set, the ids are also returned as ``token_ids``.
    """
    ids_string = concat_ws(" ", col("ids").cast("array<string>"))
    token_cols = {
        "n_tokens": size("ids").cast("long"),
        "ids_sha256": sha2(ids_string, 256),
    }
    if keep_ids:
        token_cols["token_ids"] = col("ids")
    decoded = bpe.decode(
        bpe.encode(docs.select("doc_id", "text"), tokenizer).withColumns(token_cols),
        tokenizer,
    )
    return decoded.select(
        "doc_id", *token_cols, sha2("decoded", 256).alias("decoded_sha256")
    )


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the repair report for ``turns``, with the SHA-256 digest of each repaired transcript.

    Every ``conv_id`` in ``conversations`` also gets a row; those without turns get zero counts and an empty transcript.
    """
    repairs = repair_conversations(turns)
    report = combine_summaries(
        ["conv_id"],
        conversations.select("conv_id"),
        repairs.report,
        transcript_digests(repairs.turns),
    )
    report = report.fillna(dict.fromkeys(REPORT_METRICS, 0) | {"audit": ""})
    return report.withColumn(
        "repaired_sha256", coalesce("sha256", digest(lit("")))
    ).drop("sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "log_ratio"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding, quantizing to steps of 1/1024."""
    weights = block_search.quantize_vector(col("embedding"), 1024).alias("weights")
    vectors = table(spark, data_dir, "embeddings").select("vec_id", weights)
    return block_search.top_k(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on word bigrams."""
    return text_dedup.near_duplicates(
        documents(spark, data_dir), shingle_words=2, threshold=0.8
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus into a shuffled mixture of the same size with the target source proportions."""
    return mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license texts and notices in each document."""
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id", "license", "dice", "licenses"
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's start offset, length and checksum."""
    docs = table(spark, data_dir, "documents")
    files = write_token_files(
        docs, make_staging_path(spark, "tokens"), vocabulary(BYTE_TOKENIZER_FILE)
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return round_trip_digests(documents(spark, data_dir), vocabulary(WORD_TOKENIZER))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with PII pseudonymized, plus the number and kinds of entities replaced in each."""
    pseudonymized = replace_personal_data(
        documents(spark, data_dir), surrogate_key(spark)
    )
    return pseudonymized.select("doc_id", "text", "n_entities", "entity_kinds")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rules = spark.range(1, numPartitions=1).select(explode_variants(URL_RULES))
    return filter_urls(
        table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster embeddings at a cosine threshold of 0.9, adding the audited recall and ground-truth link count."""
    result = embedding_dedup.near_duplicates(
        table(spark, data_dir, "embeddings"), threshold=0.9
    )
    recall = lit(result.recall).cast("double")
    n_links = lit(result.n_audited_links).cast("long")
    return result.rows.withColumns(
        {"audited_recall": recall, "n_audited_links": n_links}
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and summarize the groups and link frequencies."""
    byte_tokenizer = ByteLevelTokenizer.from_file(
        get_tokenizer_path(BYTE_TOKENIZER_FILE)
    )
    sp_tokenizer = SentencePieceTokenizer.from_file(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links")
    aligned = alignment.align(
        documents(spark, data_dir),
        byte_tokenizer,
        sp_tokenizer,
        alignment.SAME_END,
        [*count_cols, "groups", "id_pairs"],
    )
    groups_sha256 = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    with_support = alignment.with_link_support(
        aligned.withColumn("groups_sha256", groups_sha256).drop("groups")
    )
    return with_support.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by five or more documents, returning line counts and a digest of each remaining text."""
    deduplicated = drop_shared_lines(
        documents(spark, data_dir).select("doc_id", "text"),
        min_documents=5,
        min_length=40,
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest(col("text")).alias("kept_sha256")
    )
