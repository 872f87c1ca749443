"""Tests for each stage of the corpus pipeline. The texts, insults and email address are synthetic."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error, when

import corpus_pipeline
from fairlot.llm import queries
from fairlot.operators import keys
from fairlot.schemas import INT, LONG, TEXT, make_schema
from fairlot.workspace import stage_as_parquet
from tests.llm.corpora import kept_clashes, sample_words, add_conflicting_columns
from tests.support import write_landing_file, records

DOCUMENTS = make_schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
LABELS = make_schema(doc_id=LONG, toxic=INT)


@pytest.fixture
def folder(tmp_path) -> str:
    """Write the input tables. IDs below 40 are toxic; IDs from 200 cover a near duplicate, an email and edge cases."""
    rng = random.Random(6)
    texts = {
        doc_id: " ".join(
            sample_words(rng, 90) + ["grumb", "w1", "grumb"] * (doc_id < 40)
        )
        for doc_id in range(200)
    }
    texts |= {
        200: f"{texts[50]} more",
        201: "write to jo@example.org",
        202: None,
        203: "",
        None: "no id",
    }
    texts[204] = " ".join(sample_words(rng, 40_000))
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": rng.choice(["a", "a", "b", None]),
            "n_chars": len(text or ""),
        }
        for doc_id, text in texts.items()
    ]
    write_landing_file(tmp_path / "documents.parquet", [*rows, rows[60]], DOCUMENTS)
    write_landing_file(
        tmp_path / "labels.parquet",
        [{"doc_id": doc_id, "toxic": int(doc_id < 40)} for doc_id in range(200)],
        LABELS,
    )
    return str(tmp_path)


def test_each_stage_output_with_broadcast_disabled(
    spark, folder, word_vocabulary, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 0)
    docs_df = add_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet"),
        "score",
        "n_entities",
        "copy_no",
    )
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage_as_parquet(run_stage(spark, docs_df, folder))
        stage_outputs.append(records(docs_df, "doc_id"))
    non_toxic, deduped, pseudonymized, mixed, tokenized = stage_outputs

    assert [row["doc_id"] for row in non_toxic] == [
        *sorted([60, *range(40, 205)]),
        None,
    ]
    assert [row["doc_id"] for row in deduped] == [
        *range(40, 200),
        *range(201, 205),
        None,
    ]
    assert [
        after["doc_id"]
        for before, after in zip(deduped, pseudonymized, strict=True)
        if before != after
    ] == [201]
    assert all(row in pseudonymized and kept_clashes(row) for row in mixed)
    assert len({row["doc_id"] for row in mixed}) < len(mixed)
    tokenizer = word_vocabulary.tokenizer()
    assert [(row["doc_id"], row["token_ids"]) for row in tokenized] == [
        (row["doc_id"], tokenizer.encode(row["text"] or "").ids) for row in mixed
    ]


@pytest.fixture
def started(monkeypatch) -> list[str]:
    """Record which stages start, replacing each with a stub that only appends its initial to the text."""
    stage_names = []

    def run_stub_stage(name, spark, docs_df, sf_dir):
        stage_names.append(name)
        return docs_df.withColumn("text", concat("text", lit(name[0])))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(run_stub_stage, name)) for name, _ in corpus_pipeline.STAGES],
    )
    return stage_names


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, started, monkeypatch
):
    def fail_in_task(spark, docs_df, sf_dir):
        return docs_df.withColumn(
            "text", when(col("doc_id") == 203, raise_error("stopped")).otherwise("half")
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:3], ("mixing", fail_in_task)],
        )
        corpus_pipeline.resume(spark, folder, f"{folder}/results")
    assert started == ["toxicity", "near_duplicates", "personal_data"]

    for _ in range(2):
        result_df = corpus_pipeline.resume(spark, folder, f"{folder}/results")
        assert started == [
            "toxicity",
            "near_duplicates",
            "personal_data",
            "mixing",
            "bpe",
        ]
        assert result_df.count() == 207
        assert result_df.filter("doc_id = 203").first()["text"] == "tnpmb"


def test_input_change_reruns_affected_and_downstream_stages(
    spark, folder, tmp_path, started, monkeypatch
):
    def resume_and_count_stages() -> int:
        started.clear()
        corpus_pipeline.resume(spark, folder, f"{folder}/results")
        return len(started)

    assert resume_and_count_stages() == 5
    monkeypatch.setattr(queries, "WORD_TOKENIZER", queries.BYTE_TOKENIZER_FILE)
    assert resume_and_count_stages() == 1
    monkeypatch.setattr(
        queries, "surrogate_key", lambda spark: "a key made up for this test"
    )
    assert resume_and_count_stages() == 3
    for table, schema in ("labels", LABELS), ("documents", DOCUMENTS):
        write_landing_file(tmp_path / f"{table}.parquet", [{"doc_id": 300}], schema)
        assert resume_and_count_stages() == 5


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_landing_file(tmp_path / "documents.parquet", [], DOCUMENTS)
    write_landing_file(tmp_path / "labels.parquet", [], LABELS)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "token_ids",
        "decoded_sha256",
    ]
    assert result_df.isEmpty()
