"""Tests for the built-in corpus queries on the sample tables, against SQL, the tokenizer and held-out labels."""

import hashlib
import re
import struct
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pytest

from fairlot.llm import queries, sql
from tests.support import assert_same_rows, records, read_stored_table


@pytest.fixture(scope="module")
def texts(small_data) -> list[str]:
    return [
        doc["text"]
        for doc in sorted(
            read_stored_table(small_data, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.top_inner_products, sql.TOP_INNER_PRODUCTS),
        (queries.near_duplicate_documents, sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.deduplicated_lines, sql.DEDUPLICATED_LINES),
    ],
    ids=["search", "duplicates", "urls", "lines"],
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    with duckdb.connect() as conn:
        for table in "documents", "embeddings", "pages":
            conn.execute(f"CREATE VIEW {table} AS FROM '{small_data}/{table}.parquet'")
        expected = conn.sql(statement).to_arrow_table().to_pylist()
    assert expected
    assert_same_rows(query(spark, small_data), expected)


def test_detects_toxicity_in_held_out_documents(spark, small_data, texts):
    scores = {
        row["doc_id"]: row
        for row in records(queries.toxicity_scores(spark, small_data))
    }
    assert len(scores) == len(texts)
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    held_out = [
        label
        for label in read_stored_table(small_data, "labels")
        if scores[label["doc_id"]]["held_out"]
    ]
    confusion_matrix = Counter(
        (label["toxic"], scores[label["doc_id"]]["predicted"]) for label in held_out
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.7 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_token_files_match_tokenizer_output(spark, small_data, texts, byte_vocabulary):
    sequences = [
        [*encoding.ids, 0]
        for encoding in byte_vocabulary.tokenizer().encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        tuple(row.values())[1:]
        for row in records(queries.token_file_digests(spark, small_data), "doc_id")
    ] == [
        (
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for start, token_ids in zip(
            accumulate(map(len, sequences), initial=0), sequences, strict=False
        )
    ]


def test_bpe_digests_match_tokenizer_round_trip(
    spark, small_data, texts, word_vocabulary
):
    tokenizer = word_vocabulary.tokenizer()

    def compute_digests(token_ids: list[int]) -> tuple:
        hash_inputs = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        return len(token_ids), *(
            hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs
        )

    expected = [
        compute_digests(encoding.ids)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        tuple(row.values())[1:]
        for row in records(queries.bpe_digests(spark, small_data), "doc_id")
    ] == expected


def test_replaces_pii_and_leaves_other_documents_unchanged(spark, small_data, texts):
    pii_pattern = re.compile(
        r"\w+@[\w.]+\w|\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|[\da-fA-F]{16,}|AKIA\w+"
    )
    rows = records(queries.documents_with_surrogates(spark, small_data), "doc_id")
    assert sum(bool(pii_pattern.search(text)) for text in texts) > 10
    for text, row in zip(texts, rows, strict=True):
        matches = pii_pattern.findall(text)
        assert (row["text"] != text) == bool(matches)
        assert not any(value in row["text"] for value in matches)


def test_detects_licenses_only_in_documents_with_notices(spark, small_data, texts):
    has_notice = [
        bool(re.search(r"(?i)licensed?\b|all\W+rights\W+reserved", text))
        for text in texts
    ]
    assert any(has_notice)
    assert [
        bool(row["license"])
        for row in records(queries.document_licenses(spark, small_data), "doc_id")
    ] == has_notice


def test_mixture_size_approximates_corpus_size(spark, small_data, texts):
    assert queries.mixed_documents(spark, small_data).count() == pytest.approx(
        len(texts), rel=0.1
    )


def test_deduplication_keeps_all_unrelated_embeddings(spark, small_data):
    rows = records(queries.near_duplicate_embeddings(spark, small_data))
    assert [(row["n_links"], row["kept"]) for row in rows] == [(0, True)] * len(
        read_stored_table(small_data, "embeddings")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.mixed_documents,
        queries.document_licenses,
        queries.documents_with_surrogates,
        queries.url_verdicts,
    ],
)
def test_query_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(
    spark, tiny_data, capsys, query
):
    query(spark, tiny_data).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
