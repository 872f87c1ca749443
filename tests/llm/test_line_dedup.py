"""Tests for line deduplication against a pure-Python reference. All texts are synthetic."""

import random
import string
from collections import defaultdict

import pytest

from fairlot.llm.line_dedup import drop_shared_lines
from fairlot.operators import keys
from tests.llm.corpora import (
    documents,
    kept_clashes,
    sample_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column, records

FOOTER = "Subscribe to our newsletter for more stories"


def reference_line_dedup(
    ids: list, texts: list, min_documents: int = 5, min_length: int = 40
) -> list[dict]:
    def normalize(line: str) -> str:
        return line.encode().strip(string.whitespace.encode()).lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in zip(ids, texts, strict=True):
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line: str, doc_id: int | None) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_length
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids - {None})
        )

    rows = []
    for doc_id, text in zip(ids, texts, strict=True):
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(retained_lines)}
        rows.append(
            {"doc_id": doc_id, "text": text and "\n".join(retained_lines), **counts}
        )
    return rows


@pytest.mark.parametrize(
    "broadcast_bytes", [keys.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    line_pool = [
        " ".join(sample_words(rng, rng.randint(5, 14))) + rng.choice(["", " é", " 🏠"])
        for _ in range(150)
    ]

    def sample_line() -> str:
        body = line_pool[int(len(line_pool) ** rng.random()) - 1]
        return "".join(
            map(
                rng.choice,
                (["", " ", "\t\v", "\xa0"], [body, body.upper()], ["", "\r"]),
            )
        )

    texts = [
        "\n".join(sample_line() for _ in range(rng.randint(0, 9))) for _ in range(300)
    ] + [None, "", "\n\n"]
    ids = [rng.choice([i, i, i, 7, None]) for i in range(len(texts))]
    ids, texts = ids + ids[:20], texts + texts[:20]
    expected = reference_line_dedup(ids, texts)
    assert sum(row["n_dropped"] for row in expected) > 100
    assert_same_rows(drop_shared_lines(documents(spark, texts, ids)), expected)


def test_length_and_document_count_thresholds_are_inclusive(spark):
    min_length_line = "é" * 39 + "🏠"
    short_line = "ü" * 39
    texts = [
        f"{min_length_line}\n  {short_line}  \n{FOOTER if i else 'x'}\n{min_length_line}"
        for i in range(5)
    ]
    rows = records(drop_shared_lines(documents(spark, texts)), "doc_id")
    assert [row["n_dropped"] for row in rows] == [2, 2, 2, 2, 0]
    assert (rows[1]["text"], rows[4]["text"]) == (
        f"  {short_line}  \n{FOOTER}",
        texts[4],
    )


def test_document_frequency_ignores_repeated_lines_and_duplicate_rows(spark):
    docs_df = documents(spark, ["\n".join([FOOTER] * 9)] * 7, [1, 1, 1, 1, 2, 3, 4])
    assert collect_column(drop_shared_lines(docs_df), "n_dropped") == [0] * 7


def test_drops_shared_lines_throughout_long_document(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    texts = ["\n".join(f"{line}\n{FOOTER}" for line in unique_lines), FOOTER, FOOTER]
    assert collect_column(
        drop_shared_lines(documents(spark, texts), 3), "text", "doc_id"
    ) == ["\n".join(unique_lines), "", FOOTER]


def test_passthrough_columns_empty_input_and_invalid_threshold(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [f"{FOOTER}\nown"] * 2), "lost", "text_hash", "n_lines"
    )
    first, _ = records(drop_shared_lines(docs_df, 2), "doc_id")
    assert kept_clashes(first)
    assert (first["lost"], first["text_hash"], first["n_lines"], first["text"]) == (
        "lost",
        "text_hash",
        2,
        "own",
    )
    assert drop_shared_lines(docs_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="2 documents"):
        drop_shared_lines(docs_df, 1)
