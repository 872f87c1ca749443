"""Test token alignment against the underlying tokenizers and a brute-force comparison of all token pairs."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import concat_ws
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fairlot.llm import alignment, queries, spelling
from fairlot.llm.alignment import (
    OVERLAP,
    SAME_END,
    SAME_GROUP,
    align,
    count_token_links,
    with_link_support,
)
from fairlot.llm.incidence import SparseRows
from fairlot.llm.spelling import ByteLevelTokenizer, SentencePieceTokenizer
from fairlot.operators import keys
from tests.llm.corpora import documents, make_edge_case_texts, add_conflicting_columns
from tests.support import assert_same_rows, records, read_stored_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  ",
    "end ",
    "end  ",
    " a  b",
    "a▁b",
    "<s> <0x41> <unk>",
    "=" * 70,
    "same",
    "same",
]


@pytest.fixture(scope="module")
def tokenizers():
    return (
        ByteLevelTokenizer.from_file(
            queries.get_tokenizer_path(queries.BYTE_TOKENIZER_FILE)
        ),
        SentencePieceTokenizer.from_file(
            queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
        ),
    )


@cache
def plain_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(
        str(queries.get_tokenizer_path(queries.BYTE_TOKENIZER_FILE))
    )
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=str(queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE))
    )


def tokenize_with_offsets(text: str | None) -> list[list[dict]]:
    if not text or "▁" in text:
        return [[], []]
    a, b = plain_tokenizers()
    a_ids = a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b.encode(text)
    a_sizes = [len(a.id_to_token(token)) for token in a_ids]
    b_sizes = [
        1 if b.is_byte(token) else len(b.id_to_piece(token).replace("▁", " ").encode())
        for token in b_ids
    ]
    return [
        [
            {"id": token, "start": end - size, "end": end}
            for token, size, end in zip(ids, sizes, accumulate(sizes))
        ]
        for ids, sizes in ((a_ids, a_sizes), (b_ids, b_sizes))
    ]


def group_aligned_tokens(
    a_tokens: list[dict], b_tokens: list[dict]
) -> list[tuple[list[int], list[int]]]:
    boundaries = {token["end"] for token in a_tokens} & {
        token["end"] for token in b_tokens
    }

    def split_at_boundaries(tokens: list[dict]) -> list[list[int]]:
        stops = [
            pos for pos, token in enumerate(tokens, 1) if token["end"] in boundaries
        ]
        return [
            [token["id"] for token in tokens[start:stop]]
            for start, stop in pairwise([0, *stops])
        ]

    return list(
        zip(split_at_boundaries(a_tokens), split_at_boundaries(b_tokens), strict=True)
    )


def serialize_groups(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_alignment(text: str | None, kind: str) -> dict:
    a_tokens, b_tokens = tokenize_with_offsets(text)
    boundaries = {token["end"] for token in a_tokens} & {
        token["end"] for token in b_tokens
    }

    def get_weight(a: dict, b: dict) -> int:
        overlap = max(0, min(a["end"], b["end"]) - max(a["start"], b["start"]))
        same_group = sum(offset < a["end"] for offset in boundaries) == sum(
            offset < b["end"] for offset in boundaries
        )
        return {
            OVERLAP: overlap,
            SAME_END: overlap * (a["end"] == b["end"]),
            SAME_GROUP: int(same_group),
        }[kind]

    pairs = (
        {"a": i, "b": j, "weight": get_weight(a, b)}
        for i, a in enumerate(a_tokens)
        for j, b in enumerate(b_tokens)
    )
    links = [pair for pair in pairs if pair["weight"]]
    id_pairs = Counter(
        (a_tokens[link["a"]]["id"], b_tokens[link["b"]]["id"]) for link in links
    )
    return {
        **{
            "n_a": len(a_tokens),
            "n_b": len(b_tokens),
            "n_groups": len(boundaries),
            "n_links": len(links),
        },
        **{
            "a_tokens": a_tokens,
            "b_tokens": b_tokens,
            "groups": serialize_groups(group_aligned_tokens(a_tokens, b_tokens)),
            "links": links,
        },
        "id_pairs": [
            {"a_id": a_id, "b_id": b_id, "n": n}
            for (a_id, b_id), n in sorted(id_pairs.items())
        ],
    }


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(dense)
    return SparseRows(
        np.searchsorted(rows, np.arange(len(dense) + 1)),
        columns,
        dense[rows, columns],
        dense.shape[1],
    )


@pytest.mark.parametrize("shape", [(9, 14, 7), (1, 1, 1), (4, 0, 3), (0, 5, 0)])
def test_sparse_product_matches_dense_product(shape):
    rng = np.random.default_rng(1)
    left, right = (
        rng.integers(-8, 4, (num_rows, shape[1])).clip(0) for num_rows in shape[::2]
    )
    product = to_sparse_rows(left) @ to_sparse_rows(right).transposed()
    expected = to_sparse_rows(left @ right.T)
    for field in "offsets", "columns", "values":
        assert list(getattr(product, field)) == list(getattr(expected, field))


@pytest.mark.parametrize("kind", [OVERLAP, SAME_END, SAME_GROUP])
def test_alignment_matches_brute_force(spark, tokenizers, monkeypatch, kind):
    monkeypatch.setattr(alignment, "PORTION_BYTES", 100)
    monkeypatch.setattr(spelling, "REMEMBERED_BYTES", 20_000)
    texts = EDGE_CASE_TEXTS + make_edge_case_texts(1500)
    aligned = records(
        align(
            add_conflicting_columns(documents(spark, texts), "links"), *tokenizers, kind
        ),
        "doc_id",
    )
    assert aligned == [
        {"doc_id": doc_id, **reference_alignment(text, kind)}
        for doc_id, text in enumerate(texts)
    ]


def test_aligns_long_text_in_full(spark, tokenizers):
    text = " ".join(make_edge_case_texts(40_000, seed=2)) + "x" * 20_000
    (row,) = records(align(documents(spark, [text]), *tokenizers, outputs=["groups"]))
    assert len(text.encode()) > alignment.PORTION_BYTES
    assert row["groups"] == serialize_groups(
        group_aligned_tokens(*tokenize_with_offsets(text))
    )


def test_handles_texts_without_tokens_and_empty_input(spark, tokenizers):
    # The last text is a lone continuation byte, which simulates invalid UTF-8 input.
    docs = documents(spark, [None, "", "▁"], [None, 1, 1]).union(
        spark.sql("SELECT 2, string(X'80')")
    )
    rows = records(with_link_support(align(docs, *tokenizers)))
    assert [
        (row["n_a"], row["groups"], row["n_best"], row["count_sum"]) for row in rows
    ] == [(0, "", 0, 0)] * 4
    assert with_link_support(align(docs.limit(0), *tokenizers)).count() == 0
    with pytest.raises(ValueError, match="nearby"):
        align(docs, *tokenizers, "nearby")


@pytest.mark.parametrize(
    "broadcast_bytes", [keys.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_marks_all_tied_pairs_best_and_counts_duplicate_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, [(1, 9, 2), (3, 9, 1)]),
        (1, [(1, 9, 2), (3, 9, 1)]),
        (2, [(2, 9, 4), (3, 8, 1)]),
    ]
    aligned = spark.createDataFrame(
        rows, f"doc_id long, id_pairs {alignment.OUTPUTS['id_pairs'][0]}"
    )
    best = (
        count_token_links(aligned)
        .filter("best")
        .select(concat_ws(">", "a_id", "b_id", "count"))
    )
    assert sorted(pair for (pair,) in best.collect()) == ["1>9>4", "2>9>4", "3>8>1"]
    assert sorted(map(tuple, with_link_support(aligned).collect())) == [
        (1, 2, 10),
        (1, 2, 10),
        (2, 5, 17),
    ]


def test_query_matches_brute_force(spark, small_data):
    groups = {
        doc["doc_id"]: group_aligned_tokens(*tokenize_with_offsets(doc["text"]))
        for doc in read_stored_table(small_data, "documents")
    }
    counts = Counter(
        (a[-1], b[-1]) for doc_groups in groups.values() for a, b in doc_groups
    )
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    expected = [
        {
            "doc_id": doc_id,
            "n_a": sum(len(a) for a, _ in doc_groups),
            "n_b": sum(len(b) for _, b in doc_groups),
            "n_groups": len(doc_groups),
            "n_links": len(doc_groups),
            "n_best": sum(
                counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in doc_groups
            ),
            "count_sum": sum(counts[a[-1], b[-1]] for a, b in doc_groups),
            "groups_sha256": (
                hashlib.sha256(serialize_groups(doc_groups).encode()).hexdigest()
                if doc_groups
                else ""
            ),
        }
        for doc_id, doc_groups in groups.items()
    ]
    assert_same_rows(queries.tokenizer_alignment(spark, small_data), expected)
