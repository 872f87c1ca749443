"""Tests for token files and their wavelet matrices against the tokenizer and plain arrays."""

from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest

from fairlot.llm.token_files import TokenFiles, write_token_files
from fairlot.llm.vocabulary import TextEncoder
from fairlot.llm.wavelet import WaveletMatrix
from tests.llm.corpora import documents, make_edge_case_texts, add_conflicting_columns
from tests.support import records


@pytest.mark.parametrize(
    ("size", "n_bits"), [(0, 3), (1, 1), (64, 4), (1000, 17), (150_000, 16)]
)
def test_wavelet_matrix_queries_match_source_array(size, n_bits):
    ids = (np.random.default_rng(size).zipf(1.2, size) * 7919 % 2**n_bits).astype(
        np.uint32
    )
    serialized_planes = [
        plane.words.tobytes() for plane in WaveletMatrix.build(ids, n_bits).planes
    ]
    matrix = WaveletMatrix(serialized_planes, size)
    assert sum(map(len, serialized_planes)) <= n_bits * (size / 8 + 8)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(size)), ids)
    for token_id in {*ids[:20].tolist(), 0, 2**n_bits - 1, 2**n_bits, -1}:
        positions = np.flatnonzero(ids == token_id)
        assert np.array_equal(matrix.locate(token_id), positions)
        assert (
            matrix.count(np.array([token_id]), size // 2)
            == (positions < size // 2).sum()
        )


@pytest.mark.parametrize("name", ["byte_vocabulary", "word_vocabulary"])
def test_batch_encoding_matches_tokenizer(request, name):
    vocabulary = request.getfixturevalue(name)
    texts = make_edge_case_texts(10_000)
    encoder = TextEncoder(vocabulary)
    encoder.encode(pa.array(texts[::7]))
    ids, offsets = encoder.encode(pa.array(texts))
    expected = vocabulary.tokenizer().encode_batch(texts, add_special_tokens=False)
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


def test_reads_back_documents_tokens_counts_and_occurrences(
    spark, tmp_path, byte_vocabulary, many_blocks
):
    texts = [
        "no id",
        None,
        "",
        "twice",
        "twice",
        "A long text, again. " * 5000,
        *make_edge_case_texts(300),
    ]
    doc_ids = [None, -5, 0, 1, 1, *range(10, 311)]
    docs_df = add_conflicting_columns(documents(spark, texts, doc_ids), "ids")
    write_token_files(docs_df, f"{tmp_path}/out", byte_vocabulary, shard_bytes=900)
    assert len(list(tmp_path.glob("out/*.zstd.parquet"))) > 8

    files = TokenFiles(spark, f"{tmp_path}/out")
    tokenizer = byte_vocabulary.tokenizer()
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    rows = records(files.documents(), "start")
    assert [
        (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in rows
    ] == list(
        zip(doc_ids, accumulate(map(len, expected), initial=0), expected, strict=False)
    )
    token_rows = [
        (token, doc_id, offset)
        for doc_id, tokens in zip(doc_ids, expected, strict=True)
        for offset, token in enumerate(tokens)
    ]
    token_rows = [(position, *row) for position, row in enumerate(token_rows)]
    tail_rows = records(
        files.tokens_between(len(token_rows) - 900, len(token_rows) + 5), "position"
    )
    assert [tuple(row.values()) for row in tail_rows] == token_rows[-900:]
    occurrences = records(files.occurrences(13), "position")
    assert [tuple(row.values()) for row in occurrences] == [
        row for row in token_rows if row[1] == 13
    ]
    counts = Counter(token for _, token, _, _ in token_rows)
    assert {
        row["token_id"]: row["n"] for row in records(files.counts([*counts, 49_999]))
    } == {**counts, 49_999: 0}


@pytest.mark.parametrize(("texts", "lengths"), [([], []), ([None], [1])])
def test_handles_empty_corpus_and_null_text(
    spark, tmp_path, byte_vocabulary, texts, lengths
):
    files = write_token_files(
        documents(spark, texts), f"{tmp_path}/out", byte_vocabulary
    )
    assert [row["n_tokens"] for row in records(files.documents())] == lengths
