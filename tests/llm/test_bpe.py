"""Test join-based BPE encoding and decoding against the reference tokenizer."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col

from fairlot.llm import bpe
from tests.llm.corpora import (
    documents,
    kept_clashes,
    make_edge_case_texts,
    add_conflicting_columns,
)
from tests.support import collect_column, records


def test_ids_and_decoded_texts_match_tokenizer(spark, word_vocabulary):
    texts = [
        None,
        "",
        " \n",
        "Twice.",
        "Twice.",
        "A long text, again. " * 9000,
        "x" * 5000,
    ]
    texts += [*make_edge_case_texts(3000), "no id"]
    docs = add_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 3, *range(4, 3006), None]),
        "ids",
        "decoded",
    )
    encoded = bpe.encode(docs, word_vocabulary, block_bytes=40_000).withColumn(
        "copy", col("ids")
    )
    actual = records(bpe.decode(encoded, word_vocabulary), "doc_id")

    tokenizer = word_vocabulary.tokenizer()
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [row["copy"] for row in actual] == expected
    assert [row["decoded"] for row in actual] == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )
    assert all(map(kept_clashes, actual))


@pytest.mark.parametrize("texts", [[], [None], ["\xa0"]])
def test_handles_corpus_without_tokens(spark, word_vocabulary, texts):
    encoded = bpe.encode(documents(spark, texts).select("text"), word_vocabulary)
    assert records(bpe.decode(encoded, word_vocabulary)) == [{"decoded": ""}] * len(
        texts
    )


def test_unknown_ids_are_skipped(spark, word_vocabulary):
    encoded = spark.createDataFrame(
        pa.table({"n": [0, 1], "ids": [[320, None, 10**6, 49407], None]})
    )
    assert collect_column(bpe.decode(encoded, word_vocabulary), "decoded", "n") == [
        "a</w> <|endoftext|>",
        "",
    ]


def test_decode_avoids_shuffle_to_preserve_token_order(spark, word_vocabulary, capsys):
    encoded = spark.range(10**12).select(array(col("id").cast("int")).alias("ids"))
    bpe.decode(encoded, word_vocabulary).explain()
    plan_nodes = set(
        re.findall(r"\w*(?:Exchange|Join|Sort)\b", capsys.readouterr().out)
    )
    assert plan_nodes == {"BroadcastExchange", "BroadcastHashJoin"}


def test_rejects_whitespace_preserving_tokenizer(spark, byte_vocabulary):
    for operation in bpe.encode, bpe.decode:
        with pytest.raises(ValueError, match="this tokenizer"):
            operation(documents(spark, []), byte_vocabulary)
