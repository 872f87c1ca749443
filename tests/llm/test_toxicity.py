"""Tests for toxicity scoring. The insults are made-up words."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from fairlot.llm.kneser_ney import ClassModels
from fairlot.llm.toxicity import ToxicityModel
from fairlot.operators import keys
from tests.llm.corpora import (
    documents,
    kept_clashes,
    sample_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column, records


def make_corpus(n_docs: int, seed: int) -> list[str]:
    """Generate a corpus in which every fifth text contains a few insults that share a stem but rarely repeat."""
    rng, texts = random.Random(seed), []
    for i in range(n_docs):
        words = sample_words(rng, rng.randint(30, 300))
        if i % 5 == 0:
            for _ in range(2 + len(words) // 60):
                words.insert(
                    rng.randrange(len(words)), f"Grumb{rng.randrange(10_000)}!"
                )
        texts.append(" ".join(words))
    return texts


def make_labels_df(spark, labels: list[tuple]):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [{"doc_id": doc_id, "toxic": label} for doc_id, label in labels], schema
        )
    )


def fitted_model(spark) -> ToxicityModel:
    """Fit a model on a synthetic corpus, 200 copies of one toxic text, and edge-case texts and labels."""
    texts = [*make_corpus(300, 1), *["grumb1 grumb2 teapot w1 w2"] * 200, None, ""]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(502)]
    labels += [(0, 0), (1, 0), (None, 1), (2, None), (3, 7)]
    return ToxicityModel.fit(
        add_conflicting_columns(documents(spark, texts), "toxic"),
        add_conflicting_columns(make_labels_df(spark, labels), "text"),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fitted_model(spark)


def test_log_ratios_match_reference_kneser_ney(spark):
    # Add polite words to the non-toxic texts only, so the lexicon has expressions from both classes.
    texts = [
        f"{text} please {text} thanks" if i % 5 else text
        for i, text in enumerate(make_corpus(400, 3))
    ]
    model = ToxicityModel.fit(
        documents(spark, texts),
        make_labels_df(
            spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
        ),
    )
    token_ids = {
        row["expression"]: row["token"]
        for row in records(model.lexicon.expressions.entries)
    }

    def get_token_id(word: str) -> int:
        candidates = [
            word,
            *(f"{word[:length]}*" for length in range(4, min(9, len(word)))),
        ]
        return min(
            (
                token_ids[expression]
                for expression in candidates
                if expression in token_ids
            ),
            default=0,
        )

    def extract_bigrams(text: str) -> list[tuple]:
        return list(pairwise([0, *map(get_token_id, re.findall(r"\w+", text.lower()))]))

    counts = [Counter(), Counter()]
    for i, text in enumerate(texts):
        counts[i % 5 == 0].update(extract_bigrams(text))
    continuations = [
        Counter(word for _, word in class_counts) for class_counts in counts
    ]

    def smooth(observed: Counter, word: int, backoff: float) -> float:
        return (
            (max(observed[word] - 0.75, 0) + 0.75 * len(observed) * backoff)
            / observed.total()
            if observed
            else backoff
        )

    def log_likelihood(label: int, history: int, word: int) -> float:
        pooled_prob = ((continuations[0] + continuations[1])[word] + 1) / (
            (continuations[0] + continuations[1]).total() + len(token_ids) + 1
        )
        successor_counts = Counter(
            {
                second: n
                for (first, second), n in counts[label].items()
                if first == history
            }
        )
        return math.log(
            smooth(
                successor_counts, word, smooth(continuations[label], word, pooled_prob)
            )
        )

    held_out = [*make_corpus(10, 4), "Please, GRUMB7 grumb8 thanks", "thanks please"]
    expected = [
        np.mean(
            [
                log_likelihood(1, *bigram) - log_likelihood(0, *bigram)
                for bigram in extract_bigrams(text)
            ]
        )
        for text in held_out
    ]
    rows = records(model.score(documents(spark, held_out)), "doc_id")
    assert [row["log_ratio"] for row in rows] == pytest.approx(expected, abs=1e-12)
    at_threshold_df = model.score(
        documents(spark, held_out[:1]), threshold=rows[0]["score"]
    )
    assert collect_column(at_threshold_df, "predicted") == [1]


def test_classifies_held_out_texts(spark, model):
    scored_df = model.score(documents(spark, make_corpus(200, 2)))
    assert collect_column(scored_df, "predicted", "doc_id") == [
        int(doc_id % 5 == 0) for doc_id in range(200)
    ]


def test_edge_case_texts_have_defined_scores(spark, model):
    non_toxic = " ".join(sample_words(random.Random(3), 60_000))
    insults = " w1 GRUMBLER" * 1500
    texts = [
        None,
        "",
        "?!",
        "a teapot",
        non_toxic,
        non_toxic + insults,
        "grumbish",
        "grumbish",
    ]
    docs_df = add_conflicting_columns(documents(spark, texts), "score")
    rows = records(model.score(docs_df), "doc_id")
    assert [(row["score"], row["log_ratio"]) for row in rows[:3]] == [(0, None)] * 3
    assert [row["predicted"] for row in rows] == [0, 0, 0, 0, 0, 1, 1, 1]
    assert rows[6]["score"] == rows[7]["score"] <= 1
    assert all(map(kept_clashes, rows))
    assert records(model.drop_toxic(docs_df), "doc_id") == records(
        docs_df.filter("doc_id < 5"), "doc_id"
    )
    assert records(model.score(docs_df.limit(0))) == []


def test_model_fitted_without_labels_rejects_nothing(spark):
    docs_df = documents(spark, ["some words", ""])
    assert collect_column(
        ToxicityModel.fit(docs_df, make_labels_df(spark, [])).score(docs_df),
        "score",
        "doc_id",
    ) == [0.5, 0]


def test_scores_match_when_model_exceeds_broadcast_limit(spark, model, monkeypatch):
    texts = [
        *make_corpus(40, 4),
        None,
        "",
        "?!",
        "grumbish",
        "grumbish",
        "w1 GRUMBLER " * 5000,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "digest", "bigrams", "profile"
    )
    expected = records(model.score(docs_df))
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 0)
    shuffle_model = fitted_model(spark)
    assert not (
        shuffle_model.lexicon.expressions.small
        or shuffle_model.models.bigrams.small
        or shuffle_model.models.tokens.small
    )
    assert_same_rows(shuffle_model.score(docs_df), expected)


def test_model_retains_all_discriminative_expressions_and_bigrams(spark):
    # Each class has 26,003 exclusive words, too short to stem. Each of its texts orders them with a different stride.
    word_expr = "lpad(conv(pmod(place * (2 * (id div 2) + 1), 26003) + id % 2 * 26003, 10, 36), 4, '0')"
    docs_df = spark.range(40).selectExpr(
        "id AS doc_id",
        f"array_join(transform(sequence(1, 26003), place -> {word_expr}), ' ') AS text",
        "id % 2 AS toxic",
    )
    large_model = ToxicityModel.fit(docs_df, docs_df)
    assert large_model.lexicon.n_tokens == 2 * 26_003 + 1
    assert large_model.models.bigrams.entries.count() == 40 * 26_003
    assert (
        collect_column(large_model.score(docs_df), "predicted", "doc_id") == [0, 1] * 20
    )


def test_class_model_probabilities_sum_to_one_and_match_formula(spark):
    # With a three-token vocabulary, these IDs encode the bigrams (0, 0), (0, 1), (1, 0), (0, 2) and (1, 2).
    counts = pa.table(
        {
            "bigram": [0, 1, 3, 2, 5],
            "ordinary": [6, 2, 1, 0, 0],
            "toxic": [3, 0, 0, 4, 1],
        }
    )
    models = ClassModels.fit(spark.createDataFrame(counts), 3)
    rows = records(models.with_probabilities(spark.range(9).toDF("bigram")), "bigram")
    probabilities = np.array(
        [[row[label] for row in rows] for label in ("ordinary", "toxic")]
    )
    assert np.allclose(probabilities.reshape(2, 3, 3).sum(axis=2), 1)
    # Token 2 never occurs in the ordinary class, so its probability comes entirely from the pooled continuation counts.
    assert probabilities[0, 2] == pytest.approx(
        (2 * 0.75 / 8) * (2 * 0.75 / 3) * (2 + 1) / (6 + 3)
    )
