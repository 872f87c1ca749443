"""Tests for near-duplicate text detection against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fairlot.llm import hyperminhash, linking, text_dedup
from fairlot.llm.prefix_filter import filter_link_candidates
from fairlot.llm.shingles import ShingleSets
from tests.llm.corpora import (
    documents,
    kept_clashes,
    sample_words,
    reference_connected_components,
    make_edge_case_texts,
    add_conflicting_columns,
)
from tests.support import collect_column, records


def make_shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    }


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"n{i}" for i in range(start, stop))


def make_near_duplicates() -> list[str | None]:
    """Generate edited copies above and below the threshold, a transitive chain, a shared passage and edge cases."""
    rng, texts = random.Random(3), []
    for n_copies, n_words in (70, 120), (5, 12), (3, 30_000), *[(3, 60)] * 15:
        original = sample_words(rng, n_words)
        for _ in range(n_copies):
            edit_rate = rng.choice([0, 0.01, 0.02, 0.05, 0.1])
            texts.append(
                " ".join(
                    f"x{rng.random()}" if rng.random() < edit_rate else word
                    for word in original
                )
            )
    texts += [make_numbered_text(start, start + 100) for start in range(0, 100, 9)]
    texts += [
        f"{make_numbered_text(500, 560)} {' '.join(sample_words(rng, 10))}"
        for _ in range(20)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "one one",
        "É a",
        "é a",
        "a\xa0b",
        "a b",
        "a b c d e",
        "a b c d e f",
    ]
    return rng.sample(texts + edge_cases, len(texts + edge_cases))


@pytest.mark.parametrize(("size", "small_tiles"), [(2, True), (5, False)])
def test_components_match_all_pairs_comparison(spark, monkeypatch, size, small_tiles):
    if small_tiles:
        monkeypatch.setattr(text_dedup, "CHUNK_SKETCHES", 8)
        monkeypatch.setattr(text_dedup, "CHUNK_BYTES", 16_000)
    texts = make_near_duplicates()
    shingles = [make_shingles(text, size) for text in texts]
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(range(len(texts)), 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 100 * n >= 80 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    rows = records(text_dedup.near_duplicates(documents(spark, texts), size), "doc_id")
    assert [tuple(row.values()) for row in rows] == [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in reference_connected_components(
            range(len(texts)), edges
        ).items()
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (7, make_numbered_text(0, 50)),
        (7, make_numbered_text(0, 50)),
        (None, make_numbered_text(0, 51)),
        (7, "other"),
        (None, "alone"),
    ]
    ids, texts = zip(*rows, (8, ""), (9, ""), (10, None), strict=True)
    docs_df = add_conflicting_columns(documents(spark, texts, ids), "kept")
    assert [
        tuple(row.values())
        for row in records(text_dedup.near_duplicates(docs_df), "n_shingles", "doc_id")
    ] == [
        *((doc_id, 0, doc_id, True) for doc_id in (8, 9, 10)),
        (7, 1, 7, True),
        (None, 1, None, True),
        *[(7, 46, 7, True)] * 2,
        (None, 47, 7, False),
    ]
    deduped = records(text_dedup.drop_near_duplicates(docs_df), "text")
    assert [row["text"] for row in deduped] == [
        "",
        "",
        "alone",
        make_numbered_text(0, 50),
        "other",
        None,
    ]
    assert all(kept_clashes(row) and list(row) == docs_df.columns for row in deduped)


def test_empty_input_returns_no_rows(spark):
    assert records(text_dedup.near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("n_words", [20, 300, 40_000])
def test_estimates_approximate_jaccard_similarity(n_words):
    shifts = [0, n_words // 10, n_words // 2, n_words]
    sizes, registers = hyperminhash.sketch(
        pa.array([make_numbered_text(shift, shift + n_words) for shift in shifts]), 1
    )
    estimates = hyperminhash.estimate_jaccard(registers[0], sizes[0], registers, sizes)
    assert list(sizes) == [n_words] * 4
    assert registers.all()
    assert list(estimates) == pytest.approx(
        [(n_words - shift) / (n_words + shift) for shift in shifts], abs=0.08
    )


def test_estimates_correct_for_random_register_collisions():
    sizes, registers = hyperminhash.sketch(
        pa.array([make_numbered_text(n, n + 3000) for n in range(0, 600_000, 3000)]), 1
    )
    collision_rates = np.concatenate(
        [(registers[:row] == registers[row]).mean(axis=1) for row in range(1, 200)]
    )
    estimates = [
        hyperminhash.estimate_jaccard(registers[n], 3000, registers[:n], sizes[:n])
        for n in range(200)
    ]
    assert abs(np.concatenate(estimates).mean()) < collision_rates.mean() / 5


def test_intersections_are_exact_for_common_and_rare_shingles():
    texts = [text for text in make_edge_case_texts(400) if make_shingles(text, 1)]
    reference = [make_shingles(text, 1) for text in texts]
    shingle_sets = ShingleSets(pa.array(texts), 1)
    for i, shingles in enumerate(reference):
        assert list(shingle_sets.intersections(i, np.arange(i))) == [
            len(shingles & other) for other in reference[:i]
        ]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_numbered_text(0, 100),
        make_numbered_text(0, 80),
        make_numbered_text(200, 300),
        make_numbered_text(200, 279),
    ]
    rows = records(
        text_dedup.near_duplicates(documents(spark, texts), shingle_words=1), "doc_id"
    )
    assert [row["component_id"] for row in rows] == [0, 0, 2, 3]


def reference_duplicate_pairs(texts: list[str], size: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(make_shingles(text, size) for text in texts), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if 5 * len(left & right) >= 4 * len(left | right)
    ]


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(text_dedup, "CHUNK_BYTES", 5000)
    tiled_counts = []
    original_tiles = linking._stray_tiles
    monkeypatch.setattr(
        linking,
        "_stray_tiles",
        lambda members_df: tiled_counts.append(members_df.count())
        or original_tiles(members_df),
    )
    # Every pair of these texts has a Jaccard similarity of 0.71. Ten of them also get a near duplicate.
    texts = [
        f"{make_numbered_text(0, 60)} {make_numbered_text(start, start + 12)}"
        for start in range(100, 8100, 20)
    ]
    texts += [f"{text} more" for text in texts[:10]]
    component_ids = collect_column(
        text_dedup.near_duplicates(documents(spark, texts), 2), "component_id", "doc_id"
    )
    assert component_ids == list(
        reference_connected_components(
            range(len(texts)), reference_duplicate_pairs(texts, 2)
        ).values()
    )
    assert 0 < sum(tiled_counts) <= 20


def test_prefix_filter_has_no_false_negatives(spark):
    rng, texts = random.Random(4), []
    for i in range(150):
        words = [
            *make_numbered_text(0, rng.randint(0, 30)).split(),
            *(f"own{i}-{n}" for n in range(rng.randint(4, 9))),
        ]
        texts += [
            " ".join(words),
            " ".join([*words, *(f"more{i}-{n}" for n in range(rng.randint(1, 12)))]),
        ]
    docs_df = documents(spark, texts).withColumnRenamed("doc_id", "node")
    members_df = docs_df.selectExpr("0 AS group", "node", "node AS component")
    candidates = set(
        collect_column(
            filter_link_candidates(members_df, docs_df, 1, Fraction(4, 5)),
            "node",
            "node",
        )
    )
    assert {
        node for edge in reference_duplicate_pairs(texts, 1) for node in edge
    } <= candidates
    assert 50 < len(candidates) < 250
