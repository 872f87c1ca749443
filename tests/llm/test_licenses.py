"""Tests for license detection. The text surrounding the licenses is synthetic."""

import random
import re
from importlib.resources import files
from itertools import pairwise

import pytest

from fairlot.llm.license_templates import TEMPLATES
from fairlot.llm.licenses import LONG_TEMPLATE_BIGRAMS, MAX_SPAN_GAPS, scan_licenses
from tests.llm.corpora import documents, kept_clashes, add_conflicting_columns
from tests.support import records

FULL_TEXTS = dict(reversed(TEMPLATES))
FILLER = "Some notes of the garden club on the weather.\n"


def bigrams(text: str) -> set[tuple]:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def dice_coefficient(left: str, right: str) -> float:
    return (
        2
        * len(bigrams(left) & bigrams(right))
        / (len(bigrams(left)) + len(bigrams(right)))
    )


def test_detects_every_template_embedded_in_other_text(spark):
    scanned_df = scan_licenses(
        documents(spark, [f"{FILLER * 9}{text}\n{FILLER * 9}" for _, text in TEMPLATES])
    )
    rows = records(scanned_df, "doc_id")
    assert [row["licenses"] for row in rows] == [[name] for name, _ in TEMPLATES]
    for row, (_, text) in zip(rows, TEMPLATES, strict=True):
        # The matched span of a long license may include the next word if another license contains that bigram.
        assert row["dice"] >= (
            0.999 if len(bigrams(text)) > LONG_TEMPLATE_BIGRAMS else 1
        )


def test_detects_notices_regardless_of_formatting(spark):
    commented_mit = "".join(
        f" * {line}\r\n" for line in FULL_TEXTS["MIT"].upper().splitlines()
    )
    customized_bsd = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Quenal Garden Tools Ltd"
    )
    cases = {
        f"/* Copyright 2020 Somebody\n{commented_mit} */\nint main() {{}}": ["MIT"],
        FILLER * 200 + customized_bsd: ["BSD-3-Clause"],
        "The photo, licensed under CC BY-NC 4.0, shows a tree by the house.": [
            "CC-BY-NC-4.0"
        ],
        "All rights reserved.\nReleased under the MIT License.": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        FILLER * 5000
        + "licensed   under the APACHE license version 2.0": ["Apache-2.0"],
        "She got her driving license under the old rules, and all rights were reserved for later.": [],
        "// SPDX-License-Identifier: Zlib\nint main() {}": ["Zlib"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */": [
            "GPL-2.0",
            "MIT",
        ],
        "SPDX-License-Identifier:\nNothing follows.": [],
        "word": [],
        "": [],
        None: [],
    }
    rows = records(
        scan_licenses(
            add_conflicting_columns(
                documents(spark, [*cases] * 2), "license", "templates"
            )
        ),
        "doc_id",
    )
    assert [row["licenses"] for row in rows] == [*cases.values()] * 2
    for row in rows:
        assert (
            (row["license"] in row["licenses"])
            == (row["dice"] is not None)
            == bool(row["licenses"])
        )
    assert all(map(kept_clashes, rows))


def test_detects_full_licenses_with_and_without_appendix(spark):
    rng, cases = random.Random(5), []
    for file in (files("fairlot.llm") / "license_texts").iterdir():
        text = file.read_text("utf-8")
        terms = re.split("END OF TERMS AND CONDITIONS|ADDENDUM", text)[0]
        edited = " ".join(
            "Quenal" if rng.random() < 0.01 else word for word in terms.split()
        )
        code = " ".join(f"x{i}" for i in range(4000))
        cases += [
            (variant, [file.name.removesuffix(".txt")])
            for variant in (text, terms, f"{code} {edited} {code}")
        ]
    rows = records(
        scan_licenses(documents(spark, [text for text, _ in cases])), "doc_id"
    )
    assert [row["licenses"] for row in rows] == [names for _, names in cases]
    assert len(cases) == 39


def find_passages(text: str, template_bigrams: set[tuple]) -> list[str]:
    words = text.split()
    passages = [text, *text.split("\n")]
    for max_gap in MAX_SPAN_GAPS:
        spans = []
        for position in (
            position
            for position, bigram in enumerate(pairwise(words))
            if bigram in template_bigrams
        ):
            if not spans or position - spans[-1][-1] > max_gap:
                spans.append([])
            spans[-1].append(position)
        passages += [" ".join(words[span[0] : span[-1] + 2]) for span in spans]
    return passages


def test_passage_scores_match_brute_force_and_ties_resolve_to_greatest_name(spark):
    rng, template = random.Random(6), "a b c d e f"
    fragments = [
        "a b c",
        "d e f",
        "b c d e",
        "e f",
        "\n",
        "x",
        "y z",
        " ".join(f"w{i}" for i in range(11)),
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(400)]
    expected = []
    for text in texts:
        scored = (
            (dice_coefficient(passage, template), passage)
            for passage in find_passages(text, bigrams(template))
        )
        matches = [
            (dice * len(bigrams(passage) & bigrams(template)), dice)
            for dice, passage in scored
            if dice >= 0.7
        ]
        expected.append(("second", max(matches)[1]) if matches else (None, None))
    scanned_df = scan_licenses(
        documents(spark, texts),
        [("second", template), ("first", template)],
        threshold=0.7,
    )
    assert [
        (row["license"], row["dice"]) for row in records(scanned_df, "doc_id")
    ] == expected
    assert 40 < expected.count((None, None)) < 360


def test_pruning_bounds_cause_no_false_negatives(spark):
    rng = random.Random(4)
    words = ["a", "b", "c", "d", "é"]
    # The last template contains every bigram, so each text forms a single passage.
    templates = [
        (f"t{i}", " ".join(rng.choices(words, k=rng.randint(2, 14)))) for i in range(12)
    ]
    templates.append(
        ("all", " ".join(f"{first} {second}" for first in words for second in words))
    )
    texts = [" ".join(rng.choices(words, k=rng.randint(2, 16))) for _ in range(400)]
    best_scores = [
        max(dice_coefficient(text, template) for _, template in templates)
        for text in texts
    ]
    rows = records(
        scan_licenses(documents(spark, texts), templates, threshold=0.6), "doc_id"
    )
    assert [row["dice"] for row in rows] == [
        score if score >= 0.6 else None for score in best_scores
    ]
    assert 40 < sum(score >= 0.6 for score in best_scores) < 360


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert records(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [("short", "word")])
