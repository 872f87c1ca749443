"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import random

from fairlot.llm.url_filter import ALLOW, BLOCK, filter_urls
from fairlot.operators.frames import create_dataframe
from fairlot.schemas import TEXT, make_schema
from tests.llm.corpora import documents, kept_clashes, add_conflicting_columns
from tests.support import records

RULES = make_schema(host=TEXT, path=TEXT, verdict=TEXT)


def run_url_filter(spark, urls, rules, **options) -> list[tuple]:
    pages_df = add_conflicting_columns(
        documents(spark, urls).withColumnRenamed("text", "url"), "host", "verdict"
    )
    rules_df = create_dataframe(
        spark, [dict(zip(RULES.names, rule, strict=True)) for rule in rules], RULES
    )
    rows = records(filter_urls(pages_df, rules_df, **options), "doc_id")
    assert all(map(kept_clashes, rows))
    return [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]


def test_nested_rules_across_range_partitions_match_brute_force(spark, many_blocks):
    rng = random.Random(5)

    def sample_host_and_path(max_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/\U0010ffff"], k=rng.randint(0, 3))
        )

    rules = [(*sample_host_and_path(3), rng.choice([ALLOW, BLOCK])) for _ in range(120)]
    url_parts = [sample_host_and_path(4) for _ in range(500)] + [("a", "/x")] * 250

    def find_best_rule(host: str, path: str) -> tuple:
        matches = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        return max(matches)[2:] if matches else (None, ALLOW)

    actual = run_url_filter(
        spark, [f"https://{host}{path}?q=/x" for host, path in url_parts], rules
    )
    assert actual == [(*parts, *find_best_rule(*parts)) for parts in url_parts]


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/en/" + "x" * 100_000
    rules = [("NET", "/", BLOCK), ("example.net", "/en/", ALLOW), ("org", None, ALLOW)]
    rules += [(None, "/", ALLOW), ("com", "", "")]
    cases = {
        None: ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        "example.net/en/": ("", "", None, BLOCK),
        "HTTP://É.Example.NET/en/#a://b": (
            "É.example.net",
            "/en/",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, BLOCK),
        "http://example.org": ("example.org", "", "org", ALLOW),
        "http://example.org:80/": ("example.org:80", "/", None, BLOCK),
        "http://example.com/\n": ("example.com", "/\n", None, BLOCK),
        f"://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
    }
    assert run_url_filter(spark, list(cases), rules, default=BLOCK) == list(
        cases.values()
    )


def test_handles_empty_rules_and_empty_input(spark):
    assert run_url_filter(spark, ["http://a/"], []) == [("a", "/", None, ALLOW)]
    assert run_url_filter(spark, [], [("a", "/", BLOCK)]) == []
