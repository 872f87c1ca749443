"""License detection using the Dice coefficient between word bigrams of texts and templates, in native Spark SQL.

A license is usually a small part of a document, so matching runs on candidate spans: the whole text, each line, and
each dense run of template bigrams. Two exact filters prune nearly all comparisons. Prefix filter: a match shares
enough bigrams with its template to contain one of the template's longest, so texts with none of those are skipped.
Size filter: the sizes of two sets bound their coefficient, which leaves few candidate templates per span. The scan
is a single projection, so it needs no shuffle and is unaffected by duplicates in the corpus.
"""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    when,
)

from fairlot.llm.columns import pack_columns, unpack_columns
from fairlot.llm.license_templates import TEMPLATES

# Maximum distance between template bigrams in a span: adjacent, or far enough to skip a filled-in name or address.
MAX_SPAN_GAPS = (1, 12)
# Templates with more bigrams contain so much common English that they would blur the boundaries of a short notice,
# so their spans are computed separately.
LONG_TEMPLATE_BIGRAMS = 300

_WORD_PATTERN = r"r'[\p{L}\p{N}]+'"
_SPDX_ID_PATTERN = r"\p{Alnum}++(?:[.-]\p{Alnum}++)*+"
_SPDX_TAG_PREFIX = "SPDX-License-Identifier:"
_SPDX_TAG_PATTERN = rf"{_SPDX_TAG_PREFIX}([ \t(]*+{_SPDX_ID_PATTERN}(?:[+) ]++(?:AND|OR|WITH)[ (]++{_SPDX_ID_PATTERN})*+)"


def _let_sql(body: str, **bindings: str) -> str:
    """Build SQL that evaluates ``bindings`` once each, in order, exposing them by name to later ones and ``body``."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _bigrams_sql(text: str) -> str:
    """Build SQL for a text's word bigrams in order, ignoring case, punctuation and whitespace."""
    pairs = "transform(sequence(1, size(words) - 1), i -> concat(words[i - 1], ' ', words[i]))"
    return _let_sql(
        f"if(size(words) > 1, {pairs}, array())",
        words=f"regexp_extract_all(lower({text}), {_WORD_PATTERN}, 0)",
    )


def _bigram_list_sql(bigrams: Iterable[str]) -> str:
    """Format bigrams as a SQL IN list. Bigrams never contain quotes, so no escaping is needed."""
    return "('" + "', '".join(sorted(set(bigrams))) + "')"


def _positions_sql(array: str, condition: str) -> str:
    """Build SQL for the index of each ``item`` in ``array`` that satisfies ``condition``."""
    return (
        f"filter(transform({array}, (item, i) -> if({condition}, i, -1)), i -> i >= 0)"
    )


def _candidate_spans_sql(min_long_overlap: int) -> str:
    """Build SQL for the candidate spans of ``text``, as inclusive start and end indices into ``bigrams``.

    ``min_long_overlap`` is the minimum number of bigrams needed to match a long template.
    """
    # After splitting on words, item i is the separator before word i.
    line_breaks = _positions_sql(
        f"split(lower(text), {_WORD_PATTERN})",
        r"contains(item, '\n') OR contains(item, '\r')",
    )
    line_spans = _let_sql(
        "transform(cuts, (cut, i) -> struct(cut AS head, get(cuts, i + 1) - 2 AS tail))",
        cuts=f"concat(array(0), {line_breaks}, array(size(bigrams) + 1))",
    )
    long_spans = f"filter({_dense_spans_sql('known')}, span -> span.tail - span.head + 1 >= {min_long_overlap})"
    spans = f"concat(array(struct(0 AS head, size(bigrams) - 1 AS tail)), {line_spans}, {_dense_spans_sql('in_short')}, {long_spans})"
    return f"array_distinct(filter({spans}, span -> span.head <= span.tail))"


def _dense_spans_sql(flags: str) -> str:
    """Build SQL that groups the bigrams marked by ``flags`` into spans, once per gap in ``MAX_SPAN_GAPS``."""
    spans_by_gap = (
        f"""zip_with(
            filter(hits, (hit, i) -> coalesce(hit - get(hits, i - 1) > {gap}, true)),
            filter(hits, (hit, i) -> coalesce(get(hits, i + 1) - hit > {gap}, true)),
            (head, tail) -> struct(head AS head, tail AS tail))"""
        for gap in MAX_SPAN_GAPS
    )
    return _let_sql(
        f"concat({', '.join(spans_by_gap)})", hits=_positions_sql(flags, "item")
    )


def _closest_template_sql(threshold: float) -> str:
    """Build SQL for the best match of ``span`` among the ``templates`` that pass the size filter."""
    match = _let_sql(
        """struct(2D * overlap / (n + size(template.bigrams)) AS dice, overlap AS overlap, template.license AS license,
                  span.head AS head, span.tail AS tail)""",
        overlap="size(array_intersect(template.bigrams, shared))",
    )
    size_filter = f"2D * least(size(shared), size(template.bigrams)) / (n + size(template.bigrams)) >= {threshold}D"
    return _let_sql(
        f"""if(2D * size(shared) / (n + size(shared)) >= {threshold}D,
               array_max(transform(filter(templates, template -> {size_filter}), template -> {match})), NULL)""",
        places="sequence(span.head, span.tail)",
        shared="array_distinct(transform(filter(places, i -> known[i]), i -> bigrams[i]))",
        n="if(size(shared) > 0, size(array_distinct(transform(places, i -> bigrams[i]))), 1)",
    )


def _license_matches_sql(templates: Sequence[dict], threshold: float) -> str:
    """Build SQL for the best match of each license in ``text``, sorted by descending strength."""

    def min_overlap(size: int) -> int:
        return max(1, math.floor(threshold * size / (2 - threshold)))

    prefix_bigrams = []
    short_template_bigrams = set()
    long_template_bigrams = set()
    for template in templates:
        bigrams = sorted(template["bigrams"], key=len)
        prefix_bigrams += bigrams[min_overlap(len(bigrams)) - 1 :]
        (
            long_template_bigrams
            if len(bigrams) > LONG_TEMPLATE_BIGRAMS
            else short_template_bigrams
        ).update(bigrams)

    def best_per_license_sql(matches: str) -> str:
        best = f"array_max(filter({matches}, m -> m.license = name))"
        return f"transform(array_distinct({matches}.license), name -> {best})"

    scored_match = """struct(m.overlap * m.dice AS strength, m.dice AS dice, m.license AS license,
                       m.head AS head, m.tail AS tail)"""
    overlaps_stronger = (
        "other.strength > m.strength AND other.head <= m.tail AND m.head <= other.tail"
    )
    best_matches = _let_sql(
        f"sort_array({best_per_license_sql('standing')}, false)",
        in_short=f"transform(bigrams, item -> item IN {_bigram_list_sql(short_template_bigrams)})",
        known=f"transform(bigrams, (item, i) -> in_short[i] OR item IN {_bigram_list_sql(long_template_bigrams - short_template_bigrams)})",
        closest=f"transform({_candidate_spans_sql(min_overlap(LONG_TEMPLATE_BIGRAMS))}, span -> {_closest_template_sql(threshold)})",
        matches=f"transform(filter(closest, m -> m.dice >= {threshold}D), m -> {scored_match})",
        leading=best_per_license_sql("matches"),
        standing=f"filter(matches, m -> NOT exists(leading, other -> {overlaps_stronger}))",
    )
    return _let_sql(
        f"if(exists(bigrams, item -> item IN {_bigram_list_sql(prefix_bigrams)}), {best_matches}, array())",
        bigrams=_bigrams_sql("text"),
    )


def _extract_spdx_licenses(text: Column) -> Column:
    """Extract license ids from SPDX tags, dropping ``WITH`` exceptions and ``-only``/``-or-later`` suffixes."""
    tags = array_join(regexp_extract_all(text, lit(_SPDX_TAG_PATTERN), 1), " ")
    license_ids = regexp_replace(
        tags, rf"\bWITH[ (]+{_SPDX_ID_PATTERN}|\b(?:AND|OR)\b|-(?:only|or-later)\b", " "
    )
    return when(
        text.contains(_SPDX_TAG_PREFIX),
        regexp_extract_all(license_ids, lit(_SPDX_ID_PATTERN), 0),
    ).otherwise(F.array())


def _normalize_templates(
    spark: SparkSession, templates: Iterable[tuple[str, str]]
) -> list[dict]:
    """Compute each template's distinct bigrams with the same expression used for documents."""
    templates_json = json.dumps(
        [{"license": name, "text": text} for name, text in templates]
    )
    rows = spark.range(1, numPartitions=1).select(
        inline(
            from_json(
                lit(templates_json), "array<struct<license: string, text: string>>"
            )
        )
    )
    rows = rows.selectExpr(
        "license", f"array_distinct({_bigrams_sql('text')}) AS bigrams"
    ).collect()
    if not rows or not all(row.license and row.bigrams for row in rows):
        raise ValueError(
            "a scan needs templates, each with a name and at least two words"
        )
    return [row.asDict() for row in rows]


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add the sorted ``licenses`` found in each text, and the ``license`` and ``dice`` of its strongest match.

    ``templates`` are (license name, text) pairs, embedded in the query plan. A span matches the template with the
    highest Dice coefficient, if it is at least ``threshold``; ties go to the longer template, then to the name that
    sorts last. A match's strength is its coefficient times its number of shared bigrams. A match is dropped if it
    overlaps a stronger best match of another license, because part of one license often resembles another. Licenses
    in SPDX tags are included without needing a template, and rank as the weakest match, with a coefficient of 1.

    Texts are never truncated. Null, empty and unmatched texts get an empty list and nulls. All rows are kept,
    including duplicates, and existing columns with the three output names are overwritten. Empty input produces
    empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    templates = _normalize_templates(docs.sparkSession, templates)
    templates_literal = from_json(
        lit(json.dumps(templates)),
        "array<struct<license: string, bigrams: array<string>>>",
    )
    packed = pack_columns(
        docs, text=coalesce(text, lit("")), templates=templates_literal
    )
    # Wrapping the scan in a generator stops the optimizer from re-evaluating it for a filter on the result.
    matches = explode(F.array(expr(_license_matches_sql(templates, threshold))))
    packed = packed.select(
        "row",
        _extract_spdx_licenses(col("text")).alias("tagged"),
        matches.alias("found"),
    )
    best_match = get("found", 0)
    return unpack_columns(
        packed,
        licenses=sort_array(array_union("found.license", "tagged")),
        license=coalesce(best_match["license"], get("tagged", 0)),
        dice=coalesce(best_match["dice"], when(F.size("tagged") > 0, 1.0)),
    )
