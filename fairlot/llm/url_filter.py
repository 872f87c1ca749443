"""Match URLs against allowlists and blocklists of any size, using sort-merge range joins in native Spark functions.

With its labels reversed, a host has each of its parent domains as a prefix, and all keys sharing a prefix form an
interval in sort order. These intervals are either nested or disjoint, so rules and URLs can be sorted together and
matched by a sweep line with a stack of open intervals. The first sweep finds the rule hosts matching each host,
and the second finds the longest matching rule path under each. Range partitions are swept in parallel and carry over
only their stack, so neither a large site nor a long rule list overloads a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    when,
)

from fairlot.llm.columns import ascii_lower, pack_columns, unpack_columns
from fairlot.operators.keys import join_lookup
from fairlot.operators.ordering import with_running_aggregates, with_running_sums
from fairlot.workspace import run_concurrently, materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def host_key(host: str) -> Column:
    """Reverse a host's labels and end each with a slash, which cannot occur in a host: ``net/example/www/``."""
    return concat(array_join(reverse(split(host, r"\.")), "/"), lit("/"))


def _path_key(host_prefix: Column) -> Column:
    return concat(host_prefix, lit("?"), col("path"))


class PrefixIntervals:
    """An index of rows with distinct ``key`` values, each representing the interval of all keys with that prefix."""

    def __init__(self, prefixes: DataFrame):
        # The byte 0xFF never occurs in UTF-8, so appending it to a prefix gives an exclusive upper bound.
        bounds_expr = (
            "stack(2, binary(key), 1, concat(binary(key), X'FF'), -1) AS (bound, step)"
        )
        bounds = prefixes.select(
            "key", struct("*").alias("interval"), expr(bounds_expr)
        )
        starts = with_running_sums(bounds, [], ["bound"], {"depth": "step"}).filter(
            "step = 1"
        )
        self._opened, metrics = materialize_with_metrics(
            starts.select("key", "interval", "depth"), depth=F.max("depth")
        )
        self._depths = range(1, (metrics["depth"] or 1) + 1)

    def sweep(self, points: DataFrame) -> DataFrame:
        """Add a ``stack`` column to ``points`` listing the intervals that contain each ``key``, innermost last.

        Level ``d`` of the stack is the most recently opened interval at depth ``d``, unless it has already closed.
        """
        events = self._opened.unionByName(points, allowMissingColumns=True)
        sort_keys = [
            "key",
            asc_nulls_last("depth"),
            *(name for name in points.columns if name != "key"),
        ]
        level_aggs = {
            f"level_{d}": (F.max, when(col("depth") == d, col("interval")))
            for d in self._depths
        }
        points_with_levels = with_running_aggregates(
            events, [], sort_keys, level_aggs
        ).filter("depth IS NULL")
        stack = F.filter(
            array(*level_aggs), lambda interval: col("key").startswith(interval["key"])
        )
        return points_with_levels.select(*points.columns, stack.alias("stack"))


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` to each page.

    The host follows the first ``://`` and is ASCII-lowercased; the path runs from there to the query or fragment.
    Both are empty if the URL is null or lacks ``://``. ``rules`` has the columns ``host``, ``path`` and
    ``verdict``. A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
    takes precedence, with ties going to the longer host, and block overrides allow for the same host and path. If no
    rule matches, ``rule`` is null and the verdict is ``default``.

    Rules without a host or a valid verdict are ignored, and a null path matches every path. Duplicate pages are
    preserved. Existing columns with the same names as the four output columns are overwritten.
    """
    rules = rules.select(
        ascii_lower(col("host")).alias("host"), "path", "verdict"
    ).fillna({"path": ""})
    rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    decision = expr(
        "struct(length(host || path) AS size, length(host) AS host_size, host || path AS rule, verdict)"
    )

    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    rows = pack_columns(pages, host=ascii_lower(host), path=path)
    host_intervals, path_intervals, distinct_urls = run_concurrently(
        pages.sparkSession,
        lambda: PrefixIntervals(rules.select(host_key("host").alias("key")).distinct()),
        lambda: PrefixIntervals(
            rules.select(
                _path_key(host_key("host")).alias("key"), decision.alias("decision")
            )
        ),
        lambda: materialize(rows.select("host", "path").distinct()),
    )

    host_matches = host_intervals.sweep(
        distinct_urls.withColumn("key", host_key("host"))
    ).withColumn("listed", explode("stack"))
    host_matches = materialize(
        host_matches.select("host", "path", _path_key(col("listed.key")).alias("key"))
    )
    path_matches = path_intervals.sweep(host_matches).filter("size(stack) > 0")
    best_matches = path_matches.groupBy("host", "path").agg(
        F.max(element_at("stack", -1)["decision"]).alias("decision")
    )
    annotated = join_lookup(
        rows,
        best_matches.select("host", "path", "decision.rule", "decision.verdict"),
        ["host", "path"],
    )
    output_columns = {name: col(name) for name in ("host", "path", "rule")}
    return unpack_columns(
        annotated, **output_columns, verdict=coalesce("verdict", lit(default))
    )
