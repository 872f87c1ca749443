"""Derive crawl state, missing pages and layout drift from the request log and the landed pages.

A crawl is one pass over a list of searches, called segments; each segment has numbered result pages.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    sequence,
    when,
)

from fairlot.functions.text import null_if_empty
from fairlot.operators.cards import SITE, TELLING_FEATURES, new_cards
from fairlot.operators.frames import create_dataframe, combine_summaries
from fairlot.operators.ordering import SortedBlocks, find_streaks, top_per_group
from fairlot.schemas import CRAWL_SEGMENTS
from fairlot.workspace import materialize

SEGMENT_KEY = ["crawl_id", "segment"]

# Maximum pages the site serves per search. It returns HTTP 202 past this limit, and also when it blocks a client.
PAGE_CAP = 100
READ, BLOCKED, NOT_FOUND = 200, 202, 404
COMPLETE_END_REASONS = ("not_found", "page_cap", "empty_pages")

# This many consecutive pages whose new ads have none of the ``TELLING_FEATURES`` suggest a layout change.
DRIFT_STREAK = 3


def deduplicate_fetches(log: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct fetches in the log, with a ``has_cards`` flag and any extra ``columns``."""
    has_cards = expr(
        f"coalesce(http_status = {READ} AND n_cards > 0, false) AS has_cards"
    )
    return log.select(
        *SEGMENT_KEY, "fetch_id", "page_no", "http_status", has_cards, *columns
    ).distinct()


def _last_two_reads(fetches: DataFrame) -> DataFrame:
    reads = fetches.filter(col("http_status") == READ)
    return top_per_group(reads, SEGMENT_KEY, [desc("fetch_id")], 2, "_recency").drop(
        "_recency"
    )


def get_segment_states(fetches: DataFrame) -> DataFrame:
    """Return the end reason and resume page per crawl and segment, given the output of ``deduplicate_fetches``."""
    fetch_stats = fetches.groupBy(SEGMENT_KEY).agg(
        count("*").alias("n_fetches"),
        F.max("fetch_id").alias("last_fetch_id"),
        max_by("http_status", "fetch_id").alias("status"),
        max_by("page_no", "fetch_id").alias("page"),
        expr("coalesce(max(page_no) FILTER (WHERE has_cards), 0) AS last_good_page"),
    )
    recent_stats = (
        _last_two_reads(fetches)
        .groupBy(SEGMENT_KEY)
        .agg(expr("count_if(NOT has_cards) = 2 AS ran_dry"))
    )
    status = col("status")
    end_reason = (
        when(status == NOT_FOUND, "not_found")
        .when((status == BLOCKED) & (col("page") >= PAGE_CAP), "page_cap")
        .when(status == BLOCKED, "blocked")
        .when((status == READ) & col("ran_dry"), "empty_pages")
        .when((status == READ) | status.isNull(), "interrupted")
        .otherwise("failed")
    )
    is_complete = end_reason.isin(*COMPLETE_END_REASONS)
    return combine_summaries(SEGMENT_KEY, fetch_stats, recent_stats).select(
        *SEGMENT_KEY,
        end_reason.alias("ending"),
        is_complete.alias("complete"),
        "last_good_page",
        when(~is_complete, col("last_good_page") + 1).alias("resume_page"),
        "n_fetches",
        "last_fetch_id",
    )


def compact_fetches(fetches: DataFrame) -> DataFrame:
    """Keep the fetches (at most four per crawl and segment) needed to derive its state, even after more arrive."""
    latest = top_per_group(fetches, SEGMENT_KEY, [desc("fetch_id")], 1, "_rank")
    highest_page = top_per_group(
        fetches.filter("has_cards"),
        SEGMENT_KEY,
        [desc("page_no"), "fetch_id"],
        1,
        "_rank",
    )
    return (
        latest.union(highest_page)
        .drop("_rank")
        .union(_last_two_reads(fetches))
        .distinct()
    )


def plan_segments(
    spark: SparkSession, areas: Sequence[str] = (), types: Sequence[str] = ()
) -> DataFrame:
    """Build one segment per combination of area and type slug; narrow searches stay under the page cap."""
    records = (
        {
            "segment": "/".join(filter(None, (area, type_slug))) or "all",
            "barrio_slug": area,
            "tipo_slug": type_slug,
        }
        for area, type_slug in product(
            dict.fromkeys(areas or [None]), dict.fromkeys(types or [None])
        )
    )
    return create_dataframe(spark, records, CRAWL_SEGMENTS)


def select_segments(
    segments: DataFrame, areas: Sequence[str] = (), property_type: str | None = None
) -> DataFrame:
    """Return segment names for ``areas`` (default: any single area) and the type (default: the all-types search)."""
    matches_area = (
        col("barrio_slug").isin(*areas) if areas else col("barrio_slug") != ""
    )
    matches_type = null_if_empty("tipo_slug").eqNullSafe(property_type or None)
    return segments.filter(matches_area & matches_type).select("segment").distinct()


def expand_crawl_segments(crawls: DataFrame, segments: DataFrame) -> DataFrame:
    """Cross join each distinct ``crawl_id`` in ``crawls`` with ``segments``, since every crawl plans every segment."""
    return (
        crawls.select("crawl_id")
        .distinct()
        .crossJoin(segments.select(CRAWL_SEGMENTS.names))
    )


def build_resume_plan(
    planned: DataFrame, progress: DataFrame, modes: Sequence[bool] = (False, True)
) -> DataFrame:
    """Decide whether a restarted crawl skips, resumes or starts each planned segment, for each value of ``periodic``.

    A periodic crawl looks for newly published ads, so it recrawls completed segments.
    """
    joined = planned.join(
        progress.select(*SEGMENT_KEY, "complete", "resume_page"), SEGMENT_KEY, "left"
    )
    decision = "CASE WHEN NOT complete THEN 'resume' WHEN complete AND NOT periodic THEN 'skip' ELSE 'start' END"
    resume_plan = joined.withColumn("periodic", explode(lit(list(modes)))).withColumn(
        "decision", expr(decision)
    )
    start_page = expr(
        "CASE decision WHEN 'start' THEN 1 WHEN 'resume' THEN resume_page END AS start_page"
    )
    return resume_plan.select(*SEGMENT_KEY, "periodic", "decision", start_page)


def search_url(site: str = SITE) -> Column:
    """Build the URL of the first search results page from ``tipo_slug`` and ``barrio_slug``."""
    search_path = concat_ws("-en-", null_if_empty("tipo_slug"), lit("venta"))
    return concat_ws(
        "/",
        lit(f"{site}/inmuebles"),
        search_path,
        lit("capital-federal"),
        null_if_empty("barrio_slug"),
    )


def find_missing_pages(
    fetches: DataFrame, segments: DataFrame, site: str = SITE, page_cap: int = PAGE_CAP
) -> DataFrame:
    """Return the pages still to fetch in each crawl's incomplete segments, with their URL and attempt count."""
    fetches = materialize(fetches)
    page_attempts = (
        fetches.filter(col("page_no").between(1, page_cap))
        .groupBy(*SEGMENT_KEY, "page_no")
        .agg(
            expr(
                f"struct(count(*) AS n_tries, bool_or(http_status = {READ}) AS was_read) AS tried"
            )
        )
    )
    # A segment's attempts fit in one map of at most ``page_cap`` entries, so join before exploding the pages.
    attempts = page_attempts.groupBy(SEGMENT_KEY).agg(
        expr("map_from_entries(collect_list((page_no, tried))) AS tries")
    )
    incomplete_segments = (
        expand_crawl_segments(fetches, segments)
        .join(get_segment_states(fetches).filter("complete"), SEGMENT_KEY, "left_anti")
        .join(attempts, SEGMENT_KEY, "left")
        .select(*SEGMENT_KEY, "tries", search_url(site).alias("search"))
        .repartition(fetches.sparkSession.sparkContext.defaultParallelism, *SEGMENT_KEY)
    )
    pages = incomplete_segments.withColumn(
        "page_no", explode(sequence(lit(1), lit(page_cap)))
    )
    return pages.filter(
        "try_element_at(tries, page_no).was_read IS NOT TRUE"
    ).selectExpr(
        *SEGMENT_KEY,
        "page_no",
        "if(page_no = 1, search, search || '?pagina-' || page_no) AS url",
        "coalesce(try_element_at(tries, page_no).n_tries, 0) AS n_tries",
    )


def running_totals(log: DataFrame) -> DataFrame:
    """Return successful fetches with running totals of cards and new ads per segment, and of new ads per crawl."""
    counts = (coalesce(name, lit(0)).alias(name) for name in ("n_cards", "n_new"))
    reads = log.filter(col("http_status") == READ).select(
        "fetch_id", *SEGMENT_KEY, "page_no", *counts
    )
    segment_spec = SEGMENT_KEY, {
        "cards_so_far": (F.sum, "n_cards"),
        "new_so_far": (F.sum, "n_new"),
    }
    crawl_spec = ["crawl_id"], {"crawl_new_so_far": (F.sum, "n_new")}
    totals = SortedBlocks.sort(
        reads, ["crawl_id"], ["fetch_id"], distinct=True
    ).accumulate(segment_spec, crawl_spec)
    return totals.select(
        *reads.columns, "cards_so_far", "new_so_far", "crawl_new_so_far"
    )


def pages_with_cards(log: DataFrame) -> DataFrame:
    """Return the distinct fetches with cards, flagged ``suspect`` if they have new ads but none with features."""
    is_suspect = expr("coalesce(n_new, 0) > 0 AND any_feature IS NOT TRUE AS suspect")
    with_cards = log.filter(f"http_status = {READ} AND n_cards > 0")
    return with_cards.select("fetch_id", *SEGMENT_KEY, "page_no", is_suspect).distinct()


def drift_alerts(pages: DataFrame) -> DataFrame:
    """Return the rows of ``pages_with_cards`` whose suspect streak within the segment is at least ``DRIFT_STREAK``."""
    streaks = find_streaks(pages, SEGMENT_KEY, ["fetch_id"], col("suspect"), "page_no")
    alerts = streaks.filter(col("streak") >= DRIFT_STREAK)
    return alerts.select(
        "fetch_id",
        *SEGMENT_KEY,
        "page_no",
        "streak",
        col("streak_start").alias("first_page"),
    )


def page_yields(pages: DataFrame, cards: DataFrame, new_ads: DataFrame) -> DataFrame:
    """Count the cards, new ads and new ads with features on each page."""
    has_features = isnotnull(coalesce(*TELLING_FEATURES))
    flags = cards.select(
        "page_id", lit(False).alias("is_new"), lit(False).alias("has_features")
    ).union(new_ads.select("page_id", lit(True), has_features))
    conditions = {
        "n_ads": "NOT is_new",
        "n_new": "is_new",
        "n_with_features": "has_features",
    }
    counts = flags.groupBy("page_id").agg(
        *(expr(f"count_if({cond}) AS {name}") for name, cond in conditions.items())
    )
    page_counts = pages.select("page_id", *SEGMENT_KEY, "page_no").join(
        counts, "page_id", "left"
    )
    return page_counts.withColumns(
        {name: expr(f"int(coalesce({name}, 0))") for name in conditions}
    )


def suspect_pages(yields: DataFrame) -> DataFrame:
    """Return the rows of ``page_yields`` that have new ads but none with features, each with its ``streak``."""
    is_suspect = expr("n_new > 0 AND n_with_features = 0")
    return find_streaks(
        yields.filter("n_ads > 0"),
        SEGMENT_KEY,
        ["page_no", "page_id"],
        is_suspect,
        "page_no",
    )


def detect_layout_drift(
    pages: DataFrame, cards: DataFrame, stored_ads: DataFrame
) -> DataFrame:
    """Return each page with its count of ads not in ``stored_ads``, its suspect streak and an alert flag."""
    cards = materialize(cards.select("page_id", "card_no", "id", *TELLING_FEATURES))
    yields = materialize(page_yields(pages, cards, new_cards(cards, stored_ads)))
    return yields.join(
        suspect_pages(yields).select("page_id", "streak"), "page_id", "left"
    ).withColumns(
        {
            "streak": expr("CASE WHEN n_ads > 0 THEN coalesce(streak, 0) END"),
            "alert": expr(f"coalesce(streak, 0) >= {DRIFT_STREAK}"),
        }
    )
