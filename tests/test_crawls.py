"""Tests for deriving crawl states and plans from the fetch log, and for ingesting landed pages."""

import math
import statistics
from datetime import UTC, datetime
from itertools import groupby

import pytest

from fairlot.operators import crawls, keys
from fairlot.operators.frames import create_dataframe
from fairlot.operators.offers import GOOD
from fairlot.plans import progress
from fairlot.queries.opportunities import pages_to_ranked_offers
from fairlot.schemas import FETCH_LOG, LISTING_PAGES
from fairlot.sources.table import Table
from tests.samples import RAW_ADS, write_bundles, write_rate_history
from tests.support import collect_column, write_landing_file, records, stop

# Segment -> (fetches as (page_no, http_status, n_cards), expected end state, expected resume page).
FETCH_HISTORY_CASES = {
    "capped": ([(99, 200, 20), (100, 202, None)], "page_cap", None),
    "recovered": ([(1, 202, None), (1, 200, 20), (2, 404, None)], "not_found", None),
    "blocked": ([(5, 200, 20), (6, 202, None), (6, 202, None)], "blocked", 6),
    "blocked at once": ([(1, 202, None)], "blocked", 1),
    "dry": (
        [(1, 200, 20), (2, 200, 0), (3, 503, None), (3, 200, None)],
        "empty_pages",
        None,
    ),
    "one empty page": ([(1, 200, 0), (2, 200, 20), (3, 200, 0)], "interrupted", 3),
    "silent": ([(1, 200, 0), (2, 200, 0), (3, None, None)], "interrupted", 1),
    "broken": ([(1, 200, 20), (2, 500, 20)], "failed", 2),
}


def fetch_log() -> list[dict]:
    fetches = [
        (segment, *fetch)
        for segment, (history, *_) in FETCH_HISTORY_CASES.items()
        for fetch in history
    ]
    columns = ("fetch_id", "crawl_id", "segment", "page_no", "http_status", "n_cards")
    rows = [
        dict(zip(columns, (fetch_id, 1, *fetch), strict=True))
        for fetch_id, fetch in enumerate(fetches)
    ]
    return rows[::-1] + rows


def make_listing_page(
    page_id: int, *listing_ids: str, crawl_id: int = 1, segment: str = "a"
) -> dict:
    markup = "".join(
        f'<div class="listing__item"><a data-item-card="{listing_id}" montooperacion="{page_id}"></a></div>'
        for listing_id in listing_ids
    )
    fetched_at = datetime(2026, 8, 3, tzinfo=UTC)
    return dict(
        zip(
            LISTING_PAGES.names,
            (page_id, crawl_id, segment, page_id, fetched_at, markup or None),
            strict=True,
        )
    )


def test_last_fetch_determines_segment_end_state(spark):
    states = records(
        crawls.get_segment_states(
            crawls.deduplicate_fetches(create_dataframe(spark, fetch_log(), FETCH_LOG))
        )
    )
    actual = {
        state["segment"]: (state["n_fetches"], state["ending"], state["resume_page"])
        for state in states
    }
    assert actual == {
        segment: (len(history), *outcome)
        for segment, (history, *outcome) in FETCH_HISTORY_CASES.items()
    }


def test_restart_uses_saved_progress_and_ignores_corrupt_progress(spark, tmp_path):
    log_path = write_landing_file(tmp_path / "log", fetch_log(), FETCH_LOG)
    segments_path = str(tmp_path / "plan")
    progress_dir = tmp_path / "progress"
    progress.save_segments(spark, segments_path, ["blocked", "capped", "new"])

    def get_restart_decisions():
        plan = records(
            progress.plan_restart(spark, log_path, segments_path, str(progress_dir)),
            "segment",
            "periodic",
        )
        return [(row["decision"], row["start_page"]) for row in plan]

    from_scratch = [("start", 1)] * 6
    assert get_restart_decisions() == from_scratch
    progress.save_crawl_progress(spark, log_path, str(progress_dir))
    assert get_restart_decisions() == [
        ("resume", 6),
        ("resume", 6),
        ("skip", None),
        *from_scratch[:3],
    ]
    # Deliberately corrupt the data files first, then the version manifest that lists them.
    for pattern in "data/*/*.parquet", "_versions/0*":
        for file in progress_dir.glob(pattern):
            file.write_text("{ cut off")
        assert get_restart_decisions() == from_scratch


def test_builds_urls_for_missing_pages(spark):
    segments_df = crawls.plan_segments(spark, ["quenal"], ["casa"]).union(
        crawls.plan_segments(spark)
    )
    fetches_df = crawls.deduplicate_fetches(
        create_dataframe(spark, fetch_log(), FETCH_LOG)
    )
    assert collect_column(
        crawls.find_missing_pages(fetches_df, segments_df, page_cap=2), "url"
    ) == [
        "https://avisos.example/inmuebles/casa-en-venta/capital-federal/quenal",
        "https://avisos.example/inmuebles/casa-en-venta/capital-federal/quenal?pagina-2",
        "https://avisos.example/inmuebles/venta/capital-federal",
        "https://avisos.example/inmuebles/venta/capital-federal?pagina-2",
    ]


def test_expand_crawl_segments_handles_large_segment_counts(spark):
    segments_df = spark.range(120_000).selectExpr(
        "string(id) AS segment", "'x' AS barrio_slug", "'y' AS tipo_slug"
    )
    assert (
        crawls.expand_crawl_segments(
            spark.range(4).selectExpr("id % 2 AS crawl_id"), segments_df
        ).count()
        == 240_000
    )
