"""Tests for sessionizing synthetic fetch logs, against hand-computed results and a Python reference implementation."""

import random
from datetime import timedelta
from itertools import groupby
from operator import itemgetter

import pytest

from fairlot.operators.frames import create_dataframe
from fairlot.operators.sessions import CrawlRules, sessionize_fetches
from fairlot.plans.progress import save_sessions
from fairlot.queries.ingestion import crawl_retry_sessions
from fairlot.schemas import FETCH_LOG
from tests.samples import RUN_TIME
from tests.support import (
    assert_same_rows,
    write_landing_file,
    records,
    read_stored_table,
)


def make_fetch(fetch_id: int, status: int | None, **overrides) -> dict:
    defaults = {
        "crawl_id": 1,
        "segment": "a",
        "page_no": 1,
        "n_cards": 20,
        "ts": RUN_TIME - timedelta(seconds=fetch_id),
    }
    return defaults | {"fetch_id": fetch_id, "http_status": status} | overrides


def summarize_first_session(
    fetches: list[dict], page_budget: int, retries: int
) -> dict:
    page_has_cards = []
    n_failures = 0
    n_pauses = 0
    end_reason = None
    for n_fetches, fetch in enumerate(fetches, 1):
        status = fetch["http_status"]
        if status == 404 or (status == 202 and fetch["page_no"] >= 100):
            end_reason = "not_found" if status == 404 else "page_cap"
        elif status == 200:
            page_has_cards = [*page_has_cards, (fetch["n_cards"] or 0) > 0]
            n_failures = 0
            end_reason = (
                "empty_pages"
                if page_has_cards[-2:] == [False, False]
                else "budget_used" if len(page_has_cards) == page_budget else None
            )
        elif status is not None and (n_failures := n_failures + 1) > retries:
            n_failures = 0
            n_pauses = n_pauses + (status == 202)
            end_reason = (
                "gave_up_error"
                if status != 202
                else "gave_up_blocked" if n_pauses == 3 else None
            )
        if end_reason:
            break
    end_reason = end_reason or ("interrupted" if status == 200 else "still_retrying")
    timestamps = {"started_at": fetches[0]["ts"], "ended_at": fetch["ts"]}
    return {
        "ending": end_reason,
        "n_fetches": n_fetches,
        "n_pages": len(page_has_cards),
        "n_pauses": n_pauses,
        **timestamps,
    }


def reference_sessions(
    log: list[dict], page_budget: int, retries: int = 5
) -> list[dict]:
    log = sorted(
        {row["fetch_id"]: row for row in log}.values(),
        key=itemgetter("crawl_id", "segment", "fetch_id"),
    )
    sessions = []
    for (crawl_id, segment), fetches in groupby(log, itemgetter("crawl_id", "segment")):
        remaining = list(fetches)
        session_key = {
            "page_budget": page_budget,
            "crawl_id": crawl_id,
            "segment": segment,
            "session_no": 0,
        }
        while remaining:
            session_key["session_no"] += 1
            sessions.append(
                session_key | summarize_first_session(remaining, page_budget, retries)
            )
            remaining = remaining[sessions[-1]["n_fetches"] :]
    return sessions


def test_detects_each_session_end_reason(spark, tmp_path):
    statuses = (
        [200, 500, 200, 500, None, 200]
        + [202, None, 503]
        + [500, 202, 200, 202, 202, 202, 202]
        + [404]
    )
    log = [make_fetch(fetch_id, status) for fetch_id, status in enumerate(statuses)]
    log += [
        make_fetch(20, 200, n_cards=0),
        make_fetch(21, 500),
        make_fetch(22, 200, n_cards=None),
        make_fetch(23, 202, page_no=100),
    ]
    log += [
        make_fetch(24, 200),
        make_fetch(25, None),
        make_fetch(25, None),
        make_fetch(18, 200, segment="A"),
    ]
    rules = CrawlRules(page_budget=3, retries=1)
    sessions = save_sessions(
        spark,
        write_landing_file(tmp_path / "log", log, FETCH_LOG),
        f"{tmp_path}/sessions",
        rules,
    )
    assert [
        tuple(row.values())[2:8] for row in records(sessions, "segment", "session_no")
    ] == [
        ("A", 1, "interrupted", 1, 1, 0),
        ("a", 1, "budget_used", 6, 3, 0),
        ("a", 2, "gave_up_error", 3, 0, 0),
        ("a", 3, "gave_up_blocked", 7, 1, 3),
        ("a", 4, "not_found", 1, 0, 0),
        ("a", 5, "empty_pages", 3, 2, 0),
        ("a", 6, "page_cap", 1, 0, 0),
        ("a", 7, "still_retrying", 2, 1, 0),
    ]


def test_segment_spanning_many_blocks_and_arrow_batches_matches_reference(
    spark, many_blocks
):
    rng = random.Random(4)
    status_weights = {200: 90, 202: 160, 500: 25, None: 10, 404: 1}
    log = [
        make_fetch(
            fetch_id,
            rng.choices(list(status_weights), status_weights.values())[0],
            segment=rng.choice(
                ["hot"] * 8 + ["", f"a{fetch_id % 9}", f"z{fetch_id % 9}"]
            ),
            n_cards=rng.choice([20] * 9 + [0]),
            page_no=rng.choice([99] * 300 + [100]),
        )
        for fetch_id in range(12_000)
    ]
    log += rng.sample(log, 300)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    try:
        sessions = records(
            sessionize_fetches(
                create_dataframe(spark, log, FETCH_LOG),
                CrawlRules(),
                CrawlRules(7, retries=3),
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len({session["ending"] for session in sessions}) == 8
    assert_same_rows(
        sessions, reference_sessions(log, 0) + reference_sessions(log, 7, retries=3)
    )


def test_crawl_retry_sessions_matches_reference(spark, small_data):
    log = read_stored_table(small_data, "fetch_log")
    assert_same_rows(
        crawl_retry_sessions(spark, small_data),
        reference_sessions(log, 0) + reference_sessions(log, 10),
    )


def test_empty_log_has_no_sessions_and_negative_retries_are_rejected(spark):
    assert (
        sessionize_fetches(create_dataframe(spark, [], FETCH_LOG), CrawlRules()).count()
        == 0
    )
    with pytest.raises(ValueError, match="negative"):
        CrawlRules(retries=-1)
