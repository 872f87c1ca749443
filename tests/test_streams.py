"""Tests that streaming jobs match batch results across micro-batch boundaries, restarts and replays."""

import random
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from fairlot.queries.folder import RUN_TIME, SCORING_MODEL_VERSION, path, rate_sources
from fairlot.schemas import FETCH_LOG, TABLES
from fairlot.sources.inputs import read_input
from fairlot.sources.table import Table
from fairlot.streaming import ads, crawls, valuations
from fairlot.streaming.landing import LandingSource
from tests.support import (
    assert_same_rows,
    collect_column,
    write_landing_file,
    records,
    run_stored_sql,
    read_stored_table,
)


@pytest.fixture
def streamed(tiny_data, tmp_path):
    """Run a job on half of a table, delete its checkpoint commits to force a replay, then add the rest and rerun."""

    def run(
        table_name: str,
        job: Callable[[LandingSource], DataFrame],
        shuffled: bool = False,
    ) -> DataFrame:
        schema = TABLES[table_name]
        checkpoint_dir = tmp_path / "checkpoint"
        rows = sorted(
            read_stored_table(tiny_data, table_name),
            key=lambda row: row[schema.names[0]],
        )
        if shuffled:
            rows = random.Random(2).sample(rows + rows[::3], len(rows) + len(rows[::3]))
        source = LandingSource(
            write_landing_file(tmp_path / "landing", rows[: len(rows) // 2], schema),
            str(checkpoint_dir),
            files_per_batch=1,
        )
        job(source)
        for commit_file in (checkpoint_dir / "commits").iterdir():
            commit_file.unlink()
        write_landing_file(tmp_path / "landing", rows[len(rows) // 2 :], schema)
        return job(source)

    return run


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.mark.parametrize(
    ("job", "result"),
    [
        (ads.stream_curate, "curate_listings"),
        (ads.stream_quality, "stream_daily_quality"),
    ],
)
def test_curation_and_quality_streams_match_batch(
    spark, tiny_data, streamed, output, job, result
):
    actual_df = streamed(
        "raw_listings",
        lambda source: job(spark, source, output, rate_sources(tiny_data)),
    )
    assert_same_rows(actual_df, run_stored_sql(tiny_data, result))


def test_opportunity_stream_matches_batch_and_exports_new_ads_once(
    spark, tiny_data, streamed, output, tmp_path
):
    export_dir = tmp_path / "export"
    initial_path = path(tiny_data, "opportunities")
    job_args = (
        output,
        str(export_dir),
        path(tiny_data, "model_bundles"),
        rate_sources(tiny_data),
        RUN_TIME,
        initial_path,
    )
    store_df = streamed(
        "raw_listings",
        lambda source: valuations.stream_opportunities(spark, source, *job_args),
    )
    assert_same_rows(store_df, run_stored_sql(tiny_data, "opportunity_etl"))
    exported_ids = [
        ad_id
        for folder in export_dir.iterdir()
        for ad_id in collect_column(read_input(spark, str(folder)), "id")
    ]
    assert sorted(
        exported_ids + collect_column(read_input(spark, initial_path), "id")
    ) == collect_column(store_df, "id")


def test_upsert_stream_matches_batch(spark, tiny_data, streamed, output):
    job_args = (
        output,
        SCORING_MODEL_VERSION,
        RUN_TIME,
        path(tiny_data, "opportunities"),
    )
    store_df = streamed(
        "scored_listings",
        lambda source: valuations.stream_upserts(spark, source, *job_args),
    )
    assert_same_rows(store_df, run_stored_sql(tiny_data, "upsert_opportunities"))


def test_valuation_request_stream_matches_batch(spark, tiny_data, streamed, output):
    bundles_path = path(tiny_data, "model_bundles")
    responses_df = streamed(
        "valuation_requests",
        lambda source: valuations.stream_requests(spark, source, output, bundles_path),
        True,
    )
    assert_same_rows(responses_df, run_stored_sql(tiny_data, "stream_value_requests"))


@pytest.mark.parametrize(
    ("job", "result"),
    [
        (crawls.stream_progress, "stream_crawl_progress"),
        (crawls.stream_drift, "crawl_drift_alerts"),
    ],
)
def test_crawl_streams_match_batch_for_out_of_order_fetches(
    spark, tiny_data, streamed, output, job, result
):
    actual_df = streamed(
        "fetch_log", lambda source: job(spark, source, output), shuffled=True
    )
    assert_same_rows(actual_df, run_stored_sql(tiny_data, result))


def test_rejects_versioned_table_as_landing_source(spark, tmp_path, output):
    table = Table(spark, str(tmp_path / "log")).create_if_absent(FETCH_LOG)
    with pytest.raises(ValueError, match="versioned table"):
        crawls.stream_progress(
            spark, LandingSource(table.path, str(tmp_path / "checkpoint")), output
        )


def test_late_arriving_fetch_adds_or_retracts_alerts(spark, tmp_path, output):
    def ingest_and_get_alerts(*fetch_ids: int, any_feature: bool = False):
        base_fetch = {
            "crawl_id": 1,
            "segment": "a",
            "http_status": 200,
            "n_cards": 20,
            "n_new": 5,
            "any_feature": any_feature,
        }
        source_path = write_landing_file(
            tmp_path / "log",
            [
                base_fetch | {"fetch_id": fetch_id, "page_no": fetch_id}
                for fetch_id in fetch_ids
            ],
            FETCH_LOG,
        )
        alerts_df = crawls.stream_drift(
            spark, LandingSource(source_path, str(tmp_path / "checkpoint")), output
        )
        return [
            (alert["fetch_id"], alert["streak"], alert["first_page"])
            for alert in records(alerts_df, "fetch_id")
        ]

    assert ingest_and_get_alerts(2, 3, 5) == [(5, 3, 2)]
    assert ingest_and_get_alerts(1, 5) == [(3, 3, 1), (5, 4, 1)]
    assert ingest_and_get_alerts(4, any_feature=True) == [(3, 3, 1)]


def test_upsert_keeps_highest_line_number_regardless_of_arrival_order(
    spark, tmp_path, output
):
    for line_no_by_id in {"a": 2, "b": 3}, {"a": 1, "b": 4}:
        scored_ads = [
            {"line_no": line_no, "id": ad_id, "precio_usd": line_no}
            for ad_id, line_no in line_no_by_id.items()
        ]
        source_path = write_landing_file(
            tmp_path / "valued", scored_ads, TABLES["scored_listings"]
        )
    store_df = valuations.stream_upserts(
        spark,
        LandingSource(source_path, str(tmp_path / "checkpoint"), 1),
        output,
        SCORING_MODEL_VERSION,
    )
    assert collect_column(store_df, "precio_usd", "id") == [2, 4]


def test_run_with_multiple_micro_batches_ranks_and_exports_once(
    spark, tmp_path, output
):
    for line_no, prediction in enumerate([90, 130, 110]):
        scored_ad = {
            "line_no": line_no,
            "precio_usd": 100,
            "precio_predicho_usd": prediction,
            "fecha_prediccion": "2026-05-04",
        }
        source_path = write_landing_file(
            tmp_path / "valued", [scored_ad], TABLES["scored_listings"]
        )
    source = LandingSource(source_path, f"{tmp_path}/checkpoint", files_per_batch=1)
    for _ in range(2):
        ranked_df = valuations.stream_rankings(spark, source, output, f"{output}-csv")
        assert collect_column(ranked_df, "rank_no", "line_no") == [3, 1, 2]
        assert [folder.name for folder in (tmp_path / "output-csv").iterdir()] == [
            "00000003"
        ]


@pytest.mark.parametrize("job", [crawls.stream_progress, crawls.stream_drift])
def test_single_crawl_batch_writes_only_its_partition(spark, tmp_path, output, job):
    def ingest_and_list_partitions(*crawl_ids: int, fetch_id_offset: int) -> set:
        base_fetch = {
            "segment": "a",
            "http_status": 200,
            "n_cards": 20,
            "page_no": fetch_id_offset,
        }
        log = [
            base_fetch | {"crawl_id": crawl_id, "fetch_id": fetch_id_offset + crawl_id}
            for crawl_id in crawl_ids
        ]
        job(
            spark,
            LandingSource(
                write_landing_file(tmp_path / "log", log, FETCH_LOG),
                str(tmp_path / "checkpoint"),
            ),
            output,
        )
        return set((tmp_path / "output").glob("data/*/*=*"))

    partitions_before = ingest_and_list_partitions(1, 2, 3, fetch_id_offset=10)
    assert [
        folder.name
        for folder in ingest_and_list_partitions(2, fetch_id_offset=20)
        - partitions_before
    ] == ["key_bucket=2"]


def test_late_arriving_ad_reranks_only_its_date_partition(spark, tmp_path, output):
    def ingest_and_rank(**prediction_by_date) -> DataFrame:
        scored_ads = [
            {
                "line_no": prediction,
                "precio_usd": 100,
                "precio_predicho_usd": prediction,
                "fecha_prediccion": date or None,
            }
            for date, prediction in prediction_by_date.items()
        ]
        source = LandingSource(
            write_landing_file(
                tmp_path / "valued", scored_ads, TABLES["scored_listings"]
            ),
            f"{tmp_path}/checkpoint",
        )
        return valuations.stream_rankings(spark, source, output, f"{output}-csv")

    ingest_and_rank(**{"2026-05-04": 90, "2026-05-08": 95, "": 99})
    partitions_before = set((tmp_path / "output").glob("data/*/*=*"))
    assert collect_column(
        ingest_and_rank(**{"2026-05-04": 120}), "rank_no", "line_no"
    ) == [2, 1, 1, 1]
    (rewritten_partition,) = (
        set((tmp_path / "output").glob("data/*/*=*")) - partitions_before
    )
    assert rewritten_partition.name == "key_bucket=2026-05-04"
