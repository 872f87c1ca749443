"""Queries that run each streaming job over a table in the data directory until all input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fairlot.queries.folder import (
    RUN_TIME,
    SCORING_MODEL_VERSION,
    path,
    rate_sources,
    table,
)
from fairlot.schemas import RAW_COLUMNS
from fairlot.streaming import ads, crawls, valuations
from fairlot.streaming.landing import LandingSource
from fairlot.workspace import make_staging_path


def _create_landing(spark: SparkSession, data_dir: str, name: str) -> LandingSource:
    return LandingSource(
        path(data_dir, name), make_staging_path(spark, "stream-checkpoint")
    )


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of landed pages and return the listings appended to the raw table."""
    pages_source = _create_landing(spark, data_dir, "listing_pages")
    updated_raw_df = ads.stream_ingest(
        spark,
        pages_source,
        make_staging_path(spark, "raw"),
        path(data_dir, "raw_listings"),
    )
    initial_max_line_no = (
        table(spark, data_dir, "raw_listings")
        .agg(expr("coalesce(max(line_no), 0)"))
        .scalar()
    )
    return updated_raw_df.filter(col("line_no") > initial_max_line_no).select(
        *RAW_COLUMNS
    )


def stream_curate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table from the stream of raw listings."""
    raw_source = _create_landing(spark, data_dir, "raw_listings")
    return ads.stream_curate(
        spark, raw_source, make_staging_path(spark, "curated"), rate_sources(data_dir)
    )


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations and unconverted prices per scrape date in the stream of raw listings."""
    raw_source = _create_landing(spark, data_dir, "raw_listings")
    return ads.stream_quality(
        spark,
        raw_source,
        make_staging_path(spark, "daily-quality"),
        rate_sources(data_dir),
    )


def stream_opportunity_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify the stream of raw listings, deduplicated by ID, and return the updated store."""
    return valuations.stream_opportunities(
        spark,
        _create_landing(spark, data_dir, "raw_listings"),
        store=make_staging_path(spark, "store"),
        export=make_staging_path(spark, "export"),
        bundles=path(data_dir, "model_bundles"),
        rates=rate_sources(data_dir),
        run_time=RUN_TIME,
        initial=path(data_dir, "opportunities"),
    )


def stream_upsert_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of scored listings and return the updated store."""
    scored_source = _create_landing(spark, data_dir, "scored_listings")
    initial_path = path(data_dir, "opportunities")
    return valuations.stream_upserts(
        spark,
        scored_source,
        make_staging_path(spark, "store"),
        SCORING_MODEL_VERSION,
        RUN_TIME,
        initial_path,
    )


def stream_value_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per streamed valuation request: a predicted price or the rejection reasons."""
    requests_source = _create_landing(spark, data_dir, "valuation_requests")
    return valuations.stream_requests(
        spark,
        requests_source,
        make_staging_path(spark, "answers"),
        path(data_dir, "model_bundles"),
    )


def stream_rank_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each scoring batch's ranking, using its own neutral zone, as scored listings arrive."""
    scored_source = _create_landing(spark, data_dir, "scored_listings")
    return valuations.stream_rankings(
        spark,
        scored_source,
        make_staging_path(spark, "rankings"),
        make_staging_path(spark, "export"),
    )


def stream_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the state of each crawl and segment from the fetch log stream."""
    return crawls.stream_progress(
        spark,
        _create_landing(spark, data_dir, "fetch_log"),
        make_staging_path(spark, "crawl-progress"),
    )


def stream_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain layout drift alerts from the fetch log stream."""
    return crawls.stream_drift(
        spark,
        _create_landing(spark, data_dir, "fetch_log"),
        make_staging_path(spark, "alerts"),
    )
