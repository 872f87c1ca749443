"""Ingestion queries for landed pages, crawl logs and exchange rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fairlot.operators import crawls, rates
from fairlot.operators.cards import TELLING_FEATURES, parse_cards
from fairlot.operators.sessions import CrawlRules, sessionize_fetches
from fairlot.plans import ingest, progress
from fairlot.plans.rates import import_rate_series
from fairlot.queries.folder import path, table
from fairlot.schemas import AD_ATTRIBUTES, RAW_LISTINGS
from fairlot.sources.csv_files import append_csv
from fairlot.sources.inputs import read_input
from fairlot.workspace import make_staging_path, repartition_if_small


def _load_cards(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return parse_cards(
        repartition_if_small(
            table(spark, data_dir, "listing_pages").select("page_id", "html")
        ),
        ["id", *columns],
    )


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID, link, type code, title and description of each listing card on the landed pages."""
    return _load_cards(
        spark, data_dir, ["link", "idtipopropiedad", "titulo", "descripcion"]
    )


def card_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the neighborhood and sub-neighborhood from each card's location line."""
    return _load_cards(spark, data_dir, ["barrio", "sub_barrio"])


def card_price_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's price, currency, fees and property type as strings."""
    return _load_cards(
        spark, data_dir, ["precio", "moneda", "expensas", "tipo_propiedad"]
    )


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's surface areas, rooms, bedrooms, bathrooms, parking and age as strings."""
    return _load_cards(spark, data_dir, AD_ATTRIBUTES)


def ingest_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed pages and return the listings appended to the raw table."""
    pages_path = path(data_dir, "listing_pages")
    initial_path = path(data_dir, "raw_listings")
    return ingest.ingest_pages(
        spark, pages_path, make_staging_path(spark, "raw"), initial=initial_path
    )


def rescan_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, cards and newly published listings per crawl and segment."""
    staging_dir = make_staging_path(spark, "rescan")
    return ingest.rescan_pages(
        spark,
        path(data_dir, "listing_pages"),
        f"{staging_dir}/new_ads",
        f"{staging_dir}/progress",
    )


def page_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new listings per landed page and flag pages that end a streak whose new listings lack features."""
    cards_df = _load_cards(spark, data_dir, TELLING_FEATURES)
    return crawls.detect_layout_drift(
        table(spark, data_dir, "listing_pages"),
        cards_df,
        table(spark, data_dir, "raw_listings"),
    )


def crawl_segment_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state and resume page for each crawl and segment."""
    return crawls.get_segment_states(
        crawls.deduplicate_fetches(table(spark, data_dir, "fetch_log"))
    ).drop("last_fetch_id")


def crawl_retry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crawl sessions and their stop reasons per segment, with no page budget and with a 10-page budget."""
    return sessionize_fetches(
        table(spark, data_dir, "fetch_log"), CrawlRules(), CrawlRules(page_budget=10)
    )


def crawl_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restart action for each crawl and planned segment, in normal and periodic mode."""
    progress_path = make_staging_path(spark, "crawl-progress")
    progress.save_crawl_progress(spark, path(data_dir, "fetch_log"), progress_path)
    return progress.plan_restart(
        spark,
        path(data_dir, "fetch_log"),
        path(data_dir, "crawl_segments"),
        progress_path,
    )


def crawl_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs of planned pages that each crawl has yet to fetch."""
    fetches_df = crawls.deduplicate_fetches(table(spark, data_dir, "fetch_log"))
    return crawls.find_missing_pages(
        fetches_df, table(spark, data_dir, "crawl_segments")
    )


def crawl_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetches whose new listings lack features, from the third consecutive occurrence onward."""
    return crawls.drift_alerts(
        crawls.pages_with_cards(table(spark, data_dir, "fetch_log"))
    )


def crawl_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of cards seen and listings stored at each page, per segment and per crawl."""
    return crawls.running_totals(table(spark, data_dir, "fetch_log"))


def raw_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw listings to a CSV directory in two batches (odd lines, then even) and read them back."""
    raw_df = table(spark, data_dir, "raw_listings")
    csv_dir = make_staging_path(spark, "raw-csv")
    for predicate in ("line_no % 2 != 0", "line_no % 2 = 0"):
        append_csv(raw_df.filter(predicate), csv_dir, RAW_LISTINGS)
    return read_input(spark, csv_dir, RAW_LISTINGS)


def import_fx_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each market's latest valid rate series download as its history and return the entries."""
    return import_rate_series(
        spark, path(data_dir, "fx_replies"), make_staging_path(spark, "rate-history")
    )


def fx_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the length, date range and duplicate dates of each market's latest valid rate series."""
    return rates.series_summary(
        rates.get_latest_series(
            rates.parse_series_downloads(table(spark, data_dir, "fx_replies"))
        )
    )
