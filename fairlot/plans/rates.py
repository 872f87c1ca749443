"""Persist the exchange rate history and configure the rate sources used by jobs."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairlot.operators import rates
from fairlot.operators.curation import rates_by_scrape_date
from fairlot.operators.frames import create_dataframe
from fairlot.plans.reporting import log_report
from fairlot.schemas import FX_HISTORY, FX_REPLIES, RAW_LISTINGS
from fairlot.sources import files
from fairlot.sources.csv_files import export_csv
from fairlot.sources.inputs import (
    has_files_with_extension,
    fingerprint_input,
    read_input,
    read_json_files,
    read_optional,
)
from fairlot.sources.table import save_table
from fairlot.workspace import materialize, repartition_if_small

log = logging.getLogger(__name__)


def read_responses(
    spark: SparkSession, path: str, market: str = rates.DEFAULT_MARKET
) -> DataFrame:
    """Read rate service responses from a table or JSON files. Files without a market partition default to ``market``."""
    if files.exists(spark, path) and has_files_with_extension(spark, path, ".json"):
        return materialize(
            rates.files_to_responses(read_json_files(spark, path), market)
        )
    return read_input(spark, path, FX_REPLIES)


@dataclass(frozen=True)
class RateSources:
    """Paths to one market's rate history and to the rate service responses (table or files). Both are optional."""

    history: str | None = None
    replies: str | None = None
    market: str = rates.DEFAULT_MARKET

    def daily_rates(self, spark: SparkSession) -> DataFrame:
        """Return one rate per day; see ``operators.rates.daily_rates``."""
        history_df = read_optional(spark, self.history, FX_HISTORY)
        return rates.daily_rates(history_df, self.landed_replies(spark), self.market)

    def landed_replies(self, spark: SparkSession) -> DataFrame:
        """Read the landed responses, or return an empty DataFrame if there are none."""
        if self.replies and files.exists(spark, self.replies):
            return read_responses(spark, self.replies, self.market)
        return create_dataframe(spark, [], FX_REPLIES)

    def signature(self, spark: SparkSession) -> str:
        """Return a fingerprint of the sources that changes whenever the rates may have changed."""
        return "; ".join(
            [
                self.market,
                fingerprint_input(spark, self.history),
                fingerprint_input(spark, self.replies),
            ]
        )


def _get_latest_series(replies: DataFrame) -> DataFrame:
    """Each market's newest good series; refused downloads and repeated dates are reported."""
    downloads_df = materialize(rates.parse_series_downloads(replies))
    rejected_df = downloads_df.filter("refusal IS NOT NULL").drop("entries")
    log_report(
        log,
        "refused download",
        rejected_df.orderBy(rejected_df.reply_id.desc()),
        logging.WARNING,
    )
    series_df = materialize(rates.get_latest_series(downloads_df))
    summary_df = materialize(rates.series_summary(series_df))
    log_report(log, "newest series", summary_df)
    duplicate_counts_df = summary_df.filter("n_repeated > 0").select(
        "market", "n_repeated"
    )
    log_report(
        log,
        "entries that share their date with another",
        duplicate_counts_df,
        logging.WARNING,
    )
    return series_df


def _to_history(series_df: DataFrame) -> DataFrame:
    """Convert series to sorted history rows. A market's series comes from one response, so one task can write it."""
    sorted_df = series_df.repartition("market").sortWithinPartitions(
        "market", "entry_no"
    )
    return sorted_df.select("market", "fecha", "compra", "venta")


def import_rate_series(
    spark: SparkSession, replies: str, output: str, market: str = rates.DEFAULT_MARKET
) -> DataFrame:
    """Save each market's latest valid full-series download as a CSV history and return its entries.

    Each output directory, ``<output>/<export number>/market=<market>/``, can be used as ``RateSources.history``.
    ``replies`` may also point to landed JSON files, which default to ``market`` if they have no market partition.
    """
    series_df = _get_latest_series(read_responses(spark, replies, market))
    log.info(
        "series saved in %s",
        export_csv(_to_history(series_df), output, split_by=["market"]),
    )
    return series_df


def load_rate_files(spark: SparkSession, landed: str, output: str) -> DataFrame:
    """Load rate service responses from a landed JSON file or directory into the ``<output>/quotes`` table.

    Empty lists and files that are neither an object nor a list of objects never fail the job. They are recorded in
    ``<output>/unusable`` and returned alongside the quotes with ``entry_no`` 0.
    """
    parsed_df = materialize(rates.parse_file_quotes(read_json_files(spark, landed)))
    is_usable = col("shape").isin(*rates.USABLE_SHAPES)
    quotes_df = save_table(parsed_df.filter(is_usable), f"{output}/quotes")
    unusable_df = save_table(
        parsed_df.filter(~is_usable).drop("fecha", "compra", "venta"),
        f"{output}/unusable",
    )
    log_report(
        log, "unusable file", unusable_df.select("file_path", "shape"), logging.WARNING
    )
    return quotes_df.unionByName(unusable_df, allowMissingColumns=True)


def with_imported_history(
    spark: SparkSession, sources: RateSources, output: str
) -> RateSources:
    """Export the market's latest valid series as CSV under ``output`` and return ``sources`` with it as the history.

    Returns ``sources`` unchanged if the market has no valid series.
    """
    responses_df = sources.landed_replies(spark)
    series_df = _get_latest_series(
        responses_df.filter(responses_df.market == sources.market)
    )
    if series_df.isEmpty():
        log.warning(
            "market %s has no good download, so its history stays", sources.market
        )
        return sources
    return replace(
        sources, history=export_csv(_to_history(series_df).drop("market"), output)
    )


def check_rate_coverage(
    spark: SparkSession, raw: str, sources: RateSources
) -> DataFrame:
    """Return the exchange rate for each scrape date in the raw ads, logging dates that have no rate."""
    ads_df = repartition_if_small(
        read_input(spark, raw, RAW_LISTINGS).select("fecha_scrape")
    )
    coverage_df = materialize(rates_by_scrape_date(ads_df, sources.daily_rates(spark)))
    missing_rates_df = coverage_df.filter("rate IS NULL").selectExpr(
        "string(scrape_date)", "n_ads"
    )
    log_report(
        log,
        "no exchange rate",
        missing_rates_df.orderBy("scrape_date"),
        logging.WARNING,
    )
    return coverage_df
