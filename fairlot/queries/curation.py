"""Listing curation and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from fairlot.operators import curation, quality
from fairlot.plans.curate import curate_ads, reprice
from fairlot.plans.rates import check_rate_coverage
from fairlot.plans.score import reject_requests
from fairlot.queries.folder import path, rate_sources, table
from fairlot.schemas import RAW_NUMERIC_COLUMNS
from fairlot.workspace import make_staging_path, repartition_if_small


def _build_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.curate(
        repartition_if_small(table(spark, data_dir, "raw_listings")),
        rate_sources(data_dir).daily_rates(spark),
    )


def curate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw listing with typed values, price and fees in USD, and presence flags."""
    return curate_ads(
        spark,
        path(data_dir, "raw_listings"),
        make_staging_path(spark, "curated"),
        rate_sources(data_dir),
    )


def reprice_after_fx_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated listings whose exchange rate changes when the latest downloaded series replaces the history."""
    staging_dir = make_staging_path(spark, "reprice")
    rates = rate_sources(data_dir)
    curate_ads(spark, path(data_dir, "raw_listings"), f"{staging_dir}/curated", rates)
    return reprice(spark, f"{staging_dir}/curated", rates, f"{staging_dir}/history")


def parse_listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ten numeric string columns of the raw listings."""
    return curation.with_parsed_numbers(
        repartition_if_small(
            table(spark, data_dir, "raw_listings").select(
                "line_no", *RAW_NUMERIC_COLUMNS
            )
        )
    )


def fx_rates_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rate and its source for each scrape date."""
    return check_rate_coverage(
        spark, path(data_dir, "raw_listings"), rate_sources(data_dir)
    )


def currency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total listings and listings with a USD price per currency."""
    return curation.currency_summary(_build_curated(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count curated listings that violate the price, surface area and room count rules."""
    return quality.rule_report(_build_curated(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per column, before and after curation."""
    raw_profile_df = quality.missing_profile(table(spark, data_dir, "raw_listings"))
    curated_profile_df = quality.missing_profile(_build_curated(spark, data_dir))
    return raw_profile_df.selectExpr("'raw' AS stage", "*").union(
        curated_profile_df.selectExpr("'curated' AS stage", "*")
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows that duplicate an ID or an entire listing."""
    return quality.duplicate_report(
        repartition_if_small(table(spark, data_dir, "raw_listings"))
    )


def approx_distinct_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of raw listings, overall and per neighborhood."""
    return quality.estimated_distinct_ads(table(spark, data_dir, "raw_listings"))


def reject_invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected valuation requests with all of their invalid fields."""
    return reject_requests(
        spark,
        path(data_dir, "valuation_requests"),
        make_staging_path(spark, "rejections"),
    )
