"""Helpers for reading tables from a data directory and building views shared across queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fairlot.operators.features import Preprocessing, filter_valid_prices
from fairlot.plans.rates import RateSources
from fairlot.schemas import TABLES
from fairlot.sources.inputs import read_input

RUN_TIME = datetime(2026, 9, 1, 11, tzinfo=UTC)
# Version of the model that produced the predictions in ``scored_listings``.
SCORING_MODEL_VERSION = "boosted-2025-12-29"


def path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_input(spark, path(data_dir, name), TABLES[name])


def rate_sources(data_dir: str) -> RateSources:
    """Return the exchange rate sources in the data directory."""
    return RateSources(path(data_dir, "fx_history"), path(data_dir, "fx_replies"))


def read_priced_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived listings whose price is valid for training."""
    return filter_valid_prices(table(spark, data_dir, "listing_archive"))


def build_archive_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix for all priced archived listings, without a train/test split."""
    archive_df = read_priced_archive(spark, data_dir)
    return Preprocessing.fit(archive_df).matrix(archive_df)
