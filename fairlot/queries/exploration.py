"""Exploratory data analysis of the curated listing archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log

from fairlot.functions.numbers import finite
from fairlot.operators import exploration
from fairlot.operators.distributions import histograms
from fairlot.queries.folder import table
from fairlot.schemas import NUMERIC_FEATURES


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "listing_archive")


def near_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by missing value rate and flag those too sparse to use."""
    return exploration.near_empty_columns(_read_archive(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per property type, per currency and in the 20 most common neighborhoods."""
    return exploration.category_counts(
        _read_archive(spark, data_dir), ["tipo_propiedad", "moneda"], ["barrio"]
    )


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of each numeric column."""
    return exploration.describe(_read_archive(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prices outside the IQR fences and non-positive prices."""
    return exploration.price_outliers(_read_archive(spark, data_dir))


def price_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices for each neighborhood and property type with the overall median."""
    return exploration.price_stats_by_category(
        _read_archive(spark, data_dir), ["barrio", "tipo_propiedad"]
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plot statistics per property type, room count and bedroom count."""
    return exploration.price_boxplot_stats(
        _read_archive(spark, data_dir), ["tipo_propiedad"], ["ambientes", "dormitorios"]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the price and the six numeric features."""
    return exploration.correlations(
        _read_archive(spark, data_dir), ["precio_usd", *NUMERIC_FEATURES]
    )


def price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 60-bin histograms of price and log price."""
    price = finite("precio_usd")
    return histograms(
        _read_archive(spark, data_dir),
        {"precio_usd": price, "log_precio_usd": log(price)},
        60,
    )
