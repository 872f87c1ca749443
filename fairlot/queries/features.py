"""Queries for the feature matrix and its fitted preprocessing parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fairlot.operators import features
from fairlot.operators.sampling import split_rows
from fairlot.plans import curate
from fairlot.plans.score import load_champion
from fairlot.queries.folder import path, read_priced_archive, rate_sources, table
from fairlot.workspace import make_staging_path


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix for priced archived listings, fitting encodings and medians on all of them."""
    return curate.build_matrix(
        spark, path(data_dir, "listing_archive"), make_staging_path(spark, "matrix")
    )


def refresh_curated_and_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix from raw listings via the curated table, running only stale stages."""
    staging_dir = make_staging_path(spark, "refresh")
    raw_path = path(data_dir, "raw_listings")
    return curate.refresh(
        spark,
        raw_path,
        f"{staging_dir}/curated",
        f"{staging_dir}/matrix",
        rate_sources(data_dir),
    )


def category_price_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ordinal codes to neighborhoods and property types by exact median price."""
    return features.category_order(
        read_priced_archive(spark, data_dir)
    ).withColumnRenamed("median", "median_usd")


def approx_category_price_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ordinal codes to neighborhoods and property types by approximate median price."""
    encodings_df = features.category_order(
        read_priced_archive(spark, data_dir), exact=False
    )
    return encodings_df.withColumnRenamed("median", "median_estimate")


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians for imputing missing numeric features."""
    return features.approx_fill_values(read_priced_archive(spark, data_dir))


def split_train_val_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign priced archived listings to a reproducible 80/10/10 split and add the size of each split."""
    split = split_rows(
        read_priced_archive(spark, data_dir).select("line_no", "id", "precio_usd")
    )
    return split.rows.withColumns(
        {f"n_{name}": lit(size).cast("long") for name, size in split.sizes.items()}
    )


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix for all three splits, fitting encodings and medians on the training set only."""
    return curate.prepare_splits(
        spark,
        path(data_dir, "listing_archive"),
        make_staging_path(spark, "preprocessing"),
    )


def champion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion model's input features for each archived listing."""
    bundle = load_champion(spark, path(data_dir, "model_bundles"))
    return bundle.with_features(table(spark, data_dir, "listing_archive")).select(
        "line_no", "feature_values"
    )


def ordinal_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the archive's median prices still increase with the champion model's ordinal codes."""
    bundle = load_champion(spark, path(data_dir, "model_bundles"))
    return features.check_code_order(
        read_priced_archive(spark, data_dir), bundle.preprocessing
    )
