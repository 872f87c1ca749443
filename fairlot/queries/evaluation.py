"""Model evaluation and explainability queries."""

from pyspark.sql import DataFrame, SparkSession

from fairlot.models import bundle, explanations, linear, training
from fairlot.operators import evaluation
from fairlot.operators.distributions import histograms
from fairlot.plans import assess, score
from fairlot.plans.opportunities import explain_new_good_buys
from fairlot.queries.folder import build_archive_matrix, path, rate_sources, table
from fairlot.schemas import FEATURES
from fairlot.workspace import make_staging_path, repartition_if_small


def _load_prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_prediction_pairs(table(spark, data_dir, "scored_listings"))


def _load_archive_and_champion(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, bundle.ModelBundle]:
    champion = score.load_champion(spark, path(data_dir, "model_bundles"))
    return repartition_if_small(table(spark, data_dir, "listing_archive")), champion


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall error metrics for scored listings, in log space and in USD."""
    return evaluation.error_metrics(_load_prediction_pairs(spark, data_dir))


def residual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored listing's residual in log space, in USD and relative to its price."""
    return _load_prediction_pairs(spark, data_dir).select(
        "line_no", "id", evaluation.REAL, evaluation.PREDICTED, *evaluation.RESIDUALS
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction bias and percent error quantiles."""
    return evaluation.error_summary(_load_prediction_pairs(spark, data_dir))


def approx_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the percent error, overall and per neighborhood."""
    return evaluation.estimated_error_percentiles(
        _load_prediction_pairs(spark, data_dir)
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per property type, neighborhood and room count."""
    return evaluation.segment_metrics(_load_prediction_pairs(spark, data_dir))


def worst_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 15 most common neighborhoods and property types by prediction error."""
    return evaluation.worst_segments(_load_prediction_pairs(spark, data_dir))


def price_band_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction bias per quintile of the actual price."""
    return evaluation.price_band_bias(_load_prediction_pairs(spark, data_dir))


def approx_price_band_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction bias per approximate quintile of the actual price."""
    return evaluation.estimated_price_band_bias(_load_prediction_pairs(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 60-bin histogram of signed percent errors."""
    return histograms(
        _load_prediction_pairs(spark, data_dir),
        {"error": evaluation.percent_error()},
        60,
    ).drop("measure")


def real_vs_predicted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 2,000 points for a scatter plot of predicted versus actual prices."""
    return evaluation.scatter_sample(_load_prediction_pairs(spark, data_dir))


def compare_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all exported models and the median baseline by their error on the archive."""
    return training.compare_bundles(
        table(spark, data_dir, "listing_archive"),
        table(spark, data_dir, "model_bundles"),
    )


def evaluate_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return its residuals on held-out archived listings."""
    return assess.evaluate_boosted(
        spark, path(data_dir, "listing_archive"), make_staging_path(spark, "evaluation")
    )


def explain_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and rank its features by their contributions on the validation set."""
    return assess.explain_boosted(
        spark,
        path(data_dir, "listing_archive"),
        make_staging_path(spark, "contributions"),
    )


def split_gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each exported model's features by split gain."""
    return bundle.split_gain_importance(table(spark, data_dir, "model_bundles"))


def champion_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each archived listing with the champion model."""
    archive_df, champion = _load_archive_and_champion(spark, data_dir)
    return champion.predict(archive_df).select(
        "line_no", "id", "pred_log", "precio_predicho_usd"
    )


def tree_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the champion model's predicted log price for each archived listing."""
    archive_path = path(data_dir, "listing_archive")
    bundles_path = path(data_dir, "model_bundles")
    return score.explain_ads(
        spark, archive_path, bundles_path, make_staging_path(spark, "contributions")
    )


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the champion model's features by contribution magnitude across the archive."""
    archive_df, champion = _load_archive_and_champion(spark, data_dir)
    contributions_df = explanations.explain(champion.predict(archive_df), champion)
    return explanations.global_importance(contributions_df, champion.features).drop(
        "base_log"
    )


def top_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five positive and top five negative feature contributions for each archived listing."""
    archive_df, champion = _load_archive_and_champion(spark, data_dir)
    return explanations.top_factors(
        explanations.explain(champion.predict(archive_df), champion), champion.features
    )


def contribution_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the feature values and contributions of 2,000 archived listings for a beeswarm plot."""
    return explanations.beeswarm_sample(*_load_archive_and_champion(spark, data_dir))


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the ridge model's predicted log price for each priced archived listing."""
    matrix_df = build_archive_matrix(spark, data_dir)
    return explanations.explode_contributions(
        linear.fit_ridge(linear.Moments.of(matrix_df)).explain(matrix_df),
        FEATURES,
        "line_no",
    )


def explain_good_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return good buys among unprocessed raw listings, each with its top positive and negative feature."""
    raw_path, store_path, bundles_path = (
        path(data_dir, name)
        for name in ("raw_listings", "opportunities", "model_bundles")
    )
    return explain_new_good_buys(
        spark, raw_path, store_path, bundles_path, rate_sources(data_dir)
    )
