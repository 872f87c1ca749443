"""Import and export models as serving folders and Spark ML pipelines for use with other tools."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fairlot.models import stages
from fairlot.models.bundle import ModelBundle
from fairlot.models.bundle_folder import read_bundle_folder, write_bundle_folder
from fairlot.models.linear import RIDGE
from fairlot.operators.frames import create_dataframe
from fairlot.plans.score import load_champion
from fairlot.plans.train import append_bundle
from fairlot.schemas import (
    INT,
    LONG,
    MODEL_BUNDLES,
    ORDINAL_FEATURES,
    TEXT,
    make_schema,
)
from fairlot.sources.inputs import read_curated, read_input
from fairlot.sources.table import save_table
from fairlot.workspace import repartition_if_small

log = logging.getLogger(__name__)


def _export_summary(spark: SparkSession, bundle: ModelBundle, folder: str) -> DataFrame:
    row = {
        "bundle_no": bundle.number,
        "modelo_version": bundle.version,
        "folder": folder,
    }
    return create_dataframe(
        spark, [row], make_schema(bundle_no=LONG, modelo_version=TEXT, folder=TEXT)
    )


def import_bundle(
    spark: SparkSession, folder: str, bundles: str, initial: str | None = None
) -> DataFrame:
    """Register a serving folder's model as the champion in the ``bundles`` table, without retraining.

    Model type, export time and metrics are preserved. The table is seeded from the Parquet at ``initial``, if given.
    """
    return _export_summary(
        spark,
        append_bundle(spark, read_bundle_folder(spark, folder), bundles, initial),
        folder,
    )


def export_bundle_folder(
    spark: SparkSession, bundles: str, folder: str, bundle_no: int | None = None
) -> DataFrame:
    """Export a bundle from ``bundles`` (the champion by default) to a new serving folder with an XGBoost model file."""
    bundles_df = read_input(spark, bundles, MODEL_BUNDLES)
    bundle = ModelBundle.champion(
        bundles_df
        if bundle_no is None
        else bundles_df.filter(col("bundle_no") == bundle_no)
    )
    write_bundle_folder(spark, bundle, folder)
    return _export_summary(spark, bundle, folder)


def value_with_folder(
    spark: SparkSession, folder: str, curated: str, output: str
) -> DataFrame:
    """Score all curated ads with a serving folder's model and save the predictions to the ``output`` table."""
    bundle = read_bundle_folder(spark, folder)
    scored_df = bundle.predict(
        repartition_if_small(read_curated(spark, curated))
    ).withColumn("modelo_version", lit(bundle.version))
    return save_table(
        scored_df.select(
            "line_no", "id", "pred_log", "precio_predicho_usd", "modelo_version"
        ),
        output,
    )


def _saved_pipeline_summary(
    spark: SparkSession, model: PipelineModel, chain: str
) -> DataFrame:
    stages.save_pipeline(spark, model, chain)
    log.info("a chain of %d stages saved in %s", len(model.stages), chain)
    rows = (
        {"stage_no": stage_no, "stage": type(stage).__name__}
        for stage_no, stage in enumerate(model.stages, 1)
    )
    return create_dataframe(spark, rows, make_schema(stage_no=INT, stage=TEXT))


def save_linear_chain(
    spark: SparkSession,
    curated: str,
    chain: str,
    penalty: str = RIDGE,
    alpha: float = 1.0,
) -> DataFrame:
    """Fit preprocessing and a ridge or lasso model on all priced ads, and save the Spark ML pipeline to ``chain``."""
    estimator = stages.LinearPriceRegressor(penalty=penalty, alpha=alpha)
    return _saved_pipeline_summary(
        spark, stages.fit_pipeline(read_curated(spark, curated), estimator), chain
    )


def save_champion_chain(spark: SparkSession, bundles: str, chain: str) -> DataFrame:
    """Save the champion model's preprocessing and trees as a Spark ML pipeline at ``chain``."""
    return _saved_pipeline_summary(
        spark, stages.bundle_to_pipeline(load_champion(spark, bundles)), chain
    )


def score_with_pipeline(ads_df: DataFrame, chain: str) -> DataFrame:
    """Return each curated ad's category codes and predicted log price using the pipeline saved at ``chain``."""
    scored_df = stages.load_pipeline(ads_df.sparkSession, chain).transform(ads_df)
    return scored_df.select(
        "line_no", "id", *ORDINAL_FEATURES.values(), stages.PREDICTION
    )


def value_with_chain(
    spark: SparkSession, chain: str, curated: str, output: str
) -> DataFrame:
    """Score all curated ads with a saved pipeline and save the predicted log prices to the ``output`` table."""
    return save_table(
        score_with_pipeline(repartition_if_small(read_curated(spark, curated)), chain),
        output,
    )
