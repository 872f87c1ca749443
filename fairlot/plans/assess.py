"""Evaluate a newly trained model's errors on held-out ads and explain its predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from fairlot.models.bundle import BOOSTED
from fairlot.models.explanations import global_importance
from fairlot.models.settings import DEFAULT_SETTINGS, Settings
from fairlot.models.training import BASELINE, train
from fairlot.operators import evaluation
from fairlot.operators.evaluation import PREDICTED, REAL, RESIDUALS, with_residuals
from fairlot.operators.sampling import DEFAULT_SEED
from fairlot.plans.score import save_contributions
from fairlot.plans.train import load_dataset
from fairlot.sources.table import save_table
from fairlot.workspace import run_concurrently


def evaluate_boosted(
    spark: SparkSession,
    curated: str,
    reports: str,
    seed: int = DEFAULT_SEED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the boosted model, write error reports and return all priced ads, with residuals for held-out ads.

    Writes ``residuals``, ``metrics``, ``test_summary``, ``test_segments`` and ``test_bands`` tables under ``reports``.
    """
    trained = train(load_dataset(spark, curated, seed), settings)
    split = trained.data.split
    report_cols = ["line_no", "subset", "barrio", "tipo_propiedad"]
    holdout_df = with_residuals(
        trained.bundle.predict(split.part("val", "test")), col("precio_predicho_usd")
    )
    holdout_df = save_table(
        holdout_df.select(*report_cols, "ambientes", REAL, PREDICTED, *RESIDUALS),
        f"{reports}/residuals",
    )

    baseline_df = with_residuals(
        split.part("val"), exp(lit(trained.baseline_log))
    ).select(holdout_df.columns)
    combined_df = holdout_df.withColumn("model", lit(BOOSTED)).union(
        baseline_df.withColumn("model", lit(BASELINE))
    )
    test_df = holdout_df.filter("subset = 'test'")
    run_concurrently(
        spark,
        lambda: save_table(
            evaluation.error_metrics(combined_df, ["model", "subset"]),
            f"{reports}/metrics",
        ),
        lambda: save_table(
            evaluation.error_summary(test_df), f"{reports}/test_summary"
        ),
        lambda: save_table(
            evaluation.segment_metrics(test_df), f"{reports}/test_segments"
        ),
        lambda: save_table(
            evaluation.price_band_bias(test_df), f"{reports}/test_bands"
        ),
    )
    train_df = split.part("train").select(*report_cols, col("precio_usd").alias(REAL))
    return holdout_df.drop("ambientes").unionByName(train_df, allowMissingColumns=True)


def explain_boosted(
    spark: SparkSession,
    curated: str,
    output: str,
    seed: int = DEFAULT_SEED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the boosted model, save each validation ad's feature contributions and return ranked feature importances."""
    trained = train(load_dataset(spark, curated, seed), settings)
    contributions_df = save_contributions(
        trained.data.split.part("val"), trained.bundle, output
    )
    importances_df = trained.bundle.feature_importances().selectExpr(
        "feature", "importance AS split_importance"
    )
    ranked_df = global_importance(contributions_df, trained.bundle.features).join(
        importances_df, "feature"
    )
    return ranked_df.select(
        "feature",
        "n",
        "mean_abs_contribution",
        "rank_no",
        "split_importance",
        "base_log",
        "max_gap",
    )
