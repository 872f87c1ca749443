"""Queries for model training, tuning, export, publishing and run tracking."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fairlot.models import linear, tuning
from fairlot.models.settings import SETTING_COLUMNS
from fairlot.operators import runs
from fairlot.operators.curation import curate
from fairlot.operators.frames import create_dataframe
from fairlot.plans import exchange, release, tracking, train, tune
from fairlot.queries.folder import (
    RUN_TIME,
    build_archive_matrix,
    path,
    read_priced_archive,
    rate_sources,
    table,
)
from fairlot.schemas import (
    DOUBLE,
    ORDINAL_FEATURES,
    INDICATOR_FEATURES,
    NUMERIC_FEATURES,
    TEXT,
    make_schema,
)
from fairlot.workspace import (
    run_concurrently,
    materialize,
    make_staging_path,
    repartition_if_small,
)

LASSO_ALPHAS = (1.0, 0.1, 0.01, 0.001)
SMALL_SEARCH_SPACE = {"rounds": (50, 100), "depth": (3, 4)}


def _drop_fixed_params(trials: DataFrame, space: tuning.Space) -> DataFrame:
    return trials.drop(*(name for name in SETTING_COLUMNS if name not in space))


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized ridge coefficients for log price, fitted on the full feature matrix."""
    model = linear.fit_ridge(linear.Moments.of(build_archive_matrix(spark, data_dir)))
    return create_dataframe(spark, model.terms(), linear.TERMS_SCHEMA)


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized lasso coefficients on the full matrix at decreasing alphas to show feature selection."""
    moments = linear.Moments.of(build_archive_matrix(spark, data_dir))
    records = []
    for alpha in LASSO_ALPHAS:
        model = linear.fit_lasso(moments, alpha)
        fit_summary = {
            "alpha": alpha,
            "objective": linear.lasso_objective(model, alpha),
        }
        records += [fit_summary | term for term in model.terms()]
    return create_dataframe(
        spark,
        records,
        make_schema(alpha=DOUBLE, term=TEXT, coefficient=DOUBLE, objective=DOUBLE),
    )


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on the archive and return their metrics alongside the median baseline."""
    return train.train_boosted(
        spark, path(data_dir, "listing_archive"), make_staging_path(spark, "tracking")
    )


def compare_price_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each archived listing with trees trained on log price and on raw price, and report the better target."""
    return train.compare_targets(spark, path(data_dir, "listing_archive"))


def train_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train lasso and ridge models on the archive and return their metrics."""
    return train.train_linear(
        spark, path(data_dir, "listing_archive"), make_staging_path(spark, "tracking")
    )


def tune_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error of each grid search trial and compare the best with the default model."""
    trials = tune.tune_boosted(
        spark,
        path(data_dir, "listing_archive"),
        make_staging_path(spark, "tracking"),
        "grid",
    )
    return _drop_fixed_params(trials, tuning.GRID).drop("trial_no", "l1", "l2")


def tune_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation errors of 30 random search trials and compare the best with the default model."""
    trials = tune.tune_boosted(
        spark,
        path(data_dir, "listing_archive"),
        make_staging_path(spark, "tracking"),
        "random",
    )
    return _drop_fixed_params(trials, tuning.RANDOM_SPACE)


def resume_tuning_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a small grid at one depth, resume from the saved results with all depths, and return per-fold errors."""
    archive_path = path(data_dir, "listing_archive")
    results_path = make_staging_path(spark, "search")
    tune.resume_search(
        spark,
        archive_path,
        results_path,
        space=SMALL_SEARCH_SPACE | {"depth": SMALL_SEARCH_SPACE["depth"][:1]},
    )
    return _drop_fixed_params(
        tune.resume_search(spark, archive_path, results_path, space=SMALL_SEARCH_SPACE),
        SMALL_SEARCH_SPACE,
    )


def export_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export a model, and return predictions from both the original and the reloaded bundle."""
    return train.export_bundle(
        spark,
        path(data_dir, "listing_archive"),
        bundles=make_staging_path(spark, "bundles"),
        tracking=make_staging_path(spark, "tracking"),
        exported_at=RUN_TIME,
        initial=path(data_dir, "model_bundles"),
    )


def value_with_saved_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each raw listing's log price with saved and reloaded pipelines for the ridge and champion models."""
    raw_df = repartition_if_small(
        table(spark, data_dir, "raw_listings").drop("descripcion")
    )
    pipelines_dir = make_staging_path(spark, "chains")
    curated_df = curate(raw_df, rate_sources(data_dir).daily_rates(spark))
    curated_df = materialize(
        curated_df.select(
            "line_no",
            "id",
            *ORDINAL_FEATURES,
            *NUMERIC_FEATURES,
            *INDICATOR_FEATURES.values(),
        )
    )
    model_sources = {"champion": (exchange.save_champion_chain, "model_bundles")}
    if not read_priced_archive(spark, data_dir).isEmpty():
        model_sources["ridge"] = exchange.save_linear_chain, "listing_archive"

    def save_and_score(model_name: str) -> DataFrame:
        save_pipeline, source_table = model_sources[model_name]
        save_pipeline(
            spark, path(data_dir, source_table), f"{pipelines_dir}/{model_name}"
        )
        return exchange.score_with_pipeline(
            curated_df, f"{pipelines_dir}/{model_name}"
        ).select(lit(model_name).alias("model"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(partial(save_and_score, model_name) for model_name in model_sources),
        ),
    )


def publish_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit the exported bundles for publishing in order and report which ones replaced the live model."""
    return release.publish_bundles(
        spark, path(data_dir, "model_bundles"), make_staging_path(spark, "release")
    )


def tune_and_release_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors of a small grid search, the default model and the published copy of the better model."""
    staging_dir = make_staging_path(spark, "release")
    candidates = release.tune_and_release(
        spark,
        path(data_dir, "listing_archive"),
        SMALL_SEARCH_SPACE,
        bundles=f"{staging_dir}/bundles",
        release=f"{staging_dir}/live",
        tracking=f"{staging_dir}/tracking",
        folds=2,
        exported_at=RUN_TIME,
        initial=path(data_dir, "model_bundles"),
    )
    return _drop_fixed_params(candidates, SMALL_SEARCH_SPACE)


def retrain_to_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the raw listings, then score and classify the new listings from the crawled pages."""
    raw_path = path(data_dir, "raw_listings")
    pages_path = path(data_dir, "listing_pages")
    opportunities = release.retrain_and_value(
        spark,
        raw_path,
        pages_path,
        make_staging_path(spark, "retrain"),
        rate_sources(data_dir),
        RUN_TIME,
    )
    return opportunities.drop(
        "titulo",
        "link",
        "ratio_precio",
        "diferencia_usd",
        "fecha_prediccion",
        "actualizado_en",
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's recent runs by test error, with the champion first."""
    return tracking.compare_runs(spark, path(data_dir, "training_runs"))


def log_batch_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each scoring batch's error metrics to the run log and return them."""
    scored_path = path(data_dir, "scored_listings")
    previous_runs_path = path(data_dir, "training_runs")
    return tracking.log_batch_evaluations(
        spark,
        scored_path,
        make_staging_path(spark, "runs"),
        RUN_TIME,
        previous_runs_path,
    )


def rank_tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the completed trials of each logged search by mean cross-validation error."""
    return runs.ranked_trials(table(spark, data_dir, "training_runs"))


def tuning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the tuned model outperformed the default model in each logged search."""
    return runs.tuning_gains(table(spark, data_dir, "training_runs"))


def register_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model registry from the run log, assigning consecutive versions per model name."""
    return tracking.register_models(
        spark, path(data_dir, "training_runs"), make_staging_path(spark, "registry")
    )
