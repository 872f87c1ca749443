"""Tests for the Spark ML preprocessing and price model stages."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from fairlot.models import stages
from fairlot.operators import keys
from fairlot.operators.features import TARGET
from fairlot.operators.frames import create_dataframe
from fairlot.plans import exchange
from fairlot.queries.folder import table
from fairlot.queries.training import value_with_saved_stages
from fairlot.schemas import (
    FEATURES,
    LISTING_ARCHIVE,
    ORDINAL_FEATURES,
    INDICATOR_FEATURES,
    TABLES,
)
from tests import samples
from tests.support import collect_column, write_landing_file, run_stored_sql


def test_reloaded_pipelines_match_champion_and_closed_form_ridge(spark, tiny_data):
    predictions = (
        value_with_saved_stages(spark, tiny_data)
        .toPandas()
        .set_index(["model", "line_no"])
        .sort_index()
    )
    scored, ads, train_pdf = (
        pd.DataFrame(run_stored_sql(tiny_data, name)).sort_values("line_no")
        for name in ("score_new_listings", "curate_listings", "build_feature_matrix")
    )
    assert list(predictions.pred_log["champion"]) == pytest.approx(
        list(np.log(scored.precio_predicho_usd)), abs=1e-9
    )

    category_order = run_stored_sql(tiny_data, "category_price_order")
    codes = {
        (row["column_name"], row["category"]): row["code"] for row in category_order
    }
    for name, encoded_col in ORDINAL_FEATURES.items():
        ads[encoded_col] = [codes.get((name, category), -1) for category in ads[name]]
        assert list(predictions[encoded_col]["ridge"]) == list(ads[encoded_col])
    ads = ads.fillna(
        {
            name: train_pdf[name][train_pdf[flag] == 1].median()
            for name, flag in INDICATOR_FEATURES.items()
        }
    )
    x_train, x_test = (pdf[list(FEATURES)].to_numpy(float) for pdf in (train_pdf, ads))
    x_train, x_test = (
        (x - x_train.mean(0)) / np.where(x_train.std(0) > 0, x_train.std(0), np.inf)
        for x in (x_train, x_test)
    )
    weights = np.linalg.solve(
        x_train.T @ x_train + np.eye(len(FEATURES)), x_train.T @ train_pdf[TARGET]
    )
    assert list(predictions.pred_log["ridge"]) == pytest.approx(
        list(train_pdf[TARGET].mean() + x_test @ weights), abs=1e-8
    )


def test_preprocessor_fits_on_training_data_and_transforms_new_data(spark):
    train_rows = [
        {"barrio": "dear", "precio_usd": 9000, "banos": 3},
        {"barrio": "cheap", "precio_usd": 2000, "banos": 2},
        {"barrio": "unpriced", "precio_usd": 1, "banos": 50},
    ]
    model = stages.AdPreprocessor(outputCol="x").fit(
        create_dataframe(spark, train_rows, LISTING_ARCHIVE)
    )
    new_rows = [
        {"line_no": 1, "barrio": "dear", "banos": math.nan},
        {"line_no": 2, "barrio": "unpriced", "banos": 1},
    ]
    transformed_df = model.transform(create_dataframe(spark, new_rows, LISTING_ARCHIVE))
    ads = transformed_df.orderBy("line_no").collect()
    assert [
        (ad.barrio_ordinal, ad.banos, ad.banos_informado, ad.ambientes) for ad in ads
    ] == [(1, 2.5, 0, None), (-1, 1, 1, None)]
    assert list(ads[0].x) == [ads[0][name] or 0 for name in FEATURES]
    assert (
        model.transform(transformed_df)
        .select(transformed_df.columns)
        .orderBy("line_no")
        .collect()
        == ads
    )


def test_saved_pipeline_with_builtin_stages_is_relocatable_at_high_cardinality(
    spark, built_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 500)
    ads = table(spark, built_data, "listing_archive")
    tree = DecisionTreeRegressor(
        featuresCol="scaled",
        labelCol=TARGET,
        predictionCol=stages.PREDICTION,
        maxDepth=3,
    )
    pipeline = stages.fit_pipeline(
        ads, StandardScaler(inputCol="features", outputCol="scaled"), tree
    )
    stages.save_pipeline(spark, pipeline, f"{tmp_path}/chain")
    with pytest.raises(FileExistsError):
        stages.save_pipeline(spark, pipeline, f"{tmp_path}/chain")

    moved_path = str((tmp_path / "chain").rename(tmp_path / "moved"))
    predictions = collect_column(
        exchange.score_with_pipeline(ads, moved_path), "pred_log", "line_no"
    )
    assert predictions == collect_column(
        pipeline.transform(ads).select("line_no", "pred_log"), "pred_log", "line_no"
    )
    assert (len(predictions), len(set(predictions))) == (ads.count(), 8)
    with pytest.raises(FileNotFoundError):
        stages.load_pipeline(spark, f"{tmp_path}/chain")


def test_stages_support_spark_ml_hyperparameter_tuning(spark, built_data):
    lasso = stages.LinearPriceRegressor(penalty="lasso")
    grid_search = TrainValidationSplit(
        estimator=Pipeline(stages=[stages.AdPreprocessor(exact=False), lasso]),
        estimatorParamMaps=ParamGridBuilder().addGrid(lasso.alpha, [10, 0.001]).build(),
        evaluator=RegressionEvaluator(labelCol=TARGET, predictionCol=stages.PREDICTION),
        seed=1,
    )
    high_alpha_rmse, low_alpha_rmse = grid_search.fit(
        stages.add_label(table(spark, built_data, "listing_archive"))
    ).validationMetrics
    assert low_alpha_rmse < 0.5 * high_alpha_rmse


def test_only_champion_scores_when_archive_has_no_priced_ads(spark, tmp_path):
    tables = {
        "listing_archive": [],
        "raw_listings": samples.RAW_ADS,
        "model_bundles": [samples.bundle()],
    }
    archive_path, *_ = (
        write_landing_file(tmp_path / f"{name}.parquet", rows, TABLES[name])
        for name, rows in tables.items()
    )
    assert (
        collect_column(value_with_saved_stages(spark, str(tmp_path)), "model")
        == ["champion"] * 3
    )
    with pytest.raises(ValueError, match="no priced ads"):
        exchange.save_linear_chain(spark, archive_path, f"{tmp_path}/chain")
