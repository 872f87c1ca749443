"""Tests for model training, scoring and feature attribution."""

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from fairlot.models import linear
from fairlot.models.bundle import ModelBundle
from fairlot.operators.features import TARGET
from fairlot.operators.frames import create_dataframe
from fairlot.queries import evaluation, training
from fairlot.schemas import FEATURES, LISTING_ARCHIVE, MODEL_BUNDLES
from tests import samples
from tests.support import records, run_stored_sql, read_stored_table


def load_champion_bundle(spark, bundle: dict) -> ModelBundle:
    return ModelBundle.champion(create_dataframe(spark, [bundle], MODEL_BUNDLES))


def make_random_tree(
    rng: random.Random, tree_id: int, node_id: int = 0, depth: int = 6
) -> list[dict]:
    """Generate an unbalanced tree that reuses features, possibly with contradictory split conditions."""
    if depth == 0 or rng.random() < 0.15:
        return [
            samples.make_leaf(tree_id, node_id, rng.gauss(0, 1), rng.uniform(0.5, 9))
        ]
    left, right = (
        make_random_tree(rng, tree_id, 2 * node_id + offset, depth - 1)
        for offset in (1, 2)
    )
    cover = left[0]["cover"] + right[0]["cover"]
    return [
        samples.split(tree_id, node_id, rng.randrange(6), rng.randint(1, 4), cover),
        *left,
        *right,
    ]


def test_rejects_invalid_bundles(spark):
    for overrides, expected_error in [
        ({"nodes": None}, "incomplete"),
        ({"nodes": samples.bundle()["nodes"][:2]}, "not whole"),
        ({"features": ["precio_usd"]}, "unknown features"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            load_champion_bundle(spark, samples.bundle(**overrides))
    with pytest.raises(ValueError, match="no model bundle"):
        ModelBundle.champion(create_dataframe(spark, [], MODEL_BUNDLES))


def test_beeswarm_sample_ranks_features_over_all_listings(spark, built_data):
    points_pdf = evaluation.contribution_sample(spark, built_data).toArrow().to_pandas()
    assert len(points_pdf) == 2000 * len(FEATURES)
    area_pdf = points_pdf[points_pdf.feature == "superficie_cubierta"].sort_values(
        "line_no"
    )
    assert list(area_pdf.point_no) == list(range(1, 2001))
    # The champion model doubles the price at 100 square meters or more; that branch has a quarter of the cover.
    is_large = [
        100 <= (row["superficie_cubierta"] or 0) < math.inf
        for row in read_stored_table(built_data, "listing_archive")
    ]
    assert np.allclose(
        area_pdf.mean_abs_contribution,
        math.log(2) * np.where(is_large, 0.75, 0.25).mean(),
    )
    assert set(area_pdf.rank_no) == {1}
    assert sorted(set(points_pdf.rank_no)) == list(range(1, 15))


@pytest.fixture(scope="module")
def learnable():
    """Return synthetic features and noisy, non-linear labels; one feature is constant and one is pure noise."""
    rng = np.random.default_rng(0)
    features = np.c_[
        rng.uniform(0, 1, (6000, 3)), rng.integers(0, 4, 6000), np.ones(6000)
    ]
    return features, np.sin(4 * features[:, 0]) + features[:, 1] * features[
        :, 3
    ] + rng.normal(0, 0.3, 6000)


def make_training_df(spark, features, labels):
    return spark.createDataFrame(
        pa.table(
            {
                "line_no": np.arange(len(labels)),
                "feature_values": features.tolist(),
                "label": labels,
            }
        )
    )


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def standardized(matrix: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    features = np.nan_to_num(
        np.array([[row[name] for name in FEATURES] for row in matrix], float)
    )
    has_variance = np.ptp(features, axis=0) > 0
    target = np.array([row[TARGET] for row in matrix])
    return (features - features.mean(0)) / np.where(
        has_variance, features.std(0), np.inf
    ), target


def test_ridge_coefficients_and_contributions_match_closed_form(spark, any_data):
    matrix = sorted(
        run_stored_sql(any_data, "build_feature_matrix"), key=lambda row: row["line_no"]
    )
    x, y = standardized(matrix)
    weights = np.linalg.solve(x.T @ x + np.eye(14), x.T @ (y - y.mean()))
    actual = {
        row["term"]: row["coefficient"]
        for row in records(training.ridge_coefficients(spark, any_data))
    }
    assert actual == pytest.approx(
        dict(zip(FEATURES, weights, strict=True), intercept=y.mean()), abs=1e-10
    )

    contributions_pdf = (
        evaluation.linear_contributions(spark, any_data).toArrow().to_pandas()
    )
    contribution_matrix = contributions_pdf.pivot(
        index="line_no", columns="feature", values="contribution"
    )[list(FEATURES)]
    assert np.allclose(contribution_matrix, x * weights)
    assert np.allclose(
        contributions_pdf.groupby("line_no").pred_log.first(), y.mean() + x @ weights
    )


def test_lasso_satisfies_kkt_conditions(spark, any_data):
    x, y = standardized(run_stored_sql(any_data, "build_feature_matrix"))
    for alpha, fit_pdf in (
        training.lasso_coefficients(spark, any_data)
        .toArrow()
        .to_pandas()
        .groupby("alpha")
    ):
        weights = fit_pdf.set_index("term").coefficient[list(FEATURES)].to_numpy()
        residuals = y - y.mean() - x @ weights
        neg_gradient = x.T @ residuals / len(y)
        assert np.allclose(
            neg_gradient[weights != 0],
            alpha * np.sign(weights[weights != 0]),
            rtol=0,
            atol=1e-10,
        )
        assert (np.abs(neg_gradient[weights == 0]) <= alpha).all()
        assert np.allclose(
            fit_pdf.objective, np.mean(residuals**2) / 2 + alpha * np.abs(weights).sum()
        )


def test_constant_and_all_null_features_have_zero_coefficients(spark, caplog):
    column_exprs = {
        "ambientes": "id % 7",
        "dormitorios": "id % 7 + id % 2",
        "banos": "NULL",
        TARGET: "id % 7 + id % 2 / 3",
    }
    matrix_df = spark.range(50).selectExpr(
        *(
            f"double({column_exprs.get(name, 0.1)}) AS {name}"
            for name in (*FEATURES, TARGET)
        )
    )
    moments = linear.Moments.of(matrix_df)
    for model in linear.fit_ridge(moments), linear.fit_lasso(moments, 0.001):
        terms = {term.pop("term"): tuple(term.values()) for term in model.terms()}
        assert terms["banos"] == (0, None, None)
        assert terms["antiguedad"] == (0, 0.1, 0)
    assert not linear.fit_lasso(moments, 0.001, max_sweeps=2).converged
    assert "did not converge" in caplog.text
    assert linear.fit_ridge(linear.Moments.of(matrix_df.limit(0))).terms() == []
