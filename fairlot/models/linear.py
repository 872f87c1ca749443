"""Ridge and lasso models of the log price on standardized features.

The means and covariances of the features and target are sufficient statistics for both. Spark aggregates them
once; any number of models and penalties can then be fitted from that 15 by 15 matrix.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit

from fairlot.models.scoring import as_matrix
from fairlot.operators.features import TARGET
from fairlot.schemas import DOUBLE, FEATURES, TEXT, make_schema

log = logging.getLogger(__name__)

LASSO, RIDGE = "lasso", "ridge"
MAX_ITERATIONS = 10_000
TERMS_SCHEMA = make_schema(
    term=TEXT, coefficient=DOUBLE, feature_mean=DOUBLE, feature_std=DOUBLE
)

_CONVERGENCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariances of the features and target, with the target last."""

    n: int
    means: list[float | None]
    covariance: np.ndarray

    @classmethod
    def of(cls, matrix: DataFrame) -> Self:
        """Aggregate a model matrix in one pass: each task computes a partial Gram matrix, and Spark sums them.

        Values are shifted by a reference row, which avoids catastrophic cancellation and makes constants exactly 0.
        """
        rows = matrix.select(array(*FEATURES, TARGET))
        n_cols = len(FEATURES) + 1
        if (first_row := rows.first()) is None:
            return cls(0, [None] * n_cols, np.zeros((n_cols, n_cols)))
        shift = np.array(first_row[0], float)

        def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((n_cols + 1, n_cols + 1))
            for batch in batches:
                augmented = np.c_[
                    np.ones(len(batch)), np.nan_to_num(as_matrix(batch[0]) - shift)
                ]
                gram += augmented.T @ augmented
            yield pa.record_batch(
                {"cell": np.arange(gram.size), "product": gram.ravel()}
            )

        cells = (
            rows.mapInArrow(compute_gram, "cell long, product double")
            .groupBy("cell")
            .sum("product")
            .collect()
        )
        gram = np.reshape(
            [total for _, total in sorted(cells)], (n_cols + 1, n_cols + 1)
        )
        n = round(gram[0, 0])
        shifted_means = gram[0, 1:] / n
        means = [
            None if np.isnan(mean) else float(mean) for mean in shift + shifted_means
        ]
        return cls(n, means, gram[1:, 1:] / n - np.outer(shifted_means, shifted_means))

    @property
    def deviations(self) -> np.ndarray:
        """The population standard deviation of each feature; exactly 0 for constant or all-null features."""
        return np.sqrt(self.covariance.diagonal()[:-1])

    def standardized(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the covariance matrix of the standardized features, and their covariances with the target."""
        scale = np.where(self.deviations > 0, self.deviations, 1)
        return (
            self.covariance[:-1, :-1] / np.outer(scale, scale),
            self.covariance[:-1, -1] / scale,
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model on standardized features, whose intercept is the mean log price."""

    moments: Moments
    coefficients: np.ndarray
    converged: bool = True

    @property
    def intercept(self) -> float | None:
        """The prediction at the feature means, or None if the training set was empty."""
        return self.moments.means[-1]

    def mean_squared_error(self) -> float:
        """Return the mean squared error of the log price on the training set."""
        gram, target_cov = self.moments.standardized()
        return float(
            self.moments.covariance[-1, -1]
            + self.coefficients @ (gram @ self.coefficients - 2 * target_cov)
        )

    def terms(self) -> list[dict]:
        """Return the model as ``TERMS_SCHEMA`` records, or an empty list if the training set was empty."""
        if not self.moments.n:
            return []
        features = zip(
            FEATURES,
            self.coefficients,
            self.moments.means[:-1],
            self.moments.deviations,
            strict=True,
        )
        return [{"term": "intercept", "coefficient": self.intercept}] + [
            {
                "term": name,
                "coefficient": weight,
                "feature_mean": mean,
                "feature_std": None if mean is None else std,
            }
            for name, weight, mean, std in features
        ]

    def _contributions(self) -> list[str]:
        features = zip(
            FEATURES,
            self.coefficients,
            self.moments.means[:-1],
            self.moments.deviations,
            strict=True,
        )
        return [
            (
                f"({name} - double('{mean!r}')) * double('{float(weight / std)!r}')"
                if weight
                else "double(0)"
            )
            for name, weight, mean, std in features
        ]

    def log_price(self) -> Column:
        """Return the predicted log price as a column expression over a model matrix."""
        return lit(self.intercept) + expr(" + ".join(self._contributions()))

    def explain(self, matrix: DataFrame) -> DataFrame:
        """Return each row's feature values and contributions in the format of ``explanations.explain``."""
        return matrix.select(
            "line_no",
            array(*FEATURES).alias("feature_values"),
            array(*map(expr, self._contributions())).alias("contributions"),
            lit(self.intercept).cast("double").alias("base_log"),
            self.log_price().alias("pred_log"),
        )


def fit_ridge(moments: Moments, alpha: float = 1.0) -> LinearModel:
    """Minimize the sum of squared errors plus ``alpha`` times the sum of squared coefficients."""
    gram, target_cov = moments.standardized()
    weights = np.zeros(len(target_cov))
    has_variance = moments.deviations > 0
    if has_variance.any():
        regularized_gram = (
            gram[has_variance][:, has_variance]
            + np.eye(has_variance.sum()) * alpha / moments.n
        )
        weights[has_variance] = np.linalg.lstsq(
            regularized_gram, target_cov[has_variance]
        )[0]
    return LinearModel(moments, weights)


def fit_lasso(
    moments: Moments, alpha: float = 1.0, max_sweeps: int = MAX_ITERATIONS
) -> LinearModel:
    """Minimize ``lasso_objective`` by coordinate descent; log a warning if it does not converge."""
    gram, target_cov = moments.standardized()
    weights = np.zeros(len(target_cov))
    for _ in range(max_sweeps):
        previous_weights = weights.copy()
        for index in np.flatnonzero(moments.deviations):
            unpenalized = weights[index] + target_cov[index] - gram[index] @ weights
            weights[index] = unpenalized - min(max(unpenalized, -alpha), alpha)
        if np.abs(weights - previous_weights).max() <= _CONVERGENCE_TOLERANCE:
            return LinearModel(moments, weights)
    log.warning(
        "the lasso with alpha %s did not converge in %d sweeps", alpha, max_sweeps
    )
    return LinearModel(moments, weights, converged=False)


def lasso_objective(model: LinearModel, alpha: float) -> float:
    """Return half the mean squared error plus ``alpha`` times the L1 norm of the coefficients."""
    return model.mean_squared_error() / 2 + alpha * float(
        np.abs(model.coefficients).sum()
    )
