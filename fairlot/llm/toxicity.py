"""Toxicity classification with class-conditional Kneser-Ney language models.

A text's log-likelihood ratio is its per-word log-likelihood under the toxic model minus that under the non-toxic
model. Logistic regression calibrates this ratio into a score.

Spark aggregates counts over all labelled rows, and the models retain them without pruning. See ``lexicon`` for
tokenization and ``kneser_ney`` for smoothing.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, coalesce, col, exp, inline, lit

from fairlot.llm.columns import pack_columns, unpack_columns
from fairlot.llm.kneser_ney import CLASSES, ClassModels
from fairlot.llm.lexicon import Lexicon, sums_by_class
from fairlot.operators.keys import join_lookup
from fairlot.workspace import materialize

THRESHOLD = 0.7

# The regression feature is asinh(log_ratio / _LOG_RATIO_SCALE), so short outlier texts do not dominate the fit.
_LOG_RATIO_SCALE = 0.01
_NEWTON_STEPS = 50
_RIDGE_PENALTY = 0.1


def _scale_log_ratio(log_ratio: Column) -> Column:
    return asinh(log_ratio / _LOG_RATIO_SCALE)


def _fit_logistic_regression(histogram: pa.Table) -> tuple[float, float]:
    """Fit the intercept and slope with Newton's method, using the per-class text counts at each ``level``."""
    features = np.column_stack([np.ones(len(histogram)), histogram["level"].to_numpy()])
    n_nontoxic, n_toxic = (histogram[name].to_numpy() for name in CLASSES)
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (n_toxic - (n_nontoxic + n_toxic) * probs)
            - _RIDGE_PENALTY * weights
        )
        hessian = (
            features.T * ((n_nontoxic + n_toxic) * probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        weights += np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier combining a lexicon of discriminative terms, per-class language models and logistic calibration."""

    lexicon: Lexicon
    models: ClassModels
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> Self:
        """Train on the full text of all ``docs`` whose id has a ``label`` of 0 or 1 in ``labels``.

        Null ids and labels are ignored, and an id with both labels is treated as toxic. If either class has no
        examples, all texts that contain words get the same score.
        """
        doc_labels = labels.select(
            col(doc_id).alias("id"), col(label).cast("int").alias("label")
        )
        doc_labels = (
            doc_labels.filter("id IS NOT NULL AND label IN (0, 1)")
            .groupBy("id")
            .agg(F.max("label").alias("label"))
        )
        examples = join_lookup(
            docs.select(col(doc_id).alias("id"), col(text).alias("text")),
            doc_labels,
            ["id"],
        )
        examples = examples.filter("label IS NOT NULL").select("label", "text")
        lexicon = Lexicon.fit(examples)
        doc_bigrams = materialize(lexicon.with_bigrams(examples))
        counts = (
            doc_bigrams.select("label", inline("bigrams"))
            .groupBy("bigram")
            .agg(*sums_by_class(col("n")))
        )
        models = ClassModels.fit(counts, lexicon.n_tokens)

        # Rounding the log-scaled values leaves at most a few thousand bins to collect.
        bins = models.with_log_ratio(doc_bigrams).select(
            "label", F.round(_scale_log_ratio(col("log_ratio")), 2).alias("level")
        )
        bins = (
            bins.groupBy("level")
            .agg(*sums_by_class(lit(1)))
            .toArrow()
            .drop_null()
            .sort_by("level")
        )
        return cls(lexicon, models, *_fit_logistic_regression(bins))

    def score(
        self, docs: DataFrame, threshold: float = THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Add ``log_ratio``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

        Scores depend only on the full, untruncated text, so identical texts get identical scores. A text that is null
        or has no words gets a null ratio and a score of 0. All rows are kept; existing output columns are overwritten.
        """
        rows = self.models.with_log_ratio(
            self.lexicon.with_bigrams(pack_columns(docs, text=col(text)))
        )
        odds_against = exp(
            -self.intercept - self.slope * _scale_log_ratio(col("log_ratio"))
        )
        score = coalesce(1 / (1 + odds_against), lit(0.0))
        return unpack_columns(
            rows,
            log_ratio=col("log_ratio"),
            score=score,
            predicted=(score >= threshold).cast("int"),
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, with all columns unchanged."""
        return unpack_columns(
            self.score(pack_columns(docs, text=col(text)), threshold).filter(
                "predicted = 0"
            )
        )
