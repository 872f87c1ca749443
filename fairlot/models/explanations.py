"""Explain price predictions with per-feature contributions (SHAP values).

An explained ad has the arrays ``feature_values`` and ``contributions``, both in the model's feature order,
and ``base_log`` plus its contributions equals ``pred_log``. Storing them as arrays lets per-ad queries
run without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    exp,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    zip_with,
)

from fairlot.models.bundle import ModelBundle
from fairlot.models.scoring import contributions
from fairlot.operators.frames import explode_variants
from fairlot.operators.sampling import DEFAULT_SEED, sample

# Maximum rounding error allowed between the summed contributions and the prediction.
ADDITIVITY_TOLERANCE = 0.001

EXPLANATION_COLUMNS = ("feature_values", "contributions", "base_log", "pred_log")


def explain(predictions: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add ``contributions`` and ``base_log`` to the result of ``bundle.predict``."""
    forest = bundle.forest
    return predictions.withColumns(
        {
            "contributions": contributions(forest, "feature_values"),
            "base_log": lit(forest.expected_value()),
        }
    )


def additivity_error() -> Column:
    """Return the absolute difference between ``base_log`` plus the contributions and the prediction."""
    return expr(
        "abs(aggregate(contributions, base_log, (total, part) -> total + part) - pred_log)"
    )


def explode_contributions(
    explanations: DataFrame, features: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Explode the explanations to one row per ad and feature, with ``keep_cols`` as the leading columns."""
    exploded = explanations.select(
        "*", posexplode("contributions").alias("_position", "contribution")
    )
    return exploded.select(
        *keep_cols,
        get(lit(list(features)), "_position").alias("feature"),
        get("feature_values", "_position").alias("feature_value"),
        "contribution",
        "base_log",
        "pred_log",
    )


def global_importance(explanations: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by mean absolute contribution, with min/max contributions and the maximum additivity error."""
    exploded = explode_contributions(
        explanations.withColumn("gap", additivity_error()), features, "gap"
    )
    summary = exploded.groupBy("feature").agg(
        count("*").alias("n"),
        avg(F.abs("contribution")).alias("mean_abs_contribution"),
        F.min("contribution").alias("min_contribution"),
        F.max("contribution").alias("max_contribution"),
        F.max("base_log").alias("base_log"),
        F.max("gap").alias("max_gap"),
    )
    return summary.select(
        "feature",
        "n",
        "mean_abs_contribution",
        row_number()
        .over(Window.orderBy(desc("mean_abs_contribution"), "feature"))
        .alias("rank_no"),
        "min_contribution",
        "max_contribution",
        "base_log",
        exp("base_log").alias("base_usd"),
        "max_gap",
        (col("max_gap") <= ADDITIVITY_TOLERANCE).alias("additive"),
    )


def _sort_contributions(features: Sequence[str], descending: bool) -> Column:
    """Sort an ad's features by contribution, breaking ties by feature name."""

    def make_entry(contribution: Column, feature: Column) -> Column:
        sort_key = -contribution if descending else contribution
        return struct(
            sort_key.alias("order"),
            feature.alias("feature"),
            contribution.alias("contribution"),
        )

    return sort_array(zip_with("contributions", lit(list(features)), make_entry))


def top_factors(
    explanations: DataFrame, features: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return each ad's ``limit`` highest and lowest feature contributions, with their price multipliers."""
    directions = explode_variants(
        {
            "direction": name,
            "entries": F.slice(_sort_contributions(features, name == "up"), 1, limit),
        }
        for name in ("up", "down")
    )
    exploded = explanations.select("line_no", directions).select(
        "*", posexplode("entries").alias("position", "entry")
    )
    ranked = exploded.selectExpr(
        "line_no",
        "direction",
        "position + 1 AS rank_no",
        "entry.feature",
        "entry.contribution",
    )
    return ranked.withColumn("factor", exp("contribution"))


def with_main_factors(explanations: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add each ad's highest- and lowest-contributing feature, with their price multipliers."""
    columns = {}
    for direction in ("up", "down"):
        entry = get(_sort_contributions(features, direction == "up"), 0)
        columns |= {
            f"{direction}_feature": entry["feature"],
            f"{direction}_factor": exp(entry["contribution"]),
        }
    return explanations.withColumns(columns)


def beeswarm_sample(
    ads: DataFrame, bundle: ModelBundle, size: int = 2000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return contributions for a reproducible sample of ads, with each feature's importance over all ads."""
    importance = global_importance(
        explain(bundle.predict(ads), bundle), bundle.features
    )
    sample_explanations = explain(bundle.predict(sample(ads, size, seed)), bundle)
    points = explode_contributions(
        sample_explanations, bundle.features, "point_no", "line_no"
    )
    return points.join(broadcast(importance), "feature").select(
        "point_no",
        "feature",
        "line_no",
        "feature_value",
        "contribution",
        "rank_no",
        "mean_abs_contribution",
    )
