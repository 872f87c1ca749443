"""Classify offers as good or bad buys by comparing each ad's predicted price with its asking price.

There are two rules. The neutral zone depends on a batch's standard deviation and suits a one-off ranking. The
fixed threshold classifies each ad independently, which keeps stored classes comparable across runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    try_divide,
    when,
)

from fairlot.functions.numbers import finite
from fairlot.operators.distributions import exact_quantiles, histograms
from fairlot.operators.frames import combine_summaries
from fairlot.operators.keys import join_lookup
from fairlot.operators.ordering import top_per_group, with_row_number

# Offer classes: good buy, fair price, bad buy, unclassified.
GOOD, FAIR, BAD, UNCLASSIFIED = CLASSES = (
    "buena_compra",
    "precio_justo",
    "mala_compra",
    "sin_clasificar",
)
DEFAULT_THRESHOLD_PCT = 10.0

BATCH_COLUMN = "fecha_prediccion"
PRICE_COLUMNS = ("precio_usd", "precio_predicho_usd")
RANKING_COLUMNS = (
    "id",
    "titulo",
    "link",
    "barrio",
    "tipo_propiedad",
    *PRICE_COLUMNS,
    "ratio_precio",
    "clasificacion",
    BATCH_COLUMN,
)


def with_ratio(scored: DataFrame) -> DataFrame:
    """Replace non-finite prices with null and add ``ratio_precio``, the ratio of predicted to asking price."""
    cleaned = scored.withColumns({name: finite(name) for name in PRICE_COLUMNS})
    return cleaned.withColumn(
        "ratio_precio", finite(try_divide("precio_predicho_usd", "precio_usd"))
    )


def classify_by_difference(
    scored: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Classify offers by a fixed threshold, adding the price ratio and the difference in USD and percent.

    Ads without a positive price are unclassified; ads exactly at the threshold are fair.
    """
    price = col("precio_usd")
    difference_pct = col("diferencia_porcentual")
    label = (
        when(difference_pct > threshold_pct, GOOD)
        .when(difference_pct < -threshold_pct, BAD)
        .otherwise(FAIR)
    )
    return (
        with_ratio(scored)
        .withColumn(
            "diferencia_usd",
            when(price > 0, finite(col("precio_predicho_usd") - price)),
        )
        .withColumn(
            "diferencia_porcentual", finite(try_divide("diferencia_usd", price) * 100)
        )
        .withColumn("clasificacion", when(price > 0, label).otherwise(UNCLASSIFIED))
    )


def _ratio_stddev() -> Column:
    return expr("coalesce(stddev_samp(ratio_precio), 0) AS ratio_std")


def classify_by_zone(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add the price ratio and its per-group standard deviation, and classify by the neutral zone ``1 +/- ratio_std``."""
    offers = with_ratio(scored)
    stddevs = offers.groupBy(*group_by).agg(_ratio_stddev())
    offers = (
        join_lookup(offers, stddevs, group_by)
        if group_by
        else offers.withColumn("ratio_std", stddevs.scalar())
    )
    label = when(expr("ratio_precio > 1 + ratio_std"), GOOD).when(
        expr("ratio_precio < 1 - ratio_std"), BAD
    )
    return offers.withColumn("clasificacion", label.otherwise(UNCLASSIFIED))


def _ranking_order(tie_breaker: str = "line_no") -> list[Column | str]:
    return [desc_nulls_last("ratio_precio"), tie_breaker]


def ranking(
    scored: DataFrame,
    group_by: Sequence[str] = (),
    tie_breaker: str = "line_no",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Classify offers by the neutral zone and assign ``rank_no`` within each group by descending price ratio."""
    offers = classify_by_zone(scored, group_by).select(
        "line_no", *RANKING_COLUMNS, *carried
    )
    ranked = with_row_number(offers, group_by, _ranking_order(tie_breaker), "rank_no")
    return ranked.select("line_no", "rank_no", *RANKING_COLUMNS, *carried)


def top_offers(
    scored: DataFrame, group_by: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` offers per group without computing a full ranking."""
    return top_per_group(
        with_ratio(scored), group_by, _ranking_order(), limit, "rank_no"
    )


def class_counts() -> dict[str, Column]:
    """Return a count expression for each offer class."""
    return {name: count_if(col("clasificacion") == name) for name in CLASSES}


def rule_agreement(scored: DataFrame) -> DataFrame:
    """Count offers for each combination of neutral-zone class and fixed-threshold class."""
    zone_classified = classify_by_zone(scored).withColumnRenamed(
        "clasificacion", "zone_class"
    )
    classified = classify_by_difference(zone_classified).withColumnRenamed(
        "clasificacion", "threshold_class"
    )
    return classified.groupBy("zone_class", "threshold_class").agg(
        count("*").alias("n")
    )


def batch_summary(scored: DataFrame) -> DataFrame:
    """Summarize each scoring batch: size, median prediction, neutral zone and class counts."""
    count_exprs = class_counts()
    counts = (
        classify_by_zone(scored, [BATCH_COLUMN])
        .groupBy(BATCH_COLUMN)
        .agg(
            count("*").alias("n_ads"),
            count("precio_predicho_usd").alias("n_predicted"),
            F.max("ratio_std").alias("ratio_std"),
            count_exprs[GOOD].alias("n_good"),
            count_exprs[BAD].alias("n_bad"),
            count_exprs[UNCLASSIFIED].alias("n_unclassified"),
        )
    )
    medians = exact_quantiles(
        scored,
        [BATCH_COLUMN],
        finite("precio_predicho_usd"),
        {"median_prediction_usd": 0.5},
    )
    return combine_summaries([BATCH_COLUMN], counts, medians).select(
        BATCH_COLUMN,
        "n_ads",
        "n_predicted",
        "median_prediction_usd",
        "ratio_std",
        "n_good",
        "n_bad",
        "n_unclassified",
    )


def ratio_histogram(scored: DataFrame, bins: int = 25) -> DataFrame:
    """Compute a histogram of price ratios, with the bounds of the neutral zone."""
    offers = with_ratio(scored)
    stddev = offers.agg(_ratio_stddev()).scalar()
    counts = histograms(offers, {"ratio": col("ratio_precio")}, bins).drop("measure")
    return counts.withColumns({"zone_low": 1 - stddev, "zone_high": 1 + stddev})
