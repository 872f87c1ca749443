"""Exploratory statistics for curated ads, computed exactly over the full dataset for use in charts."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    stddev_samp,
    try_divide,
)

from fairlot.functions.numbers import finite, percentage
from fairlot.operators.distributions import QUARTILES, exact_quantiles
from fairlot.operators.frames import (
    create_dataframe,
    explode_variants,
    combine_summaries,
)
from fairlot.operators.keys import join_lookup
from fairlot.operators.ordering import with_row_number
from fairlot.operators.quality import missing_profile
from fairlot.schemas import INT, TEXT, make_schema
from fairlot.workspace import materialize

NEAR_EMPTY_PCT = 97
# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5


def near_empty_columns(
    ads: DataFrame, threshold_pct: float = NEAR_EMPTY_PCT
) -> DataFrame:
    """Rank columns by missing count, flagging those that are nearly empty or have a constant presence indicator."""
    return missing_profile(ads).select(
        "column_name",
        "n_missing",
        coalesce(percentage(col("n_missing"), col("n_rows")), lit(0.0)).alias(
            "missing_pct"
        ),
        row_number()
        .over(Window.orderBy(desc("n_missing"), "column_name"))
        .alias("rank_no"),
        expr(
            f"n_rows > 0 AND 100 * n_missing >= {threshold_pct} * n_rows AS near_empty"
        ),
        expr("n_missing IN (0, n_rows) AS flag_constant"),
    )


def category_counts(
    ads: DataFrame,
    full_columns: Sequence[str],
    top_n_columns: Sequence[str],
    limit: int = 20,
) -> DataFrame:
    """Rank each column's categories by frequency.

    Return all categories of ``full_columns``, including null, and the top ``limit`` non-null ones of ``top_n_columns``.
    """
    is_full_column = col("column_name").isin(*full_columns)
    values = ads.unpivot([], [*full_columns, *top_n_columns], "column_name", "category")
    values = values.filter(is_full_column | isnotnull("category"))
    counts = values.groupBy("column_name", "category").agg(count("*").alias("n"))
    ranked = with_row_number(
        counts, ["column_name"], [desc("n"), asc_nulls_last("category")], "rank_no"
    )
    cardinalities = ranked.groupBy("column_name").agg(
        count("category").alias("n_categories")
    )
    selected = ranked.filter(is_full_column | (col("rank_no") <= limit)).join(
        broadcast(cardinalities), "column_name"
    )
    return selected.select(
        "column_name", col("rank_no").cast("int"), "category", "n", "n_categories"
    )


def describe(ads: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles of each numeric column's finite values."""
    columns = list(columns or (name for name, dtype in ads.dtypes if dtype == "double"))
    names = create_dataframe(
        ads.sparkSession,
        ({"column_name": name} for name in columns),
        make_schema(column_name=TEXT),
    )
    values = ads.unpivot([], columns, "column_name", "value").withColumn(
        "value", finite("value")
    )
    moments = values.groupBy("column_name").agg(
        avg("value").alias("mean_value"), stddev_samp("value").alias("std_value")
    )
    quantiles = {"min_value": 0, **QUARTILES, "max_value": 1}
    summary = combine_summaries(
        ["column_name"],
        names,
        moments,
        exact_quantiles(values, ["column_name"], "value", quantiles),
    )
    return summary.fillna({"n": 0}).select(
        "column_name", "n", "mean_value", "std_value", *quantiles
    )


def _iqr_fences() -> dict[str, Column]:
    margin = expr("q3 - q1") * IQR_MULTIPLIER
    return {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}


def price_outliers(ads: DataFrame) -> DataFrame:
    """Return one row with the count of IQR price outliers, their share of all ads, and the count of non-positive prices."""
    prices = ads.select(finite("precio_usd").alias("price"))
    quartiles = exact_quantiles(prices, [], "price", {"q1": 0.25, "q3": 0.75}).drop("n")
    bounds_row = quartiles.withColumns(_iqr_fences()).first()
    bounds = {
        name: lit(value).cast("double") for name, value in bounds_row.asDict().items()
    }
    n_outliers = count_if(
        ~col("price").between(bounds["lower_fence"], bounds["upper_fence"])
    )
    return prices.agg(
        count("price").alias("n"),
        *(bound.alias(name) for name, bound in bounds.items()),
        n_outliers.alias("n_outliers"),
        try_divide(n_outliers, count("*")).alias("outlier_share"),
        expr("count_if(price <= 0) AS n_not_positive"),
    )


def price_stats_by_category(ads: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute each category's mean price, median price and ratio to the overall median, ranked by descending median."""
    groups = [{"dimension": name, "category": col(name)} for name in dimensions] + [
        {"dimension": "", "category": ""}
    ]
    prices = ads.select(
        explode_variants(groups), finite("precio_usd").alias("price")
    ).dropna()
    group_by = ["dimension", "category"]
    means = prices.groupBy(group_by).agg(avg("price").alias("mean_usd"))
    stats = materialize(
        combine_summaries(
            group_by,
            means,
            exact_quantiles(prices, group_by, "price", {"median_usd": 0.5}),
        )
    )
    overall_median = stats.filter("dimension = ''").select("median_usd").scalar()
    category_stats = stats.filter("dimension != ''").select(
        *group_by,
        "n",
        "mean_usd",
        "median_usd",
        overall_median.alias("overall_median_usd"),
        try_divide("median_usd", overall_median).alias("relative_level"),
    )
    ranked = with_row_number(
        category_stats, ["dimension"], [desc("median_usd"), "category"], "rank_no"
    )
    return ranked.withColumn("rank_no", col("rank_no").cast("int"))


def price_boxplot_stats(
    ads: DataFrame, categorical_columns: Sequence[str], numeric_columns: Sequence[str]
) -> DataFrame:
    """Compute price quartiles, whiskers and outlier counts for each value of the given columns."""
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")
    groups = [
        {"dimension": name, "category": col(name), "amount": null_double}
        for name in categorical_columns
    ]
    groups += [
        {"dimension": name, "category": null_string, "amount": finite(name)}
        for name in numeric_columns
    ]
    prices = ads.select(explode_variants(groups), finite("precio_usd").alias("price"))
    prices = prices.filter(
        "price IS NOT NULL AND (category IS NOT NULL OR amount IS NOT NULL)"
    )
    group_by = ["dimension", "category", "amount"]
    bounds = exact_quantiles(prices, group_by, "price", QUARTILES).withColumns(
        _iqr_fences()
    )
    within_fences = "price BETWEEN lower_fence AND upper_fence"
    return (
        join_lookup(prices, bounds, group_by)
        .groupBy(*group_by, "n", *QUARTILES)
        .agg(
            expr(f"min(price) FILTER (WHERE {within_fences}) AS whisker_low"),
            expr(f"max(price) FILTER (WHERE {within_fences}) AS whisker_high"),
            expr(f"count_if(NOT ({within_fences})) AS n_outliers"),
        )
    )


def correlations(ads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of ``columns``, over rows where both are finite."""
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{pair_id}, `{a}`, `{b}`" for pair_id, (a, b) in enumerate(pairs)
    )
    values = ads.select([finite(name).alias(name) for name in columns])
    values = values.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
    pearson = (
        "greatest(-1, least(1, covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b))))"
    )
    pair_stats = (
        values.dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("n"),
            expr(
                f"CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN {pearson} END AS correlation"
            ),
        )
    )
    cells = [
        {"pair": pair_id, "column_a": a, "column_b": b}
        for pair_id, pair in enumerate(pairs)
        for a, b in dict.fromkeys([pair, pair[::-1]])
    ]
    matrix = create_dataframe(
        ads.sparkSession, cells, make_schema(pair=INT, column_a=TEXT, column_b=TEXT)
    )
    return matrix.join(broadcast(pair_stats), "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS n",
        "CASE WHEN column_a = column_b THEN signum(correlation) ELSE correlation END AS correlation",
    )
