"""Price prediction error metrics: overall, per segment and per price band.

Metrics are computed on pairs: rows with ``precio_real_usd``, ``precio_pred_usd`` and the ``with_residuals`` columns.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    row_number,
    struct,
    when,
)

from fairlot.functions.numbers import finite, improvement_pct, root_mean_square
from fairlot.operators.distributions import approx_quantile, exact_quantiles
from fairlot.operators.features import filter_valid_prices
from fairlot.operators.frames import (
    create_dataframe,
    explode_variants,
    combine_summaries,
)
from fairlot.operators.ordering import top_per_group
from fairlot.operators.quality import expand_overall_and_area
from fairlot.operators.sampling import DEFAULT_SEED, sample
from fairlot.schemas import DOUBLE, INT, make_schema

REAL = "precio_real_usd"
PREDICTED = "precio_pred_usd"
RESIDUALS = ("residuo_log", "residuo_usd", "error_relativo")
HEADLINE_METRICS = ("rmse_log", "rmse_usd", "r2")
METRICS = ("rmse_log", "rmse_usd", "mae_usd", "medae_usd", "mape_usd", "r2")

# Models whose errors differ by no more than this share a rank.
_ERROR_TOLERANCE = 1e-9
_BANDS_SCHEMA = make_schema(band=INT, lower_usd=DOUBLE, upper_usd=DOUBLE)


def with_residuals(ads: DataFrame, predicted: Column) -> DataFrame:
    """Add the actual price, the ``predicted`` price and their residuals, which are positive for an overestimate."""
    return ads.withColumns({REAL: col("precio_usd"), PREDICTED: predicted}).withColumns(
        {
            "residuo_log": expr(f"ln({PREDICTED}) - ln({REAL})"),
            "residuo_usd": expr(f"{PREDICTED} - {REAL}"),
            "error_relativo": expr(f"{PREDICTED} / {REAL} - 1"),
        }
    )


def get_prediction_pairs(scored: DataFrame) -> DataFrame:
    """Return pairs for the scored ads that have a valid price and a finite, positive prediction."""
    valid_ads = filter_valid_prices(scored).filter(
        "precio_predicho_usd > 0 AND precio_predicho_usd < double('inf')"
    )
    return with_residuals(valid_ads, col("precio_predicho_usd"))


def percent_error() -> Column:
    """Return the signed error as a percentage of the actual price."""
    return expr("100 * error_relativo")


def error_moments(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n`` and all metrics except the median absolute error per group, in a single aggregation.

    ``r2`` is on the log scale. It is null for a single pair, and 1 or 0 if all actual prices are equal.
    """
    r2 = f"""
        CASE WHEN count(*) < 2 THEN NULL
             WHEN min({REAL}) = max({REAL}) THEN double(max(abs(residuo_log)) = 0)
             ELSE 1 - try_divide(avg(residuo_log * residuo_log), var_pop(ln({REAL})))
        END"""
    return pairs.groupBy(*by).agg(
        count("*").alias("n"),
        root_mean_square(col("residuo_log")).alias("rmse_log"),
        root_mean_square(col("residuo_usd")).alias("rmse_usd"),
        expr("avg(abs(residuo_usd)) AS mae_usd"),
        expr(f"100 * avg(abs(residuo_usd) / {REAL}) AS mape_usd"),
        expr(r2).alias("r2"),
    )


def error_metrics(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n`` and all ``METRICS`` per group, including the exact median absolute error."""
    median = exact_quantiles(pairs, by, F.abs("residuo_usd"), {"medae_usd": 0.5}).drop(
        "n"
    )
    return combine_summaries(by, error_moments(pairs, by), median).select(
        *by, "n", *METRICS
    )


def error_summary(pairs: DataFrame) -> DataFrame:
    """Return one row with the prediction bias and the exact quantiles of the absolute percent error."""
    means = pairs.agg(
        count("*").alias("n"),
        avg("residuo_log").alias("sesgo_log_medio"),
        avg(percent_error()).alias("sesgo_pct_medio"),
    )
    errors = pairs.select(
        explode_variants(
            [
                {"signed": True, "error": percent_error()},
                {"signed": False, "error": F.abs(percent_error())},
            ]
        )
    )
    levels = {"mediana": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "max": 1}
    quantiles = exact_quantiles(errors, ["signed"], "error", levels).selectExpr(
        "max(mediana) FILTER (WHERE signed) AS sesgo_pct_mediana",
        *(
            f"max(`{level}`) FILTER (WHERE NOT signed) AS error_pct_{level}"
            for level in levels
        ),
    )
    return combine_summaries([], means, quantiles)


def estimated_error_percentiles(
    pairs: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95)
) -> DataFrame:
    """Compute approximate percentiles of the absolute percent error, overall and per area, in one pass."""
    groups = expand_overall_and_area(
        pairs, F.abs(percent_error()).alias("error")
    ).groupBy("dimension", "category")
    estimates = map_from_arrays(
        lit(list(percentiles)), approx_quantile("error", [p / 100 for p in percentiles])
    )
    per_group = groups.agg(count("*").alias("n"), estimates.alias("estimates"))
    per_percentile = per_group.select(
        "*", explode("estimates").alias("pct", "error_pct")
    )
    return per_percentile.select("dimension", "category", "pct", "n", "error_pct")


def segment_metrics(pairs: DataFrame) -> DataFrame:
    """Compute ``error_metrics`` per property type, per area and per room count; nulls form their own segment."""
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")
    segments = [
        {
            "dimension": "tipo_propiedad",
            "category": col("tipo_propiedad"),
            "rooms": null_double,
        },
        {"dimension": "barrio", "category": col("barrio"), "rooms": null_double},
        {
            "dimension": "ambientes",
            "category": null_string,
            "rooms": finite("ambientes"),
        },
    ]
    return error_metrics(
        pairs.select(explode_variants(segments), REAL, *RESIDUALS),
        ["dimension", "category", "rooms"],
    )


def worst_segments(pairs: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top ``limit`` areas and property types by row count, ranked by ascending RMSE in USD."""
    segments = pairs.unpivot(
        "residuo_usd", ["barrio", "tipo_propiedad"], "dimension", "category"
    )
    errors = segments.groupBy("dimension", "category").agg(
        count("*").alias("n"), root_mean_square(col("residuo_usd")).alias("rmse_usd")
    )
    largest = top_per_group(
        errors,
        ["dimension"],
        [desc("n"), asc_nulls_last("category")],
        limit,
        "size_rank",
    )
    error_rank = row_number().over(
        Window.partitionBy("dimension").orderBy("rmse_usd", "size_rank")
    )
    return largest.select(
        "dimension",
        "size_rank",
        "category",
        "n",
        "rmse_usd",
        error_rank.alias("error_rank"),
    )


def _bias_by_band(pairs: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Compute price statistics and bias for each band between consecutive ``edges`` (upper edge inclusive)."""
    bands = [
        dict(zip(_BANDS_SCHEMA.names, (index, *bounds), strict=True))
        for index, bounds in enumerate(pairwise(edges), 1)
    ]
    band = sum(((col(REAL) > edge).cast("int") for edge in edges[1:-1]), lit(1))
    bias = pairs.groupBy(band.alias("band")).agg(
        count("*").alias("n"),
        F.min(REAL).alias("precio_min_usd"),
        avg(REAL).alias("precio_medio_usd"),
        F.max(REAL).alias("precio_max_usd"),
        avg("residuo_log").alias("sesgo_log"),
        expr("100 * expm1(avg(residuo_log)) AS sesgo_pct"),
        root_mean_square(col("residuo_log")).alias("rmse_log"),
    )
    return combine_summaries(
        ["band"], create_dataframe(pairs.sparkSession, bands, _BANDS_SCHEMA), bias
    ).fillna({"n": 0})


def price_band_bias(pairs: DataFrame, bands: int = 5) -> DataFrame:
    """Compute the bias per exact quantile band of the actual price. Ties share a band; empty bands are dropped."""
    quantiles = (
        exact_quantiles(
            pairs, [], REAL, {f"edge_{k}": k / bands for k in range(bands + 1)}
        )
        .drop("n")
        .first()
    )
    edges = sorted({edge for edge in quantiles if edge is not None})
    non_empty_bands = _bias_by_band(
        pairs, edges * 2 if len(edges) == 1 else edges
    ).filter("n > 0")
    renumbered = non_empty_bands.withColumn(
        "band", row_number().over(Window.orderBy("band"))
    )
    return renumbered.withColumn("overestimates", col("sesgo_pct") > 0)


def estimated_price_band_bias(pairs: DataFrame, bands: int = 5) -> DataFrame:
    """Compute the exact bias in ``bands`` price bands with approximate inner edges; empty bands are included."""
    inner_edges = approx_quantile(REAL, [k / bands for k in range(1, bands)])
    n_pairs, min_price, inner_edges, max_price = pairs.agg(
        count("*"), F.min(REAL), inner_edges, F.max(REAL)
    ).first()
    bias = _bias_by_band(pairs, [min_price, *inner_edges, max_price] if n_pairs else [])
    total = lit(n_pairs).cast("long").alias("n_pairs")
    return bias.select(
        *_BANDS_SCHEMA.names, "n", total, "sesgo_log", "sesgo_pct", "rmse_log"
    )


def scatter_sample(
    pairs: DataFrame, size: int = 2000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic sample of pairs for plotting, with the count and maximum price over all pairs."""
    overall = pairs.agg(
        struct(
            count("*").alias("n_pairs"),
            F.max(greatest(REAL, PREDICTED)).alias("axis_max"),
        )
    )
    points = sample(pairs.select("line_no", REAL, PREDICTED), size, seed).withColumn(
        "overall", overall.scalar()
    )
    return points.select("point_no", "line_no", REAL, PREDICTED, "overall.*")


def rank_models(errors: DataFrame, baseline: str) -> DataFrame:
    """Rank models by log RMSE, given their ``error_moments``, and add each model's improvement over ``baseline``.

    The unpartitioned windows are safe because the input has only one row per model.
    """
    global_window = Window.partitionBy()
    baseline_error = F.max(when(col("model") == baseline, col("rmse_log"))).over(
        global_window
    )
    errors = errors.withColumn(
        "all_errors", collect_list("rmse_log").over(global_window)
    )
    n_better = F.size(
        F.filter("all_errors", lambda other: other < col("rmse_log") - _ERROR_TOLERANCE)
    )
    return errors.select(
        *("model", "n", "rmse_log", "rmse_usd", "mape_usd", "r2"),
        improvement_pct("rmse_log", baseline_error).alias("improvement_pct"),
        (n_better + 1).alias("rank_no"),
    )
