"""Exact quantiles and histograms.

Spark's built-in exact ``percentile`` holds all distinct values of a group in a single task's memory. Here, a first
pass counts each group's values in narrow buckets, and a second sorts only the values in buckets that contain a
quantile. This shuffles few rows and scales to groups of any size.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from fairlot.operators.frames import explode_variants
from fairlot.operators.keys import join_lookup
from fairlot.operators.ordering import with_running_sums
from fairlot.workspace import observe_metrics

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# Buckets with more rows than this are split across tasks.
MAX_BUCKET_ROWS = 1_000_000

# Monotonic log-scale buckets, each 0.4 percent wide. The full double range spans fewer than 750,000 buckets.
_BUCKET_EXPR = (
    "if(_value = 0, 0, signum(_value) * floor(256 * (ln(abs(_value)) + 750)))"
)


def exact_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value: Column | str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the non-null count ``n`` and one column per ``name: p`` for each group with a non-null ``value``.

    Quantile ``p`` is linearly interpolated at position ``p * (n - 1)`` of the sorted values. If ``by`` is empty, the
    result always has one row. The input is scanned twice.
    """
    positions = {name: f"({float(p)!r}D * (_n - 1))" for name, p in quantiles.items()}
    values = rows.select(*by, value).toDF(*by, "_value").filter("_value IS NOT NULL")
    values = values.withColumn("_bucket", expr(_BUCKET_EXPR))
    bucket_key = [*by, "_bucket"]

    buckets, observation = observe_metrics(
        _find_quantile_buckets(values, by, positions.values()), largest=F.max("_size")
    )
    candidates = join_lookup(values, buckets, bucket_key).filter("_n IS NOT NULL")
    counts = candidates.groupBy(*bucket_key, "_n", "_before", "_value").agg(
        count("*").alias("_ties")
    )
    if (observation.get["largest"] or 0) <= MAX_BUCKET_ROWS:
        ranked = counts.withColumn(
            "_reached",
            F.sum("_ties").over(Window.partitionBy(bucket_key).orderBy("_value")),
        )
    else:
        ranked = with_running_sums(
            counts, bucket_key, ["_value"], {"_reached": "_ties"}
        )
    interpolated = (
        expr(_interpolation_expr(position)).alias(name)
        for name, position in positions.items()
    )
    return ranked.groupBy(*by).agg(expr("coalesce(max(_n), 0) AS n"), *interpolated)


def _find_quantile_buckets(
    values: DataFrame, by: Sequence[str], positions: Iterable[str]
) -> DataFrame:
    """Return the buckets containing the floor or ceiling of a position, with their size, row offset and group size."""
    window = Window.partitionBy(*by)
    buckets = values.groupBy(*by, "_bucket").agg(count("*").alias("_size"))
    offsets = buckets.withColumns(
        {
            "_before": F.sum("_size").over(window.orderBy("_bucket")) - col("_size"),
            "_n": F.sum("_size").over(window),
        }
    )
    return offsets.filter(
        " OR ".join(
            f"_before <= ceil({pos}) AND floor({pos}) < _before + _size"
            for pos in positions
        )
    )


def _interpolation_expr(position: str) -> str:
    """Build a SQL aggregate that interpolates between the sorted values at the floor and ceiling of ``position``."""
    lower, upper = (
        f"max(if(_before + _reached - _ties <= {round_fn}({position}), _value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"max({position} - floor({position}))"
    return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"


def approx_quantile(value: Column | str, p: float | list[float]) -> Column:
    """Return an aggregate that approximates quantiles in one pass, using a mergeable sketch of bounded size."""
    return percentile_approx(value, p, SKETCH_ACCURACY)


def medians(
    rows: DataFrame, by: Sequence[str], value: str, exact: bool = True
) -> DataFrame:
    """Return the non-null count ``n`` and exact or approximate ``median`` for each group with a non-null ``value``."""
    if exact:
        return exact_quantiles(rows, by, value, {"median": 0.5})
    non_null_rows = rows.filter(isnotnull(value))
    return non_null_rows.groupBy(*by).agg(
        count("*").alias("n"), approx_quantile(value, 0.5).alias("median")
    )


def histograms(rows: DataFrame, measures: Mapping[str, Column], bins: int) -> DataFrame:
    """Count each measure's non-null values in ``bins`` equal-width bins between its minimum and maximum.

    Empty bins are included, and the last bin includes its upper edge. A constant measure gets a range of width 1.
    """
    values = rows.select(
        explode_variants(
            {"measure": name, "x": value} for name, value in measures.items()
        )
    )
    values = values.filter("x IS NOT NULL")
    margin = when(F.min("x") == F.max("x"), 0.5).otherwise(0.0)
    ranges = values.groupBy("measure").agg(
        (F.min("x") - margin).alias("low"), (F.max("x") + margin).alias("high")
    )
    x, low, high, bin_no = map(col, ("x", "low", "high", "bin_no"))

    # Both broadcast tables are small: one range and at most ``bins`` counts per measure.
    bin_expr = least(
        1 + floor(try_divide(bins * (x - low), high - low)), lit(bins)
    ).cast("int")
    counts = (
        values.join(broadcast(ranges), "measure")
        .groupBy("measure", bin_expr.alias("bin_no"))
        .count()
    )
    all_bins = ranges.withColumn("bin_no", explode(sequence(lit(1), lit(bins))))

    def get_bin_edge(index: Column) -> Column:
        return when(index == bins, high).otherwise(low + (high - low) * index / bins)

    return all_bins.join(broadcast(counts), ["measure", "bin_no"], "left").select(
        "measure",
        "bin_no",
        get_bin_edge(bin_no - 1).alias("lower_edge"),
        get_bin_edge(bin_no).alias("upper_edge"),
        coalesce("count", lit(0)).alias("n"),
    )
