"""Mix sources to target weights by Poisson resampling, using native Spark functions.

A source's repetition rate is its target amount of text divided by its actual amount. Each document's copy count is
drawn from a Poisson distribution with that mean, by inverse transform sampling on a uniform value hashed from the
seed, the id and the text. Draws are independent of partitioning and of other rows, so task retries are deterministic
and a large source is never collected in one place.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from fairlot.functions.binding import let
from fairlot.llm.columns import pack_columns, unpack_columns
from fairlot.operators.keys import Lookup, join_lookup
from fairlot.workspace import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Poisson counts are additive, so higher rates use several draws. This avoids exp(-rate) underflow and long inversions.
RATE_PER_DRAW = 16
CHARS_PER_PARTITION = 128 << 20
# Duplicates of a row are numbered in parallel, in blocks of this size.
REPEATS_PER_BLOCK = 1024

_FRACTION_BITS = 53

# The weight of each source by name, or as a function of its size in characters.
Weights = Mapping[str | None, float] | Callable[[Column], Column]


def temperature_weights(exponent: float) -> Weights:
    """Weight each source by its size raised to ``exponent``: 1 keeps the original shares, 0 makes them equal."""
    return lambda size: F.pow(size, exponent)


def uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 64 - _FRACTION_BITS) / float(
        1 << _FRACTION_BITS
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``."""

    def make_state(count: Column, mass: Column, remaining: Column) -> Column:
        return struct(count.alias("count"), mass.alias("mass"), remaining.alias("left"))

    def step(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["mass"] * mean / count, acc["left"] - acc["mass"]
        )
        return when(acc["left"] >= acc["mass"], next_state).otherwise(acc)

    # The tail probability beyond this count is below double-precision machine epsilon.
    counts = sequence(lit(1), (mean + 10 * sqrt(mean) + 12).cast("int"))
    return aggregate(counts, make_state(lit(0), exp(-mean), probability), step)["count"]


def _source_weight(weights: Weights) -> Column:
    if callable(weights):
        return weights(col("size"))
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    weight_cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*weight_cases, lit(0.0))


def repetition_rates(
    docs: DataFrame,
    weights: Weights,
    total_chars: int | None = None,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each ``source`` with its ``size`` in characters, target ``share`` of the mixture and repetition ``rate``.

    ``total_chars`` is the target size of the mixture and defaults to the size of ``docs``. Null is treated as a
    regular source. A source with no weight or no text gets a share of 0; the remaining shares sum to 1.
    """
    sizes = (
        docs.groupBy(col(source).alias("source"))
        .agg(F.sum(length(text)).alias("size"))
        .fillna({"size": 0})
    )
    weighted = sizes.withColumn(
        "weight", when(col("size") > 0, _source_weight(weights)).otherwise(0.0)
    )
    weighted, totals = materialize_with_metrics(
        weighted, size=F.sum("size"), weight=F.sum("weight")
    )
    target_chars = totals["size"] if total_chars is None else total_chars
    share = col("weight") / (totals["weight"] or 1.0)
    rate = share * (target_chars or 0) / greatest("size", lit(1))
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def _with_occurrence_hash(packed: DataFrame) -> DataFrame:
    """Add an ``occurrence`` hash that distinguishes rows with the same ``id``; it is null if the id is unique.

    Identical rows are counted and regenerated, so numbering is order-independent and no task has to process them all.
    """
    duplicate_ids = Lookup.measured(
        packed.groupBy("id").agg(F.count("*").alias("n")).filter("n > 1")
    )
    null_occurrence = lit(None).cast("long").alias("occurrence")
    if duplicate_ids.entries.isEmpty():
        return packed.select("*", null_occurrence)
    with_id_counts = duplicate_ids.attach(packed, ["id"])
    row_counts = with_id_counts.filter("n > 1").groupBy(packed.columns).count()
    row_counts = row_counts.withColumn("content", xxhash64(col("row").cast("string")))
    blocks = row_counts.withColumn(
        "start", expr(f"explode(sequence(0, count - 1, {REPEATS_PER_BLOCK}))")
    )
    blocks = materialize(
        blocks.repartition(
            get_shuffle_partitions(packed.sparkSession), "content", "start"
        )
    )
    exploded = blocks.withColumn(
        "n",
        expr(
            f"explode(sequence(start, least(start + {REPEATS_PER_BLOCK}, count) - 1))"
        ),
    )
    with_occurrence = exploded.select(
        *packed.columns, xxhash64("content", "n").alias("occurrence")
    )
    return (
        with_id_counts.filter("n IS NULL")
        .select(*packed.columns, null_occurrence)
        .union(with_occurrence)
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_chars: int | None = None,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Resample ``docs`` at the ``repetition_rates`` of their sources and return them in a global random order.

    Adds ``copy_no``, starting at 0 for each document, and ``shuffle_key``, the sort key of the result; existing columns
    with these names are overwritten. Documents that draw a count of 0 are dropped. Null ids and null, empty or long
    texts are sampled like any others. Rows with the same id and text draw the same count but get different shuffle
    keys. Empty input produces empty output.
    """
    rates = repetition_rates(docs, weights, total_chars, source, text)
    n_chars = rates.agg(F.sum(expr("size * rate"))).first()[0] or 0
    n_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(n_chars / CHARS_PER_PARTITION),
    )

    packed = pack_columns(
        docs, id=col(doc_id), source=col(source), draw=xxhash64(lit(seed), doc_id, text)
    )
    packed = join_lookup(
        _with_occurrence_hash(packed), rates.select("source", "rate"), ["source"]
    ).filter("rate > 0")
    n_draws = ceil(col("rate") / RATE_PER_DRAW)

    def add_draw(acc: Column, draw_index: Column) -> Column:
        return acc + poisson_quantile(
            col("rate") / n_draws, uniform(col("draw"), draw_index)
        )

    n_copies = aggregate(sequence(lit(1), n_draws), lit(0), add_draw)
    copies = packed.withColumn(
        "copy_no",
        explode(let(n_copies, lambda n: when(n > 0, sequence(lit(0), n - 1)))),
    )
    shuffle_key = uniform(col("draw"), lit("order"), col("copy_no"), col("occurrence"))
    mixed = unpack_columns(copies, copy_no=col("copy_no"), shuffle_key=shuffle_key)
    # The keys are uniform, so equal-width ranges give balanced partitions without the sampling pass of a global sort.
    range_partitioned = mixed.repartitionById(
        n_partitions, (col("shuffle_key") * n_partitions).cast("int")
    )
    return range_partitioned.sortWithinPartitions("shuffle_key")
