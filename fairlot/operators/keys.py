"""Skew-tolerant deduplication, lookup joins and filtering by key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
)

from fairlot.operators.bloom import BloomFilter
from fairlot.workspace import materialize, materialize_with_metrics

MAX_BROADCAST_BYTES = 64 << 20
# A Bloom filter of this size suits 33 million keys; at 100 million its false positive rate is about 10%.
MAX_FILTER_BYTES = 64 << 20
# Keys with more than 1 / HOT_KEYS of the rows are joined separately, so there are at most HOT_KEYS hot keys.
HOT_KEYS = 10_000
_BYTES_PER_FIELD = 16
_VARIABLE_SIZE_TYPES = ("string", "binary", "array", "map", "struct")


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable,
    count_as: str | None,
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in key]
    chosen = rows.groupBy(*key).agg(
        agg_fn(struct(*value_columns), struct(*order_by)).alias("_row"),
        count("*").alias(count_as or "_count"),
    )
    return chosen.select("*", "_row.*").select(
        rows.columns + ([count_as] if count_as else [])
    )


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by ``order_by``. Partial aggregation reduces the rows before the shuffle."""
    return _deduplicate_by_key(rows, key, order_by, min_by, count_as)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``; see ``first_per_key``."""
    return _deduplicate_by_key(rows, key, order_by, max_by, None)


def filter_valid_ids(ads: DataFrame) -> DataFrame:
    """Return the ads whose id is neither null nor empty."""
    return ads.filter("id != ''")


def fits_broadcast(rows: DataFrame) -> Column:
    """Return an aggregate that checks whether ``rows`` is small enough to broadcast.

    The size of a nested value is estimated from its string representation.
    """
    string_columns = [
        col(name).cast("string")
        for name, dtype in rows.dtypes
        if dtype.startswith(_VARIABLE_SIZE_TYPES)
    ]
    row_bytes = octet_length(concat_ws("", *string_columns)) + _BYTES_PER_FIELD * len(
        rows.columns
    )
    return coalesce(F.sum(row_bytes), lit(0)) <= MAX_BROADCAST_BYTES


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key. ``small`` is true if it is known to fit within the broadcast limit."""

    entries: DataFrame
    small: bool

    @classmethod
    def measured(cls, entries: DataFrame) -> Self:
        """Build a lookup by materializing ``entries`` and checking their size against the broadcast limit."""
        entries, metrics = materialize_with_metrics(
            entries, small=fits_broadcast(entries)
        )
        return cls(entries, metrics["small"])

    def hinted(self) -> DataFrame:
        """Return the entries, with a broadcast hint if they are small. Sufficient for joins without key skew."""
        return broadcast(self.entries) if self.small else self.entries

    def attach(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Left-join the entries to ``rows`` using null-safe key equality.

        A large lookup is joined in two parts to handle skew: a broadcast join for hot keys, which avoids
        shuffling their rows, and a shuffle join for the remaining keys.
        """
        rows = rows.withColumn("_key", struct(*key))
        entries = self.entries.withColumn("_key", struct(*key)).drop(*key)
        if self.small:
            return rows.join(broadcast(entries), "_key", "left").drop("_key")
        key_counts, metrics = materialize_with_metrics(
            rows.groupBy("_key").count().filter("count > 1"), n=F.sum("count")
        )
        hot_keys = broadcast(
            materialize(
                key_counts.filter(col("count") > (metrics["n"] or 0) / HOT_KEYS).select(
                    "_key"
                )
            )
        )
        hot_entries = Lookup.measured(
            entries.join(hot_keys, "_key", "left_semi")
        ).hinted()
        hot_rows = rows.join(hot_keys, "_key", "left_semi").join(
            hot_entries, "_key", "left"
        )
        other_rows = rows.join(hot_keys, "_key", "left_anti").join(
            entries, "_key", "left"
        )
        return hot_rows.unionByName(other_rows).drop("_key")


def join_lookup(rows: DataFrame, entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left-join the lookup table ``entries`` to ``rows`` on ``key``; see ``Lookup``."""
    return Lookup.measured(entries).attach(rows, key)


def exclude_existing_keys(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Anti-join ``rows`` against ``existing`` on ``key``, which must be unique in ``rows``.

    Existing keys are prefiltered during the scan by broadcasting the batch if it is small, or its Bloom filter if not.
    Only keys that pass are shuffled, so the shuffle scales with the batch size rather than the table size.
    """
    batch, metrics = materialize_with_metrics(
        rows, n=count("*"), small=fits_broadcast(rows)
    )
    if metrics["small"]:
        existing_keys = broadcast(
            existing.select(key).join(broadcast(batch), key, "left_semi").distinct()
        )
    else:
        existing_keys = (
            BloomFilter.of(batch, key, metrics["n"], MAX_FILTER_BYTES)
            .sift(existing.select(key), key)
            .distinct()
        )
    return batch.join(existing_keys, key, "left_anti")


def filter_by_position(
    rows: DataFrame, chosen: DataFrame, position: str = "line_no"
) -> DataFrame | None:
    """Return the ``rows`` whose ``position``, a unique integer, appears in ``chosen``, or None if ``chosen`` is empty.

    Selecting positions from a narrow scan and fetching full rows afterwards avoids shuffling wide rows. The
    range filter on the positions also lets the reader skip the older files of a growing table.
    """
    chosen, metrics = materialize_with_metrics(
        chosen.select(position), n=count("*"), low=F.min(position), high=F.max(position)
    )
    if not metrics["n"]:
        return None
    in_range = rows.filter(col(position).between(metrics["low"], metrics["high"]))
    if metrics["n"] == metrics["high"] - metrics["low"] + 1:
        return in_range
    if metrics["n"] * _BYTES_PER_FIELD <= MAX_BROADCAST_BYTES:
        chosen = broadcast(chosen)
    return in_range.join(chosen, position, "left_semi")
