"""Row numbers, running aggregates and streaks over groups of any size.

A window function processes each group in a single task. This module instead range-partitions rows by group and
sort order, which splits a large group into consecutive blocks. Blocks are processed independently, and one
summary row per group and block carries the state from each block to the next.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    input_file_block_start,
    input_file_name,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from fairlot.operators.keys import join_lookup
from fairlot.workspace import materialize, materialize_with_metrics

# Up to this limit, Spark applies the window group limit in each task before the shuffle.
MAX_PUSHED_LIMIT = 1000

SortOrder = Sequence[Column | str]
RunningAggregates = Mapping[str, tuple[Callable, Column | str]]

# Functions that merge an aggregate over preceding blocks with its running value in the current block.
_COMBINERS = {
    F.sum: lambda preceding, current: coalesce(preceding + current, current, preceding),
    F.max: greatest,
    F.min: least,
}


@dataclass(frozen=True)
class SortedBlocks:
    """Sorted rows with a partition id ``_block`` and a row id ``_place``, increasing overall and consecutive per block."""

    rows: DataFrame
    n_blocks: int

    @classmethod
    def sort(
        cls,
        rows: DataFrame,
        group_by: Sequence[str],
        order_by: SortOrder,
        distinct: bool = False,
    ) -> Self:
        """Range-partition, sort and checkpoint ``rows``.

        Range bounds are resampled on each execution, so the checkpoint ensures all consumers see the same blocks.
        Duplicate rows land in the same partition, so ``distinct`` needs no extra shuffle.
        """
        partitioned = rows.repartitionByRange(*group_by, *order_by)
        sorted_rows = (
            partitioned.distinct() if distinct else partitioned
        ).sortWithinPartitions(*group_by, *order_by)
        indexed = sorted_rows.withColumns(
            {"_block": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
        indexed, metrics = materialize_with_metrics(indexed, last_block=F.max("_block"))
        return cls(indexed, (metrics["last_block"] or 0) + 1)

    def accumulate(
        self, *groupings: tuple[Sequence[str], RunningAggregates]
    ) -> DataFrame:
        """Add running aggregates per group, including the current row. All groupings share one shuffle."""
        rows, results = self.rows, {}
        for group_by, aggregates in groupings:
            running_window = (
                Window.partitionBy("_block", *group_by)
                .orderBy("_place")
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            results |= {
                name: agg_fn(value).over(running_window)
                for name, (agg_fn, value) in aggregates.items()
            }
            if self.n_blocks > 1:
                block_aggs = (
                    agg_fn(value).alias(name)
                    for name, (agg_fn, value) in aggregates.items()
                )
                summaries = self.rows.groupBy(*group_by, "_block").agg(*block_aggs)
                preceding_window = (
                    Window.partitionBy(*group_by)
                    .orderBy("_block")
                    .rowsBetween(Window.unboundedPreceding, -1)
                )
                preceding_aggs = (
                    agg_fn(name).over(preceding_window).alias(name)
                    for name, (agg_fn, _) in aggregates.items()
                )
                rows = join_lookup(
                    rows,
                    summaries.select(*group_by, "_block", *preceding_aggs),
                    [*group_by, "_block"],
                )
                results |= {
                    name: _COMBINERS[agg_fn](col(name), results[name])
                    for name, (agg_fn, _) in aggregates.items()
                }
        return rows.repartitionById(self.n_blocks, "_block").withColumns(results)


def with_row_number(
    rows: DataFrame, group_by: Sequence[str], order_by: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group. ``order_by`` must not produce ties.

    Without grouping columns, the result is also physically sorted in that order.
    """
    blocks = SortedBlocks.sort(rows, group_by, order_by)
    if blocks.n_blocks == 1:
        block_window = Window.partitionBy(*group_by, "_block").orderBy("_place")
        row_number = (
            F.row_number().over(block_window).cast("long")
            if group_by
            else col("_place") + 1
        )
        return blocks.rows.select(*rows.columns, row_number.alias(name))
    block_sizes = blocks.rows.groupBy(*group_by, "_block").agg(
        count("*").alias("_size"), F.max("_place").alias("_last")
    )
    last_row_number = F.sum("_size").over(
        Window.partitionBy(*group_by).orderBy("_block")
    )
    offsets = block_sizes.select(
        *group_by, "_block", (last_row_number - col("_last")).alias("_shift")
    )
    # Without grouping columns there is one offset per partition, so the offsets are broadcast and rows are not shuffled.
    return join_lookup(blocks.rows, offsets, [*group_by, "_block"]).select(
        *rows.columns, expr("_place + _shift").alias(name)
    )


def file_position_columns() -> dict[str, Column]:
    """Return expressions for the source file, split offset and order within the split. Only valid on a direct file scan."""
    return {
        "_file": input_file_name(),
        "_split": input_file_block_start(),
        "_row": monotonically_increasing_id(),
    }


def with_line_numbers(rows: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` by file name and position, if absent. ``rows`` must come directly from a file scan."""
    if "line_no" in rows.columns:
        return rows
    position_columns = file_position_columns()
    return with_row_number(
        rows.withColumns(position_columns), [], list(position_columns), "line_no"
    ).drop(*position_columns)


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    aggregates: RunningAggregates,
) -> DataFrame:
    """Add running aggregates per group, including the current row. Each is a pair of sum, max or min and its argument."""
    return (
        SortedBlocks.sort(rows, group_by, order_by)
        .accumulate((group_by, aggregates))
        .drop("_block", "_place")
    )


def with_running_sums(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add a running sum per group, including the current row, for each ``name: column`` in ``sums``."""
    return with_running_aggregates(
        rows,
        group_by,
        order_by,
        {name: (F.sum, column) for name, column in sums.items()},
    )


def with_rank(
    rows: DataFrame, group_by: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add a 1-based rank within each group by ascending ``value``. Ties share a rank, as in SQL ``RANK``."""
    rows = rows.withColumn("_value", value)
    value_counts = rows.groupBy(*group_by, "_value").agg(count("*").alias("_ties"))
    ranks = with_running_sums(value_counts, group_by, ["_value"], {"_reached": "_ties"})
    ranks = ranks.select(*group_by, "_value", expr("_reached - _ties + 1").alias(name))
    return join_lookup(rows, ranks, [*group_by, "_value"]).drop("_value")


def find_streaks(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    hit: Column,
    label: str,
) -> DataFrame:
    """Return the rows matching the predicate ``hit``, which must never be null, with two extra columns.

    ``streak`` counts the consecutive matches ending at this row; ``streak_start`` is the ``label`` of the first.
    """
    blocks = SortedBlocks.sort(rows, group_by, order_by)
    matches = blocks.accumulate(
        (group_by, {"_last_miss": (F.max, when(~hit, col("_place")))})
    ).filter(hit)
    aggregates = {"streak": (F.sum, lit(1)), "_start": (F.min, struct("_place", label))}
    streaks = replace(blocks, rows=materialize(matches)).accumulate(
        ([*group_by, "_last_miss"], aggregates)
    )
    return streaks.select(
        *rows.columns,
        col("streak").cast("int"),
        col("_start")[label].alias("streak_start")
    )


def top_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: SortOrder, limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based int row number."""
    if limit <= MAX_PUSHED_LIMIT:
        ranked = rows.withColumn(
            name, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        )
    else:
        ranked = with_row_number(rows, group_by, order_by, name)
    return ranked.filter(col(name) <= limit).withColumn(name, col(name).cast("int"))
