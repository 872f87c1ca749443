"""Tests that operators splitting skewed groups into blocks match standard window functions and NumPy."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from fairlot.operators import distributions, keys, ordering
from fairlot.operators.distributions import exact_quantiles, histograms
from fairlot.operators.frames import create_dataframe
from fairlot.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, make_schema
from tests.support import assert_same_rows, collect_column, records

SCHEMA = make_schema(line_no=LONG, group=TEXT, value=DOUBLE, amount=INT, hit=BOOLEAN)


def make_skewed_rows() -> list[dict]:
    """Generate rows where about half share one group and a third share one value; both columns contain nulls."""
    rng = random.Random(3)
    return [
        {
            "line_no": i * 1_000_003 - 10**8,
            "group": (
                "hot"
                if rng.random() < 0.5
                else rng.choice([None, "", "Ñ", "z", f"only {i}"])
            ),
            "value": rng.choice(
                [
                    1.0,
                    1.0,
                    None,
                    rng.gauss(0, 5),
                    rng.gauss(0, 5),
                    float(rng.randint(0, 9)),
                ]
            ),
            "amount": rng.randint(0, 20),
            "hit": rng.random() < (0.995 if 200 < i < 700 else 0.6),
        }
        for i in range(900)
    ]


@pytest.fixture(params=["one block", "many blocks"])
def rows(spark, request):
    if request.param == "many blocks":
        request.getfixturevalue("many_blocks")
    return create_dataframe(spark, make_skewed_rows(), SCHEMA)


@pytest.mark.parametrize("by", [[], ["group"]], ids=["overall", "grouped"])
def test_row_numbers_match_window_function(rows, by):
    order_by = [desc_nulls_last("value"), "line_no"]
    expected_df = rows.withColumn(
        "place", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    assert_same_rows(
        ordering.with_row_number(rows, by, order_by, "place"), records(expected_df)
    )


def test_large_group_is_split_across_partitions_and_stays_sorted(spark, many_blocks):
    ranked_df = ordering.with_row_number(
        create_dataframe(spark, make_skewed_rows(), SCHEMA),
        [],
        ["value", "line_no"],
        "place",
    )
    assert [row["place"] for row in records(ranked_df)] == list(range(1, 901))
    assert (
        max(collect_column(ranked_df.groupBy(spark_partition_id()).count(), "count"))
        < 900 / 4
    )


def test_running_sums_match_window_function(rows):
    expected_df = rows.withColumn(
        "so_far", F.sum("amount").over(Window.partitionBy("group").orderBy("line_no"))
    )
    assert_same_rows(
        ordering.with_running_sums(rows, ["group"], ["line_no"], {"so_far": "amount"}),
        records(expected_df),
    )


def test_ties_share_a_rank(rows):
    expected_df = rows.withColumn(
        "rank", rank().over(Window.partitionBy("group").orderBy("value"))
    )
    assert_same_rows(
        ordering.with_rank(rows, ["group"], col("value"), "rank"), records(expected_df)
    )


def test_streaks_span_block_boundaries(rows):
    streaks_by_group, expected = {}, []
    for row in make_skewed_rows():
        streak = streaks_by_group[row["group"]] = (
            [*streaks_by_group.get(row["group"], []), row["amount"]]
            if row["hit"]
            else []
        )
        expected += (
            [row | {"streak": len(streak), "streak_start": streak[0]}] if streak else []
        )
    assert_same_rows(
        ordering.find_streaks(rows, ["group"], ["line_no"], col("hit"), "amount"),
        expected,
    )


def test_quantiles_are_exact(rows):
    probabilities = {"least": 0, "low": 0.2, "middle": 0.5, "high": 0.95, "most": 1}
    values_by_group = {}
    for row in make_skewed_rows():
        if row["value"] is not None:
            values_by_group.setdefault(row["group"], []).append(row["value"])
    expected = [
        {
            "group": group,
            "n": len(values),
            **{name: np.quantile(values, p) for name, p in probabilities.items()},
        }
        for group, values in values_by_group.items()
    ]
    assert_same_rows(exact_quantiles(rows, ["group"], "value", probabilities), expected)


def test_quantiles_handle_skewed_buckets_and_full_double_range(
    spark, many_blocks, monkeypatch
):
    monkeypatch.setattr(distributions, "MAX_BUCKET_ROWS", 10)
    extremes = [-1.7e308, -1.0, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1.0, 1.7e308]
    values_by_group = {
        "crowded": [1000 + step * 1e-7 for step in range(500)] * 2,
        "wide": extremes,
    }
    df = create_dataframe(
        spark,
        [
            {"group": name, "value": x}
            for name, values in values_by_group.items()
            for x in values
        ],
        SCHEMA,
    )
    probabilities = {f"q{octile}": octile / 8 for octile in range(9)}
    clustered_row, extreme_row = records(
        exact_quantiles(df, ["group"], "value", probabilities), "group"
    )
    expected = np.quantile(values_by_group["crowded"], list(probabilities.values()))
    assert [clustered_row[name] for name in probabilities] == pytest.approx(
        list(expected), abs=1e-11
    )
    assert [extreme_row[name] for name in probabilities] == extremes


def test_quantiles_of_all_null_column_are_null(spark):
    null_df = create_dataframe(spark, [{"value": None}], SCHEMA)
    assert records(exact_quantiles(null_df, [], "value", {"middle": 0.5})) == [
        {"n": 0, "middle": None}
    ]


def test_top_per_group_returns_same_rows_without_limit_pushdown(
    spark, many_blocks, monkeypatch
):
    df = create_dataframe(spark, make_skewed_rows(), SCHEMA)
    expected = records(ordering.top_per_group(df, ["group"], ["line_no"], 7, "place"))
    monkeypatch.setattr(ordering, "MAX_PUSHED_LIMIT", 1)
    assert_same_rows(
        ordering.top_per_group(df, ["group"], ["line_no"], 7, "place"), expected
    )


def test_lookup_join_returns_same_rows_above_broadcast_threshold(spark, monkeypatch):
    df = create_dataframe(spark, make_skewed_rows(), SCHEMA)
    lookup_df = df.filter("group IS DISTINCT FROM 'z'").groupBy("group").count()
    group_size = when(
        expr("group IS DISTINCT FROM 'z'"), count("*").over(Window.partitionBy("group"))
    )
    expected = records(df.withColumn("count", group_size))
    assert_same_rows(keys.join_lookup(df, lookup_df, ["group"]), expected)

    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(keys, "HOT_KEYS", 3)
    lookup = keys.Lookup.measured(lookup_df)
    assert not lookup.small
    assert_same_rows(lookup.attach(df, ["group"]), expected)
    assert_same_rows(
        keys.filter_by_position(df, df.filter("hit")),
        [row for row in make_skewed_rows() if row["hit"]],
    )


def test_histogram_of_constant_column_has_unit_range(spark):
    df = create_dataframe(spark, [{"value": 3.0}, {"value": 3.0}, {}], SCHEMA)
    bins_df = histograms(
        df, {"constant": col("value"), "absent": col("amount").cast("double")}, 2
    )
    assert [tuple(row.values()) for row in records(bins_df, "bin_no")] == [
        ("constant", 1, 2.5, 3, 0),
        ("constant", 2, 3, 3.5, 2),
    ]
