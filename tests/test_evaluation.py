"""Tests for error report edge cases and for the accuracy of approximate statistics."""

import math

import numpy as np
import pandas as pd
import pytest

from fairlot.operators import evaluation, exploration
from fairlot.operators.frames import create_dataframe
from fairlot.queries.catalog import QUERIES
from fairlot.schemas import LISTING_ARCHIVE, NUMERIC_FEATURES, SCORED_LISTINGS
from tests.support import collect_column, records, run_stored_sql, read_stored_table


def make_scored_pairs(spark, *prices):
    columns = ("precio_usd", "precio_predicho_usd", "barrio")
    rows = [
        dict(zip(columns, pair, strict=False), line_no=line_no)
        for line_no, pair in enumerate(prices)
    ]
    return evaluation.get_prediction_pairs(
        create_dataframe(spark, rows, SCORED_LISTINGS)
    )


def assert_approx_quantile(estimate: float | None, p: float, values) -> None:
    values = np.asarray(values)
    if not values.size:
        assert estimate is None
        return
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
    assert (values > estimate).sum() <= (1.001 - p) * len(values) + 1


def test_r2_of_degenerate_groups(spark):
    valid_pairs = [
        (1100, 2000, "alone"),
        *[(1100, 1100, "perfect")] * 3,
        (1100, 1100, "flat"),
        (1100, 1200, "flat"),
    ]
    invalid_pairs = [
        (999, 1000),
        (math.nan, 1000),
        (math.inf, 1000),
        (1000, 0),
        (1000, math.nan),
        (1000, None),
    ]
    metrics = records(
        evaluation.error_metrics(
            make_scored_pairs(spark, *valid_pairs, *invalid_pairs), ["barrio"]
        )
    )
    assert {row["barrio"]: (row["r2"], row["medae_usd"]) for row in metrics} == {
        "alone": (None, 900),
        "perfect": (1, 0),
        "flat": (0, 50),
    }


@pytest.mark.parametrize(
    ("thousands", "sizes"),
    [
        ([1, 1, 1, 2, 3, 4, 5, 6, 7, 8], [4, 2, 2, 2]),
        ([3, 3], [2]),
        ([1, 9], [1, 1]),
        ([], []),
    ],
)
def test_equal_prices_stay_in_one_band(spark, thousands, sizes):
    bands = records(
        evaluation.price_band_bias(
            make_scored_pairs(spark, *((price * 1000, 2500) for price in thousands))
        ),
        "band",
    )
    assert [(band["band"], band["n"]) for band in bands] == list(enumerate(sizes, 1))


def test_correlations_are_pairwise_complete(spark, small_data):
    columns = ["precio_usd", *NUMERIC_FEATURES]
    listings_pdf = pd.DataFrame(read_stored_table(small_data, "listing_archive"))[
        columns
    ].replace([np.inf, -np.inf], np.nan)
    correlations_pdf = (
        QUERIES["correlation_matrix"](spark, small_data).toArrow().to_pandas()
    )
    correlations_pdf = correlations_pdf.pivot(index="column_a", columns="column_b")
    assert np.allclose(
        correlations_pdf.correlation.loc[columns, columns], listings_pdf.corr()
    )
    assert np.array_equal(
        correlations_pdf.n.loc[columns, columns],
        listings_pdf.notna().T.astype(int) @ listings_pdf.notna(),
    )

    degenerate_df = create_dataframe(
        spark,
        [{"banos": 0.1, "ambientes": rooms} for rooms in range(30)],
        LISTING_ARCHIVE,
    )
    actual = collect_column(
        exploration.correlations(degenerate_df, ["ambientes", "banos", "cocheras"]),
        "correlation",
        "column_a",
        "column_b",
    )
    assert actual == [1, *[None] * 8]


def test_approx_medians_are_within_rank_error(spark, any_data):
    listings_pdf = pd.DataFrame(read_stored_table(any_data, "listing_archive")).query(
        "1000 <= precio_usd < inf"
    )
    fill_values = records(
        QUERIES["approx_imputation_medians"](spark, any_data), "column_name"
    )
    assert [row["column_name"] for row in fill_values] == sorted(NUMERIC_FEATURES)
    for row in fill_values:
        values = listings_pdf[row["column_name"]].astype(float)[np.isfinite]
        assert (row["n"], row["n_missing"]) == (
            len(values),
            len(listings_pdf) - len(values),
        )
        assert_approx_quantile(row["median_estimate"], 0.5, values)
    categories = records(
        QUERIES["approx_category_price_order"](spark, any_data),
        "median_estimate",
        "category",
    )
    for name in ("barrio", "tipo_propiedad"):
        column_categories = [row for row in categories if row["column_name"] == name]
        assert [row["code"] for row in column_categories] == list(
            range(listings_pdf[name].nunique())
        )
        for row in column_categories:
            assert_approx_quantile(
                row["median_estimate"],
                0.5,
                listings_pdf.precio_usd[listings_pdf[name] == row["category"]],
            )


def test_approx_error_percentiles_and_price_bands_are_within_rank_error(
    spark, any_data
):
    listings_pdf = pd.DataFrame(run_stored_sql(any_data, "residual_table")).merge(
        pd.DataFrame(read_stored_table(any_data, "scored_listings"))
    )
    percentiles = records(QUERIES["approx_error_percentiles"](spark, any_data))
    assert (
        len(percentiles)
        == len({row["pct"] for row in percentiles})
        * (1 + listings_pdf.barrio.nunique())
        > 0
    )
    for row in percentiles:
        group_pdf = (
            listings_pdf
            if row["dimension"] == "all"
            else listings_pdf[listings_pdf.barrio == row["category"]]
        )
        assert row["n"] == len(group_pdf)
        assert_approx_quantile(
            row["error_pct"], row["pct"] / 100, abs(100 * group_pdf.error_relativo)
        )

    bands = records(QUERIES["approx_price_band_bias"](spark, any_data), "band")
    cumulative_count = 0
    for band in bands:
        cumulative_count += band["n"]
        assert_approx_quantile(
            band["upper_usd"], band["band"] / 5, listings_pdf.precio_usd
        )
        assert cumulative_count == (listings_pdf.precio_usd <= band["upper_usd"]).sum()
    assert (len(bands), cumulative_count) == (5, len(listings_pdf))


def test_approx_distinct_listing_counts_are_within_tolerance(spark, any_data):
    listings_pdf = pd.DataFrame(read_stored_table(any_data, "raw_listings")).query(
        "id.notna() and id != ''"
    )
    exact_counts = listings_pdf.groupby("barrio").id.nunique().to_dict() | {
        "all": listings_pdf.id.nunique()
    }
    approx_counts = {
        row["category"]: row["distinct_ads"]
        for row in records(QUERIES["approx_distinct_ads"](spark, any_data))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.03)


def test_scatter_sample_computes_axis_max_over_all_pairs(spark, any_data):
    all_pairs = {
        row["line_no"]: row for row in run_stored_sql(any_data, "residual_table")
    }
    points = records(QUERIES["real_vs_predicted_sample"](spark, any_data), "line_no")
    assert [point["point_no"] for point in points] == list(range(1, 2001))
    assert all(
        point["precio_pred_usd"] == all_pairs[point["line_no"]]["precio_pred_usd"]
        for point in points
    )
    max_price = max(
        max(row["precio_real_usd"], row["precio_pred_usd"])
        for row in all_pairs.values()
    )
    assert {(point["n_pairs"], point["axis_max"]) for point in points} == {
        (len(all_pairs), max_price)
    }
