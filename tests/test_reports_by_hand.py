"""Tests for report queries on small synthetic tables with hand-computed expected results."""

import json
import math

import pytest

from fairlot.queries.catalog import QUERIES
from fairlot.schemas import TABLES
from tests import samples
from tests.support import write_landing_file, records


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given tables with auto-numbered rows and return the selected columns as sorted tuples."""

    def run(query: str, columns: str, **tables: list[dict]) -> list[tuple]:
        for name, rows in tables.items():
            numbered_rows = (
                {TABLES[name].names[0]: i} | row for i, row in enumerate(rows)
            )
            write_landing_file(
                tmp_path / f"{name}.parquet", numbered_rows, TABLES[name]
            )
        result = QUERIES[query](spark, str(tmp_path)).select(columns.split())
        return [tuple(row.values()) for row in records(result, *columns.split())]

    return run


def make_scored_ad(price, prediction, **fields) -> dict:
    return {"precio_usd": price, "precio_predicho_usd": prediction, **fields}


def test_only_the_fifteen_largest_segments_are_ranked_by_error(report):
    ads = [make_scored_ad(2000, 2000 + error, barrio="large") for error in (100, -700)]
    ads += [
        make_scored_ad(2000, 2010 - i // 2, barrio=f"area {i:02d}") for i in range(14)
    ]
    ads += [
        make_scored_ad(2000, 9000, barrio="last by name"),
        make_scored_ad(2000, 9000),
        make_scored_ad(999, 5, barrio="large"),
    ]
    *area_rows, type_row = report(
        "worst_segments",
        "dimension error_rank size_rank category n rmse_usd",
        scored_listings=ads,
    )
    assert (len(area_rows), type_row[:5]) == (15, ("tipo_propiedad", 1, 1, None, 18))
    assert [row[1:] for row in area_rows[:2]] == [
        (1, 14, "area 12", 1, 4),
        (2, 15, "area 13", 1, 4),
    ]
    assert area_rows[-1][1:] == (15, 1, "large", 2, 500)


# Q1 is 10 and Q3 is 30, so the IQR fences are -20 and 60. Each fence has one price on it and one beyond it.
PRICES = [-21, -20, 10, 15, 20, 25, 30, 60, 61, None, math.inf, math.nan]


def test_prices_on_iqr_fences_are_not_outliers(report):
    columns = "n q1 q3 lower_fence upper_fence n_outliers outlier_share n_not_positive"
    ads = [{"precio_usd": price} for price in PRICES]
    assert report("price_outliers", columns, listing_archive=ads) == [
        (9, 10, 30, -20, 60, 2, 2 / 12, 2)
    ]


def test_box_stats_use_observed_prices_for_whiskers_and_skip_non_finite_values(report):
    ads = [
        {"precio_usd": price, "tipo_propiedad": "ph", "ambientes": math.nan}
        for price in PRICES
    ]
    ads += [{"precio_usd": price, "dormitorios": 2} for price in (0, 8)]
    columns = "dimension category amount n q1 q2 q3 whisker_low whisker_high n_outliers"
    assert report("price_box_stats", columns, listing_archive=ads) == [
        ("dormitorios", None, 2, 2, 2, 4, 6, 0, 8, 0),
        ("tipo_propiedad", "ph", None, 9, 10, 20, 30, -20, 60, 2),
    ]


def test_ordinal_check_compares_median_with_previous_observed_code(report):
    prices = [
        ("new", 9000),
        ("a", 3000),
        ("a", 5000),
        ("c", 4000),
        ("d", 2000),
        ("d", 999),
    ]
    ads = [{"barrio": area, "precio_usd": price} for area, price in prices]
    bundles = [samples.bundle(2, barrio_orden=["a", "b", "c", "d"]), samples.bundle(1)]
    columns = "column_name code n median_usd previous_median_usd falls monotone"
    assert report(
        "ordinal_order_check", columns, listing_archive=ads, model_bundles=bundles
    ) == [
        ("barrio", -1, 1, 9000, None, False, False),
        ("barrio", 0, 2, 4000, None, False, False),
        ("barrio", 2, 1, 4000, 4000, False, False),
        ("barrio", 3, 1, 2000, 4000, True, False),
        ("tipo_propiedad", -1, 5, 4000, None, False, True),
    ]


def test_bundles_are_ranked_against_baseline_and_ties_share_a_rank(report):
    # The first two bundles are exact, the baseline is off by a factor of sqrt(2), and the last bundle by a factor of 2.
    ads = [
        {"superficie_cubierta": 50, "precio_usd": 1000},
        {"superficie_cubierta": 150, "precio_usd": 2000},
    ]
    bundles = [
        samples.bundle(1, price=1000),
        samples.bundle(2, price=1000),
        samples.bundle(3, price=2000),
    ]
    columns = "model rank_no rmse_log r2 improvement_pct"
    assert report(
        "compare_bundles", columns, listing_archive=ads, model_bundles=bundles
    ) == [
        pytest.approx(row, abs=1e-9)
        for row in [
            ("baseline", 3, math.log(2) / 2, 0, 0),
            ("bundle_1", 1, 0, 1, 100),
            ("bundle_2", 1, 0, 1, 100),
            ("bundle_3", 4, math.log(2), -3, -100),
        ]
    ]


def test_duplicate_report_ignores_scrape_date_and_treats_empty_strings_as_null(report):
    ads = [
        {"id": "1", "precio": "5", "fecha_scrape": day} for day in ("lunes", "martes")
    ]
    ads += [{"id": "1", "precio": "4"}, {"id": "01"}, {"id": "", "barrio": ""}, {}]
    columns = "n_rows missing_ids distinct_ids duplicate_ids duplicate_rows"
    assert report("duplicate_report", columns, raw_listings=ads) == [(6, 2, 2, 3, 2)]


def test_neutral_zone_is_computed_per_batch(report):
    ads = [
        make_scored_ad(100, prediction, fecha_prediccion="a")
        for prediction in (100, 150, 200, math.nan)
    ]
    ads += [make_scored_ad(0, 400, fecha_prediccion="a"), make_scored_ad(100, 99)]
    columns = "fecha_prediccion n_ads n_predicted median_prediction_usd ratio_std n_good n_bad n_unclassified"
    assert report("batch_zone_summary", columns, scored_listings=ads) == [
        ("a", 5, 4, 175, 0.5, 1, 0, 4),
        (None, 1, 1, 99, 0, 0, 1, 0),
    ]


def test_zone_and_threshold_classes_are_cross_tabulated(report):
    ads = [
        make_scored_ad(100, 100),
        make_scored_ad(100, 150),
        make_scored_ad(100, 200),
        make_scored_ad(0, 100),
        make_scored_ad(None, 100),
    ]
    assert report(
        "offer_class_counts", "zone_class threshold_class n", scored_listings=ads
    ) == [
        ("buena_compra", "buena_compra", 1),
        ("sin_clasificar", "buena_compra", 1),
        ("sin_clasificar", "precio_justo", 1),
        ("sin_clasificar", "sin_clasificar", 2),
    ]


def test_fx_summary_uses_latest_valid_series_per_market(report):
    def make_fx_response(market: str, *days: int, status: int = 200) -> dict:
        body = json.dumps([{"fecha": f"2026-05-0{day}", "venta": 1} for day in days])
        return {"market": market, "http_status": status, "body": body}

    responses = [
        make_fx_response("blue", 1),
        make_fx_response("blue", 5, 2, 5),
        make_fx_response("blue", 9, status=500),
        make_fx_response("bolsa"),
    ]
    columns = "market n_entries first_date last_date n_repeated"
    assert report("fx_series_summary", columns, fx_replies=responses) == [
        ("blue", 3, "2026-05-02", "2026-05-05", 2)
    ]


def test_duplicate_bundle_is_published_once(report):
    bundles = [samples.bundle(1), samples.bundle(1, bundle_no=2), samples.bundle(3)]
    assert report(
        "publish_champion", "bundle_no published live_bundle_no", model_bundles=bundles
    ) == [(1, True, 1), (2, False, 1), (3, True, 3)]


def test_running_totals_are_ordered_by_fetch_id_and_ignore_duplicates(report):
    fetches = [
        (5, 1, "a", 200, 20, 3),
        (1, 1, "a", 200, 10, 4),
        (2, 1, "A", 200, 7, 7),
        (3, 1, "a", 202, 9, 9),
    ]
    fetches += [
        (4, 1, "a", 200, None, None),
        (5, 1, "a", 200, 20, 3),
        (6, 2, "a", 200, 1, 1),
    ]
    columns = "fetch_id crawl_id segment http_status n_cards n_new".split()
    log = [dict(zip(columns, row, strict=True)) for row in fetches]
    assert report(
        "crawl_running_totals",
        "fetch_id n_new cards_so_far new_so_far crawl_new_so_far",
        fetch_log=log,
    ) == [
        (1, 4, 10, 4, 4),
        (2, 7, 7, 7, 11),
        (4, 0, 10, 4, 11),
        (5, 3, 30, 7, 14),
        (6, 1, 1, 1, 1),
    ]


def test_empty_strings_count_as_missing_and_percentages_round_half_to_even(report):
    # Of 800 ads, 1 is 0.125 percent and 3 are 0.375 percent.
    ads = [
        {"titulo": "", "banos": None},
        {"titulo": " ", "banos": "two"},
        {"titulo": "t", "banos": ""},
    ]
    ads += [{"titulo": "t", "banos": "2"}] * 797
    rows = report(
        "missing_value_profile",
        "column_name stage n_rows n_missing missing_pct",
        raw_listings=ads,
    )
    assert len(rows) == 52
    assert [
        row for row in rows if row[0] in ("banos", "banos_informado", "titulo")
    ] == [
        ("banos", "curated", 800, 3, 0.38),
        ("banos", "raw", 800, 2, 0.25),
        ("banos_informado", "curated", 800, 0, 0),
        ("titulo", "curated", 800, 1, 0.12),
        ("titulo", "raw", 800, 1, 0.12),
    ]


def test_error_quantiles_are_interpolated_and_median_bias_is_signed(report):
    # The errors are -50, -20, +10 and +100 percent; the other ads lack a valid price or prediction.
    ads = [
        make_scored_ad(1000, prediction)
        for prediction in (500, 800, 1100, 2000, 0, math.inf)
    ] + [make_scored_ad(999, 5), make_scored_ad(math.nan, 5)]
    quantile_columns = (
        "error_pct_mediana error_pct_p75 error_pct_p90 error_pct_p95 error_pct_max"
    )
    columns = f"n sesgo_log_medio sesgo_pct_medio sesgo_pct_mediana {quantile_columns}"
    (summary,) = report("error_summary", columns, scored_listings=ads)
    assert summary == pytest.approx(
        (4, math.log(0.5 * 0.8 * 1.1 * 2) / 4, 10, -5, 35, 62.5, 85, 92.5, 100)
    )


def test_segment_metrics_use_per_segment_mean(report):
    # Both log prices in area a are ln 2 from their mean, and one prediction is off by ln 2.
    ads = [
        make_scored_ad(1000, 2000, barrio="a", ambientes=2),
        make_scored_ad(4000, 4000, barrio="a", ambientes=math.nan),
    ]
    ads += [
        make_scored_ad(8000, 6000, ambientes=math.inf),
        make_scored_ad(500, 500, barrio="too cheap"),
    ]
    columns = (
        "dimension category rooms n rmse_log rmse_usd mae_usd medae_usd mape_usd r2"
    )
    two_rooms, null_rooms, area_a, null_area, null_type = report(
        "segment_metrics", columns, scored_listings=ads
    )
    assert area_a[3:] == pytest.approx(
        (2, math.log(2) / 2**0.5, 1000 / 2**0.5, 500, 500, 50, 0.5)
    )
    assert null_area == (
        "barrio",
        None,
        None,
        1,
        pytest.approx(math.log(4 / 3)),
        2000,
        2000,
        2000,
        25,
        None,
    )
    assert (two_rooms[:4], null_rooms[:4]) == (
        ("ambientes", None, 2, 1),
        ("ambientes", None, None, 2),
    )
    assert (null_type[3], *null_type[6:8]) == (3, 1000, 1000)


def test_feature_importance_uses_mean_gain_not_total_gain(report):
    gains = [(1, 2.0), (1, 4.0), (1, 3.0), (3, 6.0), (0, 3.0)]
    nodes = [
        samples.split(tree, 0, feature, 1, 2) | {"gain": gain}
        for tree, (feature, gain) in enumerate(gains)
    ]
    features = ["dormitorios", "banos", "ambientes", "antiguedad"]
    leaf_only_bundle = samples.bundle(
        2, features=["banos"], nodes=[samples.make_leaf(0, 0, 1, 1)]
    )
    bundles = [
        samples.bundle(
            1, features=features, nodes=[*nodes, samples.make_leaf(0, 1, 1, 1)]
        ),
        leaf_only_bundle,
    ]
    columns = "bundle_no rank_no feature n_splits mean_gain importance"
    assert report("split_gain_importance", columns, model_bundles=bundles) == [
        (1, 1, "antiguedad", 1, 6, 0.5),
        (1, 2, "banos", 3, 3, 0.25),
        (1, 3, "dormitorios", 1, 3, 0.25),
        (1, 4, "ambientes", 0, 0, 0),
        (2, 1, "banos", 0, 0, 0),
    ]


def test_scores_all_raw_ads_with_latest_bundle_and_logs_median(report, caplog):
    # The champion predicts 40,000 below 100 square meters and 80,000 otherwise; a missing area is imputed as 1.
    ads = [
        {"superficie_cubierta": covered_area}
        for covered_area in ("99,99 m²", "100", None, "1.040")
    ]
    bundles = [samples.bundle(7, 40_000), samples.bundle(2, 1)]
    with caplog.at_level("INFO", "fairlot"):
        rows = report(
            "score_new_listings",
            "line_no precio_predicho_usd",
            raw_listings=ads,
            model_bundles=bundles,
        )
    assert [price for _, price in rows] == pytest.approx(
        [40_000, 80_000, 40_000, 80_000]
    )
    assert caplog.records[-1].args == (4, "boosted-2026-07-07", pytest.approx(60_000))


def test_column_is_near_empty_when_at_least_97_percent_missing(report):
    ads = [{"id": " ", "banos": 1, "ambientes": 1, "barrio": "a"}] * 3 + [
        {"id": "x", "banos": math.nan, "barrio": "a"}
    ]
    ads += [{"id": "x", "ambientes": math.inf, "barrio": ""}] * 96
    rows = report(
        "near_empty_columns",
        "rank_no column_name missing_pct near_empty flag_constant",
        listing_archive=ads,
    )
    assert [rows[0], *rows[-4:]] == [
        (1, "antiguedad", 100, True, True),
        (13, "ambientes", 97, True, False),
        (14, "banos", 97, True, False),
        (15, "barrio", 96, False, False),
        (16, "id", 0, False, True),
    ]


def test_null_counts_as_category_except_in_top_twenty_areas(report):
    ads = [{"barrio": f"area {i:02d}", "moneda": "USD"} for i in (*range(22), 21)]
    ads += [{"moneda": "usd"}, {}, {"moneda": "ARS"}] * 3
    rows = report(
        "category_counts",
        "column_name rank_no category n n_categories",
        listing_archive=ads,
    )
    assert [rows[0], *rows[19:]] == [
        ("barrio", 1, "area 21", 2, 22),
        ("barrio", 20, "area 18", 1, 22),
        ("moneda", 1, "USD", 23, 3),
        ("moneda", 2, "ARS", 3, 3),
        ("moneda", 3, "usd", 3, 3),
        ("moneda", 4, None, 3, 3),
        ("tipo_propiedad", 1, None, 32, 0),
    ]


def test_summary_statistics_use_only_finite_values(report):
    ads = [{"banos": count} for count in (-2, 2, 4, 12, None, math.nan, -math.inf)] + [
        {"ambientes": 3}
    ]
    columns = "column_name n mean_value std_value min_value q1 q2 q3 max_value"
    column_stats = {
        name: stats
        for name, *stats in report(
            "describe_numeric_columns", columns, listing_archive=ads
        )
    }
    assert column_stats["banos"] == pytest.approx(
        [4, 4, math.sqrt((36 + 4 + 0 + 64) / 3), -2, 1, 3, 6, 12]
    )
    assert (column_stats["ambientes"], column_stats["cocheras"]) == (
        [1, 3, None, 3, 3, 3, 3, 3],
        [0, *[None] * 7],
    )
    assert len(column_stats) == 10


def test_groups_are_compared_with_overall_median_including_null_group(report):
    prices_by_area = {
        "b": [0, 30, 90],
        "a": [20, 40, math.inf],
        "c": [100],
        None: [60, 70],
    }
    ads = [
        {"barrio": area, "precio_usd": price}
        for area, prices in prices_by_area.items()
        for price in prices
    ]
    columns = "rank_no category n mean_usd median_usd overall_median_usd relative_level"
    assert report("price_by_group", columns, listing_archive=ads) == [
        (1, "c", 1, 100, 100, 50, 2),
        (2, "a", 2, 30, 30, 50, 0.6),
        (3, "b", 3, 40, 30, 50, 0.6),
    ]
