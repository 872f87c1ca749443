"""Tests for offer classification and opportunity store maintenance."""

import csv
import math

import pytest
from pyspark.sql.types import StructType

from fairlot.operators import offers
from fairlot.operators import opportunities as listing
from fairlot.operators.frames import create_dataframe
from fairlot.operators.offers import BAD, FAIR, GOOD, UNCLASSIFIED
from fairlot.plans import score
from fairlot.queries.catalog import QUERIES
from fairlot.schemas import OPPORTUNITIES, SCORED_LISTINGS, VALUATION_REQUESTS
from fairlot.sources.inputs import read_input
from tests import samples
from tests.samples import RAW_ADS
from tests.support import (
    collect_column,
    write_landing_file,
    records,
    run_stored_sql,
    stop,
    read_stored_table,
)


def make_scored_ads(*prices) -> list[dict]:
    return [
        {
            "line_no": line_no,
            "precio_usd": asking_price,
            "precio_predicho_usd": predicted_price,
        }
        for line_no, (asking_price, predicted_price) in enumerate(prices)
    ]


@pytest.mark.parametrize(
    ("prices", "classes"),
    [
        (
            [(100, predicted_price) for predicted_price in (110, 105, 100, 95, 90)],
            [GOOD, *[UNCLASSIFIED] * 3, BAD],
        ),
        ([(100, 125), (100, 150)], [GOOD, GOOD]),
        (
            [(100, 150), (0, 150), (None, 150), (math.inf, 150)],
            [GOOD, *[UNCLASSIFIED] * 3],
        ),
        ([(100, 100)] * 3, [UNCLASSIFIED] * 3),
    ],
)
def test_neutral_zone_uses_one_standard_deviation(spark, prices, classes):
    classified_df = offers.classify_by_zone(
        create_dataframe(spark, make_scored_ads(*prices), SCORED_LISTINGS)
    )
    assert collect_column(classified_df, "clasificacion", "line_no") == classes


def test_price_difference_threshold_is_exclusive(spark):
    cases = {
        (200, 260): (30, GOOD),
        (50, 40): (-20, BAD),
        (100, 110): (10, FAIR),
        (100, 90): (-10, FAIR),
        (100, math.nan): (None, FAIR),
        (1e-300, 1e300): (None, FAIR),
        **{
            (asking_price, 100): (None, UNCLASSIFIED)
            for asking_price in (0, -5, None, math.inf)
        },
    }
    scored_df = create_dataframe(spark, make_scored_ads(*cases), SCORED_LISTINGS)
    classified_rows = records(offers.classify_by_difference(scored_df), "line_no")
    assert [
        (row["diferencia_porcentual"], row["clasificacion"]) for row in classified_rows
    ] == list(cases.values())
    assert collect_column(
        offers.classify_by_difference(scored_df, 25), "clasificacion", "line_no"
    )[:2] == [GOOD, FAIR]


def test_exported_ranking_is_sorted_across_files(spark, tmp_path, many_blocks):
    scored_rows = make_scored_ads(
        *((100, (line_no * 37) % 101 or None) for line_no in range(300))
    )
    score.rank_offers(
        spark,
        write_landing_file(tmp_path / "scored", scored_rows, SCORED_LISTINGS),
        str(tmp_path / "export"),
    )
    files = sorted((tmp_path / "export" / "00000001").glob("*.csv"))
    ranks = [
        int(row["rank_no"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert ranks == list(range(1, 301))


def test_explained_good_buys_match_those_inserted_by_opportunity_etl(spark, tiny_data):
    existing_ids = {row["id"] for row in read_stored_table(tiny_data, "opportunities")}
    new_rows = [
        row
        for row in run_stored_sql(tiny_data, "opportunity_etl")
        if row["id"] not in existing_ids
    ]
    explanations = records(QUERIES["explain_good_buys"](spark, tiny_data), "id")
    assert (
        [row["id"] for row in explanations]
        == sorted(row["id"] for row in new_rows if row["clasificacion"] == GOOD)
        != []
    )
    assert all(
        row["up_factor"] > row["down_factor"]
        and row["up_feature"] != row["down_feature"]
        for row in explanations
    )


def test_shallow_and_deep_pagination_return_same_rows(spark, monkeypatch):
    differences = [5.0, math.nan, 5.0, None, math.inf, -3.0]
    rows = [
        {"id": f"ad{i}", "diferencia_porcentual": pct}
        for i, pct in enumerate(differences)
    ]
    store_df = create_dataframe(spark, rows, OPPORTUNITIES)
    for depth in listing.MAX_SHALLOW_DEPTH, 0:
        monkeypatch.setattr(listing, "MAX_SHALLOW_DEPTH", depth)
        page = records(listing.list_page(store_df, limit=4, offset=1), "rank_no")
        assert [(row["rank_no"], row["id"]) for row in page] == [
            (2, "ad0"),
            (3, "ad2"),
            (4, "ad5"),
            (5, "ad1"),
        ]
    assert records(listing.list_page(store_df, offset=6)) == []
    for invalid_kwargs in {"limit": 0}, {"limit": 101}, {"offset": -1}:
        with pytest.raises(ValueError, match=next(iter(invalid_kwargs))):
            listing.list_page(store_df, **invalid_kwargs)


def test_scores_valid_requests_and_rejects_invalid_requests(spark, tmp_path):
    valid_request = {
        "request_id": 1,
        "barrio": "",
        "tipo_propiedad": "iglú",
        "superficie_cubierta": 100,
        "banos_informado": 1,
    }
    invalid_request = {
        "request_id": 2,
        "barrio": "Quenal",
        "banos": -1,
        "ambientes": math.nan,
        "banos_informado": 2,
    }
    requests_path = write_landing_file(
        tmp_path / "requests", [valid_request, invalid_request] * 2, VALUATION_REQUESTS
    )
    output_path = str(tmp_path / "answers")
    with pytest.raises(FileNotFoundError):
        score.value_requests(
            spark, requests_path, str(tmp_path / "bundles"), output_path
        )
    scored_df = score.value_requests(
        spark, requests_path, samples.write_bundles(tmp_path), output_path
    )
    assert collect_column(scored_df, "precio_usd") == [pytest.approx(190_000)]
    rejected_fields = collect_column(
        read_input(spark, f"{output_path}/rejections"), "bad_fields", "request_id"
    )
    assert rejected_fields == [
        ["ambientes", "banos", "banos_informado", "tipo_propiedad"]
    ]
