"""Tests for reading the opportunity store by SQL name and with cursor-based pagination."""

import math
import threading

import pytest
from pyspark.sql.functions import col, lit
from fairlot.operators.opportunities import Cursor, get_page_after
from fairlot.schemas import OPPORTUNITIES, TEXT, make_schema
from fairlot.sources import files
from fairlot.streaming.valuations import stream_upserts
from tests.support import write_landing_file, records, stop


def make_priced_ads(spark, price: float, n_ads: int = 40):
    return spark.range(n_ads).select(
        col("id").cast("string"), lit(price).alias("precio_usd")
    )


# Expected sort order. Ties are broken by id; 0.0 ties with -0.0, and null ties with NaN.
SORTED_ENTRIES = [
    (math.inf, "m"),
    (5.0, "B"),
    (5.0, "a"),
    (5.0, "ñ"),
    (0.0, "1"),
    (-0.0, "10"),
    (0.0, "2"),
    (-math.inf, "z"),
]
SORTED_ENTRIES += [
    (None, ""),
    (math.nan, "c"),
    (None, "d"),
    (math.nan, "￿"),
    (None, "🏠"),
]


@pytest.fixture
def listed_store(tmp_path) -> str:
    for diff_pct, ad_id in reversed(SORTED_ENTRIES):
        write_landing_file(
            tmp_path,
            [{"id": ad_id, "diferencia_porcentual": diff_pct, "barrio": ad_id[:1]}],
            OPPORTUNITIES,
        )
    return str(tmp_path)


def test_deep_pagination_uses_filtered_scan_without_global_sort(
    spark, tmp_path, monkeypatch, capsys
):
    ads = [{"id": str(i), "diferencia_porcentual": -i} for i in range(9000)]
    store_df = spark.read.parquet(write_landing_file(tmp_path, ads, OPPORTUNITIES))
    original_to_arrow = type(store_df).toArrow
    monkeypatch.setattr(
        type(store_df),
        "toArrow",
        lambda df: df.explain("formatted") or original_to_arrow(df),
    )
    assert get_page_after(
        store_df, Cursor(-8000, "8000"), limit=10
    ).next_cursor == Cursor(-8010, "8010")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(diferencia_porcentual,-8000.0)" in plan
    assert (
        plan.count("ReadSchema"),
        "TakeOrderedAndProject" in plan,
        "Exchange" in plan,
    ) == (1, True, False)
