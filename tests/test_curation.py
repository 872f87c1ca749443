"""Tests for exchange rates, curation and the feature matrix, using inputs small enough to verify by hand."""

import csv
import io
import json
import logging
import math
from dataclasses import replace
from datetime import date

import pytest

from fairlot.operators import quality
from fairlot.operators.curation import RATE_COLUMN, USD_COLUMNS, curate
from fairlot.operators.features import Preprocessing, filter_valid_prices
from fairlot.operators.frames import create_dataframe
from fairlot.operators.rates import daily_rates
from fairlot.plans.rates import RateSources, import_rate_series
from fairlot.queries.curation import reprice_after_fx_import
from fairlot.queries.features import refresh_curated_and_features
from fairlot.schemas import FX_HISTORY, FX_REPLIES, LISTING_ARCHIVE, RAW_LISTINGS
from fairlot.sources.inputs import read_input
from fairlot.sources.table import Table
from tests.samples import RAW_ADS, write_rate_history
from tests.support import (
    assert_same_rows,
    collect_column,
    write_landing_file,
    records,
    run_stored_sql,
    stop,
)


def make_numbered_rows(schema, *rows):
    return [
        dict(zip(schema.names, (row_no, *row), strict=True))
        for row_no, row in enumerate(rows, 1)
    ]


def test_daily_rates_prefer_history_and_forward_fill_responses_for_six_days(spark):
    history = make_numbered_rows(
        FX_HISTORY,
        ("2026-07-02", "1", "1100"),
        ("2026-07-02", "1", "1110.5"),
        ("2026-07-02", "1", ""),
        ("2026-07-20", "1", "0"),
        ("2026-7-21", "1", "9"),
        (None, "1", "9"),
    )
    responses = make_numbered_rows(
        FX_REPLIES,
        ("blue", "2026-07-01", 200, '{"venta": 1}'),
        ("blue", "2026-07-01", 200, '[{"venta": "1200"}, {"venta": 2}]'),
        ("blue", "2026-07-01", 200, '[{"compra": 3}, {"venta": 3}]'),
        ("blue", "2026-07-04", 200, '{"venta": 1300}'),
        ("blue", "2026-07-05", 200, '{"venta": 4'),
        ("blue", "2026-07-05", 200, '{"venta": true}'),
        ("blue", "2026-07-05", 200, '{"venta": 4} and more'),
        ("blue", "2026-07-05", 503, '{"venta": 5}'),
        ("oficial", "2026-07-05", 200, '{"venta": 6}'),
    )
    rates = records(
        daily_rates(
            create_dataframe(spark, history, FX_HISTORY),
            create_dataframe(spark, responses, FX_REPLIES),
        )
    )
    assert {
        row["scrape_date"].day: (row["rate"], row["quoted_on"].day, row["origin"])
        for row in rates
    } == {
        **dict.fromkeys([1, 3], (1200, 1, "service")),
        2: (1110.5, 2, "history"),
        **dict.fromkeys(range(4, 11), (1300, 4, "service")),
        20: (0, 20, "history"),
    }


def test_imported_series_is_readable_as_rate_history(spark, tmp_path, caplog):
    series = '[{"fecha": "2026-07-15", "venta": 9}, {"compra": "x"}, {"fecha": "2026-07-15", "venta": "1200", "x": 1}]'
    bodies = [
        '[{"fecha": "2020-01-01"}]',
        series,
        "[]",
        "{}",
        "[1]",
        "[null]",
        "[{",
        None,
    ]
    responses = make_numbered_rows(
        FX_REPLIES,
        *(("blue", None, 200, body) for body in bodies),
        ("bolsa", None, None, series),
    )
    entries_df = import_rate_series(
        spark,
        write_landing_file(tmp_path / "replies", responses, FX_REPLIES),
        str(tmp_path / "out"),
    )
    assert [tuple(entry.values()) for entry in records(entries_df, "entry_no")] == [
        ("blue", 1, 2, "2026-07-15", None, 9, True),
        ("blue", 2, 2, None, None, None, False),
        ("blue", 3, 2, "2026-07-15", None, 1200, True),
    ]
    assert caplog.text.count("refused download") == 7
    assert "share their date" in caplog.text

    partition_dir = tmp_path / "out" / "00000001" / "market=blue"
    assert [
        file.read_text().splitlines()[0] for file in partition_dir.glob("*.csv")
    ] == ["fecha,compra,venta"]
    assert collect_column(
        read_input(spark, str(partition_dir), FX_HISTORY), "venta", "line_no"
    ) == ["9.0", None, "1200.0"]
    (rate,) = records(
        RateSources(str(partition_dir), str(tmp_path / "absent")).daily_rates(spark)
    )
    assert (rate["scrape_date"], rate["rate"]) == (date(2026, 7, 15), 1200)


def test_curation_requires_only_price_currency_and_scrape_time(spark, tmp_path):
    raw_df = create_dataframe(spark, RAW_ADS, RAW_LISTINGS)
    rates_df = write_rate_history(tmp_path).daily_rates(spark)
    minimal_df = curate(raw_df.select("precio", "moneda", "fecha_scrape"), rates_df)
    assert minimal_df.columns == [
        "precio",
        "moneda",
        "fecha_scrape",
        "tipo_cambio_ars_usd",
        "precio_usd",
    ]
    assert collect_column(quality.rule_report(minimal_df), "registros_invalidos") == [
        0,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="moneda"):
        curate(raw_df.drop("moneda"), rates_df)


def test_refreshed_matrix_imputes_missing_values_and_preserves_curated_flags(
    spark, tmp_path
):
    write_landing_file(tmp_path / "raw_listings.parquet", RAW_ADS, RAW_LISTINGS)
    (tmp_path / "fx_history.parquet").symlink_to(write_rate_history(tmp_path).history)
    matrix = (
        refresh_curated_and_features(spark, str(tmp_path))
        .toArrow()
        .sort_by("line_no")
        .to_pydict()
    )
    expected = {
        "superficie_cubierta": [104.5, 1040, 572.25],
        "superficie_cubierta_informado": [1, 1, 0],
        "expensas_usd": [45, 45, 45],
        "expensas_informado": [0, 1, 0],
        "banos_informado": [1, 0, 0],
        "dormitorios_informado": [0, 1, 0],
        "ambientes": [None, None, None],
        "ambientes_informado": [0, 0, 0],
        "antiguedad_informado": [0, 0, 0],
        "barrio_ordinal": [1, 0, -1],
        "log_precio_usd": pytest.approx(
            [math.log(price) for price in (318_500, 62_000, 101_300)]
        ),
    }
    assert {name: matrix[name] for name in expected} == expected


def test_repricing_returns_listings_changed_by_new_rate_history(
    spark, tiny_data, tmp_path
):
    series = [
        entry
        for entry in run_stored_sql(tiny_data, "import_fx_series")
        if entry["market"] == "blue"
    ]
    history = [
        {"line_no": row["entry_no"], "fecha": row["fecha"], "venta": str(row["venta"])}
        for row in series
    ]
    write_landing_file(tmp_path / "fx_history.parquet", history, FX_HISTORY)
    for name in "raw_listings", "fx_replies":
        (tmp_path / f"{name}.parquet").symlink_to(f"{tiny_data}/{name}.parquet")
    original_rows = {
        row["line_no"]: row for row in run_stored_sql(tiny_data, "curate_listings")
    }
    changed_rows = [
        row
        for row in run_stored_sql(str(tmp_path), "curate_listings")
        if row[RATE_COLUMN] != original_rows[row["line_no"]][RATE_COLUMN]
    ]
    expected = [
        {name: row[name] for name in ("line_no", "id", *USD_COLUMNS)}
        | {f"old_{name}": original_rows[row["line_no"]][name] for name in USD_COLUMNS}
        for row in changed_rows
    ]
    assert expected
    assert_same_rows(
        reprice_after_fx_import(spark, tiny_data).drop("scrape_date"), expected
    )


def test_preprocessing_encodes_by_median_price_and_imputes_missing_values(spark):
    input_columns = ("barrio", "tipo_propiedad", "precio_usd", "superficie_cubierta")
    listings = [
        ("Quenal", "ph", 100_000, 50),
        ("Quenal", "ph", 150_000, math.nan),
        ("Irupal", "casa", 200_000, 80),
        ("quenal", None, 125_000, None),
        ("Brumales", "casa", 999, 7),
        ("Brumales", "casa", math.inf, 7),
    ]
    rows = [
        dict(zip(input_columns, listing, strict=True), line_no=line_no)
        for line_no, listing in enumerate(listings)
    ]
    archive_df = create_dataframe(spark, rows, LISTING_ARCHIVE)
    preprocessing = Preprocessing.fit(filter_valid_prices(archive_df))
    assert preprocessing.orders() == {
        "barrio": ["Quenal", "quenal", "Irupal"],
        "tipo_propiedad": ["ph", "casa"],
    }

    matrix = records(preprocessing.matrix(archive_df), "line_no")
    checked_columns = (
        "barrio_ordinal",
        "tipo_propiedad_ordinal",
        "superficie_cubierta",
        "superficie_cubierta_informado",
        "banos",
    )
    assert [tuple(row[name] for name in checked_columns) for row in matrix[:5]] == [
        (0, 0, 50, 1, None),
        (0, 0, 65, 0, None),
        (2, 1, 80, 1, None),
        (1, -1, 65, 0, None),
        (-1, 1, 7, 1, None),
    ]
    assert_same_rows(
        Preprocessing.from_table(preprocessing.as_table()).matrix(archive_df), matrix
    )
