"""Tests for parsing numbers and timestamps from strings."""

import math
import random
from datetime import UTC, date, datetime

from fairlot.functions.numbers import finite, parse_decimal, parse_number
from fairlot.functions.times import parse_instant, utc_date
from fairlot.operators.frames import create_dataframe
from fairlot.queries.curation import parse_listing_numbers
from fairlot.schemas import (
    DOUBLE,
    INT,
    RAW_LISTINGS,
    RAW_NUMERIC_COLUMNS,
    TEXT,
    make_schema,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    write_landing_file,
    run_stored_sql,
)

NUMBER_CASES = {
    "300 m² cubie.": 300,
    "2 dorm.": 2,
    "17 años": 17,
    "$250.000": 250_000,
    "&plus; $2.200.000\nexpensas": 2_200_000,
    "1.500,50": 1500.5,
    "1500,50": 1500.5,
    "90.5 m²": 90.5,
    "1 500": 1500,
    "\t12&nbsp;500\xa0": 12_500,
    "aprox. 80 m²": 80,
    # Signs are dropped, and parsing stops at a separator that matches no rule.
    "-5": 5,
    "90.125": 90_125,
    "1500,5": 1500,
    "1,234,567": 1,
    "1,234.56": 1.23456,
    "1,234,567.89": 1.234,
    "2.200.00": 2.2,
    "250.": 250,
    "U$S A B2": 2,
    **dict.fromkeys(
        [None, "", "   ", "sin dato", "----", "NaN", "Infinity", "9" * 400, "٣"]
    ),
}

TIMESTAMP_CASES = {
    "2026-07-15T10:00:00+00:00": datetime(2026, 7, 15, 10, tzinfo=UTC),
    "2026-07-15T22:30:00.25-03:00": datetime(
        2026, 7, 16, 1, 30, 0, 250_000, tzinfo=UTC
    ),
    "\xa02026-07-15 10:00:00\n": datetime(2026, 7, 15, 10, tzinfo=UTC),
    "2026-07-15": datetime(2026, 7, 15, tzinfo=UTC),
    "2026-07-15T10:05Z": datetime(2026, 7, 15, 10, 5, tzinfo=UTC),
    "2026-07-15T01:05+0530": datetime(2026, 7, 14, 19, 35, tzinfo=UTC),
    "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    **dict.fromkeys(
        [
            None,
            "",
            "sin fecha",
            "2026-02-30T09:15:00+00:00",
            "2026",
            "now",
            "10:00:00",
            "2026-07-15T25:00",
        ]
    ),
}


def apply_column_function(spark, function, values, data_type=TEXT):
    df = create_dataframe(
        spark,
        [{"no": index, "x": value} for index, value in enumerate(values)],
        make_schema(no=INT, x=data_type),
    )
    return collect_column(df.repartition(2).withColumn("x", function("x")), "x", "no")


def test_parse_number_handles_listing_formats(spark):
    assert (
        dict(
            zip(
                NUMBER_CASES,
                apply_column_function(spark, parse_number, NUMBER_CASES),
                strict=True,
            )
        )
        == NUMBER_CASES
    )


def test_parse_listing_numbers_matches_reference_sql_on_random_strings(spark, tmp_path):
    # Generate synthetic strings from random sequences of tokens that trigger the parsing rules.
    tokens = [
        *"0123456789",
        *"...,,, ",
        "000",
        "50",
        "$",
        "\n",
        "\t",
        "\xa0",
        "&plus;",
        "&nbsp;",
        "&nb",
        "sp;",
        "m²",
        "🏠",
    ]
    rng = random.Random(7)
    rows = [
        {
            "line_no": line_no,
            **{
                name: "".join(rng.choices(tokens, k=rng.randint(0, 9)))
                for name in RAW_NUMERIC_COLUMNS
            },
        }
        for line_no in range(3000)
    ]
    write_landing_file(tmp_path / "raw_listings.parquet", rows, RAW_LISTINGS)
    assert_same_rows(
        parse_listing_numbers(spark, str(tmp_path)),
        run_stored_sql(str(tmp_path), "parse_listing_numbers"),
    )


def test_parse_decimal_handles_machine_formatted_numbers(spark):
    texts = [
        "1220.5",
        " 7 ",
        "0",
        "1.2E3",
        "1,5",
        "",
        "NaN",
        "1e999",
        "12d",
        "true",
        None,
    ]
    assert apply_column_function(spark, parse_decimal, texts) == [
        1220.5,
        7,
        0,
        1200,
        *[None] * 7,
    ]


def test_non_finite_numbers_become_null(spark):
    values = [1.5, -2.0, math.nan, math.inf, -math.inf, None]
    assert apply_column_function(spark, finite, values, DOUBLE) == [
        1.5,
        -2,
        None,
        None,
        None,
        None,
    ]


def test_parse_instant_defaults_to_utc(spark):
    assert (
        dict(
            zip(
                TIMESTAMP_CASES,
                apply_column_function(spark, parse_instant, TIMESTAMP_CASES),
                strict=True,
            )
        )
        == TIMESTAMP_CASES
    )


def test_dates_are_extracted_in_utc(spark):
    texts = [
        "2026-07-15T22:30:00-03:00",
        "2026-07-15T00:10:00",
        "1969-12-31T23:59:59.5",
    ]
    dates = apply_column_function(
        spark, lambda text: utc_date(parse_instant(text)), texts
    )
    assert dates == [date(2026, 7, 16), date(2026, 7, 15), date(1969, 12, 31)]
