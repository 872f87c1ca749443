"""Curate raw ads: parse strings into typed values, convert prices to USD and flag which fields are populated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, try_divide, upper, when

from fairlot.functions.numbers import parse_number
from fairlot.functions.text import null_if_empty, trim_whitespace
from fairlot.functions.times import parse_instant, utc_date
from fairlot.operators.distributions import exact_quantiles
from fairlot.operators.frames import require_columns, combine_summaries
from fairlot.operators.rates import with_rate
from fairlot.schemas import AD_ATTRIBUTES, RAW_NUMERIC_COLUMNS
from fairlot.workspace import materialize

REQUIRED_COLUMNS = ("precio", "moneda", "fecha_scrape")
RATE_COLUMN = "tipo_cambio_ars_usd"
USD_COLUMNS = (RATE_COLUMN, "precio_usd", "expensas_usd")
FLAGGED_COLUMNS = ("expensas", *AD_ATTRIBUTES)


def normalize_currency() -> Column:
    """Trim and uppercase ``moneda``, returning null if the result is empty."""
    return null_if_empty(upper(trim_whitespace("moneda")))


def with_parsed_numbers(
    raw: DataFrame, columns: Sequence[str] = RAW_NUMERIC_COLUMNS
) -> DataFrame:
    """Parse the string ``columns`` as numbers, skipping any that are not in the schema."""
    return raw.withColumns(
        {name: parse_number(name) for name in columns if name in raw.columns}
    )


def with_usd_amounts(parsed: DataFrame, rates: DataFrame) -> DataFrame:
    """Add or replace the exchange rate for each ad's scrape date, and its price and fees in USD.

    ``precio_usd`` is null for currencies other than USD and ARS. Fees are always in ARS.
    """
    ads_with_date = parsed.drop(RATE_COLUMN).withColumn(
        "scrape_date", utc_date("fecha_scrape")
    )
    ads_with_rate = with_rate(
        ads_with_date, rates.select("scrape_date", col("rate").alias(RATE_COLUMN))
    )
    price = when(normalize_currency() == "USD", col("precio")).when(
        normalize_currency() == "ARS", try_divide("precio", RATE_COLUMN)
    )
    fees = (
        {"expensas_usd": try_divide("expensas", RATE_COLUMN)}
        if "expensas" in parsed.columns
        else {}
    )
    return ads_with_rate.drop("scrape_date").withColumns({"precio_usd": price, **fees})


def curate(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Curate raw ads using the output of ``daily_rates``. Supports streaming; no rows are dropped or shuffled."""
    require_columns(raw, REQUIRED_COLUMNS)
    parsed = with_parsed_numbers(raw).withColumn(
        "fecha_scrape", parse_instant("fecha_scrape")
    )
    flags = {
        f"{name}_informado": expr(f"int({name} IS NOT NULL)")
        for name in FLAGGED_COLUMNS
        if name in raw.columns
    }
    return with_usd_amounts(parsed, rates).withColumns(flags)


def find_rate_changes(curated: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the curated ads whose exchange rate differs under ``rates``, with their old and new USD amounts."""
    with_old_amounts = curated.withColumns(
        {f"old_{name}": col(name) for name in USD_COLUMNS}
    )
    changed = with_usd_amounts(with_old_amounts, rates).filter(
        f"{RATE_COLUMN} IS DISTINCT FROM old_{RATE_COLUMN}"
    )
    amount_columns = (
        f"{prefix}{name}" for name in USD_COLUMNS for prefix in ("old_", "")
    )
    return changed.select(
        "line_no", "id", utc_date("fecha_scrape").alias("scrape_date"), *amount_columns
    )


def rates_by_scrape_date(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the ad count and exchange rate per UTC scrape date; ``origin`` is ``none`` if there is no rate."""
    timestamps = raw.select(parse_instant("fecha_scrape").alias("instant"))
    # Counting non-null timestamps drops the null date without a filter that would parse each timestamp twice.
    daily_counts = timestamps.groupBy(utc_date("instant").alias("scrape_date")).agg(
        count("instant").alias("n_ads")
    )
    return with_rate(daily_counts.filter("n_ads > 0"), rates).fillna({"origin": "none"})


def currency_summary(curated: DataFrame) -> DataFrame:
    """Return the total, priced, converted and missing-rate ad counts and the median USD price per currency."""
    ads = materialize(
        curated.select(
            normalize_currency().alias("currency"), "precio", "precio_usd", RATE_COLUMN
        )
    )
    counts = ads.groupBy("currency").agg(
        count("*").alias("n_ads"),
        count("precio").alias("n_priced"),
        count("precio_usd").alias("n_converted"),
        expr(f"count_if(coalesce({RATE_COLUMN}, 0) = 0) AS n_without_rate"),
    )
    medians = exact_quantiles(
        ads, ["currency"], "precio_usd", {"median_usd": 0.5}
    ).drop("n")
    return combine_summaries(["currency"], counts, medians)
