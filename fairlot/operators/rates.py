"""Derive exchange rates (ARS per USD) from a stored history and landed rate service responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    every,
    explode,
    expr,
    forall,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    some,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from fairlot.functions.numbers import parse_decimal
from fairlot.functions.text import regexp_extract_or_null
from fairlot.operators.keys import last_per_key

DEFAULT_MARKET = "blue"
# Service quotes are forward-filled for this many days to cover weekends and holidays.
LOOK_BACK_DAYS = 6
# JSON document shapes that contain quotes; the other shapes are "empty" and "broken".
USABLE_SHAPES = ("object", "list")


def _parse_date(col_name: str) -> Column:
    return regexp_extract_or_null(col_name, r"\A(\d{4}-\d\d-\d\d)\z").try_cast("date")


def _get_field(value: Column | str, path: str) -> Column:
    return try_variant_get(value, path, "string")


def _try_parse_json(col_name: str) -> Column:
    """Parse JSON as a variant, or null if invalid. A sentinel detects trailing text, which Spark's parser ignores."""
    wrapped = try_parse_json(concat(lit("["), col_name, lit(', "end"]')))
    return when(
        _get_field(wrapped, "$[1]") == "end",
        try_variant_get(wrapped, "$[0]", "variant"),
    )


def _is_object(value: Column) -> Column:
    return to_json(value).startswith("{").eqNullSafe(True)


def _parse_quote(entry_col: str) -> list[Column]:
    rate_cols = (
        parse_decimal(_get_field(entry_col, f"$.{name}")).alias(name)
        for name in ("compra", "venta")
    )
    return [_get_field(entry_col, "$.fecha").alias("fecha"), *rate_cols]


def _with_entries(files_df: DataFrame) -> DataFrame:
    """Add each file's JSON ``shape`` and, for usable files, an ``entries`` array of its objects."""
    document = col("document")
    elements = try_variant_get("document", "$", "array<variant>")
    shape = (
        when(_is_object(document), "object")
        .when(array_size(elements) == 0, "empty")
        .when(forall(elements, _is_object), "list")
        .otherwise("broken")
    )
    entries = when(col("shape") == "object", array(document)).when(
        col("shape") == "list", elements
    )
    return (
        files_df.withColumn("document", _try_parse_json("body"))
        .withColumn("shape", shape)
        .withColumn("entries", entries)
    )


def parse_file_quotes(files_df: DataFrame) -> DataFrame:
    """Return one row per JSON object with a 1-based ``entry_no``. An unusable file yields one row numbered 0."""
    entries = posexplode_outer("entries").alias("position", "entry")
    exploded_df = _with_entries(files_df).select(
        "file_path", "file_name", "shape", entries
    )
    entry_no = expr("coalesce(position + 1, 0) AS entry_no")
    return exploded_df.select(
        "file_path", "file_name", entry_no, "shape", *_parse_quote("entry")
    )


def files_to_responses(files_df: DataFrame, market: str = DEFAULT_MARKET) -> DataFrame:
    """Convert landed JSON files to rate service responses for ``daily_rates`` and ``parse_series_downloads``.

    Request parameters come from partition directories such as ``market=blue/fecha=2026-05-04`` or ``fecha=series``.
    Without them, the market defaults to ``market``, a list with more than a week of quotes is treated as a series, and
    any other file as the response for its first quote's date. Short lists also count as series if their market has no
    long list. Arrival order follows file names if all are numeric, and modification times otherwise. Each window
    partition holds one market's responses.
    """
    path_values = {
        name: regexp_extract_or_null("file_path", rf"/{name}=([^/]+)/")
        for name in ("market", "fecha")
    }
    responses_df = _with_entries(files_df).withColumn(
        "market", coalesce(path_values["market"], lit(market))
    )
    market_window = Window.partitionBy("market")
    file_no = regexp_extract_or_null("file_name", r"\A(\d+)\.").try_cast("long")
    arrival_order = row_number().over(market_window.orderBy("modified", "file_path"))
    reply_id = when(every(file_no.isNotNull()).over(market_window), file_no).otherwise(
        arrival_order
    )
    responses_df = responses_df.withColumn(
        "is_long", array_size("entries") > LOOK_BACK_DAYS + 1
    )
    responses_df = responses_df.withColumns(
        {"reply_id": reply_id, "has_long": some("is_long").over(market_window)}
    )

    quote_date = when(~col("is_long"), _get_field(get("entries", 0), "$.fecha"))
    is_series = expr("is_long IS NOT FALSE OR shape = 'list' AND NOT has_long")
    inferred_dates = concat(
        array_compact(array(quote_date)), array_repeat(lit(None), is_series.cast("int"))
    )
    request_dates = when(path_values["fecha"].isNull(), inferred_dates).otherwise(
        array(nullif(path_values["fecha"], lit("series")))
    )
    return responses_df.select(
        "reply_id",
        "market",
        explode(request_dates).alias("fecha"),
        expr("200 AS http_status"),
        "body",
    )


def daily_rates(
    history_df: DataFrame, responses_df: DataFrame, market: str = DEFAULT_MARKET
) -> DataFrame:
    """Return each day's selling rate, where available, as ``scrape_date``, ``rate``, ``quoted_on`` and ``origin``.

    The last history row for the exact date takes precedence, then the latest service quote up to six days
    earlier. Forward-filling each quote over the days it covers turns this lookback into an equi-join for the ads.
    """
    history_quotes_df = history_df.select(
        lit("history").alias("origin"),
        col("line_no").alias("arrival"),
        _parse_date("fecha").alias("quoted_on"),
        parse_decimal("venta").alias("rate"),
        lit(0).alias("reach"),
    )
    body = _try_parse_json("body")
    service_quotes_df = responses_df.filter(
        (col("market") == market) & expr("http_status = 200 AND fecha IS NOT NULL")
    ).select(
        lit("service"),
        "reply_id",
        _parse_date("fecha"),
        parse_decimal(
            coalesce(_get_field(body, "$.venta"), _get_field(body, "$[0].venta"))
        ),
        lit(LOOK_BACK_DAYS),
    )
    day_offset = expr(
        "explode(CASE WHEN rate IS NOT NULL AND quoted_on IS NOT NULL THEN sequence(0, reach) END)"
    )
    quotes_df = history_quotes_df.union(service_quotes_df).withColumn("age", day_offset)
    quotes_df = quotes_df.selectExpr(
        "*", "date_add(quoted_on, age) AS scrape_date", "origin = 'history' AS saved"
    )
    rates_df = last_per_key(
        quotes_df, ["scrape_date"], ["saved", "quoted_on", "arrival"]
    )
    return rates_df.select("scrape_date", "rate", "quoted_on", "origin")


def with_rate(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Left join the output of ``daily_rates`` on ``scrape_date``.

    The rates have one row per calendar day, so the broadcast size is independent of the number of ads.
    """
    return df.join(broadcast(rates_df), "scrape_date", "left")


def parse_series_downloads(responses_df: DataFrame) -> DataFrame:
    """Parse full-series responses into ``entries``, with the rejection reason, if any, in ``refusal``."""
    entries = try_variant_get(_try_parse_json("body"), "$", "array<variant>")
    rejection_reason = (
        when(expr("http_status IS DISTINCT FROM 200"), "failed")
        .when(isnull("entries"), "not_a_list")
        .when(size("entries") == 0, "empty")
        .when(~forall("entries", _is_object), "not_objects")
    )
    downloads_df = responses_df.filter("fecha IS NULL").withColumn("entries", entries)
    return downloads_df.select(
        "market", "reply_id", "entries", rejection_reason.alias("refusal")
    )


def get_latest_series(downloads_df: DataFrame) -> DataFrame:
    """Return the entries of each market's latest valid download, numbered in source order, flagging duplicate dates."""
    latest_df = (
        downloads_df.filter("refusal IS NULL")
        .groupBy("market")
        .agg(F.max("reply_id").alias("reply_id"))
    )
    exploded_df = downloads_df.join(latest_df, ["market", "reply_id"]).select(
        "market", "reply_id", posexplode("entries").alias("position", "entry")
    )
    entries_df = exploded_df.select(
        "market", expr("position + 1 AS entry_no"), "reply_id", *_parse_quote("entry")
    )
    dates_df = entries_df.groupBy("market", "fecha").agg(
        (count("*") > 1).alias("repeated")
    )
    flagged_df = entries_df.join(dates_df, ["market", "fecha"], "left")
    return flagged_df.select(*entries_df.columns, expr("repeated IS TRUE AS repeated"))


def series_summary(series_df: DataFrame) -> DataFrame:
    """Summarize ``get_latest_series`` output per market: entry count, date range and entries with duplicate dates."""
    return series_df.groupBy("market").agg(
        count("*").alias("n_entries"),
        F.min("fecha").alias("first_date"),
        F.max("fecha").alias("last_date"),
        count_if("repeated").alias("n_repeated"),
    )
