"""Queries that score, classify, store and paginate offers."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from fairlot.operators import offers
from fairlot.operators.opportunities import (
    Cursor,
    PageRequest,
    list_pages,
    look_up_ads,
    assign_page_numbers,
    get_page_after,
    get_unprocessed_ads,
)
from fairlot.plans import opportunities, score
from fairlot.plans.offer_report import report_offers
from fairlot.queries.folder import (
    RUN_TIME,
    SCORING_MODEL_VERSION,
    path,
    rate_sources,
    table,
)
from fairlot.sources.table import Table
from fairlot.workspace import run_concurrently, materialize, make_staging_path

# Typical offset pagination requests against the opportunity store.
LISTING_REQUESTS = {
    "default": PageRequest(),
    "good": PageRequest(clasificacion=offers.GOOD, limit=100),
    "area": PageRequest(barrio="Brumales", offset=10),
    "bad_area": PageRequest(clasificacion=offers.BAD, barrio="Brumales"),
    "deep": PageRequest(limit=100, offset=200),
}
# Typical cursor pagination requests as (start cursor, options), and the number of pages to fetch for each.
CURSOR_REQUESTS = {
    "top": (None, {"limit": 50}),
    "deep": (Cursor(0, "11002000"), {"limit": 100}),
    "tail": (Cursor(-40, ""), {"limit": 50}),
    "unpriced": (Cursor(None, "11"), {"limit": 20}),
    "bad_area": (
        Cursor(-20, ""),
        {"limit": 10, "clasificacion": offers.BAD, "barrio": "Brumales"},
    ),
}
PAGES_PER_REQUEST = 3
# Summary query that a SQL client runs against the store.
STORE_SUMMARY_SQL = f"""
SELECT modelo_version, clasificacion, count(*) AS n_ads,
       avg(precio_usd) FILTER (WHERE abs(precio_usd) < double('inf')) AS mean_precio_usd,
       max(actualizado_en) AS last_written
FROM {opportunities.STORE_NAME}
GROUP BY modelo_version, clasificacion
"""
# Neighborhood filter for each offer report; an empty tuple selects all.
REPORT_SCOPES = {"all": (), "chosen": ("almiren", "brumales", "espumal")}


def _scoring_options(data_dir: str) -> dict:
    return {
        "bundles": path(data_dir, "model_bundles"),
        "rates": rate_sources(data_dir),
        "run_time": RUN_TIME,
    }


def score_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all raw listings and score them with the champion model."""
    raw_path = path(data_dir, "raw_listings")
    return score.score_ads(
        spark,
        raw_path,
        make_staging_path(spark, "evaluated"),
        **_scoring_options(data_dir),
    )


def value_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for each valid valuation request with the champion model."""
    requests_path = path(data_dir, "valuation_requests")
    bundles_path = path(data_dir, "model_bundles")
    return score.value_requests(
        spark, requests_path, bundles_path, make_staging_path(spark, "answers")
    )


def rank_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored listings, best offer first, and classify them against a shared neutral zone."""
    return score.rank_offers(
        spark, path(data_dir, "scored_listings"), make_staging_path(spark, "ranking")
    )


def offer_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored listings for each combination of neutral-zone class and fixed-threshold class."""
    return offers.rule_agreement(table(spark, data_dir, "scored_listings"))


def classify_by_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scored listing as a good, fair or bad buy using a 10% price difference threshold."""
    scored_df = table(spark, data_dir, "scored_listings").select(
        "line_no", "id", *offers.PRICE_COLUMNS
    )
    return offers.classify_by_difference(scored_df).drop(*offers.PRICE_COLUMNS)


def batch_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median prediction, neutral zone and class counts for each scoring batch."""
    return offers.batch_summary(table(spark, data_dir, "scored_listings"))


def top_offers_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 offers for each scoring batch with a non-null date."""
    top_offers_df = offers.top_offers(
        table(spark, data_dir, "scored_listings").filter(
            isnotnull(offers.BATCH_COLUMN)
        ),
        [offers.BATCH_COLUMN],
    )
    listing_columns = ("line_no", "id", "titulo", "barrio", "tipo_propiedad")
    return top_offers_df.select(
        offers.BATCH_COLUMN,
        "rank_no",
        *listing_columns,
        *offers.PRICE_COLUMNS,
        "ratio_precio",
    )


def ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 25-bin histogram of predicted-to-listed price ratios, including the neutral zone."""
    return offers.ratio_histogram(table(spark, data_dir, "scored_listings"))


def unprocessed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog: the first row of each raw listing that is not yet in the store."""
    raw_df = table(spark, data_dir, "raw_listings")
    detail_columns = ("link", "barrio", "precio", "moneda", "fecha_scrape")
    backlog_df = get_unprocessed_ads(
        raw_df.select("id", "line_no", *detail_columns),
        table(spark, data_dir, "opportunities"),
    )
    return backlog_df.select("id", "line_no", "n_lines", *detail_columns)


def opportunity_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the periodic job to score, classify and insert the backlog, and return the updated store."""
    raw_path = path(data_dir, "raw_listings")
    initial_path = path(data_dir, "opportunities")
    store_path = make_staging_path(spark, "store")
    export_path = make_staging_path(spark, "export")
    opportunities.find_opportunities(
        spark,
        raw_path,
        store_path,
        export_path,
        initial=initial_path,
        **_scoring_options(data_dir),
    )
    return Table(spark, store_path).read()


def pages_to_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full periodic pipeline on the landed pages and return the rows added to the store."""
    staging_dir = make_staging_path(spark, "periodic-run")
    return opportunities.pages_to_opportunities(
        spark,
        path(data_dir, "listing_pages"),
        raw_table=f"{staging_dir}/raw",
        store=f"{staging_dir}/store",
        export=f"{staging_dir}/export",
        initial_raw=path(data_dir, "raw_listings"),
        initial_store=path(data_dir, "opportunities"),
        **_scoring_options(data_dir),
    )


def pages_to_ranked_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the offers on the landed pages for each scope in ``REPORT_SCOPES``."""
    pages_path = path(data_dir, "listing_pages")
    segments_path = path(data_dir, "crawl_segments")

    def build_report(scope: str) -> DataFrame:
        output_path = make_staging_path(spark, "offer-report")
        ranked_df = report_offers(
            spark,
            pages_path,
            segments_path,
            output_path,
            areas=REPORT_SCOPES[scope],
            **_scoring_options(data_dir),
        )
        return ranked_df.select(
            lit(scope).alias("scope"),
            "id",
            "segment",
            "rank_no",
            *offers.RANKING_COLUMNS[1:],
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(build_report, scope) for scope in REPORT_SCOPES)
        ),
    )


def upsert_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scored listings and return the updated store."""
    scored_path = path(data_dir, "scored_listings")
    initial_path = path(data_dir, "opportunities")
    return opportunities.upsert_valued_ads(
        spark,
        scored_path,
        make_staging_path(spark, "store"),
        SCORING_MODEL_VERSION,
        RUN_TIME,
        initial_path,
    )


def query_store_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``STORE_SUMMARY_SQL`` after store creation, the initial load, an upsert and a replay of that upsert."""
    store_path = make_staging_path(spark, "store")
    scored_path = path(data_dir, "scored_listings")
    create_store = partial(opportunities.expose_store, spark, store_path)
    upsert = partial(
        opportunities.upsert_valued_ads,
        spark,
        scored_path,
        store_path,
        SCORING_MODEL_VERSION,
        RUN_TIME,
    )

    def seed_store() -> None:
        opportunities.open_store(spark, store_path).upsert(
            table(spark, data_dir, "opportunities")
        )

    stages = {
        "created": [create_store],
        "loaded": [seed_store],
        "upserted": [upsert],
        "repeated": [create_store, upsert],
    }
    summaries = []
    for stage, steps in stages.items():
        for step in steps:
            step()
        summaries.append(
            materialize(spark.sql(STORE_SUMMARY_SQL)).select(
                lit(stage).alias("stage"), "*"
            )
        )
    return reduce(DataFrame.union, summaries)


def rescore_stored_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore stored listings with the champion model and flag classification changes."""
    raw_path = path(data_dir, "raw_listings")
    initial_path = path(data_dir, "opportunities")
    return opportunities.rescore_store(
        spark,
        raw_path,
        make_staging_path(spark, "store"),
        initial=initial_path,
        **_scoring_options(data_dir),
    )


def list_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result page for each request in ``LISTING_REQUESTS``."""
    return list_pages(table(spark, data_dir, "opportunities"), LISTING_REQUESTS)


def opportunities_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch consecutive pages for each request in ``CURSOR_REQUESTS`` using cursor pagination."""
    store_df = table(spark, data_dir, "opportunities")

    def fetch_pages(request_name: str) -> DataFrame:
        (cursor, page_options), pages = CURSOR_REQUESTS[request_name], []
        for page_no in range(1, PAGES_PER_REQUEST + 1):
            page_df, cursor = get_page_after(store_df, cursor, **page_options)
            pages.append(
                page_df.select(
                    lit(request_name).alias("reader"),
                    lit(page_no).alias("page_no"),
                    "*",
                )
            )
        return reduce(DataFrame.union, pages)

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(partial(fetch_pages, request_name) for request_name in CURSOR_REQUESTS),
        ),
    )


def opportunity_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored listing's rank and page number overall, within its class and within its neighborhood."""
    return assign_page_numbers(table(spark, data_dir, "opportunities"))


def lookup_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored row, if any, for each scored listing ID."""
    return look_up_ads(
        table(spark, data_dir, "opportunities"),
        table(spark, data_dir, "scored_listings"),
    )
