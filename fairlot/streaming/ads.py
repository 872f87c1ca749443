"""Streams that ingest and curate ads."""

from pyspark.sql import DataFrame, SparkSession

from fairlot.operators.cards import SITE
from fairlot.operators.curation import curate
from fairlot.operators.quality import daily_quality
from fairlot.plans.ingest import (
    feed_last_ads,
    open_raw_table,
    store_new_ads,
    warn_of_drift,
)
from fairlot.plans.rates import RateSources
from fairlot.schemas import LISTING_PAGES, RAW_LISTINGS
from fairlot.sources.table import Table, save_table
from fairlot.streaming.landing import LandingSource
from fairlot.workspace import repartition_if_small


def stream_ingest(
    spark: SparkSession,
    landing: LandingSource,
    raw_table: str,
    initial: str | None = None,
    site: str = SITE,
    feed: str | None = None,
) -> DataFrame:
    """Append previously unseen ads from incoming listing pages to the raw table, and return the table.

    Ads are deduplicated against the table itself, so there is no streaming state to grow or expire. If ``feed`` is
    given, new ads are also written to that directory, which is the source for downstream streams of raw ads.
    """

    def ingest_batch(pages_df: DataFrame) -> None:
        table = open_raw_table(pages_df.sparkSession, raw_table, initial)
        warn_of_drift(store_new_ads(repartition_if_small(pages_df), table, site).yields)
        if feed:
            feed_last_ads(table, feed)

    landing.for_each_batch(spark, LISTING_PAGES, ingest_batch)
    return open_raw_table(spark, raw_table, initial).read()


def stream_curate(
    spark: SparkSession, landing: LandingSource, output: str, rates: RateSources
) -> DataFrame:
    """Curate incoming raw ads exactly once into the Parquet directory ``output``, and return its rows."""
    curated_df = curate(
        landing.read_spread(spark, RAW_LISTINGS), rates.daily_rates(spark)
    )
    landing.drain(curated_df.writeStream.format("parquet").option("path", output))
    return spark.read.schema(curated_df.schema).parquet(output)


def stream_quality(
    spark: SparkSession, landing: LandingSource, report: str, rates: RateSources
) -> DataFrame:
    """Update and return the ``report`` table, which counts rule violations and unconverted prices per scrape day.

    There is no watermark: the state is one row per day, and a late ad always counts toward its own scrape day.
    """
    counts_df = daily_quality(
        curate(landing.read_spread(spark, RAW_LISTINGS), rates.daily_rates(spark))
    )
    landing.drain(
        counts_df.writeStream.outputMode("complete").foreachBatch(
            lambda df, _: save_table(df, report)
        )
    )
    return Table(spark, report).create_if_absent(counts_df.schema).read()
