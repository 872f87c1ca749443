"""Build the periodic offer ranking for selected areas from landed listing pages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fairlot.operators import offers
from fairlot.operators.cards import SITE
from fairlot.operators.crawls import select_segments
from fairlot.operators.keys import Lookup
from fairlot.plans.ingest import collect_new_ads
from fairlot.plans.rates import RateSources
from fairlot.plans.score import EVALUATED_COLUMNS, AdScorer, export_ranking
from fairlot.schemas import CRAWL_SEGMENTS, LISTING_PAGES
from fairlot.sources.inputs import read_input
from fairlot.sources.table import save_table
from fairlot.workspace import repartition_if_small


def report_offers(
    spark: SparkSession,
    pages: str,
    segments: str,
    output: str,
    bundles: str,
    rates: RateSources,
    areas: Sequence[str] = (),
    property_type: str | None = None,
    run_time: datetime | None = None,
    site: str = SITE,
) -> DataFrame:
    """Ingest and score ads from landed pages for ``areas`` (all by default), then export and return their ranking.

    ``areas`` and ``property_type`` are slugs from the planned ``segments``; without a type, the all-types searches are
    used. Writes the ``ads``, ``progress`` and ``evaluated`` tables and the ``ranking`` CSV exports under ``output``.
    """
    pages_df = read_input(spark, pages, LISTING_PAGES)
    scorer = AdScorer.load(spark, rates, bundles, run_time)
    segment_lookup = Lookup.measured(
        select_segments(
            read_input(spark, segments, CRAWL_SEGMENTS), areas, property_type
        )
    )
    pages_df = pages_df.join(segment_lookup.hinted(), "segment", "left_semi")
    ads_df, _ = collect_new_ads(pages_df, f"{output}/ads", f"{output}/progress", site)

    scored_df = scorer.value(
        scorer.curate(repartition_if_small(ads_df.drop("descripcion")))
    )
    evaluated_df = save_table(
        scored_df.select(*EVALUATED_COLUMNS, "segment"), f"{output}/evaluated"
    )
    ranked_df = offers.ranking(
        evaluated_df, tie_breaker="id", carried=["segment"]
    ).drop("line_no")
    export_ranking(ranked_df, f"{output}/ranking")
    return ranked_df
