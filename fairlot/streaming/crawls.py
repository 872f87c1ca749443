"""Streams that monitor crawls through their request log, which may contain duplicate and out-of-order rows.

Each stream stores the relevant fetches in a table and uses the batch operators to recompute its result for the
segments in a micro-batch. Late or duplicate rows are therefore counted in the right order, and only once. The tables
are partitioned by crawl, so a micro-batch neither reads nor rewrites unaffected crawls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, struct
from pyspark.sql.types import ArrayType, StructType

from fairlot.operators import crawls
from fairlot.operators.crawls import SEGMENT_KEY
from fairlot.operators.keys import join_lookup
from fairlot.plans.progress import CRAWL_PROGRESS
from fairlot.schemas import BOOLEAN, FETCH_LOG, INT, LONG, TEXT, make_schema
from fairlot.sources.table import Table
from fairlot.streaming.landing import LandingSource, read_affected_groups
from fairlot.workspace import materialize

_FETCH_SCHEMA = make_schema(
    fetch_id=LONG, page_no=INT, http_status=INT, has_cards=BOOLEAN
)
_PROGRESS_WITH_FETCHES = StructType(
    [*CRAWL_PROGRESS, *make_schema(decisive=ArrayType(_FETCH_SCHEMA))]
)
_MONITORED_PAGES = make_schema(
    fetch_id=LONG,
    crawl_id=LONG,
    segment=TEXT,
    page_no=INT,
    suspect=BOOLEAN,
    streak=INT,
    first_page=INT,
)


def stream_progress(
    spark: SparkSession, landing: LandingSource, progress: str
) -> DataFrame:
    """Update the state of each crawl segment in the ``progress`` table, and return it.

    Each row also stores the few fetches that determine its state, regardless of the length of the segment.
    """
    Table(spark, progress).create_if_absent(
        _PROGRESS_WITH_FETCHES, SEGMENT_KEY, partition_by="crawl_id"
    )

    def upsert_progress(log_df: DataFrame) -> None:
        table = Table(log_df.sparkSession, progress)
        stored = read_affected_groups(table, log_df, SEGMENT_KEY).select(
            *SEGMENT_KEY, inline("decisive")
        )
        fetches = materialize(
            crawls.compact_fetches(
                crawls.deduplicate_fetches(log_df).unionByName(stored).distinct()
            )
        )
        grouped = fetches.groupBy(SEGMENT_KEY).agg(
            collect_list(struct(*_FETCH_SCHEMA.names)).alias("decisive")
        )
        table.upsert(crawls.get_segment_states(fetches).join(grouped, SEGMENT_KEY))

    landing.for_each_batch(spark, FETCH_LOG, upsert_progress)
    return Table(spark, progress).read().select(CRAWL_PROGRESS.names)


def _get_affected_fetches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each segment's stored fetches after the last non-suspect one that precedes all its ``incoming`` ones."""
    earliest = incoming.groupBy(SEGMENT_KEY).agg(F.min("fetch_id").alias("earliest"))
    preceding = join_lookup(stored.filter("NOT suspect"), earliest, SEGMENT_KEY).filter(
        "fetch_id < earliest"
    )
    restart_points = preceding.groupBy(SEGMENT_KEY).agg(
        F.max("fetch_id").alias("restart")
    )
    affected = join_lookup(stored, restart_points, SEGMENT_KEY).filter(
        "(fetch_id <= restart) IS NOT TRUE"
    )
    return materialize(affected.select(stored.columns))


def stream_drift(spark: SparkSession, landing: LandingSource, alerts: str) -> DataFrame:
    """Update the layout drift alerts in the ``alerts`` table, and return them.

    The table stores every fetch with cards, because a late fetch may extend or break any streak. Alerts are the rows
    with a non-null ``streak``. Only affected fetches are recomputed, and only new or changed rows are written.
    """
    Table(spark, alerts).create_if_absent(
        _MONITORED_PAGES, ["crawl_id", "fetch_id"], partition_by="crawl_id"
    )

    def upsert_alerts(log_df: DataFrame) -> None:
        table = Table(log_df.sparkSession, alerts)
        incoming = crawls.pages_with_cards(log_df)
        stored = _get_affected_fetches(
            read_affected_groups(table, incoming, SEGMENT_KEY), incoming
        )
        pages = materialize(stored.select(incoming.columns).union(incoming).distinct())
        updated = pages.join(
            crawls.drift_alerts(pages).select("fetch_id", "streak", "first_page"),
            "fetch_id",
            "left",
        )
        table.upsert(updated.subtract(stored))

    landing.for_each_batch(spark, FETCH_LOG, upsert_alerts)
    return Table(spark, alerts).read().filter("streak IS NOT NULL").drop("suspect")
