"""Persist progress per crawl and segment, and plan crawl restarts."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fairlot.operators import crawls
from fairlot.operators.frames import create_dataframe
from fairlot.operators.sessions import CrawlRules, sessionize_fetches
from fairlot.schemas import (
    BOOLEAN,
    CRAWL_SEGMENTS,
    FETCH_LOG,
    INT,
    LONG,
    TEXT,
    make_schema,
)
from fairlot.sources.inputs import read_input
from fairlot.sources.table import Table, save_table
from fairlot.workspace import materialize

log = logging.getLogger(__name__)

CRAWL_PROGRESS = make_schema(
    crawl_id=LONG,
    segment=TEXT,
    ending=TEXT,
    complete=BOOLEAN,
    last_good_page=INT,
    resume_page=INT,
    last_fetch_id=LONG,
)


def read_progress(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the progress table, treating it as empty if missing or corrupt, since it only serves to avoid rework."""
    table = Table(spark, path)
    if table.exists:
        try:
            return materialize(table.read().select(schema.names))
        except (
            ValueError,
            LookupError,
            TypeError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            log.warning(
                "ignoring unreadable progress at %s (%s)", path, type(error).__name__
            )
    return create_dataframe(spark, [], schema)


def save_segments(
    spark: SparkSession,
    output: str,
    areas: Sequence[str] = (),
    types: Sequence[str] = (),
) -> DataFrame:
    """Save the segments to crawl, one per combination of area slug and property type slug."""
    return save_table(crawls.plan_segments(spark, areas, types), output)


def save_crawl_progress(
    spark: SparkSession, fetch_log: str, progress: str
) -> DataFrame:
    """Compute progress per crawl and segment from the fetch log and save it."""
    states_df = crawls.get_segment_states(
        crawls.deduplicate_fetches(read_input(spark, fetch_log, FETCH_LOG))
    )
    return save_table(states_df.select(CRAWL_PROGRESS.names), progress)


def save_sessions(
    spark: SparkSession, fetch_log: str, output: str, rules: CrawlRules = CrawlRules()
) -> DataFrame:
    """Sessionize the fetch log and save each session with its end reason, e.g. completed, out of budget or aborted."""
    return save_table(
        sessionize_fetches(read_input(spark, fetch_log, FETCH_LOG), rules), output
    )


def plan_restart(
    spark: SparkSession, fetch_log: str, segments: str, progress: str
) -> DataFrame:
    """Use saved progress to decide whether each logged crawl should skip, resume or start each planned segment."""
    fetch_log_df = read_input(spark, fetch_log, FETCH_LOG)
    planned_df = crawls.expand_crawl_segments(
        fetch_log_df, read_input(spark, segments, CRAWL_SEGMENTS)
    )
    return crawls.build_resume_plan(
        planned_df, read_progress(spark, progress, CRAWL_PROGRESS)
    )
