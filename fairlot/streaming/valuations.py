"""Streams that score ads and valuation requests, and update the opportunity store and the rankings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import ArrayType, StructType

from fairlot.operators.keys import (
    Lookup,
    filter_valid_ids,
    last_per_key,
    exclude_existing_keys,
)
from fairlot.operators.offers import BATCH_COLUMN, RANKING_COLUMNS, ranking
from fairlot.operators.requests import validate_requests
from fairlot.plans.opportunities import (
    open_store,
    store_new_opportunities,
    store_valuations,
)
from fairlot.plans.rates import RateSources
from fairlot.plans.score import AdScorer, load_champion, score_requests
from fairlot.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    OPPORTUNITIES,
    RAW_LISTINGS,
    SCORED_LISTINGS,
    TEXT,
    VALUATION_REQUESTS,
    make_schema,
)
from fairlot.sources import files
from fairlot.sources.csv_files import export_csv
from fairlot.sources.table import Table
from fairlot.streaming.landing import LandingSource, read_affected_groups
from fairlot.workspace import materialize

VALUATION_RESPONSES = make_schema(
    request_id=LONG,
    accepted=BOOLEAN,
    bad_fields=ArrayType(TEXT),
    log_precio_usd=DOUBLE,
    precio_usd=DOUBLE,
)
_LATEST_LINES = make_schema(id=TEXT, line_no=LONG)
_INCOMING_ADS = "arrived ads"
RANKINGS = StructType(
    [
        *make_schema(line_no=LONG, rank_no=LONG),
        *(OPPORTUNITIES[name] for name in RANKING_COLUMNS),
    ]
)


def stream_opportunities(
    spark: SparkSession,
    landing: LandingSource,
    store: str,
    export: str,
    bundles: str,
    rates: RateSources,
    run_time: datetime | None = None,
    initial: str | None = None,
) -> DataFrame:
    """Score, classify, store and export each incoming raw ad whose id is not stored yet, and return the store."""
    scorer = AdScorer.load(spark, rates, bundles, run_time)

    def store_batch(raw_df: DataFrame) -> None:
        store_new_opportunities(
            raw_df, open_store(raw_df.sparkSession, store, initial), scorer, export
        )

    landing.for_each_batch(spark, RAW_LISTINGS, store_batch)
    return open_store(spark, store, initial).read()


def stream_upserts(
    spark: SparkSession,
    landing: LandingSource,
    store: str,
    model_version: str,
    run_time: datetime | None = None,
    initial: str | None = None,
) -> DataFrame:
    """Upsert scored ads, keeping the highest ``line_no`` per id regardless of arrival order, and return the store.

    The latest line numbers are saved in the checkpoint directory after the store is written, so a replayed batch is
    applied again.
    """

    def upsert_batch(scored: DataFrame) -> None:
        session = scored.sparkSession
        state_table = Table(
            session, f"{landing.checkpoint}/latest_lines"
        ).create_if_absent(_LATEST_LINES, ["id"])
        incoming = Lookup.measured(
            filter_valid_ids(scored)
            .groupBy("id")
            .agg(F.max("line_no").alias("arrived"))
        )
        stale = materialize(
            state_table.read()
            .join(incoming.hinted(), "id")
            .filter("line_no > arrived")
            .select("id")
        )
        latest = last_per_key(filter_valid_ids(scored), ["id"], ["line_no"]).join(
            stale, "id", "left_anti"
        )
        store_valuations(
            latest, open_store(session, store, initial), model_version, run_time
        )
        state_table.upsert(
            incoming.entries.join(stale, "id", "left_anti").withColumnRenamed(
                "arrived", "line_no"
            )
        )

    landing.for_each_batch(spark, SCORED_LISTINGS, upsert_batch)
    return open_store(spark, store, initial).read()


def stream_requests(
    spark: SparkSession, landing: LandingSource, answers: str, bundles: str
) -> DataFrame:
    """Append one response per request, with a price or its invalid fields, to the ``answers`` table, and return it."""
    bundle = load_champion(spark, bundles)
    Table(spark, answers).create_if_absent(VALUATION_RESPONSES, ["request_id"])

    def process_requests(requests: DataFrame) -> None:
        table = Table(requests.sparkSession, answers)
        pending = materialize(
            exclude_existing_keys(
                validate_requests(requests), table.read(), "request_id"
            )
        )
        scored = score_requests(pending, bundle).withColumns(
            {"accepted": lit(True), "bad_fields": array()}
        )
        rejected = pending.filter("NOT accepted").select(
            "request_id", "accepted", "bad_fields"
        )
        table.append(scored.unionByName(rejected, allowMissingColumns=True))

    landing.for_each_batch(spark, VALUATION_REQUESTS, process_requests)
    return Table(spark, answers).read()


def stream_rankings(
    spark: SparkSession, landing: LandingSource, rankings: str, export: str
) -> DataFrame:
    """Update and return the ``rankings`` table, ranking each scoring batch by its own neutral zone.

    A scoring batch is all ads with the same ``fecha_prediccion``. The stream only appends incoming ads to a staging
    table. Once it finishes, each scoring batch that received ads, including late ones, is re-ranked and exported as
    CSV, so the result does not depend on how the ads were split into files. Other scoring batches are neither read
    nor written.
    """
    shared_columns = [name for name in RANKINGS.names if name in SCORED_LISTINGS.names]
    schema = StructType(
        [*(SCORED_LISTINGS[name] for name in shared_columns), *make_schema(turn=LONG)]
    )
    staging = Table(spark, f"{landing.checkpoint}/arrivals").create_if_absent(
        schema, partition_by=BATCH_COLUMN
    )

    def get_latest_seq() -> int:
        last_append = staging.last_append(_INCOMING_ADS)
        return last_append.rows.first().turn if last_append else 0

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id + 1 > get_latest_seq():
            staging.append(
                batch_df.withColumn("turn", lit(batch_id + 1)), _INCOMING_ADS
            )

    landing.drain(
        landing.read(spark, SCORED_LISTINGS).writeStream.foreachBatch(append_batch)
    )
    table = Table(spark, rankings).create_if_absent(RANKINGS, partition_by=BATCH_COLUMN)
    # An export takes the sequence number (``turn``) of the last micro-batch it covers. It is written last, so it
    # also serves as the commit marker.
    exported_seq = files.get_max_sequence_number(spark, export)
    latest_seq = get_latest_seq()
    if latest_seq > exported_seq:
        affected = read_affected_groups(
            staging, staging.read().filter(col("turn") > exported_seq), [BATCH_COLUMN]
        )
        ranked = ranking(
            materialize(last_per_key(affected, ["line_no"], ["turn"])), [BATCH_COLUMN]
        )
        table.replace_partitions(ranked)
        export_csv(ranked, export, latest_seq)
    return table.read()
