"""Score listings and requests with the champion model, then rank and explain the predictions."""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fairlot.functions.times import to_utc_or_now
from fairlot.models import explanations
from fairlot.models.bundle import ModelBundle
from fairlot.models.bundle_folder import is_bundle_folder, read_bundle_folder
from fairlot.operators import offers
from fairlot.operators.curation import curate
from fairlot.operators.distributions import medians
from fairlot.operators.opportunities import to_opportunities
from fairlot.operators.quality import violation_counts
from fairlot.operators.requests import validate_requests, get_rejected_requests
from fairlot.plans.curate import read_raw
from fairlot.plans.rates import RateSources
from fairlot.plans.reporting import log_report, log_violations
from fairlot.schemas import (
    MODEL_BUNDLES,
    NUMERIC_FEATURES,
    SCORED_LISTINGS,
    VALUATION_REQUESTS,
)
from fairlot.sources.csv_files import export_csv
from fairlot.sources.inputs import read_curated, read_input
from fairlot.sources.table import Table, save_table
from fairlot.workspace import materialize, observe_metrics, repartition_if_small

log = logging.getLogger(__name__)

EVALUATED_COLUMNS = (
    *("line_no", "id", "titulo", "link", "barrio", "tipo_propiedad"),
    *NUMERIC_FEATURES,
    *("precio", "moneda", "precio_usd", "precio_predicho_usd", "fecha_prediccion"),
)
TOP_OFFERS = 10


def load_champion(spark: SparkSession, bundles: str) -> ModelBundle:
    """Load the bundle in a serving directory, or the latest bundle in a table.

    Raises ``FileNotFoundError`` or ``ValueError`` if no bundle exists.
    """
    if is_bundle_folder(spark, bundles):
        return read_bundle_folder(spark, bundles)
    return ModelBundle.champion(read_input(spark, bundles, MODEL_BUNDLES))


@dataclass(frozen=True)
class AdScorer:
    """Scores all listings in a run with the same exchange rates, model, run time and threshold."""

    rates: DataFrame
    bundle: ModelBundle
    run_time: datetime
    threshold_pct: float

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        rates: RateSources,
        bundles: str,
        run_time: datetime | None = None,
        threshold_pct: float = offers.DEFAULT_THRESHOLD_PCT,
    ) -> Self:
        """Load the exchange rates and the champion model. ``run_time`` defaults to the current time."""
        return cls(
            rates.daily_rates(spark),
            load_champion(spark, bundles),
            to_utc_or_now(run_time),
            threshold_pct,
        )

    def curate(self, raw: DataFrame) -> DataFrame:
        """Curate raw listings using this run's exchange rates."""
        return curate(raw, self.rates)

    def value(self, curated: DataFrame) -> DataFrame:
        """Add the predicted price and the run date to curated listings."""
        return self.bundle.predict(curated).withColumn(
            "fecha_prediccion", lit(self.run_time.date().isoformat())
        )

    def opportunities(self, curated: DataFrame) -> DataFrame:
        """Score and classify curated listings, returning rows in the opportunity store schema."""
        return to_opportunities(
            self.value(curated), self.bundle.version, self.run_time, self.threshold_pct
        )


def score_ads(
    spark: SparkSession,
    raw: str,
    output: str,
    bundles: str,
    rates: RateSources,
    run_time: datetime | None = None,
) -> DataFrame:
    """Curate a batch of raw listings, score them with the champion model and write them to the ``output`` table."""
    raw_df = read_raw(spark, raw)
    scorer = AdScorer.load(spark, rates, bundles, run_time)
    scored_df = scorer.value(
        scorer.curate(repartition_if_small(raw_df.drop("descripcion")))
    )
    scored_df, violations = observe_metrics(scored_df, **violation_counts(scored_df))
    table = Table(spark, output)
    n_rows = table.replace(scored_df.select(*EVALUATED_COLUMNS))
    log_violations(log, violations.get, n_rows)
    median = medians(table.read(), [], "precio_predicho_usd").first()["median"]
    log.info(
        "%d ads valued by %s; the median prediction is %s USD",
        n_rows,
        scorer.bundle.version,
        median,
    )
    return table.read()


def export_ranking(ranked_df: DataFrame, export: str) -> None:
    """Export a ranking as CSV, and log its class counts and top offers."""
    observed_df, class_counts = observe_metrics(ranked_df, **offers.class_counts())
    log.info(
        "ranking written to %s; offers per class: %s",
        export_csv(observed_df, export),
        class_counts.get,
    )
    top_offers_df = ranked_df.filter(col("rank_no") <= TOP_OFFERS).limit(TOP_OFFERS)
    log_report(
        log,
        "top offer",
        top_offers_df.select("rank_no", "id", "barrio", *offers.PRICE_COLUMNS),
    )


def rank_offers(spark: SparkSession, evaluated: str, export: str) -> DataFrame:
    """Classify scored listings against their neutral zone and export them as CSV, best offer first."""
    ranked_df = offers.ranking(
        read_input(spark, evaluated, SCORED_LISTINGS, required=offers.PRICE_COLUMNS)
    )
    export_ranking(ranked_df, export)
    return ranked_df


def score_requests(validated_df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Predict the log price and USD price for requests accepted by ``validate_requests``."""
    predictions_df = bundle.predict(validated_df.filter("accepted"))
    return predictions_df.selectExpr(
        "request_id", "pred_log AS log_precio_usd", "precio_predicho_usd AS precio_usd"
    )


def reject_requests(spark: SparkSession, requests: str, output: str) -> DataFrame:
    """Write rejected valuation requests and their invalid fields to the ``output`` table."""
    return save_table(
        get_rejected_requests(
            validate_requests(read_input(spark, requests, VALUATION_REQUESTS))
        ),
        output,
    )


def value_requests(
    spark: SparkSession, requests: str, bundles: str, output: str
) -> DataFrame:
    """Write predictions for valid requests to ``<output>/valuations`` and invalid requests to ``<output>/rejections``."""
    bundle = load_champion(spark, bundles)
    validated_df = materialize(
        validate_requests(read_input(spark, requests, VALUATION_REQUESTS))
    )
    n_rejected = Table(spark, f"{output}/rejections").replace(
        get_rejected_requests(validated_df)
    )
    valuations_table = Table(spark, f"{output}/valuations")
    log.info(
        "%d requests valued, %d rejected",
        valuations_table.replace(score_requests(validated_df, bundle)),
        n_rejected,
    )
    return valuations_table.read()


def save_contributions(
    listings_df: DataFrame, bundle: ModelBundle, output: str
) -> DataFrame:
    """Write feature contributions to the ``output`` table, logging an error if the additivity check fails."""
    contributions_df = explanations.explain(
        bundle.predict(repartition_if_small(listings_df)), bundle
    )
    contributions_df = contributions_df.select(
        "line_no",
        lit(list(bundle.features)).alias("features"),
        *explanations.EXPLANATION_COLUMNS,
    )
    observed_df, observation = observe_metrics(
        contributions_df, gap=F.max(explanations.additivity_error())
    )
    saved_df = save_table(observed_df, output)
    max_error = observation.get["gap"] or 0.0
    log.info(
        "the largest gap between summed contributions and prediction is %.3g", max_error
    )
    if not max_error <= explanations.ADDITIVITY_TOLERANCE:
        log.error(
            "contributions do not add up: the gap is above %s",
            explanations.ADDITIVITY_TOLERANCE,
        )
    return saved_df


def explain_ads(
    spark: SparkSession, curated: str, bundles: str, output: str
) -> DataFrame:
    """Save the champion model's contributions for all curated listings and return one row per listing and feature."""
    bundle = load_champion(spark, bundles)
    contributions_df = save_contributions(read_curated(spark, curated), bundle, output)
    return explanations.explode_contributions(
        contributions_df, bundle.features, "line_no"
    )
