"""Serving bundles: a forest with the preprocessing and the feature order that it was trained with.

A bundle is one row of a ``MODEL_BUNDLES`` table. The champion is the bundle with the highest ``bundle_no``.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    exp,
    expr,
    inline,
    lag,
    lit,
    posexplode,
    row_number,
    sha2,
    struct,
    substring,
    to_json,
    try_divide,
    when,
)

from fairlot.functions.text import null_if_empty
from fairlot.models.forest import Forest
from fairlot.models.scoring import log_price
from fairlot.operators.features import Preprocessing
from fairlot.operators.frames import create_dataframe
from fairlot.schemas import FEATURES, MODEL_BUNDLES, ORDINAL_FEATURES
from fairlot.sources import files
from fairlot.sources.table import Table, save_table

BOOSTED = "boosted"
_CODES_TABLE = "codes_table"

# Fields required for prediction; the rest are optional metadata.
REQUIRED_PARTS = (
    "features",
    "barrio_orden",
    "tipo_propiedad_orden",
    "imputador",
    "base_score",
    "nodes",
)


@dataclass(frozen=True)
class ModelBundle:
    """The model, preprocessing and metadata used to score curated ads."""

    forest: Forest
    preprocessing: Preprocessing
    features: Sequence[str] = FEATURES
    number: int | None = None
    kind: str | None = BOOSTED
    exported_at: str | None = None
    test_metrics: Mapping[str, float | None] | None = None
    details: Mapping[str, Any] | None = None

    @property
    def version(self) -> str:
        """The model type and export date, such as ``boosted-2026-08-27``."""
        return "-".join(filter(None, (self.kind, (self.exported_at or "")[:10])))

    @property
    def _spark(self) -> SparkSession:
        return self.preprocessing.codes.entries.sparkSession

    def with_features(self, ads: DataFrame) -> DataFrame:
        """Add ``feature_values``, the ad's features in this model's order. Other columns are unchanged."""
        feature_cols = self.preprocessing.feature_columns(ads)
        values = array(*(feature_cols[name] for name in self.features)).cast(
            "array<double>"
        )
        return self.preprocessing.with_codes(ads).select(
            *ads.columns, values.alias("feature_values")
        )

    def predict(self, ads: DataFrame) -> DataFrame:
        """Add ``feature_values``, the predicted log price ``pred_log`` and the price ``precio_predicho_usd``."""
        predictions = self.with_features(ads).withColumn(
            "pred_log", log_price(self.forest, "feature_values")
        )
        return predictions.withColumn("precio_predicho_usd", exp("pred_log"))

    def as_row(self, codes_table: str) -> DataFrame:
        """Serialize the bundle to a single-row DataFrame.

        Category encodings too large for one row are saved to ``codes_table``, whose path is recorded in ``details``.
        """
        spark = self._spark
        details = dict(self.details or {})
        details.pop(_CODES_TABLE, None)
        if self.preprocessing.codes.small:
            orders = self.preprocessing.orders()
        else:
            save_table(self.preprocessing.as_table(), codes_table)
            orders, details[_CODES_TABLE] = dict.fromkeys(
                ORDINAL_FEATURES, ()
            ), files.qualify_path(spark, codes_table)
        record = {
            "bundle_no": self.number,
            "tipo_modelo": self.kind,
            "fecha_exportacion": self.exported_at,
            "metricas_test": self.test_metrics,
            "features": list(self.features),
            **{f"{name}_orden": order for name, order in orders.items()},
            "imputador": dict(self.preprocessing.fill_values),
            "base_score": self.forest.base_score,
            "nodes": self.forest.nodes.to_pylist(),
            "details": json.dumps(details) if details else None,
        }
        return create_dataframe(spark, [record], MODEL_BUNDLES)

    def feature_importances(self) -> DataFrame:
        """Compute ``split_gain_importance`` for this bundle."""
        record = {
            "bundle_no": 0,
            "features": list(self.features),
            "nodes": self.forest.nodes.to_pylist(),
        }
        return split_gain_importance(
            create_dataframe(self._spark, [record], MODEL_BUNDLES)
        ).drop("bundle_no")

    @classmethod
    def champion(cls, bundles: DataFrame) -> Self:
        """Load the bundle with the highest number; raise ``ValueError`` if there is none or it is incomplete."""
        row = bundles.orderBy(desc("bundle_no")).limit(1).toArrow()
        if not row.num_rows:
            raise ValueError("there is no model bundle")
        record = row.drop_columns("nodes").to_pylist()[0]
        if missing := [name for name in REQUIRED_PARTS if row[name].null_count]:
            raise ValueError(
                f"bundle {record['bundle_no']} is incomplete: it has no {', '.join(missing)}"
            )
        if unknown := set(record["features"]) - set(FEATURES):
            raise ValueError(
                f"bundle {record['bundle_no']} needs unknown features: {', '.join(sorted(unknown))}"
            )
        spark = bundles.sparkSession
        details = json.loads(record.get("details") or "{}")
        if _CODES_TABLE in details:
            preprocessing = Preprocessing.from_table(
                Table(spark, details[_CODES_TABLE]).read()
            )
        else:
            orders = {name: record[f"{name}_orden"] for name in ORDINAL_FEATURES}
            preprocessing = Preprocessing.from_orders(
                spark, orders, record["imputador"]
            )
        return cls(
            forest=Forest(
                record["base_score"], pa.Table.from_struct_array(row["nodes"][0].values)
            ),
            preprocessing=preprocessing,
            features=record["features"],
            number=record["bundle_no"],
            kind=record["tipo_modelo"],
            exported_at=record["fecha_exportacion"],
            test_metrics=record["metricas_test"],
            details=details or None,
        )

    @classmethod
    def each(cls, bundles: DataFrame) -> Iterator[Self]:
        """Load the bundles one at a time, oldest first."""
        for (bundle_no,) in (
            bundles.select("bundle_no").orderBy("bundle_no").toLocalIterator()
        ):
            yield cls.champion(bundles.filter(col("bundle_no") == bundle_no))


def split_gain_importance(bundles: DataFrame) -> DataFrame:
    """Rank each bundle's features by mean split gain, normalized to sum to 1."""
    features = bundles.select(
        "bundle_no", posexplode("features").alias("feature_no", "feature")
    )
    splits = bundles.select("bundle_no", inline("nodes")).groupBy(
        "bundle_no", "feature_no"
    )
    gains = splits.agg(count("*").alias("n_splits"), avg("gain").alias("mean_gain"))
    window = Window.partitionBy("bundle_no")
    return (
        features.join(gains, ["bundle_no", "feature_no"], "left")
        .fillna(0, ["n_splits", "mean_gain"])
        .withColumn(
            "importance",
            coalesce(
                try_divide("mean_gain", F.sum("mean_gain").over(window)), lit(0.0)
            ),
        )
        .withColumn(
            "rank_no", row_number().over(window.orderBy(desc("importance"), "feature"))
        )
        .drop("feature_no")
    )


def bundle_fingerprint() -> Column:
    """Hash a bundle's model type, export time and test metrics. Adding 0 normalizes -0.0 to 0.0."""
    metrics = (
        expr(f"metricas_test.{name} + 0 AS {name}")
        for name in MODEL_BUNDLES["metricas_test"].dataType.names
    )
    return sha2(to_json(struct("tipo_modelo", "fecha_exportacion", *metrics)), 256)


def publication_history(
    bundles: DataFrame, live_fingerprint: str | None, live_bundle_no: int | None
) -> DataFrame:
    """Flag each bundle as ``published`` if its fingerprint differs from the previous one, in ``bundle_no`` order.

    The window is unpartitioned, but holds only one small row per exported model.
    """
    window = Window.orderBy("bundle_no")
    version = concat_ws(
        "-", "tipo_modelo", null_if_empty(substring("fecha_exportacion", 1, 10))
    )
    changed = ~col("fingerprint").eqNullSafe(
        lag("fingerprint", 1, live_fingerprint).over(window)
    )
    last_published = F.max(when(col("published"), col("bundle_no"))).over(window)
    return (
        bundles.select(
            "bundle_no",
            version.alias("modelo_version"),
            bundle_fingerprint().alias("fingerprint"),
        )
        .withColumn("published", changed)
        .withColumn("live_bundle_no", coalesce(last_published, lit(live_bundle_no)))
    )
