"""Preprocessing and price models as Spark ML stages, which can be combined with others and saved as one pipeline.

A pipeline takes curated ads, not yet encoded or imputed, and adds their predicted log price as ``pred_log``. Only
fitting needs prices: a fitted pipeline keeps every row and scores each one independently.
"""

from typing import Self

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param import TypeConverters as To
from pyspark.ml.param.shared import HasInputCols, HasOutputCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, log

from fairlot.models import linear
from fairlot.models.bundle import ModelBundle
from fairlot.models.forest import Forest
from fairlot.models.scoring import log_price
from fairlot.operators.features import TARGET, Preprocessing, filter_valid_prices
from fairlot.operators.frames import require_columns
from fairlot.schemas import FEATURES, ORDINAL_FEATURES, NUMERIC_FEATURES, TREE_NODE
from fairlot.sources import files

PREDICTION = "pred_log"

_SOLVERS = {linear.RIDGE: linear.fit_ridge, linear.LASSO: linear.fit_lasso}


class _Stage(DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that take params as keyword arguments and use default param persistence."""

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self._defaults())
        self._set(**params)

    def _defaults(self) -> dict:
        raise NotImplementedError


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.as_table(self.sparkSession).write.parquet(f"{path}/data")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> "_StageWithTable":
        return (
            super().load(path).restore(self.sparkSession.read.parquet(f"{path}/data"))
        )


class _StageWithTable(_Stage):
    """A stage whose fitted state is too large for params and is saved as Parquet in the stage's folder."""

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted state as a DataFrame."""
        raise NotImplementedError

    def restore(self, state_df: DataFrame) -> Self:
        """Restore the fitted state from the output of ``as_table``."""
        raise NotImplementedError

    def write(self) -> _TableWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> _TableReader:
        return _TableReader(cls)


class AdPreprocessor(_Stage, Estimator, HasOutputCol):
    """Fits the ordinal encodings and imputation medians on the ads that have a valid price."""

    exact = Param(
        Params._dummy(),
        "exact",
        "whether medians are exact rather than estimated",
        To.toBoolean,
    )

    def _defaults(self) -> dict:
        return {"exact": True, "outputCol": "features"}

    def _fit(self, dataset: DataFrame) -> "AdPreprocessorModel":
        preprocessing = Preprocessing.fit(
            filter_valid_prices(dataset), self.getOrDefault("exact")
        )
        return self._copyValues(AdPreprocessorModel(preprocessing))


class AdPreprocessorModel(_StageWithTable, Model, HasOutputCol):
    """Imputes numeric features, adds flags and ordinal codes, and assembles ``FEATURES`` into the vector ``outputCol``.

    A numeric feature with no training values is not imputed: nulls remain in its column and become 0 in the vector.
    """

    def __init__(self, preprocessing: Preprocessing | None = None, **params):
        super().__init__(**params)
        self.preprocessing = preprocessing

    def _defaults(self) -> dict:
        return {"outputCol": "features"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, [*NUMERIC_FEATURES, *ORDINAL_FEATURES])
        ads = dataset.drop(*ORDINAL_FEATURES.values())
        preprocessed = self.preprocessing.with_codes(ads).withColumns(
            self.preprocessing.feature_columns(ads)
        )
        values = array(*(coalesce(name, lit(0.0)) for name in FEATURES))
        return preprocessed.withColumn(self.getOutputCol(), array_to_vector(values))

    def as_table(self, spark: SparkSession) -> DataFrame:
        return self.preprocessing.as_table()

    def restore(self, state_df: DataFrame) -> Self:
        self.preprocessing = Preprocessing.from_table(state_df)
        return self


class LinearPriceRegressor(_Stage, Estimator, HasPredictionCol):
    """Regresses the log price of preprocessed ads on their standardized features; see ``models.linear``."""

    penalty = Param(Params._dummy(), "penalty", "ridge or lasso", To.toString)
    alpha = Param(Params._dummy(), "alpha", "the weight of the penalty", To.toFloat)

    def _defaults(self) -> dict:
        return {"penalty": linear.RIDGE, "alpha": 1.0, "predictionCol": PREDICTION}

    def _fit(self, dataset: DataFrame) -> "LinearPriceModel":
        penalty = self.getOrDefault("penalty")
        if penalty not in _SOLVERS:
            raise ValueError(f"the penalty is ridge or lasso, not {penalty!r}")
        moments = linear.Moments.of(add_label(dataset))
        if not moments.n:
            raise ValueError("there are no priced ads to learn from")
        intercept, *terms = _SOLVERS[penalty](
            moments, self.getOrDefault("alpha")
        ).terms()
        nonzero_terms = [term for term in terms if term["coefficient"]]
        return LinearPriceModel(
            predictionCol=self.getPredictionCol(),
            inputCols=[term["term"] for term in nonzero_terms],
            means=[term["feature_mean"] for term in nonzero_terms],
            slopes=[
                term["coefficient"] / term["feature_std"] for term in nonzero_terms
            ],
            intercept=intercept["coefficient"],
        )


class LinearPriceModel(_Stage, Model, HasInputCols, HasPredictionCol):
    """Predicts the log price as the intercept plus a weighted sum of the mean-centered inputs."""

    intercept = Param(
        Params._dummy(), "intercept", "the log price of an average ad", To.toFloat
    )
    means = Param(Params._dummy(), "means", "the mean of each input", To.toListFloat)
    slopes = Param(
        Params._dummy(),
        "slopes",
        "the change in log price per unit of each input",
        To.toListFloat,
    )

    def _defaults(self) -> dict:
        return {"predictionCol": PREDICTION}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = zip(
            self.getInputCols(),
            self.getOrDefault("means"),
            self.getOrDefault("slopes"),
            strict=True,
        )
        terms = ((col(name) - mean) * slope for name, mean, slope in inputs)
        return dataset.withColumn(
            self.getPredictionCol(), sum(terms, lit(self.getOrDefault("intercept")))
        )


class ForestPriceModel(_StageWithTable, Model, HasInputCols, HasPredictionCol):
    """Predicts the log price with a bundle's forest. ``inputCols`` must match the training feature order."""

    baseScore = Param(
        Params._dummy(),
        "baseScore",
        "the log price to which the leaves are added",
        To.toFloat,
    )

    def __init__(self, forest: Forest | None = None, **params):
        super().__init__(
            **params, **({"baseScore": forest.base_score} if forest else {})
        )
        self.forest = forest

    def _defaults(self) -> dict:
        return {"inputCols": list(FEATURES), "predictionCol": PREDICTION}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = array(*self.getInputCols()).cast("array<double>")
        return dataset.withColumn(
            self.getPredictionCol(), log_price(self.forest, values)
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.forest.nodes.select(TREE_NODE.names), TREE_NODE
        ).coalesce(1)

    def restore(self, state_df: DataFrame) -> Self:
        self.forest = Forest(self.getOrDefault("baseScore"), state_df.toArrow())
        return self


def add_label(ads: DataFrame) -> DataFrame:
    """Filter to ads with a valid price and add the log price, for use as an estimator's ``labelCol``."""
    return filter_valid_prices(ads).withColumn(TARGET, log("precio_usd"))


def fit_pipeline(ads: DataFrame, *stages: Estimator | Transformer) -> PipelineModel:
    """Fit an ``AdPreprocessor`` followed by the given stages on the output of ``add_label``."""
    return Pipeline(stages=[AdPreprocessor(), *stages]).fit(add_label(ads))


def bundle_to_pipeline(bundle: ModelBundle) -> PipelineModel:
    """Convert an exported bundle to a fitted two-stage pipeline."""
    forest_model = ForestPriceModel(bundle.forest, inputCols=list(bundle.features))
    return PipelineModel([AdPreprocessorModel(bundle.preprocessing), forest_model])


def save_pipeline(spark: SparkSession, pipeline: PipelineModel, path: str) -> None:
    """Save a pipeline atomically to a new folder, which is self-contained and can be moved."""
    files.create_atomically(spark, path, pipeline.write().session(spark).save)


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the pipeline saved at ``path``; raise ``FileNotFoundError`` if there is none."""
    files.require_exists(spark, f"{path}/metadata")
    return PipelineModel.read().session(spark).load(path)
