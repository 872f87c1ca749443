"""Column expressions for scoring with a forest. Arrow UDFs process rows in batches, without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fairlot.models.forest import Forest
from fairlot.models.shapley import Explainer


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists of doubles to a matrix, with NaN for null."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def log_price(forest: Forest, features: Column | str) -> Column:
    """Predict the log price from an array column of feature values."""

    @arrow_udf("double")
    def predict(batch: pa.Array) -> pa.Array:
        return pa.array(forest.predict(as_matrix(batch)))

    return predict(features)


def contributions(forest: Forest, features: Column | str) -> Column:
    """Compute the array of per-feature contributions to ``log_price`` from an array column of feature values."""
    explainer = Explainer(forest)

    @arrow_udf("array<double>")
    def explain(batch: pa.Array) -> pa.Array:
        values = explainer.contributions(as_matrix(batch))
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, values.shape[1], np.int32), values.ravel()
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return explain.asNondeterministic()(features)
