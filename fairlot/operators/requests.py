"""Validate valuation requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, expr, size, when

from fairlot.schemas import ORDINAL_FEATURES, INDICATOR_FEATURES, NUMERIC_FEATURES

# SQL predicates that match invalid values of each field. Spark orders NaN above infinity, so NaN is rejected too.
_INVALID_CONDITIONS = {
    **{name: f"{name} IS NULL" for name in ORDINAL_FEATURES},
    **{name: f"{name} < 0 OR {name} >= double('inf')" for name in NUMERIC_FEATURES},
    **{name: f"{name} NOT IN (0, 1)" for name in INDICATOR_FEATURES.values()},
}


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``bad_fields`` (sorted names of invalid fields) and an ``accepted`` flag.

    Rows with the same ``request_id`` are assumed to be exact duplicates.
    """
    invalid_fields = (
        when(expr(condition), name)
        for name, condition in sorted(_INVALID_CONDITIONS.items())
    )
    validated_df = requests_df.distinct().withColumn(
        "bad_fields", array_compact(array(*invalid_fields))
    )
    return validated_df.withColumn("accepted", size("bad_fields") == 0)


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests rejected by ``validate_requests``, with their invalid fields."""
    return validated_df.filter("NOT accepted").select(
        "request_id", "received_at", "bad_fields"
    )
