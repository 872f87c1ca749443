"""Registry for looking up and running queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fairlot.queries import (
    curation,
    evaluation,
    exploration,
    features,
    ingestion,
    opportunities,
    streams,
    training,
)
from fairlot.sources.table import save_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingestion,
        curation,
        features,
        evaluation,
        opportunities,
        exploration,
        streams,
        training,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query over a data directory, optionally saving the result to the ``output`` table."""
    if name not in QUERIES:
        raise ValueError(
            f"unknown query {name!r}; there are: {', '.join(sorted(QUERIES))}"
        )
    result_df = QUERIES[name](spark, data_dir)
    return save_table(result_df, output) if output else result_df
