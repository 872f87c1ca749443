"""DataFrame helpers shared by all operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, first, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small set of records, such as fitted parameters. Missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str = "the input"
) -> None:
    """Raise ``ValueError`` listing any ``columns`` missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{source_name} has no column {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly. Missing columns and failed casts become null."""
    source_types = dict(df.dtypes)

    def conform_column(name: str, dtype: str) -> Column | str:
        if source_types.get(name) == dtype:
            return name
        return (
            (col(name) if name in source_types else lit(None))
            .try_cast(dtype)
            .alias(name)
        )

    return df.select(
        [conform_column(field.name, field.dataType.simpleString()) for field in schema]
    )


def explode_variants(variants: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per variant. A variant maps output names to columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))


def combine_summaries(group_by: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Merge summaries that have one row per group and different columns. Null group keys match each other."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    aggregates = (
        first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in group_by
    )
    return unioned.groupBy(*group_by).agg(*aggregates)
