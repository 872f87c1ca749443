"""Reading a job's input, be it a versioned table, plain Parquet or CSV."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode
from pyspark.sql.types import StructType

from fairlot import schemas
from fairlot.operators.frames import (
    conform_to_schema,
    create_dataframe,
    require_columns,
    combine_summaries,
)
from fairlot.operators.ordering import with_line_numbers
from fairlot.sources import files
from fairlot.sources.csv_files import read_csv
from fairlot.sources.table import Table


def has_files_with_extension(spark: SparkSession, path: str, extension: str) -> bool:
    """Return whether the input's first data file has ``extension`` (e.g. ".csv"). ``path`` must exist."""
    return (
        not path.endswith(".parquet")
        and extension in (files.find_first_data_file(spark, path) or "").lower()
    )


def read_input(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    required: Iterable[str] = (),
    skip: Collection[str] = (),
) -> DataFrame:
    """Read the input at ``path`` and conform it to ``schema``, if given.

    Missing columns are filled with nulls, except ``line_no``, which is derived from row position. ``skip`` applies
    only to versioned tables; see ``Table.read``.
    Raises ``FileNotFoundError`` if the input is missing and ``ValueError`` if a ``required`` column is missing.
    """
    files.require_exists(spark, path)
    table = Table(spark, path)
    needs_line_numbers = bool(schema) and "line_no" in schema.names
    if table.begun:
        df = table.read(skip)
    elif has_files_with_extension(spark, path, ".csv"):
        df = read_csv(spark, path, needs_line_numbers)
    elif schema and not required:
        return spark.read.schema(schema).parquet(path)
    else:
        df = spark.read.parquet(path)
    require_columns(df, required, path)
    df = with_line_numbers(df) if needs_line_numbers else df
    return conform_to_schema(df, schema) if schema else df


def read_optional(
    spark: SparkSession, path: str | None, schema: StructType
) -> DataFrame:
    """Like ``read_input``, but return an empty DataFrame if the input is missing."""
    if path and files.exists(spark, path):
        return read_input(spark, path, schema)
    return create_dataframe(spark, [], schema)


def _decode_uri(uri: Column | str) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def read_html_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an HTML file or a folder of HTML files as one row per file, with ``file_name`` and ``html`` columns."""
    files.require_exists(spark, path)
    raw_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.{html,htm}")
    return raw_df.select(
        _decode_uri("_metadata.file_name").alias("file_name"),
        col("value").alias("html"),
    )


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all JSON files under a folder, as ``file_path``, ``file_name``, ``modified`` and ``body``."""
    files.require_exists(spark, path)
    pattern = "*" if files.is_file(spark, path) else "*.[jJ][sS][oO][nN]"
    raw_df = spark.read.text(
        path, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    contents_df = raw_df.selectExpr(
        "input_file_name() uri",
        "_metadata.file_modification_time modified",
        "value body",
    )
    # Spark lists zero-byte files (e.g. failed downloads) but returns no rows for them, so add them from the file list.
    uris_df = create_dataframe(
        spark,
        ({"uri": uri} for uri in raw_df.inputFiles()),
        schemas.make_schema(uri=schemas.TEXT),
    )
    files_df = combine_summaries(["uri"], uris_df, contents_df).withColumn(
        "file_path", _decode_uri("uri")
    )
    return files_df.select(
        "file_path",
        substring_index("file_path", "/", -1).alias("file_name"),
        "modified",
        "body",
    )


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read curated listings as model input. Missing presence indicators are left null to be derived downstream."""
    indicator_schema = schemas.make_schema(
        **dict.fromkeys(schemas.INDICATOR_FEATURES.values(), schemas.INT)
    )
    schema = StructType([*schemas.LISTING_ARCHIVE, *indicator_schema])
    return read_input(spark, path, schema, required=["line_no", "precio_usd"])


def fingerprint_input(spark: SparkSession, path: str | None) -> str:
    """Return a fingerprint that changes whenever the input at ``path`` changes. Only metadata is read."""
    if not path or not files.exists(spark, path):
        return "absent"
    table = Table(spark, path)
    return (
        ", ".join(table.folders_in_use())
        if table.exists
        else f"{path}: {files.fingerprint_files(spark, path)}"
    )
