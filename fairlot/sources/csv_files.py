"""Read and write crawler and spreadsheet CSV: UTF-8 with a header, doubled quotes and multiline quoted fields.

Spark's built-in reader processes each multiline file in a single task. This module reads files of any size as
splittable text and reassembles lines into records by tracking quote state across splits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    col,
    collect_list,
    expr,
    from_csv,
    lead,
    lower,
    max_by,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fairlot.operators.frames import conform_to_schema
from fairlot.operators.keys import join_lookup
from fairlot.operators.ordering import file_position_columns, with_running_sums
from fairlot.sources import files
from fairlot.workspace import materialize

# No valid listing is this large. Exceeding it indicates an unclosed quote, which would consume the rest of the file.
MAX_RECORD_BYTES = 64 << 20

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# As in Spark's parser, only a leading quote starts a quoted field, and any text between the closing quote and the
# next comma is part of the field.
_QUOTED_TAIL_PATTERN = r'(?:[^"]++|"")*+"[^,]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TAIL_PATTERN}|(?!")[^,]*+)'
_SPLIT_KEY = ["_file", "_split"]


def read_csv(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read the CSV files at ``path`` with all columns as strings. Row order is not guaranteed.

    If ``numbered`` is set and ``line_no`` is missing, records are numbered from 1 by file name and position. Supports
    LF and CRLF, skips blank lines, and treats quotes inside unquoted fields (e.g. ``5" wide``) as literals. Raises
    ``ValueError`` if the headers differ or a record exceeds ``MAX_RECORD_BYTES``.
    """
    files.require_exists(spark, path)
    header = (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
        .csv(path)
        .columns
    )
    lines = spark.read.schema("_line string").text(path, lineSep="\n")
    # Exclude partition columns, which Spark appends after the data columns.
    column_names = [
        name.strip("\ufeff\r")
        for name in header[: len(header) - len(lines.columns) + 1]
    ]
    line_no_columns = (
        ["line_no"]
        if numbered and "line_no" not in (*column_names, *lines.columns)
        else []
    )
    lines = lines.select(
        col("_line").alias("value"), struct(*lines.columns[1:]).alias("folders")
    )
    records = _parse_records_across_splits(
        lines.withColumns(file_position_columns()), max(len(column_names), 1), path
    )
    return records.select(
        *(col(f"fields.c{i}").alias(name) for i, name in enumerate(column_names)),
        "folders.*",
        *line_no_columns,
    )


def _parse_fields(record: Column, count: int) -> Column:
    return from_csv(
        regexp_replace(record, r"\r\z", ""),
        ", ".join(f"c{i} string" for i in range(count)),
        _CSV_OPTIONS,
    )


def _concat_lines(order_by: str) -> list[Column]:
    value = array_join(
        sort_array(collect_list(struct(order_by, "value")))["value"], "\n"
    )
    return [value.alias("value"), any_value("folders").alias("folders")]


def _ends_in_quotes(first_field_pattern: str) -> Column:
    return (
        ~col("value").rlike(rf"\A{first_field_pattern}(?:,{_FIELD_PATTERN})*+\z")
    ).cast("int")


def _flag_record_ends(lines: DataFrame) -> DataFrame:
    """Set ``closes`` on lines that end a record, either outside quotes or at EOF with an open quote (``cut_off``).

    ``opens`` marks a line that ends inside quotes when it starts outside them. ``resets`` marks a line whose final
    quote state is the same for either initial state, making earlier lines irrelevant. The quote state is therefore
    the parity of ``opens`` since the last reset, and each split can be aggregated to the same two values without
    knowing its initial state.
    """

    def running_quote_counts(window: WindowSpec) -> dict[str, Column]:
        return {
            "opened": F.sum("opens").over(window),
            "forgotten": F.max("dropped").over(window),
        }

    def count_opens_before_reset(window: WindowSpec) -> Column:
        return when(col("resets"), F.sum("opens").over(window) - col("opens"))

    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("_row")
    file_window = Window.partitionBy("_file").orderBy("_split")
    opens_since_reset = expr("coalesce(opened, 0) - coalesce(forgotten, 0)")
    lines = lines.withColumn("opens", _ends_in_quotes(_FIELD_PATTERN))
    lines = lines.withColumn(
        "resets", col("opens") == _ends_in_quotes(_QUOTED_TAIL_PATTERN)
    )
    lines = lines.withColumn(
        "dropped", count_opens_before_reset(split_window)
    ).withColumns(running_quote_counts(split_window))
    lines = lines.withColumn("last_line", lead("_row").over(split_window).isNull())

    split_aggs = max_by(opens_since_reset, "_row").alias("opens"), F.max(
        "resets"
    ).alias("resets")
    splits = (
        lines.groupBy(_SPLIT_KEY)
        .agg(*split_aggs)
        .withColumn("dropped", count_opens_before_reset(file_window))
    )
    splits = splits.withColumns(
        running_quote_counts(file_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    is_last_split = lead("_split").over(file_window).isNull()
    lines = join_lookup(
        lines,
        splits.select(
            *_SPLIT_KEY,
            opens_since_reset.alias("earlier"),
            is_last_split.alias("last_split"),
        ),
        _SPLIT_KEY,
    )
    in_quotes = (opens_since_reset + expr("if(forgotten IS NULL, earlier, 0)")) % 2 == 1
    is_truncated = in_quotes & col("last_line") & col("last_split")
    return lines.withColumns(
        {"cut_off": is_truncated, "closes": (~in_quotes | is_truncated).cast("int")}
    )


def _record_pieces(lines: DataFrame) -> DataFrame:
    """Concatenate lines into one fragment per record and split, indexed by ``_piece`` within the split."""
    lines = _flag_record_ends(lines).filter(
        r"closes = 0 OR value NOT IN ('', '\r') OR cut_off"
    )
    running_window = (
        Window.partitionBy(_SPLIT_KEY)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lines = lines.withColumn(
        "_piece", F.sum("closes").over(running_window) - col("closes")
    )
    return materialize(
        lines.groupBy(*_SPLIT_KEY, "_piece").agg(
            *_concat_lines("_row"), F.max("closes").alias("closes")
        )
    )


def _parse_records_across_splits(
    lines: DataFrame, n_fields: int, path: str
) -> DataFrame:
    """Return the parsed ``fields``, ``line_no`` and partition columns (``folders``) of each non-header record."""
    fragments = _record_pieces(lines)
    is_header = expr("_split = 0 AND _piece = 0")
    if (
        fragments.filter(is_header)
        .select(_parse_fields(lower("value"), n_fields + 1))
        .distinct()
        .count()
        > 1
    ):
        raise ValueError(f"the files of {path} have different headers")
    fragments = fragments.filter(~is_header)
    split_counts = fragments.groupBy(_SPLIT_KEY).agg(
        F.sum("closes").alias("own"), F.min("_piece").alias("first")
    )
    offsets = with_running_sums(split_counts, [], _SPLIT_KEY, {"seen": "own"})
    fragments = join_lookup(
        fragments,
        offsets.select(*_SPLIT_KEY, expr("seen - own - first + 1 AS shift")),
        _SPLIT_KEY,
    )
    fragments = fragments.withColumn("line_no", expr("_piece + shift"))

    at_split_boundary = expr("_piece = 0 OR closes = 0")
    n_bytes = octet_length("value")
    record_groups = fragments.filter(
        at_split_boundary | (n_bytes > MAX_RECORD_BYTES)
    ).groupBy("_file", "line_no")
    if (
        oversized := record_groups.agg((F.sum(n_bytes + 1) - 1).alias("size"))
        .filter(col("size") > MAX_RECORD_BYTES)
        .first()
    ):
        raise ValueError(
            f"{oversized['_file']} has a record of {oversized.size} bytes; is a quote left open?"
        )
    reassembled_df = (
        fragments.filter(at_split_boundary)
        .groupBy("line_no")
        .agg(*_concat_lines("_split"))
    )
    records = (
        fragments.filter(~at_split_boundary)
        .select(reassembled_df.columns)
        .union(reassembled_df)
    )
    return records.select(
        "line_no", "folders", _parse_fields(col("value"), n_fields).alias("fields")
    )


def append_csv(rows: DataFrame, folder: str, schema: StructType) -> None:
    """Append ``rows`` to a CSV folder in ``schema`` column order, creating the folder if needed."""
    conform_to_schema(rows, schema).write.options(**_CSV_OPTIONS, emptyValue="").mode(
        "append"
    ).csv(folder)


def export_csv(
    rows: DataFrame,
    folder: str,
    number: int | None = None,
    split_by: Sequence[str] = (),
) -> str:
    """Export ``rows`` to ``folder`` under sequence ``number`` (default: the next one) and return the path.

    The write is atomic and skips an existing export, so retries are idempotent for jobs that derive ``number``
    from their input. Output file names sort in DataFrame partition order.
    """
    spark = rows.sparkSession
    writer = rows.write.options(**_CSV_OPTIONS, emptyValue="").partitionBy(*split_by)
    path = files.get_sequence_path(
        folder,
        files.get_max_sequence_number(spark, folder) + 1 if number is None else number,
    )
    files.create_if_absent(spark, path, writer.csv)
    return path
