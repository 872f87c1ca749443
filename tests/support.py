"""Helpers for building test inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairlot.queries import sql
from fairlot.schemas import TABLES


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by ``sort_cols`` if given."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def collect_column(df: DataFrame, column: str, *sort_cols: str) -> list:
    """Collect one column's values, sorted by ``sort_cols`` or, by default, by the column itself."""
    return [row[column] for row in records(df, *(sort_cols or [column]))]


def read_stored_table(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_landing_file(
    landing_dir: Path, rows: Iterable[Mapping], schema: StructType
) -> str:
    """Add a Parquet file to ``landing_dir`` with a later mtime than existing files and return the directory path."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    part_no = len(list(landing_dir.iterdir()))
    file = landing_dir / f"part-{part_no:03d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), file)
    os.utime(file, (file.stat().st_atime, file.stat().st_mtime + part_no))
    return str(landing_dir)


def stop(*_, **__):
    """Simulate an interruption when patched in place of a job step."""
    raise InterruptedError


def run_stored_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run a stored SQL statement in DuckDB against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                conn.execute(
                    f"CREATE TABLE {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(sql.build_statement(query_name)).to_arrow_table().to_pylist()


def _values_match(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""
    actual = records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    approx_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float | list)
    }
    columns = sorted(actual[0], key=lambda name: name in approx_cols)

    def sort_key(row: dict) -> list:
        return [(0,) if row[name] is None else (1, row[name]) for name in columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"in the row with {columns[0]} {actual_row[columns[0]]!r}"
