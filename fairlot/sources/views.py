"""Catalog views that expose a table's current files to SQL readers.

A view lasts as long as the catalog does: for the lifetime of the application, or permanently with a metastore.
"""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# View property that stores the path of the underlying table.
_TABLE_PATH_PROPERTY = "fairlot.table"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def build_select_sql(
    schema: StructType, path: str | None = None, existing_columns: Sequence[str] = ()
) -> str:
    """Build a query that casts the Parquet data at ``path`` to ``schema``, or returns no rows if there is no path.

    Columns missing from ``existing_columns`` are null.
    """

    def cast_column(name: str) -> str:
        value = _quote_identifier(name) if name in existing_columns else "NULL"
        return f"CAST({value} AS {schema[name].dataType.simpleString()}) AS {_quote_identifier(name)}"

    columns = ", ".join(map(cast_column, schema.names))
    return (
        f"SELECT {columns} FROM parquet.{_quote_identifier(path)}"
        if path
        else f"SELECT {columns} WHERE false"
    )


def get_view_table_path(spark: SparkSession, name: str) -> str | None:
    """Return the table path behind view ``name``: None if the name is unused, or "" if an unrelated object has it."""
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
        raise ValueError(
            f"{name!r} is no SQL name; use letters, digits and underscores"
        )
    if not spark.catalog.tableExists(name):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
        _TABLE_PATH_PROPERTY, ""
    )


def show(spark: SparkSession, name: str, table_path: str, query: str) -> None:
    """Create or update view ``name`` as ``query`` over ``table_path``. Only views created here are ever altered."""
    current_path = get_view_table_path(spark, name)
    if current_path == "":
        raise ValueError(f"the name {name} belongs to another table or view")
    properties = f"TBLPROPERTIES ('{_TABLE_PATH_PROPERTY}' = {table_path!r})"
    # Replacing a view drops it first. ALTER VIEW keeps it available to concurrent readers.
    spark.sql(
        f"ALTER VIEW {name} AS {query}"
        if current_path
        else f"CREATE VIEW {name} {properties} AS {query}"
    )
    if current_path and current_path != table_path:
        spark.sql(f"ALTER VIEW {name} SET {properties}")
