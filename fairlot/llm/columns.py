"""Column helpers that isolate an operator's working columns from the caller's columns."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    substring,
    translate,
    unhex,
)


def pack_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all columns of ``rows`` in a ``row`` struct to avoid name collisions, and add ``working_cols``."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_columns(rows: DataFrame, /, **output_cols: Column) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and append ``output_cols``, replacing any with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in output_cols.items()
    }
    return rows.select(*columns.values())


def digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the text, treating null as empty."""
    return sha2(coalesce(text, lit("")), 256)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_trim(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(string.whitespace))


def short_digest(text: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 digest. Collision risk is negligible even for trillions of texts."""
    return substring(unhex(sha2(text, 256)), 1, 16)
