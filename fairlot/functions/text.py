"""Text helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, regexp_extract

# Characters with the Unicode White_Space property.
WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes plain spaces."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match of ``pattern``, or null if there is no match or the group is empty."""
    return null_if_empty(regexp_extract(text, pattern, group))
