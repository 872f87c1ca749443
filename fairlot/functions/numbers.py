"""Numeric column helpers. Missing values are always null: NaN and infinity become null wherever they could arise."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    nanvl,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    sqrt,
    substring_index,
    translate,
    try_divide,
    when,
)

from fairlot.functions.text import regexp_extract_or_null, trim_whitespace

# Number formats found in ads, tried in order. Each captures the integer part and the fractional part.
_NUMBER_FORMATS = (
    r"(?=.*\.)(?=.*,)\D*+([\d.]+)(?:,([\d.]*))?",  # 1.500,50
    r"(?=[^.]*+(?:\.[^.]{3})++\z)(?!.*,)\D*+([\d.]+)()",  # 2.200.000
    r"(?=.*,[^,]{2}\z)\D*+(\d+)(?:,(\d+))?",  # 1500,50
    r"\D*+(\d+)(?:\.(\d+))?",  # 90.5, and the fallback for any other text containing a digit
)
_NUMBER_PATTERN = rf"(?s)\A(?:{'|'.join(_NUMBER_FORMATS)})?.*"
_DECIMAL_COMMA_REPLACEMENT = "$1$3$5$7,$2$4$6$8"
# Fast paths: nearly all values are a count with a unit or a monetary amount without decimals.
_COUNT_PATTERN = r"\A\d++(?: \p{L}|\z)"
_MONEY_PATTERN = r"\A(?:&plus; )?\$?\d{1,3}(?:\.\d{3})++(?:\n[a-z]++)?\z"

_PLAIN_DECIMAL_PATTERN = r"\A\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"


def finite(value: Column | str) -> Column:
    """Return ``value``, or null if it is NaN or infinite.

    Relies on infinity times 0 being NaN. Unlike a conditional, this form makes Spark evaluate an expensive ``value``
    once, in a separate generated method, which keeps wide projections small enough for the JVM to compile.
    """
    value = col(value) if isinstance(value, str) else value
    return nanvl(value + value * 0.0, lit(None))


def parse_number(text: Column | str) -> Column:
    """Parse a number from ad text such as ``$2.200.000``, ``1.500,50`` or ``90 m² cubie.``, or return null.

    Dots are thousands separators if a comma is also present, or if all groups after the first have three characters.
    Without dots, a comma is a decimal separator only when followed by exactly two characters. Signs are ignored.
    """
    cleaned = replace(trim_whitespace(text), lit("&plus;"))
    cleaned = regexp_replace(cleaned, r"&nbsp;|[$\n\r ]", "")
    # Drop any trailing unit so that the dot in "cubie." is not treated as a separator.
    numeric_text = regexp_extract(cleaned, r"(?s)\d[\d.,]*|.*", 0)
    decimal_comma_text = regexp_replace(
        numeric_text, _NUMBER_PATTERN, _DECIMAL_COMMA_REPLACEMENT
    )
    normalized = (
        when(rlike(text, lit(_COUNT_PATTERN)), substring_index(text, " ", 1))
        .when(rlike(text, lit(_MONEY_PATTERN)), regexp_replace(text, r"\D+", ""))
        .otherwise(translate(decimal_comma_text, ",.", "."))
    )
    return finite(normalized.try_cast("double"))


def parse_decimal(text: Column | str) -> Column:
    """Parse a machine-formatted number such as ``1220.5``, returning null for anything else."""
    return finite(regexp_extract_or_null(text, _PLAIN_DECIMAL_PATTERN).cast("double"))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def improvement_pct(error: Column | str, baseline_error: Column | str) -> Column:
    """Return the percentage reduction from ``baseline_error`` to ``error``, or null if the baseline is 0."""
    return (1 - try_divide(error, baseline_error)) * 100


def root_mean_square(value: Column) -> Column:
    """Return an aggregate expression for the root mean square of ``value``."""
    return sqrt(avg(value * value))
