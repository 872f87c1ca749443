"""Timestamp and date helpers that use UTC regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    overlay,
    pmod,
    regexp_extract,
    rlike,
    struct,
    timestamp_add,
    to_csv,
    unix_micros,
    unix_seconds,
    when,
)

from fairlot.functions.text import trim_whitespace

_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d)"
    r"(?:[T ](\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?))?"
    r" ?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)
# The common, fully specified format, which Spark can cast directly.
_FULL_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?[+-]\d\d:\d\d\z"
_SECONDS_PER_DAY = 86_400


def parse_instant(text: str) -> Column:
    """Parse an ISO date with optional time and offset (default UTC) into a timestamp, or null if invalid."""
    day, time, offset = (
        regexp_extract(trim_whitespace(text), _ISO_TIMESTAMP_PATTERN, group)
        for group in (1, 2, 3)
    )
    normalized = concat(
        day, overlay(lit("T00:00:00"), time, 2), overlay(lit("Z"), offset, 1)
    )
    fast_path = when(rlike(text, lit(_FULL_TIMESTAMP_PATTERN)), col(text))
    return fast_path.when(day != "", normalized).try_cast("timestamp_ltz")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as ISO 8601 in UTC, e.g. ``2026-08-03T09:05:00.000000+00:00``."""
    micros_of_day = pmod(unix_micros(timestamp), lit(_SECONDS_PER_DAY * 1_000_000))
    utc_ntz = timestamp_add(
        "MICROSECOND", micros_of_day, utc_date(timestamp).cast("timestamp_ntz")
    )
    formatted = to_csv(
        struct(utc_ntz), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"}
    )
    return when(timestamp.isNotNull(), formatted)


def to_utc_or_now(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` to UTC, defaulting to the current time. Naive datetimes are assumed to be UTC."""
    if dt is None:
        return datetime.now(UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)
