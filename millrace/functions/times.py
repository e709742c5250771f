"""Column expressions for dates, timestamps and durations.

Timestamps are ``timestamp_ntz`` values in UTC. No expression here depends on the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

from millrace.functions.names import as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)


def _to_naive_utc(dt: datetime) -> datetime:
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def since_epoch(dt: datetime, unit: timedelta = MICROSECOND) -> int:
    """Return the number of whole units since the Unix epoch. A naive ``dt`` is treated as UTC."""
    return (_to_naive_utc(dt) - EPOCH) // unit


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal. ``lit`` would interpret it in the machine's local time zone."""
    return expr(f"TIMESTAMP_NTZ '{_to_naive_utc(dt).isoformat()}'")


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", as_column(end) - as_column(start), lit(unit))


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 string ending in ``Z`` or an offset as a UTC timestamp, returning null if invalid."""
    micros = unix_micros(as_column(text).try_cast("timestamp_ltz"))
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def format_minute(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return substring_index(as_column(timestamp).cast("string"), ":", 2)


def format_month(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring_index(as_column(timestamp).cast("string"), "-", 2)


def format_duration(micros: Column | str) -> Column:
    """Format a duration in microseconds as whole minutes and seconds, such as ``75m 3s``."""
    seconds = call_function("div", as_column(micros), lit(SECOND // MICROSECOND))
    return concat(
        call_function("div", seconds, lit(60)), lit("m "), seconds % 60, lit("s")
    )
