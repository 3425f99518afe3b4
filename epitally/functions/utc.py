"""UTC calendar arithmetic, computed on epoch seconds to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Sentinel earlier than any real timestamp, used as the progress of a job that has not started.
EARLIEST_MICROS = -(2**55)

# Window lengths of the analyses. Windows are aligned to 1970-01-01, so weeks start on Thursday.
WEEK_DAYS = 7
PERIOD_DAYS = 30


def day_of(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(day_of(timestamp), "month")


def window_start(timestamp: Column | str, days: int) -> Column:
    """Return the start of the epoch-aligned window of ``days`` days containing a timestamp."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(days * SECONDS_PER_DAY)))


def week_start(timestamp: Column | str) -> Column:
    """Return the start of the 7-day window containing a timestamp."""
    return window_start(timestamp, WEEK_DAYS)


def week_of(timestamp: Column | str) -> Column:
    """Return the start of the 7-day window containing a timestamp, as a date."""
    return day_of(week_start(timestamp))


def plus_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def plus_days(timestamp: Column | str, days: Column | int) -> Column:
    """Add days of exactly 24 hours to a timestamp."""
    return plus_seconds(timestamp, days * SECONDS_PER_DAY)


def time_text(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ``."""
    return concat(replace(time_text(timestamp), lit(" "), lit("T")), lit("Z"))
