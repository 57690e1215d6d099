"""UTC date and time functions for `timestamp_ntz` columns.

None of them converts to a time-zone-aware timestamp, so the session time zone has no effect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, try_add, try_multiply, unix_date

from solvelake.functions.text import as_column

SECONDS_PER_DAY = 86_400
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_date(moment: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return as_column(moment).cast("date")


def utc_hour(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return utc_date(moment).cast("timestamp_ntz") + hour(moment) * expr(
        "INTERVAL '1' HOUR"
    )


def midnight_epoch(day: Column | str) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(day).cast("bigint") * SECONDS_PER_DAY


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_seconds(moment: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, with microsecond precision."""
    return seconds_between(expr(_EPOCH), moment)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, returning null on overflow."""
    return try_add(
        expr(_EPOCH), try_multiply(expr("INTERVAL '1' SECOND"), as_column(seconds))
    )
