"""Arithmetic, parsing and formatting for ``TIMESTAMP_NTZ`` columns.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps that fall into a daylight-saving gap. These expressions give the same result in every time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def micros_between(start: Column, end: Column) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    interval = end - start
    seconds = interval.cast("bigint")
    fraction = interval - F.expr("INTERVAL 1 SECOND") * seconds
    return seconds * SECOND_MICROS + (fraction * SECOND_MICROS).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of seconds from ``start`` to ``end``, including fractional seconds."""
    return micros_between(start, end) / SECOND_MICROS


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    return micros_between(F.expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp)


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add a signed number of seconds to a timestamp."""
    return timestamp + F.expr("INTERVAL 1 SECOND") * seconds


def time_literal(text: str | None) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal from a string."""
    return F.lit(text).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse a string strictly as ``TIME_FORMAT``, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``TIME_FORMAT``, dropping fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_current_time() -> Column:
    """Format the current timestamp as ``TIME_FORMAT``. The value is constant within a query or micro-batch."""
    return F.date_format(F.current_timestamp(), TIME_FORMAT)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return add_seconds(
        F.to_date(timestamp).cast("timestamp_ntz"), F.hour(timestamp) * 3600
    )


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(F.to_date(timestamp), "month")
