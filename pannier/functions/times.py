"""Arithmetic on wall-clock timestamps (``TIMESTAMP_NTZ``) that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` first convert to an instant, which shifts timestamps that fall in
a daylight saving time (DST) gap in the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, hour, lit, make_dt_interval, trunc

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1)


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return call_function(
        "div", _to_column(end) - _to_column(start), lit(timedelta(microseconds=1))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the number of whole ``width`` intervals from the epoch to ``timestamp``; monotonically non-decreasing."""
    return call_function(
        "div", _to_column(timestamp) - timestamp_ntz_lit(EPOCH), lit(width)
    )


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp``."""
    return _to_column(timestamp).cast("date")


def midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of ``date``."""
    return date_of(date).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return midnight(timestamp) + make_dt_interval(hours=hour(timestamp))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return trunc(date_of(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return trunc(date_of(timestamp), "month")
