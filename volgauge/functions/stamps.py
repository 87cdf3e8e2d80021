"""Timezone-naive timestamp helpers.

Bar timestamps are in exchange-local time (``TIMESTAMP_NTZ``). Functions such as ``date_trunc`` convert these
values through the session time zone, where a DST transition can shift them, so this module avoids them.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from volgauge.functions.numbers import as_column

TimestampLike = str | dt.date | dt.datetime

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]\d{2}:\d{2}:\d{2}"
_FLEXIBLE_TIME_PATTERN = r"[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?"
_UTC_OFFSET_PATTERN = r"Z|[+-]\d{2}:\d{2}"


def as_datetime(value: TimestampLike) -> dt.datetime:
    """Convert a cutoff to a naive datetime. A date without a time maps to midnight."""
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)


def timestamp_literal(value: TimestampLike) -> Column:
    """Convert a cutoff to a ``TIMESTAMP_NTZ`` literal for comparison with bar dates."""
    return F.lit(as_datetime(value).isoformat()).cast(TimestampNTZType())


def parse_stamp(text: Column | str, any_precision: bool = False) -> Column:
    """Parse an ISO timestamp, dropping any UTC offset without converting. Return null if it is unparseable.

    The time part must be ``HH:MM:SS``; ``any_precision`` also accepts ``HH:MM`` and fractional seconds.
    """
    time_pattern = _FLEXIBLE_TIME_PATTERN if any_precision else _TIME_PATTERN
    local_part = F.regexp_extract(
        text, rf"\A({_DATE_PATTERN}(?:{time_pattern})?)(?:{_UTC_OFFSET_PATTERN})?\z", 1
    )
    return local_part.try_cast(TimestampNTZType())


def _from_epoch_micros(micros: Column) -> Column:
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr("INTERVAL 1 MICROSECOND") * micros
    )


def nanos_to_micros(nanos: Column | str) -> Column:
    """Floor nanoseconds to microseconds, using decimal arithmetic because a double would lose precision."""
    return F.floor(as_column(nanos).cast("decimal(19)") / 1000).cast("long")


def to_local_time(timestamp: Column | str, zone: str) -> Column:
    """Convert a timezone-aware timestamp to local time in ``zone``."""
    return F.convert_timezone(
        F.lit("UTC"), F.lit(zone), _from_epoch_micros(F.unix_micros(timestamp))
    )


def to_wall_clock_time(
    value: Column | str, source_type: DataType, zone: str = "UTC"
) -> Column:
    """Convert a string, date, epoch nanoseconds or timestamp (localised to ``zone``) to ``TIMESTAMP_NTZ``."""
    if isinstance(source_type, StringType):
        return parse_stamp(value, any_precision=True)
    if isinstance(source_type, TimestampType):
        return to_local_time(value, zone)
    if isinstance(source_type, LongType):
        return _from_epoch_micros(nanos_to_micros(value))
    return as_column(value).cast(TimestampNTZType())


def period_start(timestamp: Column | str, period: str) -> Column:
    """Return the first day of the ``day``, ``week`` (starting Monday), ``month``, ``quarter`` or ``year``."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"Unknown calendar period: {period}")
    day = as_column(timestamp).cast("date")
    return day if period == "day" else F.trunc(day, period)


def truncate_to_period(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to midnight on the first day of its period."""
    return period_start(timestamp, period).cast(TimestampNTZType())


def interval_start(
    timestamp: Column | str, minutes: int, offset_minutes: int = 0
) -> Column:
    """Return the start of the interval containing ``timestamp``, aligned to midnight plus the offset."""
    if minutes < 1 or (24 * 60) % minutes:
        raise ValueError(f"Intervals of {minutes} minutes do not divide a day")
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    start_minute = minute_of_day - F.pmod(
        minute_of_day - offset_minutes, F.lit(minutes)
    )
    return (
        truncate_to_period(timestamp, "day")
        + F.expr("INTERVAL 1 MINUTE") * start_minute
    )
