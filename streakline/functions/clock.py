"""Timestamp arithmetic that is independent of the session time zone.

Trip times are local timestamps without a time zone. Spark's ``date_trunc``, ``date_format`` and
``timestamp_diff`` convert such values through the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These functions use intervals and epoch milliseconds instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from streakline.functions.columns import ColumnOrName, as_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

EPOCH = datetime(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)
_MICROSECOND = timedelta(microseconds=1)


def to_millis(duration: timedelta) -> int:
    """Convert a ``timedelta`` to whole milliseconds."""
    return duration // MILLISECOND


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; ``F.lit`` would apply the local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Convert a ``timedelta`` to an interval literal."""
    return F.expr(f"INTERVAL {duration // _MICROSECOND} MICROSECONDS")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def ms_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in whole milliseconds."""
    return _integer_divide(as_column(end) - as_column(start), interval(MILLISECOND))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (
        _integer_divide(as_column(end) - as_column(start), interval(_MICROSECOND)) / 1e6
    )


def epoch_ms(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    # Division truncates towards zero. Measure from year 1 so pre-epoch timestamps also round down.
    return ms_between(timestamp_literal(datetime.min), timestamp) - to_millis(
        EPOCH - datetime.min
    )


def from_epoch_ms(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz``."""
    return timestamp_literal(EPOCH) + as_column(ms) * interval(MILLISECOND)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_literal(EPOCH) + F.unix_micros(timestamp) * interval(_MICROSECOND)


def truncate_to_ms(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return from_epoch_ms(epoch_ms(timestamp))


def period_start(ms: ColumnOrName, period_ms: int | Column) -> Column:
    """Round ``ms`` down to the start of its period of ``period_ms`` milliseconds."""
    return as_column(ms) - F.pmod(ms, F.lit(period_ms))


def period_index(ms: ColumnOrName, period_ms: int) -> Column:
    """Return the index of the period containing ``ms``, where period 0 starts at the epoch."""
    return _integer_divide(period_start(ms, period_ms), F.lit(period_ms))


def to_minutes(ms: ColumnOrName) -> Column:
    """Convert a duration in milliseconds to fractional minutes."""
    return as_column(ms) / MINUTE_MS


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of the timestamp."""
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    date = date_of(timestamp)
    return F.date_sub(date, F.weekday(date))


def hour_of_week(timestamp: ColumnOrName) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(date_of(timestamp)) * HOURS_PER_DAY + F.hour(timestamp)


def to_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, plus ``.SSS`` if it has fractional seconds."""
    text = as_column(timestamp).cast("string")
    return F.when(
        text.contains("."), F.rpad(text, F.instr(text, ".") + 3, "0")
    ).otherwise(text)


def to_ms_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    text = to_text(timestamp)
    return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".000")))


def to_iso_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSS``."""
    parts = F.split(as_column(timestamp).cast("string"), "[ .]")
    fraction = F.rpad(F.coalesce(F.get(parts, 2), F.lit("")), 6, "0")
    return F.concat(parts[0], F.lit("T"), parts[1], F.lit("."), fraction)
