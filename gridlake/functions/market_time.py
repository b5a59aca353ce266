"""Expressions for market time: a fixed UTC+10 offset, stored as TIMESTAMP_NTZ.

Spark's `date_trunc`, `date_format` and `timestampdiff` convert these timestamps through the session
time zone, which shifts any that fall in a daylight-saving gap. The functions here use interval
arithmetic instead, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlake.functions.values import ColumnOrName, as_column

MARKET_OFFSET_HOURS = 10
MARKET_OFFSET_TEXT = f"+{MARKET_OFFSET_HOURS:02d}:00"
MARKET_ZONE = timezone(timedelta(hours=MARKET_OFFSET_HOURS))

# First and last hour of day, inclusive.
HourRange = tuple[int, int]
DAYTIME: HourRange = (10, 15)
EVENING: HourRange = (16, 21)

_ISO_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
)
# A midnight before any valid timestamp, so truncating the elapsed time always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def hours(count: int) -> Column:
    return F.expr(f"INTERVAL '{count:d}' HOUR")


def time_literal(dt: datetime, zone: timezone = MARKET_ZONE) -> Column:
    """Return `dt` as a TIMESTAMP_NTZ literal in `zone`. Naive datetimes are assumed to be in `zone`."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(zone).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def utc_literal(dt: datetime) -> Column:
    return time_literal(dt, UTC)


def parse_interval(text: ColumnOrName) -> Column:
    """Parse a strict ISO 8601 `yyyy-MM-ddTHH:mm:ss` string to market time, or return null if invalid.

    The string may end in `Z` or an offset of up to 18 hours. Without either, market time is assumed.
    """
    text = as_column(text)
    local_time = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    offset = F.substring(text, 20, 6)
    offset_interval = F.when(offset == "Z", hours(0)).otherwise(
        offset.try_cast("interval hour to minute")
    )
    market_time = F.when(offset.isin(MARKET_OFFSET_TEXT, ""), local_time).otherwise(
        local_time + (hours(MARKET_OFFSET_HOURS) - offset_interval)
    )
    return F.when(text.rlike(_ISO_TIME_PATTERN), market_time)


def may_be_within(text: ColumnOrName, start: Column, end: Column) -> Column:
    """Build a coarse filter matching all ISO timestamps from `start` to `end`, in any UTC offset.

    Timestamps just outside the range may also match. Comparing raw strings allows predicate
    pushdown, so a scan can skip entire files of older data.
    """
    first_day = F.date_sub(day_of(start), 2)
    last_day = F.date_add(day_of(end), 2)
    return as_column(text).between(first_day.cast("string"), last_day.cast("string"))


def format_interval(market_time: ColumnOrName) -> Column:
    """Format market time as an ISO 8601 string with its offset; the inverse of `parse_interval`."""
    return F.concat(
        F.translate(_format_timestamp(market_time), " ", "T"), F.lit(MARKET_OFFSET_TEXT)
    )


def date_stamp(time: ColumnOrName) -> Column:
    """Format a timestamp as `yyyyMMdd`."""
    return F.substring(run_stamp(time), 1, 8)


def run_stamp(time: ColumnOrName) -> Column:
    """Format a timestamp as `yyyyMMdd_HHmmss`."""
    return F.translate(_format_timestamp(time), " -:", "_")


def _format_timestamp(time: ColumnOrName) -> Column:
    return F.substring(as_column(time).cast("string"), 1, 19)


def utc_to_market(utc: ColumnOrName) -> Column:
    return as_column(utc) + hours(MARKET_OFFSET_HOURS)


def market_to_utc(market_time: ColumnOrName) -> Column:
    return as_column(market_time) - hours(MARKET_OFFSET_HOURS)


def instant_to_utc(instant: ColumnOrName) -> Column:
    """Convert a time-zone-aware Spark timestamp to a TIMESTAMP_NTZ in UTC."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(instant)
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole hours from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("interval hour").cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    elapsed = (as_column(end) - as_column(start)).cast("interval second")
    return elapsed.cast("decimal(20, 6)").cast("double")


def floor_hour(time: ColumnOrName, every: int = 1) -> Column:
    """Truncate a timestamp to the hour, or to a bucket of `every` hours counted from midnight."""
    origin = F.expr(_ORIGIN)
    elapsed = hours_between(origin, time)
    if every > 1:
        elapsed = elapsed - elapsed % every
    return origin + hours(1) * elapsed


def day_of(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(day_of(time), "month")


def month_number(day: ColumnOrName) -> Column:
    """Return a sequential month index for use in differences and window frames."""
    return F.year(day) * 12 + F.month(day)


def in_hours(time: ColumnOrName, hour_range: HourRange = DAYTIME) -> Column:
    first_hour, last_hour = hour_range
    if not 0 <= first_hour <= last_hour <= 23:
        raise ValueError(f"hours must run forward within 0 to 23, got {hour_range}")
    return F.hour(time).between(first_hour, last_hour)


def is_weekend(time: ColumnOrName) -> Column:
    return F.weekday(day_of(time)) >= 5


def trailing_window(now_utc: ColumnOrName, days: int) -> tuple[Column, Column]:
    """Return the start and end, in market time, of a window of `days` days ending at the last full hour."""
    if days < 1:
        raise ValueError(f"the window must be at least one day long, got {days}")
    end = floor_hour(utc_to_market(now_utc))
    return end - hours(24 * days), end
