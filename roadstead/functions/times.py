"""Time arithmetic on timezone-naive UTC timestamps (TIMESTAMP_NTZ).

Spark's `date_trunc` and `unix_timestamp` convert through the session time zone, which shifts
timestamps in a daylight-saving gap. These functions are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# A Monday before all real dates, so offsets are never negative and weeks start on Monday.
_EPOCH = "TIMESTAMP_NTZ '0001-01-01'"

_YEAR_PATTERN = r"(?!0000)\d\d\d\d"
_TIME_PATTERN = r"[ T]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7])(?::?[0-5]\d)?|18(?::?00)?)"
_NAIVE_TIMESTAMP_PATTERN = (
    rf"r'^ *{_YEAR_PATTERN}(?:-\d\d(?:-\d\d(?:{_TIME_PATTERN})?)?)? *\z'"
)
_ZONED_TIMESTAMP_PATTERN = (
    rf"r'^ *({_YEAR_PATTERN}-\d\d-\d\d{_TIME_PATTERN})({_OFFSET_PATTERN}) *\z'"
)


def parse_timestamp(text: str) -> Column:
    """Parse `text` as a UTC timestamp, returning null if it is invalid.

    Accepts `yyyy-MM-dd HH:mm:ss` with a space or `T` separator and optional surrounding spaces,
    fractional seconds, and `Z` or an offset. A partial timestamp, such as a date alone, resolves
    to the start of that period.
    """
    # Fast path: nearly all timestamps use the full format, and checking separators beats a regex.
    is_full_format = (
        f"octet_length({text}) = 19 AND {text} >= '1' AND substr({text}, 5, 1) = '-' "
        f"AND substr({text}, 14, 1) = ':' AND substr({text}, 17, 1) = ':' "
        f"AND substr({text}, 19) BETWEEN '0' AND '9'"
    )
    local_ts, offset = (
        f"regexp_extract({text}, {_ZONED_TIMESTAMP_PATTERN}, {group})"
        for group in (1, 2)
    )
    return F.expr(
        f"""CASE WHEN {is_full_format} OR {text} RLIKE {_NAIVE_TIMESTAMP_PATTERN}
                 THEN try_cast({text} AS TIMESTAMP_NTZ)
                 WHEN {text} RLIKE {_ZONED_TIMESTAMP_PATTERN}
                 THEN convert_timezone({offset}, 'UTC', try_cast({local_ts} AS TIMESTAMP_NTZ)) END"""
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a UTC literal column; naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = (timestamp - timestamp.utcoffset()).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def utc_now() -> Column:
    """Return the start time of the current query or micro-batch, in UTC."""
    return F.expr(
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(current_timestamp()) * INTERVAL 1 MICROSECOND"
    )


def _second_index_sql(timestamp: str) -> str:
    return f"bigint(({timestamp}) - {_EPOCH})"


def second_index(timestamp: str) -> Column:
    """Return the number of whole seconds from `_EPOCH` to `timestamp`."""
    return F.expr(_second_index_sql(timestamp))


def period_index(timestamp: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `timestamp`, counted from `_EPOCH`."""
    return F.expr(f"{_second_index_sql(timestamp)} DIV {period_seconds}")


def period_start(index: str | int, period_seconds: int) -> Column:
    """Return the start timestamp of a period, given its index from `period_index`."""
    return F.expr(
        f"{_EPOCH} + CAST(bigint({index}) * {period_seconds} AS INTERVAL SECOND)"
    )


def hour_bucket(timestamp: str) -> Column:
    """Truncate `timestamp` to the hour."""
    return period_start(f"{_second_index_sql(timestamp)} DIV {HOUR}", HOUR)


def ceil_to_hour(timestamp: str) -> Column:
    """Return the first hour boundary at or after `timestamp`."""
    return hour_bucket(f"{timestamp} + INTERVAL '59:59.999999' MINUTE TO SECOND")


def elapsed_hours(start: str, end: str) -> Column:
    """Return the hours from `start` to `end`, after truncating both to whole seconds."""
    return F.expr(f"({_second_index_sql(end)} - {_second_index_sql(start)}) / {HOUR}")


def exact_elapsed_hours(start: str, end: str) -> Column:
    """Return the hours from `start` to `end`, including fractional seconds."""
    return F.expr(f"double(CAST(({end}) - ({start}) AS DECIMAL(18, 6))) / {HOUR}")
