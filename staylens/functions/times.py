"""Helpers for timestamps, UTC dates and epoch-aligned time buckets.

All calculations use microseconds since the Unix epoch, so results are independent of the session
time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)

# A new stream's watermark starts at the epoch, so timestamps at or before it count as late in the first micro-batch.
AFTER_FIRST_WATERMARK = EPOCH + timedelta(seconds=1)

# JSON writer options that format timestamps as ISO strings in UTC, without a zone suffix.
ISO_TEXT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return F.timestamp_micros(F.lit(micros(as_utc(dt) - EPOCH)))


def iso_time(text: Column) -> Column:
    """Parse an ISO date with an optional time and UTC offset into a timestamp; null if invalid.

    Spark's own cast is too lenient for dirty data: it accepts ``2025``, ``2025-06`` and padded text.
    """
    length = F.octet_length(text)
    offset = F.substring(text, -6, 6)
    has_offset = (length > 10) & (offset.startswith("+") | offset.startswith("-"))
    local_time = (
        F.when(length == 10, F.concat(text, F.lit("T00:00:00")))
        .when(has_offset, F.substring(text, 1, length - 6))
        .otherwise(F.substring_index(text, "Z", 1))
    )
    # The cast only supports offsets of up to 18 hours, so subtract the offset separately.
    offset_minutes = F.when(
        has_offset, offset.try_cast("interval hour to minute").cast("long")
    ).otherwise(0)
    local_as_utc = F.concat(local_time, F.lit("Z")).try_cast("timestamp")
    timestamp = F.timestamp_micros(
        F.unix_micros(local_as_utc) - offset_minutes * micros(timedelta(minutes=1))
    )
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}?)?\z"),
        timestamp,
    )


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing the timestamp, counted from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), micros(bucket_size))


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return F.timestamp_micros(bucket_index.cast("long") * micros(bucket_size))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(offset))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` floored to whole days, e.g. -12 hours gives -1."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), micros(DAY))
