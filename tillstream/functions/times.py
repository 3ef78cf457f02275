"""Event time parsing, formatting and bucketing in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)

# ISO-8601 UTC with optional fractional seconds, such as 2026-01-05T09:30:00.25Z. Rejects year 0.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?Z\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 UTC timestamp, returning null for other formats or invalid dates."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 UTC with six fractional digits, omitted for whole seconds."""
    return F.replace(
        _format_utc(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"), F.lit(".000000")
    )


def batch_label(timestamp: Column) -> Column:
    """The name of the batch of an instant's UTC minute, such as ``2026-01-05_09-33_batch``."""
    return _format_utc(timestamp, "yyyy-MM-dd_HH-mm'_batch'")


def parse_batch_label(label: Column) -> Column:
    """Parse a :func:`batch_label` into a timestamp, returning null for an invalid label."""
    minute = F.regexp_extract(label, r"\A(\d{4}-\d\d-\d\d_\d\d-\d\d)_batch\z", 1)
    return parse_timestamp(F.regexp_replace(minute, r"_(\d\d)-(\d\d)", "T$1:$2:00Z"))


def time_slot(timestamp: Column, interval: timedelta) -> Column:
    """Return the index of the tumbling window containing a timestamp, from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    interval_micros = F.lit(to_micros(interval)).cast("long")
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, interval_micros), interval_micros
    )


def slot_start(slot: Column, interval: timedelta) -> Column:
    """Return the start timestamp of a window indexed by :func:`time_slot`."""
    return F.timestamp_micros(slot * to_micros(interval))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def weeks_between(start_date: Column, end_date: Column) -> Column:
    """Return the number of whole weeks from ``start_date`` to a later ``end_date``."""
    return (F.datediff(end_date, start_date) / 7).cast("int")


def _format_utc(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp in UTC using ``to_csv``, since ``date_format`` takes no time zone."""
    formatted = F.to_csv(
        F.struct(timestamp), {"timeZone": "UTC", "timestampFormat": pattern}
    )
    return F.when(timestamp.isNotNull(), formatted)
