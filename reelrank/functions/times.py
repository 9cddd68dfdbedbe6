"""UTC timestamps stored as ``TIMESTAMP_NTZ``. Nothing here depends on the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.text import is_full_match

EPOCH = datetime(1970, 1, 1)

# 9999-12-31 23:59:59 in epoch seconds. Greater values are usually milliseconds sent by mistake.
MAX_EPOCH_SECONDS = 253_402_300_799

# Matches the "yyyy-MM-dd HH:mm:ss" format.
TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. A naive datetime is assumed to be in UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal in UTC."""
    return F.lit(as_utc(timestamp).replace(tzinfo=None).isoformat(" ")).cast(
        "timestamp_ntz"
    )


def is_valid_epoch_seconds(seconds: Column) -> Column:
    """Check whether a number is within the supported range of epoch seconds."""
    return seconds.between(0, MAX_EPOCH_SECONDS)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null if out of range."""
    timestamp = F.timestamp_add("SECOND", seconds, timestamp_literal(EPOCH))
    return F.when(is_valid_epoch_seconds(seconds), timestamp)


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a UTC timestamp to epoch seconds, rounding down."""
    microseconds = F.timestamp_diff("MICROSECOND", timestamp_literal(EPOCH), timestamp)
    return F.floor(microseconds.cast("decimal(20)") / 1_000_000).cast("bigint")


def format_month(timestamp: Column) -> Column:
    """Format as ``yyyy-MM``. Avoids ``date_format``, which depends on the session time zone."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def parse_timestamp(text: Column) -> Column:
    """Parse :func:`format_timestamp` output. Other formats and invalid dates yield null."""
    return F.when(is_full_match(text, TIME_PATTERN), text.try_cast("timestamp_ntz"))
