"""Timestamp formatting for downstream systems, and time bucketing."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr

# Datetime patterns for full timestamps and hour keys.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
HOUR_KEY_FORMAT = "yyyy-MM-dd_HH"

HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a zero-padded string, truncating fractional seconds."""
    return date_format(timestamp, TIME_FORMAT)


def hour_key(timestamp: Column | str) -> Column:
    """Format a timestamp as a zero-padded hour key, such as `2025-03-04_07`."""
    return date_format(timestamp, HOUR_KEY_FORMAT)


def time_bucket(column: str, bucket_seconds: int = HOUR_SECONDS) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return expr(f"floor(unix_seconds({column}) / {bucket_seconds})")
