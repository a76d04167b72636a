"""Time buckets computed on epoch seconds.

Buckets are ``[start, start + width)`` aligned to UTC. Working on epoch seconds
keeps them independent of the session time zone and keeps bucketing pure
integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
TEN_MINUTES = 600
HOUR = 3600
DAY = 86400


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def bucket_start_seconds(ts: Column, width_seconds: int) -> Column:
    """Epoch second at which the bucket holding ``ts`` starts."""
    seconds = F.unix_seconds(ts)
    return seconds - F.pmod(seconds, F.lit(width_seconds))


def bucket_start(ts: Column, width_seconds: int) -> Column:
    return F.timestamp_seconds(bucket_start_seconds(ts, width_seconds))
