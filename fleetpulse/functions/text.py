"""Display formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def km_label(km: Column) -> Column:
    """Kilometres as a two-decimal label such as ``12.34 km``; null counts as 0.

    The decimal cast rounds half up and prints no thousands separators.
    """
    amount = F.coalesce(km, F.lit(0.0)).cast("decimal(38,2)").cast("string")
    return F.concat(amount, F.lit(" km"))


def utc_text(ts: Column) -> Column:
    """A timestamp written as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), DISPLAY_TIMESTAMP_FORMAT)
