"""Profiles of the readings: descriptive statistics, column counts, devices, ties, recency."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.buckets import HOUR
from fleetpulse.operators.normalize import READING_ORDER

QUARTILES = [0.25, 0.5, 0.75]

# Percentages asked of the approximate sketch, from 0 to 1.
GRID = 128


def temperature_describe(valid: DataFrame, exact: bool = True, accuracy: int = 1000) -> DataFrame:
    """Per device: count, mean, sample deviation, min, quartiles and max of its temperatures.

    Exact quartiles interpolate linearly at rank ``(n - 1) q``; Spark's exact
    percentile keeps one counter per distinct value, so an integer sensor with
    a few dozen distinct values stays small however many readings a device has.
    ``exact=False`` uses one ``percentile_approx`` sketch per device (rank error
    at most ``n / accuracy``) for measures with many distinct values; each
    quartile is a value present in the data.
    """
    t = F.col("temperature").cast("double")
    if exact:
        quartiles = F.percentile(t, QUARTILES)
    else:
        quartiles = F.percentile_approx(t, [k / GRID for k in range(GRID + 1)], accuracy)
    stats = (valid
             .groupBy("device_id")
             .agg(F.count("temperature").alias("count"),
                  F.avg(t).alias("mean"),
                  F.stddev_samp(t).alias("std"),
                  F.min(t).alias("min"),
                  quartiles.alias("_q"),
                  F.max(t).alias("max")))
    if exact:
        picked = [F.col("_q")[i] for i in range(len(QUARTILES))]
    else:
        picked = [_nearest_rank(F.col("_q"), F.col("count"), q) for q in QUARTILES]
    return stats.select("device_id", "count", "mean", "std", "min",
                        *[c.alias(n) for c, n in zip(picked, ("p25", "p50", "p75"))], "max")


def _nearest_rank(sketch_values, n, q: float):
    """The sketch value whose rank is nearest ``(n - 1) q``.

    The sketch answers percentage ``p`` with the value at rank ``ceil(p n) - 1``, so rank r is
    aimed at with ``(r + 0.5) / n``. The grid adds at most ``n / 256`` ranks, none up to 128
    readings, to the sketch's ``n / accuracy``.
    """
    rank = F.floor((n - F.lit(1)) * F.lit(q) + F.lit(0.5))
    return F.when(n > 0, F.element_at(sketch_values, F.round((rank + F.lit(0.5)) / n * F.lit(GRID)).cast("int") + F.lit(1)))


def table_profile(readings_with_location: DataFrame) -> DataFrame:
    """Rows and non-null values per column of the typed readings plus the stored location."""
    columns = ["device_id", "ts", "temperature", "location", "latitude", "longitude"]
    counts = readings_with_location.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(c).alias(c) for c in columns])
    return (counts
            .unpivot(["row_count"], columns, "column_name", "non_null_count")
            .select("column_name", "non_null_count", "row_count"))


def distinct_devices(raw: DataFrame) -> DataFrame:
    """Distinct non-null device ids, compared exactly as stored."""
    return raw.select("device_id").where(F.col("device_id").isNotNull()).distinct()


def repeated_seconds(valid: DataFrame) -> DataFrame:
    """Device seconds holding two or more valid readings, with their number."""
    return (valid
            .groupBy("device_id", "ts")
            .agg(F.count(F.lit(1)).alias("readings"))
            .where(F.col("readings") > 1))


def last_reading(valid: DataFrame, order: list[str] = READING_ORDER) -> DataFrame:
    """Each device's last valid reading in ``order`` (nulls lowest), one row per device.

    ``max`` of a struct compares field by field, so this is a partial-plus-final
    aggregate: every task keeps one candidate per device before the shuffle.
    """
    payload = [c for c in valid.columns if c != "device_id"]
    fields = order + [c for c in payload if c not in order]
    return (valid
            .groupBy("device_id")
            .agg(F.max(F.struct(*fields)).alias("_last"))
            .select("device_id", *[F.col("_last")[c].alias(c) for c in payload]))


def recent_readings(valid: DataFrame, as_of=None, minutes: int = 5) -> DataFrame:
    """Valid readings with ``ts > as_of - minutes`` (strict), no upper bound.

    ``as_of`` defaults to the latest valid ``ts``, evaluated once as a scalar
    subquery rather than collected to the driver; ``"now"`` means the current
    time, for live dashboards.
    """
    if as_of is None:
        reference = valid.agg(F.max("ts")).scalar()
    elif isinstance(as_of, str) and as_of == "now":
        reference = F.current_timestamp()
    else:
        reference = F.lit(as_of).cast("timestamp")
    return valid.where(F.col("ts") > reference - F.expr(f"INTERVAL {int(minutes)} MINUTES"))


def temperature_series(readings: DataFrame) -> DataFrame:
    """Mean temperature per device and second."""
    return (readings
            .groupBy("device_id", "ts")
            .agg(F.avg(F.col("temperature").cast("double")).alias("temperature")))


def start_of_hour(column: str = "ts"):
    return F.timestamp_seconds(F.floor(F.unix_seconds(column) / F.lit(HOUR)) * F.lit(HOUR))


def utc_day(column: str = "ts"):
    return F.date_add(F.lit(datetime.date(1970, 1, 1)), F.floor(F.unix_seconds(column) / F.lit(86400)).cast("int"))


def hour_tails(valid: DataFrame) -> DataFrame:
    """Per device and hour, the last valid reading in order (ts, latitude, longitude, temperature)."""
    fields = ["ts", "latitude", "longitude", "temperature"]
    return (valid.groupBy("device_id", start_of_hour().alias("hour")).agg(F.max(F.struct(*fields)).alias("_last"))
            .select("device_id", "hour", "_last.ts", "_last.temperature", "_last.latitude", "_last.longitude"))
