"""Balloon flights: a probe's readings between long silences, and the drop-outs within them.

Flights are numbered in two steps, so no task needs all readings of a probe: first within
each probe and hour, then over the few parts of flights that those hours hold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.buckets import HOUR
from fleetpulse.operators.normalize import PROBE_ORDER

PART = ["device_id", "_hour", "_part"]


def _silence() -> Column:
    return F.unix_seconds("ts") - F.unix_seconds("prev_ts")


def _in_parts(legged: DataFrame, max_silence: int) -> DataFrame:
    """Marks launches and numbers the flights within each probe's hour; 0 goes on from the hour before."""
    # A row equal to a launch row comes after it.
    in_hour = Window.partitionBy("device_id", "_hour").orderBy(*PROBE_ORDER, F.desc("_launch")).rowsBetween(Window.unboundedPreceding, 0)
    return (legged.withColumns({"_hour": F.floor(F.unix_seconds("ts") / F.lit(HOUR)),
                                "_launch": F.coalesce(_silence() > F.lit(max_silence), F.lit(True))})
            .withColumn("_part", F.sum(F.col("_launch").cast("int")).over(in_hour)))


def _with_flight(parts: DataFrame) -> DataFrame:
    """Adds ``_flight``, the number of launches up to each part, to one row per part."""
    so_far = Window.partitionBy("device_id").orderBy("_hour", "_part").rowsBetween(Window.unboundedPreceding, 0)
    return parts.withColumn("_flight", F.sum((F.col("_part") > 0).cast("int")).over(so_far))


def flight_summary(legged: DataFrame, max_silence: int) -> DataFrame:
    """One row per flight; ``legged`` has each reading's ``leg_m`` and ``prev_ts``."""
    second = F.col("_launch") | (F.col("ts") != F.col("prev_ts"))
    parts = _in_parts(legged, max_silence).groupBy(*PART).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.max("height").alias("height"), F.max("wind_speed").alias("wind"),
        F.sum(F.when(F.col("_launch"), 0.0).otherwise(F.coalesce("leg_m", F.lit(0.0)))).alias("metres"),
        F.sum(second.cast("bigint")).alias("seconds"), F.count("*").alias("n"))
    flights = _with_flight(parts).groupBy("device_id", "_flight").agg(
        F.min("first").alias("launch_time"), F.max("last").alias("last_time"), F.max("height").alias("burst_height"),
        F.max("wind").alias("max_wind_speed"), F.sum("metres").alias("distance_travelled"),
        F.sum("seconds").alias("_seconds"), F.sum("n").alias("readings"))
    missing = F.unix_seconds("last_time") - F.unix_seconds("launch_time") + F.lit(1) - F.col("_seconds")
    return flights.select("device_id", "launch_time", "last_time", "burst_height", "max_wind_speed", "distance_travelled",
                          missing.alias("missing_seconds"), "readings")


def outages(legged: DataFrame, max_silence: int) -> DataFrame:
    """One row per pair of successive readings of a flight that are more than a second apart."""
    parted = _in_parts(legged, max_silence)
    numbered = _with_flight(parted.groupBy(*PART).agg(F.min("ts").alias("_first")))
    launch = F.min("_first").over(Window.partitionBy("device_id", "_flight"))
    launches = numbered.select(*PART, launch.alias("launch_time"))
    return parted.where(~F.col("_launch") & (_silence() > 1)).join(launches, PART).select(
        "device_id", "launch_time", F.col("prev_ts").alias("lost_at"), F.col("ts").alias("regained_at"),
        (_silence() - 1).alias("missing_seconds"), F.col("leg_m").alias("bridged_distance"))


def vertical_profile(legged: DataFrame, max_silence: int, layer: int) -> DataFrame:
    """Mean measures of every flight per height layer of ``layer`` metres, apart for ascent and descent.

    The burst, the earliest reading of a flight's greatest height, comes from the highest reading of
    each part of the flight, so no task needs all readings of a probe.
    """
    parted = _in_parts(legged, max_silence)
    highest = F.max(F.when(F.col("height").isNotNull(), F.struct("height", (-F.unix_seconds("ts")).alias("minus_ts"))))
    numbered = _with_flight(parted.groupBy(*PART).agg(F.min("ts").alias("_first"), highest.alias("_highest")))
    flight = Window.partitionBy("device_id", "_flight")
    flights = numbered.select(*PART, F.min("_first").over(flight).alias("launch_time"), F.max("_highest").over(flight).alias("_burst"))
    phase = F.when(F.unix_seconds("ts") <= -F.col("_burst.minus_ts"), "ascent").otherwise("descent")
    base = (F.floor(F.col("height") / F.lit(layer)) * F.lit(layer)).cast("bigint")
    return (parted.where("height is not null").join(flights, PART)
            .groupBy("device_id", "launch_time", phase.alias("phase"), base.alias("layer_base"))
            .agg(F.count("*").alias("readings"), F.avg("temperature").alias("avg_temperature"),
                 F.avg("air_pressure").alias("avg_pressure"), F.avg("wind_speed").alias("avg_wind_speed")))
