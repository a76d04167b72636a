"""The archive of device readings and what is kept from it, refreshed together from new log rows.

The raw log only grows, repeats retried inserts and has text times, so a report over it reads
everything. Here its readings are kept typed, once each, in one folder per UTC day. Two small
tables go with them: each device's last reading of every hour, and the hourly rollup. A refresh
reads the new log rows, the archived days that they touch and the small tables, but no other day:
the leg into an hour starts at the last reading of the device's hour before, however long ago.
All three tables change in one commit.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.buckets import HOUR
from fleetpulse.operators import movement, rollups
from fleetpulse.operators.normalize import READING_ORDER, normalize_readings, valid_readings
from fleetpulse.operators.profiling import hour_tails, start_of_hour, utc_day
from fleetpulse.operators.sequence import time_chunk
from fleetpulse.operators.touched import recompute_hours, touched_hours
from fleetpulse.plans.etl import HOURLY_TABLE
from fleetpulse.session import new_work_folder
from fleetpulse.sources import versioned
from fleetpulse.sources.tables import read_device_readings
from fleetpulse.sources.versioned import Write

READINGS_TABLE, TAILS_TABLE = "readings", "device_hour_tails"
READING = ["device_id", "ts", "temperature", "latitude", "longitude"]


def distinct_readings(valid: DataFrame) -> DataFrame:
    """Every distinct reading once, with its UTC ``day``; -0.0 becomes 0.0."""
    return _distinct_in_chunks(valid).drop("_chunk")


def _distinct_in_chunks(valid: DataFrame) -> DataFrame:
    """The distinct readings, dealt out by the time chunks that legs are computed in.

    Equal readings are neighbours in a device's order, so the shuffle and sort that legs need find them too.
    """
    plain = valid.withColumns({name: F.col(name) + F.lit(0.0) for name in ("latitude", "longitude")}).select(*READING)
    values = F.struct(*READING_ORDER)
    before = F.lag(values).over(Window.partitionBy("device_id", "_chunk").orderBy(*READING_ORDER))
    return (plain.withColumn("_chunk", time_chunk()).withColumn("_repeated", before.eqNullSafe(values))
            .where(~F.col("_repeated")).select(*READING, utc_day().alias("day"), "_chunk"))


def _days(rows: DataFrame) -> list[datetime.date]:
    return [row.day for row in rows.select("day").distinct().collect()]


def refresh_archive(spark: SparkSession, raw_readings: DataFrame, store: str) -> versioned.Version:
    """Takes new log rows into the archive, the hour tails and the hourly rollup of ``store``.

    The rows may repeat archived ones and may be late by any time. Afterwards the three tables
    equal ones built from all distinct readings at once; without a new reading nothing changes.
    """
    chunked = _distinct_in_chunks(valid_readings(normalize_readings(raw_readings))).persist()
    fresh, kept = chunked.drop("_chunk"), [chunked]

    def change(version: versioned.Version):
        archived = versioned.read(spark, store, READINGS_TABLE, version)
        if archived is None:
            hourly = rollups.hourly_rollup(movement.with_legs(chunked.drop("day")))
            return [Write(READINGS_TABLE, fresh, "ts", split_by="day"), Write(TAILS_TABLE, hour_tails(fresh), "hour"),
                    Write(HOURLY_TABLE, hourly, "hour")], {}
        unseen = fresh.subtract(archived.where(F.col("day").isin(_days(fresh)))).persist()
        kept.append(unseen)
        first = unseen.agg(F.min(F.unix_seconds(start_of_hour()))).first()[0]
        if first is None:
            return None
        since = F.unix_seconds("hour") >= first
        old_tails, new_tails = versioned.read(spark, store, TAILS_TABLE, version), hour_tails(unseen)
        tails = hour_tails(old_tails.where(since).unionByName(new_tails))
        touched = touched_hours(old_tails.where(~since).unionByName(tails), new_tails).persist()
        kept.append(touched)
        last = touched.agg(F.max(F.unix_seconds("hour"))).first()[0]
        days = _days(touched.withColumn("day", utc_day("hour")))
        stored = versioned.read(spark, store, HOURLY_TABLE, version).where(since & (F.unix_seconds("hour") <= last))
        hourly = recompute_hours(stored, archived.where(F.col("day").isin(days)).unionByName(unseen), touched)
        return [Write(READINGS_TABLE, unseen, "ts", adds=True, split_by="day"), Write(TAILS_TABLE, tails, "hour", first),
                Write(HOURLY_TABLE, hourly, "hour", first, last + HOUR)], {}

    try:
        return versioned.update(spark, store, change)
    finally:
        for rows in kept:
            rows.unpersist()


def archived_readings(spark: SparkSession, store: str, first_day=None, last_day=None) -> DataFrame:
    """The archive, or its days from ``first_day`` to ``last_day``; other days are not read."""
    rows = versioned.read(spark, store, READINGS_TABLE)
    rows = rows if first_day is None else rows.where(F.col("day") >= F.lit(first_day).cast("date"))
    return rows if last_day is None else rows.where(F.col("day") <= F.lit(last_day).cast("date"))


def readings_archive(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every distinct reading of the raw log, typed and stored by UTC day."""
    store = store or new_work_folder(spark, "archive")
    refresh_archive(spark, read_device_readings(spark, tables_dir), store)
    return archived_readings(spark, store)


def device_hour_tails(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Each device's last valid reading of every hour, as a refresh of the archive keeps it."""
    store = store or new_work_folder(spark, "archive")
    refresh_archive(spark, read_device_readings(spark, tables_dir), store)
    return versioned.read(spark, store, TAILS_TABLE)
