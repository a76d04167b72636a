"""Jobs that store results: the incremental hourly ETL, the raw-layout round trip and the probe rollup store.

Rollup tables replace a time range in one commit (see ``sources.versioned``); both probe
tables and their progress marker change together. A re-run over the same input changes nothing.
Tables live under the folder a caller names, by default a new folder under
the session's checkpoint root.
"""

import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.buckets import HOUR, TEN_MINUTES
from fleetpulse.operators import movement, rollups, targets
from fleetpulse.operators.normalize import (
    PROBE_ORDER,
    READING_ORDER,
    normalize_probes,
    normalize_readings,
    split_probes,
    split_readings,
    valid_readings,
)
from fleetpulse.operators.profiling import last_reading
from fleetpulse.schemas import DEVICE_READINGS_RAW, HOURLY_AGGREGATES_COLUMNS, PROBE_ROLLUP_COLUMNS
from fleetpulse.session import new_work_folder
from fleetpulse.sources import jdbc, partitioned, raw_layout, versioned
from fleetpulse.sources.tables import read_aggregated_data, read_device_readings, read_probe_readings

HOURLY_ROLLUP = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("max_temperature", T.DoubleType()),
    T.StructField("data_points", T.LongType()),
    T.StructField("distance", T.DoubleType()),
])
#: The hourly rollup's table in a store.
HOURLY_TABLE = "hourly_aggregates"


def epoch_seconds(value) -> int | None:
    """A time parameter as epoch seconds: an int, a datetime or ISO text (naive means UTC)."""
    if value is None or isinstance(value, int):
        return value
    if not isinstance(value, datetime.datetime):
        value = datetime.datetime.fromisoformat(str(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=datetime.timezone.utc)
    return int(value.timestamp())


def _max_seconds(df: DataFrame, column: str) -> int | None:
    """Latest value of a timestamp column as epoch seconds (one row to the driver)."""
    return df.agg(F.max(F.unix_seconds(column))).first()[0]


def _min_seconds(df: DataFrame, column: str) -> int | None:
    return df.agg(F.min(F.unix_seconds(column))).first()[0]


def _ts(seconds: int):
    return F.timestamp_seconds(F.lit(seconds))


# --- the hourly rollup target ------------------------------------------------------

def read_hourly_target(spark: SparkSession, path: str, version: versioned.Version | None = None) -> DataFrame | None:
    return versioned.read(spark, path, HOURLY_TABLE, version)


def adopt_legacy_target(legacy: DataFrame, path: str) -> None:
    """Stores a legacy rollup table as a target, one row per key (greatest id wins)."""
    rows = targets.latest_version_per_hour(legacy).select(*HOURLY_AGGREGATES_COLUMNS)
    versioned.replace_from(rows, path, None, HOURLY_TABLE, "hour")


def refresh_hourly_target(spark: SparkSession, raw_readings: DataFrame, path: str,
                          lookback_hours: int = 0, backfill_start=None) -> dict:
    """``refresh_target_from`` for readings in the raw layout."""
    return refresh_target_from(spark, valid_readings(normalize_readings(raw_readings)), path, lookback_hours, backfill_start)


def refresh_target_from(spark: SparkSession, valid: DataFrame, path: str,
                        lookback_hours: int = 0, backfill_start=None) -> dict:
    """One incremental run of the hourly ETL into the target at ``path``.

    The cut is the backfill start if given, else the target's latest hour minus
    ``lookback_hours``; an empty or absent target means a full load. All hours that start at
    or after the cut are replaced by their rollup, also those that have no reading any more;
    earlier hours stay as stored. Each device's last reading before them, taken from the
    readings themselves so that late ones count, starts its first leg. Returns the mark and cut.
    If another run changes the target meanwhile, this one starts again from what that one left.
    """
    used = {}

    def change(version: versioned.Version):
        stored = read_hourly_target(spark, path, version)
        mark = _max_seconds(stored, "hour") if stored is not None else None
        cut = epoch_seconds(backfill_start) if backfill_start is not None else None if mark is None else mark - lookback_hours * HOUR
        used.update(mark=mark, cut=cut)
        if cut is None:
            return [versioned.Write(HOURLY_TABLE, rollups.hourly_rollup(movement.with_legs(valid)), "hour")], {}
        first_hour = -(-cut // HOUR) * HOUR
        legged = movement.with_legs(movement.seeded_from(valid, _ts(first_hour))).where(~F.col("_is_seed"))
        return [versioned.Write(HOURLY_TABLE, rollups.hourly_rollup(legged), "hour", first_hour)], {}

    versioned.update(spark, path, change)
    return used


def clean_up_target(spark: SparkSession, path: str, keep: int = 2) -> list[str]:
    """Merges the small files of many refreshes and drops all versions but the latest ``keep``.

    No kept version changes. Returns what other processes wrote and nobody needs any more (see
    ``versioned.drop_old_versions``).
    """
    versioned.merge_runs(spark, path)
    return versioned.drop_old_versions(spark, path, keep)


def incremental_hourly_aggregates(spark: SparkSession, tables_dir: str, lookback_hours: int = 0,
                                  backfill_start=None, target_path: str | None = None) -> DataFrame:
    """The incremental hourly ETL: resume from the stored high-water mark and replace reprocessed hours.

    A target that does not exist yet is first taken over from the legacy
    ``aggregated_data`` table (deduplicated). Returns the
    whole target after the run.
    """
    path = target_path or new_work_folder(spark, "hourly_target")
    if read_hourly_target(spark, path) is None:
        adopt_legacy_target(read_aggregated_data(spark, tables_dir), path)
    refresh_hourly_target(spark, read_device_readings(spark, tables_dir), path, lookback_hours, backfill_start)
    return read_hourly_target(spark, path)


# --- accepted and quarantined rows ---------------------------------------------------

def store_split(accepted: DataFrame, rejected: DataFrame, folder: str) -> tuple[str, str]:
    """Appends typed rows to ``folder``/readings and rejected raw rows to ``folder``/quarantine."""
    readings, quarantine = f"{folder}/readings", f"{folder}/quarantine"
    partitioned.append(accepted, readings)
    partitioned.append(rejected, quarantine)
    return readings, quarantine


def store_device_readings(raw: DataFrame, folder: str) -> tuple[str, str]:
    """Strict parsing of raw device readings into a readings table and a quarantine table."""
    return store_split(*split_readings(raw), folder)


def store_probe_readings(raw: DataFrame, folder: str) -> tuple[str, str]:
    """Strict parsing of raw probe readings into a readings table and a quarantine table."""
    return store_split(*split_probes(raw), folder)


# --- raw layout round trip -------------------------------------------------------------

def readings_raw_roundtrip(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Valid readings encoded to the raw layout, appended to a raw table, read back and normalised."""
    path = table_path or new_work_folder(spark, "raw_readings")
    valid = valid_readings(normalize_readings(read_device_readings(spark, tables_dir)))
    raw_layout.append_raw(raw_layout.encode_raw(valid), path)
    return normalize_readings(raw_layout.read_raw(spark, path))


# --- the probe rollup store --------------------------------------------------------------

WIDTHS = {10: TEN_MINUTES, 60: HOUR}

PROBE_ROLLUP_TABLE = T.StructType(
    [T.StructField("device_id", T.StringType()), T.StructField("time_interval_end", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in PROBE_ROLLUP_COLUMNS[2:-3]]
    + [T.StructField("distance_travelled", T.DoubleType()), T.StructField("data_gaps", T.LongType()),
       T.StructField("has_gap", T.BooleanType())]
)

#: The probe tables of a store by interval seconds, and the mark of the last scheduled run.
PROBE_TABLES = {TEN_MINUTES: "probe_aggregates_10min", HOUR: "probe_aggregates_1hour"}
PROBE_RUN_END = "probe_run_end"


def read_probe_store(spark: SparkSession, store: str) -> DataFrame:
    """Both probe rollup tables of one version of the store, with ``interval_minutes`` 10 or 60."""
    version, parts = versioned.latest(spark, store), []
    for minutes, width in WIDTHS.items():
        table = versioned.read(spark, store, PROBE_TABLES[width], version)
        table = spark.createDataFrame([], PROBE_ROLLUP_TABLE) if table is None else table
        parts.append(table.select(*PROBE_ROLLUP_COLUMNS, F.lit(minutes).alias("interval_minutes")))
    return parts[0].unionByName(parts[1])


def probe_rollups_from(valid: DataFrame, start=None, keep: bool = False) -> dict:
    """Both probe rollups for the intervals that end after ``start`` (all when None), empty ones included.

    Only readings from the first such interval on are rolled up; one seed per
    probe carries the leg from before, and each probe's first and last bucket
    come from a time-only aggregate of all readings. With ``keep`` the legs are
    persisted for several writes and returned under ``"_legged"``.
    """
    out = {}
    if start is None:
        legged = movement.probe_legs(valid, extra_carry=("ts",))
        if keep:
            legged = out["_legged"] = legged.persist(StorageLevel.MEMORY_AND_DISK)
        for minutes, width in WIDTHS.items():
            out[minutes] = rollups.probe_rollup(legged, width)
        return out
    start_seconds = epoch_seconds(start)
    lower_seconds = start_seconds - start_seconds % HOUR
    seeded = movement.seeded_from(valid, _ts(lower_seconds), PROBE_ORDER)
    legged = movement.probe_legs(seeded, extra_carry=("ts",)).where(~F.col("_is_seed"))
    if keep:
        legged = out["_legged"] = legged.persist(StorageLevel.MEMORY_AND_DISK)
    for minutes, width in WIDTHS.items():
        first_open = start_seconds - start_seconds % width
        spans = rollups.bucket_spans(valid, width)
        rows = rollups.probe_rollup(legged, width, spans=spans, lower_bucket=first_open)
        out[minutes] = rows.where(F.col("time_interval_end") > _ts(start_seconds))
    return out


def _update_both(spark: SparkSession, store: str, rollups_by_width: dict[int, DataFrame], start=None) -> None:
    """Replaces the intervals that end after ``start`` (all when None) in both tables, in one commit.

    The legs are computed once and kept, spilling to disk, for the two writes.
    """
    legged = rollups_by_width.pop("_legged")
    after = versioned.BEGINNING if start is None else epoch_seconds(start) + 1
    writes = [versioned.Write(PROBE_TABLES[WIDTHS[minutes]], rows, "time_interval_end", after)
              for minutes, rows in rollups_by_width.items()]
    try:
        versioned.update(spark, store, lambda version: (writes, {}))
    finally:
        legged.unpersist()


def upsert_probe_rollups(spark: SparkSession, raw_probes: DataFrame, store: str, start=None) -> None:
    """Computes both rollups (from ``start`` on, or all) and replaces those intervals in the store."""
    valid = valid_readings(normalize_probes(raw_probes))
    _update_both(spark, store, probe_rollups_from(valid, start, keep=True), start)


def probe_aggregates_upsert(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Both probe rollups stored by key; the job runs twice over the same input and changes nothing the second time."""
    store = store or new_work_folder(spark, "probe_store")
    raw = read_probe_readings(spark, tables_dir)
    upsert_probe_rollups(spark, raw, store)
    upsert_probe_rollups(spark, raw, store)
    return read_probe_store(spark, store)


def probe_rollup_backfill_into(spark: SparkSession, raw_probes: DataFrame, store: str, start=None) -> None:
    """Recomputes every interval ending after ``start`` (default: the earliest valid reading) and replaces it.

    Stored intervals that have no reading any more disappear.
    """
    valid = valid_readings(normalize_probes(raw_probes))
    if start is None:
        first = _min_seconds(valid, "ts")
        if first is None:
            return
        start = first - 1
    _update_both(spark, store, probe_rollups_from(valid, start, keep=True), start)


def _first_unstored(valid: DataFrame, stored: DataFrame | None, last: int) -> int:
    """The earliest time from which a probe with newer readings than its stored intervals lacks some.

    A probe that was silent across a run has no intervals for its silence until it speaks again.
    """
    if stored is None:
        return _min_seconds(valid, "ts") - 1
    ends = stored.groupBy("device_id").agg(F.max(F.unix_seconds("time_interval_end")).alias("_end"))
    spans = valid.groupBy("device_id").agg(F.min(F.unix_seconds("ts")).alias("_first"), F.max(F.unix_seconds("ts")).alias("_last"))
    open_from = (spans.join(ends, "device_id", "left").where(F.col("_end").isNull() | (F.col("_last") >= F.col("_end")))
                 .agg(F.min(F.coalesce("_end", F.col("_first") - 1))).first()[0])
    return last if open_from is None else open_from


def refresh_probe_rollups(spark: SparkSession, raw_probes: DataFrame, store: str, run_time=None) -> dict:
    """One scheduled run: store the intervals that end by ``run_time`` and are not stored yet.

    The progress marker is the run time of the last completed run; it changes in the same
    commit as both tables, so a failed run leaves all three as they were.
    """
    valid, used = valid_readings(normalize_probes(raw_probes)), {}
    run_end = epoch_seconds(run_time) if run_time is not None else _max_seconds(valid, "ts")
    first = None if run_end is None else _min_seconds(valid, "ts")
    kept = []

    def change(version: versioned.Version):
        last = version.marks.get(PROBE_RUN_END)
        used.update({"from": last, "to": run_end})
        if first is None or (last is not None and last >= run_end):
            return None
        tables = {minutes: versioned.read(spark, store, PROBE_TABLES[width], version) for minutes, width in WIDTHS.items()}
        start = first - 1 if last is None else min(last, _first_unstored(valid, tables[10], last))
        rows_by_width, writes = probe_rollups_from(valid, start, keep=True), []
        kept.append(rows_by_width.pop("_legged"))
        for minutes, rows in rows_by_width.items():
            rows, key = rows.where(F.col("time_interval_end") <= _ts(run_end)), ["device_id", "time_interval_end"]
            if tables[minutes] is not None:
                rows = rows.join(tables[minutes].select(*key), key, "left_anti")
            writes.append(versioned.Write(PROBE_TABLES[WIDTHS[minutes]], rows, "time_interval_end", adds=True))
        return writes, {PROBE_RUN_END: run_end}

    try:
        versioned.update(spark, store, change)
    finally:
        for legged in kept:
            legged.unpersist()
    return used


def probe_rollup_refresh(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """The scheduled probe rollup job, run at ``as_of`` (default: the latest valid reading)."""
    store = store or new_work_folder(spark, "probe_store")
    refresh_probe_rollups(spark, read_probe_readings(spark, tables_dir), store, as_of)
    return read_probe_store(spark, store)


# --- relational stores ------------------------------------------------------------------

# The hourly rollup table in a relational store: a surrogate id per stored row,
# device ids up to 50 characters and never null. One row per (device_id, hour)
# is kept by the replacing writes; no unique index, since SQL compares VARCHAR
# padded with spaces and device ids differing by a trailing space are distinct.
HOURLY_TABLE_COLUMNS_DDL = (
    '"id" BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, '
    '"device_id" VARCHAR(50) NOT NULL, "hour" TIMESTAMP NOT NULL, '
    '"max_temperature" DOUBLE PRECISION, "data_points" BIGINT, "distance" DOUBLE PRECISION'
)

def store_hourly_rollup_jdbc(rollup: DataFrame, url: str, table: str, replace_from=None) -> None:
    """Stores hourly rollup rows in a relational table, replacing rows by (device_id, hour) in one transaction.

    The table is created if absent. With ``replace_from`` every stored hour at
    or after it is removed as well, in the same transaction.
    """
    spark = rollup.sparkSession
    jdbc.create_table_if_absent(spark, url, table, HOURLY_TABLE_COLUMNS_DDL)
    cut = None if replace_from is None else ("hour", epoch_seconds(replace_from) * 1000)
    jdbc.replace_rows(rollup, url, table, ["device_id", "hour"],
                      ["max_temperature", "data_points", "distance"], replace_from=cut)


def read_hourly_rollup_jdbc(spark: SparkSession, url: str, table: str) -> DataFrame:
    return jdbc.read_table(spark, url, table).select(
        "id", "device_id", "hour", "max_temperature", "data_points", "distance")


def load_raw_readings_jdbc(raw: DataFrame, url: str, table: str) -> None:
    """Appends raw device readings unchanged to a relational table, created if absent.

    Text columns take the store's default text type, which accepts nulls and
    the longest positions.
    """
    jdbc.write_table(raw.select("device_id", "temperature", "location", "time"), url, table, mode="append")


def read_readings_jdbc(spark: SparkSession, url: str, table: str, partitions: int | None = None) -> DataFrame:
    """Raw readings read from a relational table in parallel epoch-time ranges, then normalised.

    Each task reads one range of the text time column; the first and last
    ranges are open-ended and the first also takes nulls, so rows whose time
    is null or not digits are read exactly once.
    """
    partitions = partitions or spark.sparkContext.defaultParallelism
    bounds = jdbc.text_time_bounds(spark, url, table, "time")
    if bounds is None:
        raw = jdbc.read_table(spark, url, table)
    else:
        raw = jdbc.read_by_text_time_ranges(spark, url, table, "time", bounds[0], bounds[1] + 1, partitions)
    return normalize_readings(raw.select("device_id", F.col("temperature").cast("int"), "location", "time"))


def read_new_readings_jdbc(spark: SparkSession, url: str, table: str, since=None, partitions: int | None = None) -> DataFrame:
    """Typed readings from ``since`` on, plus each such device's last one before as a row with ``is_seed``.

    Legs over the result equal those over all readings from ``since`` on. The database selects the
    rows; without ``since`` all are read.
    """
    if since is None:
        return valid_readings(read_readings_jdbc(spark, url, table, partitions)).withColumn("is_seed", F.lit(False))
    columns, start = [field.name for field in DEVICE_READINGS_RAW.fields], epoch_seconds(since)
    raw = jdbc.read_since(spark, url, table, columns, "device_id", "time", start, partitions or spark.sparkContext.defaultParallelism)
    new, before = (valid_readings(normalize_readings(rows.withColumn("temperature", F.col("temperature").cast("int")))) for rows in raw)
    new = new.where(F.col("ts") >= _ts(start))
    seeds = last_reading(before, READING_ORDER).join(new.select("device_id").distinct(), "device_id", "left_semi")
    return new.withColumn("is_seed", F.lit(False)).unionByName(seeds.select(*new.columns, F.lit(True).alias("is_seed")))
