"""Named jobs over the device readings.

Every function takes ``(spark, tables_dir)``, reads the stored tables under
``tables_dir`` and returns a DataFrame. Reports that other jobs build on are stored
first, in a new folder of the session, and returned as stored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.buckets import HOUR, MINUTE, TEN_MINUTES
from fleetpulse.operators import fleet, movement, profiling, reshape, rollups, summaries, targets
from fleetpulse.operators.normalize import (
    normalize_readings,
    quarantine_readings,
    valid_readings,
)
from fleetpulse.sources import partitioned
from fleetpulse.sources.tables import read_aggregated_data, read_device_readings


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_readings(normalize_readings(read_device_readings(spark, tables_dir)))


def _legs(spark: SparkSession, tables_dir: str, formula: str = "great_circle") -> DataFrame:
    return movement.with_legs(_valid(spark, tables_dir), formula)


# --- typed series -----------------------------------------------------------

def readings_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw device readings as a typed series, lenient: unparseable values become nulls."""
    return normalize_readings(read_device_readings(spark, tables_dir))


def readings_normalized_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``readings_normalized``, failing on the first row the quarantine would list."""
    return normalize_readings(read_device_readings(spark, tables_dir), strict=True)


def readings_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw device rows that strict parsing rejects, with the reasons."""
    return partitioned.store(quarantine_readings(read_device_readings(spark, tables_dir)), "readings_quarantine")


# --- positions and legs -----------------------------------------------------

def previous_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid reading with the position of the device's previous reading."""
    return movement.previous_position(_valid(spark, tables_dir)).select(
        "device_id", "ts", "temperature", "latitude", "longitude", "prev_latitude", "prev_longitude")


def leg_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle km from each reading's previous position."""
    return _legs(spark, tables_dir).select("device_id", "ts", F.col("leg_km").alias("distance"))


def leg_distances_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leg km by the spherical law of cosines on radius 6371 km."""
    return _legs(spark, tables_dir, "cosine").select(
        "device_id", "ts", F.col("leg_km").alias("distance_from_previous_km"))


def device_last_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's latest valid reading, the seed of legs that cross run boundaries."""
    return partitioned.store(profiling.last_reading(_valid(spark, tables_dir)), "device_last_reading")


def repeated_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device seconds holding more than one valid reading."""
    return profiling.repeated_seconds(_valid(spark, tables_dir))


# --- hourly ETL and SQL reports ----------------------------------------------

def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly rollup of all readings, computed and not stored."""
    return rollups.hourly_rollup(_legs(spark, tables_dir))


def hourly_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and hour: highest temperature, number of temperatures, metres moved."""
    return partitioned.store(hourly_rollup(spark, tables_dir), "hourly_aggregates")


def hourly_device_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly SQL report with cosine-law km, sorted by device and hour."""
    return rollups.hourly_device_stats(_legs(spark, tables_dir, "cosine"))


def hourly_device_stats_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly SQL report with the old degrees-as-radians formula."""
    return rollups.hourly_device_stats(_legs(spark, tables_dir, "legacy_cosine"))


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's ten newest readings with raw texts and cosine-law km from the previous one."""
    return movement.latest_readings(_valid_with_raw(spark, tables_dir), 10, "cosine")


def latest_readings_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-ten report with the old degrees-as-radians formula."""
    return movement.latest_readings(_valid_with_raw(spark, tables_dir), 10, "legacy_cosine")


def _valid_with_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_device_readings(spark, tables_dir)
    typed = normalize_readings(raw, keep=("location", "time"))
    return valid_readings(typed)


def device_data_gaps_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and hour from first to last: seconds with a reading and seconds missing."""
    return rollups.data_gaps(_valid(spark, tables_dir), HOUR)


def hourly_distance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and hour, empty hours included: km moved as a label and the number of legs."""
    return rollups.hourly_distance_summary(_legs(spark, tables_dir))


# --- fleet reports ----------------------------------------------------------------

def device_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day: km moved, hours with a reading and temperatures counted."""
    return fleet.daily_distance(hourly_rollup(spark, tables_dir))


def position_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and quarter-degree cell: devices, readings and their mean temperature."""
    return fleet.position_heatmap(_valid(spark, tables_dir))


def position_jumps(spark: SparkSession, tables_dir: str, max_speed: float = 100.0) -> DataFrame:
    """Legs faster than ``max_speed`` m/s, which point to wrong positions."""
    return fleet.position_jumps(_valid(spark, tables_dir), max_speed)


# --- profiles ---------------------------------------------------------------

def temperature_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device temperature profile with exact quartiles."""
    return profiling.temperature_describe(_valid(spark, tables_dir), exact=True)


def temperature_describe_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device temperature profile with approximate quartiles."""
    return profiling.temperature_describe(_valid(spark, tables_dir), exact=False)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and non-null values per column of the typed readings."""
    typed = normalize_readings(read_device_readings(spark, tables_dir), keep=("location",))
    return profiling.table_profile(typed)


def distinct_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct device ids present in the readings."""
    return profiling.distinct_devices(read_device_readings(spark, tables_dir))


def recent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings of the five minutes before the latest reading."""
    return profiling.recent_readings(_valid(spark, tables_dir))


def recent_temperature_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per device and second over the last five minutes."""
    return profiling.temperature_series(profiling.recent_readings(_valid(spark, tables_dir)))


# --- resampling and reshaping ---------------------------------------------------

def resample_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly highest temperature and count per device, empty hours included."""
    return rollups.resample(_valid(spark, tables_dir), HOUR)


def resample_10min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute highest temperature and count per device, empty intervals included."""
    return rollups.resample(_valid(spark, tables_dir), TEN_MINUTES)


def resample_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute highest temperature and count per device, empty minutes included."""
    return rollups.resample(_valid(spark, tables_dir), MINUTE)


def busiest_devices(spark: SparkSession, tables_dir: str, n: int = 3) -> list[str | None]:
    """The ``n`` devices with the most valid readings (ties by id), None for those that don't exist."""
    rows = (_valid(spark, tables_dir)
            .groupBy("device_id").count()
            .orderBy(F.desc("count"), "device_id")
            .limit(n)
            .collect())
    return [r.device_id for r in rows] + [None] * (n - len(rows))


def _wide(spark: SparkSession, tables_dir: str, width: int, value: str, devices=None) -> DataFrame:
    devices = list(devices) if devices is not None else busiest_devices(spark, tables_dir)
    resampled = rollups.resample(_valid(spark, tables_dir).where(F.col("device_id").isin([d for d in devices if d is not None])), width)
    return reshape.wide_by_device(resampled, devices, value)


def hourly_max_wide(spark: SparkSession, tables_dir: str, devices=None) -> DataFrame:
    """Hourly maximum temperature, one column per listed device."""
    return _wide(spark, tables_dir, HOUR, "max_temperature", devices)


def minute_max_wide(spark: SparkSession, tables_dir: str, devices=None) -> DataFrame:
    """Per-minute maximum temperature, one column per listed device."""
    return _wide(spark, tables_dir, MINUTE, "max_temperature", devices)


def hourly_count_wide(spark: SparkSession, tables_dir: str, devices=None) -> DataFrame:
    """Hourly temperature counts, one column per listed device."""
    return _wide(spark, tables_dir, HOUR, "data_points", devices)


def minute_count_wide(spark: SparkSession, tables_dir: str, devices=None) -> DataFrame:
    """Per-minute temperature counts, one column per listed device."""
    return _wide(spark, tables_dir, MINUTE, "data_points", devices)


def hourly_max_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly maximum temperatures of all devices in long form, empty hours dropped."""
    return reshape.long_non_empty(rollups.resample(_valid(spark, tables_dir), HOUR))


def minute_max_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute maximum temperatures of all devices in long form, empty minutes dropped."""
    return reshape.long_non_empty(rollups.resample(_valid(spark, tables_dir), MINUTE))


# --- the stored rollup target ---------------------------------------------------

def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest hour stored in the rollup target."""
    return targets.high_water_mark(read_aggregated_data(spark, tables_dir))


def aggregated_data_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy rollup target reduced to its latest row per device and hour."""
    latest = targets.latest_version_per_hour(read_aggregated_data(spark, tables_dir))
    return partitioned.store(latest, "aggregated_data_dedup")


def hourly_aggregates_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy rollup target against a recomputation, up to its high-water mark."""
    stored = read_aggregated_data(spark, tables_dir)
    mark = stored.agg(F.max("hour")).scalar()
    until = _valid(spark, tables_dir).where(F.col("ts") < mark + F.expr("interval 1 hour"))
    recomputed = rollups.hourly_rollup(movement.with_legs(until))
    return targets.reconcile(targets.latest_version_per_hour(stored), recomputed, mark)


def fleet_temperature_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet's temperature distribution and active devices per day, from stored hourly summaries."""
    return summaries.daily_distribution(partitioned.store(summaries.hourly_summaries(_valid(spark, tables_dir)), "hourly_summaries"))
