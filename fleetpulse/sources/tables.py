"""Readers for the stored telemetry tables (one Parquet table per name under a folder)."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.schemas import AGGREGATED_DATA, DEVICE_READINGS_RAW, PROBE_READINGS_RAW


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, pattern: str) -> str:
    """The source path of a stream over ``pattern`` in ``folder``, be the matches files or folders of part files.

    A stream source takes a single file only by a pattern, so a plain name becomes one.
    """
    plain = not any(character in pattern for character in "*?[{")
    return f"{folder.rstrip('/')}/{f'{pattern[:-1]}[{pattern[-1]}]' if plain else pattern}"


def read_device_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw device readings: device_id, temperature, location (JSON text), time (epoch text)."""
    return spark.read.schema(DEVICE_READINGS_RAW).parquet(table_path(tables_dir, "device_readings"))


def read_probe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw probe telemetry: device_id, time, four measures, position (JSON text)."""
    return spark.read.schema(PROBE_READINGS_RAW).parquet(table_path(tables_dir, "probe_readings"))


def read_aggregated_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly rollup target as the legacy loader left it."""
    return spark.read.schema(AGGREGATED_DATA).parquet(table_path(tables_dir, "aggregated_data"))
