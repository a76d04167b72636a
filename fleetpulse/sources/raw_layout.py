"""The raw device-reading layout: encoding typed readings back to it, and its table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schemas import DEVICE_READINGS_RAW


def _coordinate_member(name: str, value) -> F.Column:
    # Double-to-text gives the shortest digits that parse back to the same double.
    return F.when(value.isNotNull(), F.concat(F.lit(f'"{name}": "'), value.cast("string"), F.lit('"')))


def encode_raw(readings: DataFrame) -> DataFrame:
    """Typed readings in the raw layout: device_id, temperature, location JSON text, epoch-second text.

    The position is ``{"latitude": "...", "longitude": "..."}`` with a null
    coordinate left out, and null when both are null.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    members = F.concat_ws(", ", _coordinate_member("latitude", lat), _coordinate_member("longitude", lon))
    location = F.when(lat.isNotNull() | lon.isNotNull(), F.concat(F.lit("{"), members, F.lit("}")))
    return readings.select(
        "device_id",
        "temperature",
        location.alias("location"),
        F.unix_seconds("ts").cast("string").alias("time"),
    )


def append_raw(raw: DataFrame, path: str) -> None:
    """Appends raw-layout rows to the table at ``path``, creating it if absent."""
    raw.select(*[F.col(f.name).cast(f.dataType) for f in DEVICE_READINGS_RAW.fields]).write.mode("append").parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DEVICE_READINGS_RAW).parquet(path)
