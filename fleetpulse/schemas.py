"""Schemas of the raw inputs, the typed series and the rollup tables."""

from pyspark.sql import types as T

# Raw device readings as the devices send them: the position is JSON text and the
# time is epoch seconds as text.
DEVICE_READINGS_RAW = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("temperature", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("time", T.StringType()),
])

# Raw probe telemetry: numeric epoch time and measures, JSON position text.
PROBE_READINGS_RAW = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("air_pressure", T.DoubleType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("position", T.StringType()),
])

# Typed device readings.
READINGS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("temperature", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# Typed probe readings.
PROBE_READINGS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("air_pressure", T.DoubleType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# The hourly rollup target as the legacy loader stored it, surrogate id included.
AGGREGATED_DATA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("max_temperature", T.DoubleType()),
    T.StructField("data_points", T.LongType()),
    T.StructField("distance", T.DoubleType()),
])

HOURLY_AGGREGATES_COLUMNS = ["device_id", "hour", "max_temperature", "data_points", "distance"]

# The probe measures and the name each takes in the rollup columns.
PROBE_MEASURES = [
    ("temperature", "temperature"),
    ("air_pressure", "pressure"),
    ("height", "height"),
    ("wind_speed", "wind_speed"),
]

PROBE_ROLLUP_COLUMNS = (
    ["device_id", "time_interval_end"]
    + [f"{stat}_{name}" for _, name in PROBE_MEASURES for stat in ("min", "max", "avg")]
    + ["distance_travelled", "data_gaps", "has_gap"]
)
