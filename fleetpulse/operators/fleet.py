"""Fleet reports: daily distance, the heat map of positions and legs that no device can have moved."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.geo import FORMULAS
from fleetpulse.operators.normalize import READING_ORDER
from fleetpulse.operators.sequence import with_previous

#: Cells of the heat map per degree.
CELLS = 4


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def daily_distance(hourly: DataFrame) -> DataFrame:
    """Hourly rollup rows summed per device and UTC day."""
    return hourly.groupBy("device_id", utc_day(F.col("hour")).alias("day")).agg(
        (F.sum("distance") / F.lit(1000.0)).alias("distance_km"), F.count("*").alias("active_hours"),
        F.sum("data_points").alias("data_points"))


def position_heatmap(valid: DataFrame) -> DataFrame:
    """Readings, devices and mean temperature per UTC day and quarter-degree cell.

    Positions out of range and 0, 0, which means no fix, are left out. Devices are counted by
    grouping twice, so a busy cell is combined before each shuffle.

    Positions that don't count get no cell and their groups are dropped afterwards: a filter on the
    coordinates would parse the position's text again for each comparison.
    """
    latitude, longitude = F.col("latitude"), F.col("longitude")
    usable = latitude.between(-90, 90) & longitude.between(-180, 180) & ~((latitude == 0) & (longitude == 0))
    cell = lambda degrees: F.floor(degrees * F.lit(CELLS)) / F.lit(float(CELLS))
    key = ["day", "cell_latitude", "cell_longitude"]
    placed = valid.select("device_id", "temperature", utc_day(F.col("ts")).alias("day"), F.when(usable, F.struct(
        cell(latitude).alias("cell_latitude"),
        cell(F.when(longitude == 180, F.lit(-180.0)).otherwise(longitude)).alias("cell_longitude"))).alias("cell"))
    per_device = (placed.groupBy("day", "cell.cell_latitude", "cell.cell_longitude", "device_id")
                  .agg(F.count("cell").alias("n"), F.sum("temperature").alias("sum"), F.count("temperature").alias("known"))
                  .where(F.col("n") > 0))
    return per_device.groupBy(*key).agg(
        F.count("*").alias("devices"), F.sum("n").alias("readings"),
        F.try_divide(F.sum("sum").cast("double"), F.sum("known")).alias("avg_temperature"))


def position_jumps(valid: DataFrame, max_speed: float) -> DataFrame:
    """Readings whose leg from the previous one is faster than ``max_speed`` m/s (legs within a second count one)."""
    paired = with_previous(valid, ["device_id"], READING_ORDER, ["ts", "latitude", "longitude"])
    distance = FORMULAS["great_circle"](F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    timed = paired.withColumns({"distance": distance, "seconds": F.unix_seconds("ts") - F.unix_seconds("prev_ts")})
    speed = F.col("distance") * F.lit(1000.0) / F.greatest("seconds", F.lit(1))
    return timed.withColumn("speed", speed).where(F.col("speed") > F.lit(max_speed)).select(
        "device_id", "ts", "latitude", "longitude", "prev_latitude", "prev_longitude", "seconds", "distance", "speed")
