"""Maintenance of the hourly rollup target: resume point, repair, reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.text import utc_text

TARGET_COLUMNS = ["id", "device_id", "hour", "max_temperature", "data_points", "distance"]


def high_water_mark(target: DataFrame) -> DataFrame:
    """One row: the latest stored hour over all devices, and the same as display text."""
    return (target
            .agg(F.max("hour").alias("last_hour"))
            .select("last_hour", utc_text(F.col("last_hour")).alias("last_hour_text")))


def latest_version_per_hour(target: DataFrame) -> DataFrame:
    """One row per (device_id, hour): the stored row with the greatest id, exactly as stored.

    ``max_by`` is a partial-plus-final aggregate, so repeated hours are combined
    before the shuffle. A null hour forms one group per device.
    """
    payload = [c for c in target.columns if c not in ("device_id", "hour")]
    return (target
            .groupBy("device_id", "hour")
            .agg(F.max_by(F.struct(*payload), "id").alias("_row"))
            .select(*[F.col("_row")[c].alias(c) if c in payload else F.col(c) for c in target.columns]))


def reconcile(stored: DataFrame, recomputed: DataFrame, mark) -> DataFrame:
    """Stored rollups against a recomputation, hour by hour, up to the mark.

    ``stored`` has one row per key already. Rows are ``extra`` (stored only),
    ``missing`` (recomputed only), ``equal`` or ``different``; distances agree
    within 0.01 m plus one millionth of the recomputed distance.
    """
    left = stored.where(F.col("hour") <= mark).select(
        "device_id", "hour",
        F.col("max_temperature").alias("target_max_temperature"),
        F.col("data_points").alias("target_data_points"),
        F.col("distance").alias("target_distance"),
        F.lit(True).alias("_left"))
    right = recomputed.where(F.col("hour") <= mark).withColumn("_right", F.lit(True))
    both = left.join(right, ["device_id", "hour"], "full_outer")
    same = ((F.col("target_data_points") == F.col("data_points"))
            & F.col("target_max_temperature").eqNullSafe(F.col("max_temperature"))
            & (F.abs(F.col("target_distance") - F.col("distance"))
               <= F.lit(0.01) + F.lit(1e-6) * F.abs(F.col("distance"))))
    status = (F.when(F.col("_right").isNull(), F.lit("extra"))
              .when(F.col("_left").isNull(), F.lit("missing"))
              .when(F.coalesce(same, F.lit(False)), F.lit("equal"))
              .otherwise(F.lit("different")))
    return both.select("device_id", "hour", "target_max_temperature", "target_data_points", "target_distance",
                       "max_temperature", "data_points", "distance", status.alias("status"))
