"""Small hourly temperature summaries that add up to any longer period.

A summary holds counts, extremes and sums, which merge exactly, and a quantile sketch, which
merges within its error. Reports over days or years read summaries and never the readings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.profiling import start_of_hour, utc_day

#: Size of the quantile sketches; 400 keeps merged ranks within about 0.7% of the readings.
SKETCH_SIZE = 400


def hourly_summaries(valid: DataFrame) -> DataFrame:
    """One summary of the temperatures of each device and hour with a valid reading."""
    return (valid.groupBy("device_id", start_of_hour().alias("hour"))
            .agg(F.count("temperature").alias("data_points"), F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"), F.sum("temperature").alias("sum_temperature"),
                 F.kll_sketch_agg_bigint("temperature", F.lit(SKETCH_SIZE)).alias("sketch")))


def daily_distribution(summaries: DataFrame) -> DataFrame:
    """The fleet's devices and temperature distribution per UTC day, from hourly summaries alone."""
    quartile = lambda rank: F.when(F.col("data_points") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))).cast("double")
    merged = summaries.groupBy(utc_day("hour").alias("day")).agg(
        F.count_distinct("device_id").alias("devices"), F.sum("data_points").alias("data_points"),
        F.min("min_temperature").cast("double").alias("min_temperature"), F.max("max_temperature").cast("double").alias("max_temperature"),
        F.sum("sum_temperature").alias("total"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select("day", "devices", "data_points", "min_temperature", quartile(0.25).alias("p25"), quartile(0.5).alias("p50"),
                         quartile(0.75).alias("p75"), "max_temperature",
                         (F.col("total") / F.nullif(F.col("data_points"), F.lit(0))).alias("avg_temperature"))
