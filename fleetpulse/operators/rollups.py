"""Bucketed rollups per device, gap filling and gap counts.

A bucket is ``[start, start + width)`` on UTC epoch seconds. Aggregations run
as partial (map-side) plus final hash aggregates keyed by ``(device, bucket)``,
so a busy device is spread over its buckets and pre-combined before the
shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.buckets import HOUR, bucket_start_seconds
from fleetpulse.functions.text import km_label
from fleetpulse.schemas import PROBE_MEASURES

# Buckets generated per row in the first step of gap filling; bounds the array
# a single device's range can build, however long that range is.
GRID_PAGE = 1024


def with_bucket(df: DataFrame, width_seconds: int, column: str = "_bucket") -> DataFrame:
    return df.withColumn(column, bucket_start_seconds(F.col("ts"), width_seconds))


def bucket_grid(spans: DataFrame, key: list[str], width_seconds: int,
                first: str = "_first", last: str = "_last", column: str = "_bucket") -> DataFrame:
    """Every bucket start from ``first`` to ``last`` (epoch seconds) per key row.

    Built in two steps, pages of ``GRID_PAGE`` buckets and then the buckets of
    each page, so no single array grows with the length of a range.
    """
    page_span = width_seconds * GRID_PAGE
    pages = spans.select(
        *key, first, last,
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.floor((F.col(last) - F.col(first)) / F.lit(page_span)))).alias("_page"))
    # Pages are dealt over the cluster: the spans are a small table, their buckets are not.
    tasks = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.repartition(tasks, *key, first, "_page")
    page_first = F.col(first) + F.col("_page") * F.lit(page_span)
    page_last = F.least(F.col(last), page_first + F.lit(page_span - width_seconds))
    return pages.select(*key, F.explode(F.sequence(page_first, page_last, F.lit(width_seconds))).alias(column))


def fill_empty_buckets(agg: DataFrame, key: list[str], width_seconds: int,
                       defaults: dict[str, Column], column: str = "_bucket",
                       spans: DataFrame | None = None, lower_bucket=None) -> DataFrame:
    """Adds the empty buckets between each key's first and last bucket.

    ``agg`` has one row per (key, bucket); ``defaults`` gives the value of a
    column in an empty bucket (columns not named stay null). ``spans`` (key,
    ``_first``, ``_last``) may come from a wider input than ``agg``; with
    ``lower_bucket`` only buckets from there on are produced.

    Without these, only the buckets of the gaps are generated and added to ``agg``, so nothing is
    joined or sorted that grows with the length of the ranges.
    """
    if spans is None and lower_bucket is None:
        gaps = (agg.select(*key, (F.col(column) + F.lit(width_seconds)).alias("_first"),
                           (F.lead(column).over(Window.partitionBy(*key).orderBy(column)) - F.lit(width_seconds)).alias("_last"))
                .where(F.col("_first") <= F.col("_last")))
        empty = bucket_grid(gaps, key, width_seconds, column=column)
        values = [defaults.get(c, F.lit(None)).cast(agg.schema[c].dataType).alias(c) for c in agg.columns if c not in (*key, column)]
        known = agg.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items()})
        return known.unionByName(empty.select(*key, column, *values))
    if spans is None:
        spans = agg.groupBy(*key).agg(F.min(column).alias("_first"), F.max(column).alias("_last"))
    if lower_bucket is not None:
        spans = (spans.withColumn("_first", F.greatest("_first", F.lit(lower_bucket)))
                 .where(F.col("_first") <= F.col("_last")))
    grid = bucket_grid(spans, key, width_seconds, column=column)
    filled = grid.join(agg, [*key, column], "left")
    return filled.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items()})


def hourly_rollup(legged: DataFrame, leg_column: str = "leg_km") -> DataFrame:
    """Per device and hour: highest temperature, number of temperatures and metres moved.

    A leg counts in the hour of its later reading; a null leg counts 0.
    """
    return (with_bucket(legged, HOUR)
            .groupBy("device_id", "_bucket")
            .agg(F.max("temperature").cast("double").alias("max_temperature"),
                 F.count("temperature").alias("data_points"),
                 F.sum(F.coalesce(F.col(leg_column) * F.lit(1000.0), F.lit(0.0))).alias("distance"))
            .select("device_id", F.timestamp_seconds("_bucket").alias("hour"),
                    "max_temperature", "data_points", "distance"))


def resample(valid: DataFrame, width_seconds: int) -> DataFrame:
    """Per device and bucket, empty buckets included: highest temperature and count of temperatures."""
    agg = (with_bucket(valid, width_seconds)
           .groupBy("device_id", "_bucket")
           .agg(F.max("temperature").cast("double").alias("max_temperature"),
                F.count("temperature").alias("data_points")))
    filled = fill_empty_buckets(agg, ["device_id"], width_seconds, {"data_points": F.lit(0).cast("bigint")})
    return filled.select("device_id", F.timestamp_seconds("_bucket").alias("bucket"),
                         "max_temperature", "data_points")


def data_gaps(valid: DataFrame, width_seconds: int = HOUR) -> DataFrame:
    """Per device and bucket from first to last: distinct seconds seen and seconds missing."""
    agg = (with_bucket(valid, width_seconds)
           .groupBy("device_id", "_bucket")
           .agg(F.count_distinct("ts").alias("seconds")))
    filled = fill_empty_buckets(agg, ["device_id"], width_seconds, {"seconds": F.lit(0).cast("bigint")})
    gaps = F.lit(width_seconds).cast("bigint") - F.col("seconds")
    return filled.select("device_id", F.timestamp_seconds("_bucket").alias("hour"), "seconds",
                         gaps.alias("data_gaps"), (gaps > 0).alias("has_gap"))


def hourly_distance_summary(legged: DataFrame) -> DataFrame:
    """Per device and hour from first to last: km moved as a label and the number of legs."""
    agg = (with_bucket(legged, HOUR)
           .groupBy("device_id", "_bucket")
           .agg(F.sum("leg_km").alias("_km"), F.count("leg_km").alias("count")))
    filled = fill_empty_buckets(agg, ["device_id"], HOUR, {"count": F.lit(0).cast("bigint")})
    return filled.select("device_id", F.timestamp_seconds("_bucket").alias("hour"),
                         km_label(F.col("_km")).alias("distance"), "count")


def hourly_device_stats(legged: DataFrame) -> DataFrame:
    """The hourly SQL report: min and max temperature, km by the leg column, and reading count."""
    return (with_bucket(legged, HOUR)
            .groupBy("device_id", "_bucket")
            .agg(F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"),
                 F.round(F.sum("leg_km"), 2).alias("total_distance_km"),
                 F.count(F.lit(1)).alias("datapointscount"))
            .select("device_id", F.timestamp_seconds("_bucket").alias("date_hour"),
                    "min_temperature", "max_temperature", "total_distance_km", "datapointscount")
            .orderBy("device_id", "date_hour"))


def bucket_spans(valid: DataFrame, width_seconds: int) -> DataFrame:
    """Each device's first and last bucket start: only the time column is read."""
    return (with_bucket(valid.select("device_id", "ts"), width_seconds)
            .groupBy("device_id")
            .agg(F.min("_bucket").alias("_first"), F.max("_bucket").alias("_last")))


def probe_rollup(legged_probes: DataFrame, width_seconds: int, fill_empty: bool = True,
                 spans: DataFrame | None = None, lower_bucket=None) -> DataFrame:
    """The probe rollup per probe and interval, labelled by the interval's end.

    ``legged_probes`` carries ``leg_m`` and ``prev_ts`` (the previous reading's
    time in order p). Rows of one second are adjacent in that order, so a row
    opens a new second exactly when its time differs from the previous row's:
    the distinct seconds are a plain sum, with no distinct aggregation.
    """
    new_second = (F.col("prev_ts").isNull() | (F.col("prev_ts") != F.col("ts"))).cast("bigint")
    measures = []
    for source, name in PROBE_MEASURES:
        measures += [F.min(source).alias(f"min_{name}"), F.max(source).alias(f"max_{name}"),
                     F.avg(source).alias(f"avg_{name}")]
    agg = (with_bucket(legged_probes, width_seconds)
           .groupBy("device_id", "_bucket")
           .agg(*measures,
                F.sum(F.coalesce(F.col("leg_m"), F.lit(0.0))).alias("distance_travelled"),
                F.sum(new_second).alias("_seconds")))
    if fill_empty:
        agg = fill_empty_buckets(agg, ["device_id"], width_seconds,
                                 {"distance_travelled": F.lit(0.0), "_seconds": F.lit(0).cast("bigint")},
                                 spans=spans, lower_bucket=lower_bucket)
    gaps = F.lit(width_seconds).cast("bigint") - F.col("_seconds")
    measure_columns = [f"{stat}_{name}" for _, name in PROBE_MEASURES for stat in ("min", "max", "avg")]
    return agg.select(
        "device_id",
        F.timestamp_seconds(F.col("_bucket") + F.lit(width_seconds)).alias("time_interval_end"),
        *measure_columns,
        "distance_travelled",
        gaps.alias("data_gaps"),
        (gaps > 0).alias("has_gap"),
    )
