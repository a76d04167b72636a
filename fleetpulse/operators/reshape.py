"""Long-to-wide and wide-to-long forms of the resampled series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def wide_by_device(resampled: DataFrame, devices: list[str | None], value: str,
                   bucket: str = "bucket") -> DataFrame:
    """One row per bucket, one column per listed device (``device_1`` ... in list order).

    The width of the result depends on the list alone, never on the data. A cell is null when
    the bucket lies outside that device's range; a column whose device is None is all null.
    """
    cells = [F.first(F.when(F.col("device_id") == F.lit(device), F.col(value)), ignorenulls=True).alias(f"device_{n + 1}")
             for n, device in enumerate(devices)]
    return resampled.where(F.col("device_id").isin([d for d in devices if d is not None])).groupBy(bucket).agg(*cells)


def long_non_empty(resampled: DataFrame, value: str = "max_temperature",
                   bucket: str = "bucket") -> DataFrame:
    """The long form with empty cells dropped: bucket, device_id, value."""
    return resampled.where(F.col(value).isNotNull()).select(bucket, "device_id", value)


def wide_to_long(wide: DataFrame, devices: list[str], value: str, bucket: str = "bucket") -> DataFrame:
    """The inverse of ``wide_by_device``: one row per bucket and listed device, empty cells dropped.

    ``unpivot`` keeps null cells, so they are filtered out afterwards.
    """
    names = [f"device_{i + 1}" for i in range(len(devices))]
    long = wide.unpivot([bucket], names, "_column", value)
    labels = F.create_map(*[x for n, d in zip(names, devices) for x in (F.lit(n), F.lit(d))])
    return (long
            .where(F.col(value).isNotNull())
            .select(bucket, labels[F.col("_column")].alias("device_id"), value))
