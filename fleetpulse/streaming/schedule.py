"""The probe rollup refresh on a schedule, driven by a stream trigger.

A stream over the raw probe files fires a micro-batch when new files have
arrived, at most once per trigger interval (ten minutes by default). Each
micro-batch runs one refresh of the probe rollup store over all readings, whose
progress marker makes a replayed or retried run store nothing twice. The
stream's checkpoint records which files each run has seen.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans import etl
from fleetpulse.schemas import PROBE_READINGS_RAW


def schedule_probe_refresh(spark: SparkSession, source_dir: str, file_pattern: str, store: str, checkpoint: str,
                           every: str = "10 minutes", trigger: dict | None = None):
    """Starts the scheduled refresh; returns the streaming query.

    ``trigger`` overrides the interval, e.g. ``{"availableNow": True}`` for one
    catch-up run over what has arrived.
    """
    arrivals = (spark.readStream.schema(PROBE_READINGS_RAW)
                .option("pathGlobFilter", file_pattern)
                .parquet(source_dir))

    def on_batch(batch: DataFrame, epoch: int) -> None:
        readings = spark.read.schema(PROBE_READINGS_RAW).option("pathGlobFilter", file_pattern).parquet(source_dir)
        etl.refresh_probe_rollups(spark, readings, store)

    return (arrivals.writeStream
            .foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": every}))
            .start())
