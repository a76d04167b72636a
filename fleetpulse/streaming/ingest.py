"""Streaming ingest of raw device readings into a readings table and a quarantine table.

Two streaming queries read the same raw files: one appends the typed rows that
strict parsing accepts, the other the raw rows it rejects, with reasons. Each
writes through Spark's file sink, whose commit log under the output folder
makes it exactly-once across restarts (a replayed micro-batch never adds its
files twice), and each has its own checkpoint. Every input row lands in
exactly one of the two tables; late rows are kept, since nothing here waits
for event time.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators.normalize import split_readings
from fleetpulse.schemas import DEVICE_READINGS_RAW, READINGS
from fleetpulse.session import new_work_folder
from fleetpulse.sources.tables import stream_path


def start_ingest(spark: SparkSession, source_dir: str, file_pattern: str, folder: str,
                 max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Starts both ingest queries; returns them. Outputs: ``folder``/readings and ``folder``/quarantine."""
    reader = spark.readStream.schema(DEVICE_READINGS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(stream_path(source_dir, file_pattern))
    accepted, rejected = split_readings(raw)
    queries = []
    for name, rows in (("readings", accepted), ("quarantine", rejected)):
        queries.append(rows.writeStream
                       .format("parquet")
                       .option("path", f"{folder}/{name}")
                       .option("checkpointLocation", f"{folder}/checkpoints/{name}")
                       .outputMode("append")
                       .trigger(**(trigger or {"availableNow": True}))
                       .start())
    return queries


def read_ingested(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The committed contents of the readings and quarantine tables."""
    readings = spark.read.schema(READINGS).parquet(f"{folder}/readings")
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    return readings, quarantine


def stream_readings_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Ingests the device readings as a stream; returns the final readings table."""
    folder = folder or new_work_folder(spark, "ingest")
    for query in start_ingest(spark, tables_dir, "device_readings.parquet", folder):
        query.awaitTermination()
    readings, _ = read_ingested(spark, folder)
    return readings.select("device_id", "ts", "temperature", "latitude", "longitude")

