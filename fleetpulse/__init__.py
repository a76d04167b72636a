"""fleetpulse: telemetry analytics for moving devices and weather-balloon probes on Spark.

Raw readings (device, epoch time, sensor values and a JSON position) become typed
time series; on top of them the package computes previous positions and leg
distances, hourly and interval rollups with gap counts, latest-N reports,
profiles, reshaped tables, idempotent refreshes of rollup tables in Parquet or
JDBC stores, and the same rollups on Structured Streaming.

Layout:

- ``functions``: column expressions (parsing, distances, buckets, labels).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``sources``: table readers and writers (Parquet, raw layout, JDBC).
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
