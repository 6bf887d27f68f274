"""martflow: booking, retail and sensor analytics as Spark DataFrame jobs.

Sub-packages:

* ``functions``  – reusable Column expressions (exact rounding, text parsing, labels).
* ``sources``    – table readers (Parquet folders, CSV, delimited text, JSON, JDBC).
* ``sinks``      – writers (append, versioned full refresh, CSV, text reports, clustered layout).
* ``operators``  – DataFrame -> DataFrame building blocks grouped by subject area.
* ``plans``      – runnable jobs: each takes ``(spark, data_dir, ...)`` and returns a DataFrame.
* ``streaming``  – Structured Streaming jobs (file inbox, sensor decoding, routing).
"""

__version__ = "0.1.0"
