"""sapwood: plant-sensor telemetry analytics on Spark.

The library turns raw sensor API payloads into dimension and fact tables,
cleans readings with per-plant, per-day interquartile fences, archives daily
summaries and answers live and historical questions about the collection.

Layout:

* ``sapwood.functions``  column expressions (health labels, JSON and time parsing, rounding)
* ``sapwood.operators``  ``DataFrame -> DataFrame`` operators, lazy and side-effect free
* ``sapwood.sources``    readers and writers for the stored tables, payloads and archive
* ``sapwood.plans``      named queries and jobs that read a table folder and run operators
* ``sapwood.streaming``  Structured Streaming forms of the ingest and live views
"""

__version__ = "0.1.0"
