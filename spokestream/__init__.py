"""spokestream: bike-share station feed analytics on Apache Spark.

The library turns raw message-bus records of bike-share feeds into a clean
station table, a latest-state station mart, an enriched status/information
snapshot, data-quality metrics and per-station analytics.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code serves batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
