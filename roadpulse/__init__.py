"""roadpulse: road-traffic alert analytics on Apache Spark.

Ingests landed feed responses into an alert store that keeps the first
version of every alert id, cleans the flat alert export, reports incidents by
commune, type and day, and analyses id lookups against the store (cache hits
and misses under a time-to-live). Batch jobs are DataFrame transforms; the
streaming jobs run the same transforms under Structured Streaming.
"""

__version__ = "0.1.0"
