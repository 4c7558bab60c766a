"""Session setup: the settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and
# aggregates at run time, coalesces small shuffle partitions and splits
# skewed ones; times are UTC so day and hour buckets never depend on the
# machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Settings the JSON-reading jobs set on the session they are given: objects
# with repeated keys are valid JSON (the last occurrence wins, as in Python's
# json module) instead of failing to parse.
JOB_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_job_settings(spark: SparkSession) -> None:
    """Set :data:`JOB_CONF` on ``spark``."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)


def build_session(app_name: str = "roadpulse", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`DEFAULT_CONF` plus ``conf``; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **JOB_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()

