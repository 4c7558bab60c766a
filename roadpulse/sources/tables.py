"""Reading the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import apply_job_settings


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet`` (and apply
    the session settings the jobs rely on)."""
    apply_job_settings(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
