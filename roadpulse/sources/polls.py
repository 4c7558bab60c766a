"""Landed feed responses: one record per poll with its id, fetch time, HTTP
status and body text, as something outside the engine lands them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.session import apply_job_settings


#: How landed JSON lines spell fetch times: with their offset, and up to microseconds.
TIMES = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"


def write_polls_json(polls: DataFrame, path: str) -> None:
    """Write responses as a new folder of JSON-lines files, one object per response with its body as a string."""
    polls.select(*schemas.POLLS_SCHEMA.fieldNames()).write.json(path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def read_polls(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed responses with the declared schema (JSON lines or Parquet).

    Bodies stay text; they are parsed later, so a bad body can never fail the read.
    """
    apply_job_settings(spark)
    reader = spark.read.schema(schemas.POLLS_SCHEMA)
    if fmt == "json":
        return reader.json(path, mode="PERMISSIVE", timestampFormat=TIMES)
    return reader.format(fmt).load(path).select(*schemas.POLLS_SCHEMA.fieldNames())
