"""Streaming cleaning and reports over raw export rows.

Rows are validated and normalised as in batch; repeats are removed with
Spark's streaming de-duplication (state in the checkpoint, no watermark:
publication times reach a year back, so nothing may ever count as late).
Reports are streaming aggregates in update mode; each micro-batch's updated
groups are committed to a ledger, and the current report is the latest row
per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators import cleaning, reports
from roadpulse.streaming.feed import _trigger, latest_per_key
from roadpulse.streaming.ledger import BatchLedger


def clean_stream(raw_stream: DataFrame) -> DataFrame:
    """Distinct clean incidents of a raw stream, each emitted once."""
    return cleaning.clean_rows(raw_stream).dropDuplicates()


def start_clean_incidents(raw_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append clean incidents to the Parquet folder ``out_path``."""
    w = clean_stream(raw_stream).writeStream.format("parquet").option("path", out_path)
    w = w.option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(w, available_now).start()


_REPORTS = {
    "commune_type": (reports.report_by_commune_type, ["comuna", "tipo_incidente"]),
    "day_type": (reports.report_by_day_type, ["dia", "tipo_incidente"]),
}


class ReportStream:
    """Keep one incident report (``commune_type`` or ``day_type``) current."""

    def __init__(self, spark: SparkSession, kind: str, state_dir: str):
        self.build, self.keys = _REPORTS[kind]
        self.spark = spark
        self.state_dir = f"{state_dir}/{kind}"
        self.ledger = None

    def _ledger(self, schema: T.StructType) -> BatchLedger:
        if self.ledger is None:
            self.ledger = BatchLedger(self.spark, self.state_dir, schema)
        return self.ledger

    def start(self, raw_stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        updates = self.build(clean_stream(raw_stream))
        ledger = self._ledger(updates.schema)

        def publish(batch: DataFrame, batch_id: int) -> None:
            ledger.write(batch, batch_id)

        w = updates.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
        return _trigger(w, available_now).start()

    def current(self, schema: T.StructType) -> DataFrame:
        """The report as of the last committed micro-batch."""
        return latest_per_key(self._ledger(schema).committed(), self.keys)


REPORT_SCHEMAS = {
    "commune_type": T.StructType([
        T.StructField("comuna", T.StringType(), True),
        T.StructField("tipo_incidente", T.StringType(), True),
        T.StructField("cantidad_eventos", T.LongType(), False),
        T.StructField("avg_votos", T.DoubleType(), True),
        T.StructField("avg_confiabilidad", T.DoubleType(), True),
    ]),
    "day_type": T.StructType([
        T.StructField("dia", T.LongType(), True),
        T.StructField("tipo_incidente", T.StringType(), True),
        T.StructField("total_eventos", T.LongType(), False),
        T.StructField("avg_votos", T.DoubleType(), True),
    ]),
}


def read_report(spark: SparkSession, kind: str, state_dir: str) -> DataFrame:
    """The current report kept by a :class:`ReportStream` under ``state_dir``."""
    return ReportStream(spark, kind, state_dir).current(REPORT_SCHEMAS[kind]).select(
        *[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMAS[kind].fields]
    )
