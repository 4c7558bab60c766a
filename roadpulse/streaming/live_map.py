"""The alerts that are on the live map right now, kept current from the feed as it lands.

Time on the map goes by the latest successful response. It never runs back, so an alert that left needs no memory: only
a newer response can bring it back. The map after one batch is therefore all that the next one needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.jsonfields import json_string
from roadpulse.operators.polls import alerts_array, filter_ok_polls, with_parsed_body

MAP = "uuid string, last_seen_at timestamp, poll_id bigint, pos int, doc string"
#: How long an alert stays on the map after the last response that holds it.
LIVE_SECONDS = 300


def shown_alerts(polls: DataFrame) -> DataFrame:
    """The alerts of successful responses as rows of the map; one without a usable id, or an empty response, has a null ``uuid``."""
    alerts = F.posexplode_outer(alerts_array(F.col("body"), F.col("_v"))).alias("pos", "elem")
    usable = with_parsed_body(filter_ok_polls(polls)).where(alerts_array(F.col("body"), F.col("_v")).isNotNull())
    uuid = F.nullif(json_string(F.col("elem"), "$.uuid"), F.lit(""))
    return usable.select("poll_id", "fetched_at", alerts).select(
        uuid.alias("uuid"), F.col("fetched_at").alias("last_seen_at"), "poll_id", "pos", F.when(uuid.isNotNull(), F.to_json("elem")).alias("doc")
    )


class LiveMapStream:
    """Publish the map after each batch as a folder of its own below ``out_path``; :meth:`current` reads the last.

    Each batch starts from the folder of the one before, so ``out_path`` belongs to one checkpoint.
    """

    def __init__(self, spark: SparkSession, out_path: str, live_seconds: int = LIVE_SECONDS):
        self.spark, self.out_path, self.live_seconds = spark, out_path, live_seconds

    def _read(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(MAP).parquet(f"{self.out_path}/batch_id={batch_id}")

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        """Write the map as of this batch. A batch that is repeated after a stop writes equal rows, which count once."""
        shown = shown_alerts(batch)
        if batch_id > 0:
            shown = shown.unionByName(self._read(batch_id - 1))
        # The latest response decides; within it, the first place.
        version = F.struct("last_seen_at", "poll_id", (-F.col("pos")).alias("place"), "doc")
        latest = shown.groupBy("uuid").agg(F.max(version).alias("v")).persist()
        try:
            now = latest.agg(F.max(F.unix_micros("v.last_seen_at"))).first()[0]
            live = latest.where(F.col("uuid").isNotNull() & (F.unix_micros("v.last_seen_at") > F.lit(now) - self.live_seconds * 1_000_000))
            # A row without an id keeps the time, also of an empty map.
            clock = self.spark.range(1).select(F.lit(None), F.timestamp_micros(F.lit(now).cast("bigint")), *[F.lit(None)] * 3)
            rows = live.select("uuid", "v.last_seen_at", "v.poll_id", (-F.col("v.place")).alias("pos"), "v.doc").union(clock)
            rows.write.mode("append").parquet(f"{self.out_path}/batch_id={batch_id}")
        finally:
            latest.unpersist()

    def start(self, polls: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start or resume the stream of landed responses."""
        writer = polls.writeStream.foreachBatch(self.publish).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def current(self) -> DataFrame:
        """(uuid, last_seen_at, poll_id, pos, doc) of the alerts that were on the map after the last batch."""
        last = self.spark.read.schema(f"{MAP}, batch_id bigint").parquet(self.out_path).agg(F.max("batch_id")).first()[0]
        return self._read(last).where("uuid is not null").dropDuplicates(["uuid"])
