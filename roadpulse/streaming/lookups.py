"""Streaming cache labels: a live request log labelled hit or miss per id.

A request may arrive after requests with a later time, and then changes the labels of its id from its own time on. Each
id's windows are kept as keyed state (:mod:`roadpulse.streaming.cache_windows`). A request is a miss if it opens a window or
if the store doesn't hold its id. So a batch gives the labels of its own requests, and of earlier ones that
open a window no longer, or only now.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse import schemas
from roadpulse.streaming.cache_windows import WindowKeeper, as_moments, by_id_group, start_keyed

#: ``is_new`` is false for a changed label of an earlier request.
LABELS = "request_id long, uuid string, ts_ms long, found boolean, status string, is_new boolean"
TOTALS = "batch_id long, hits long, misses long, not_found long"

# Workers need no installed copy of the package, as the module's code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LabelKeeper(WindowKeeper):
    """Labels of new requests, and changed labels of earlier ones."""

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = []
        for part in rows:
            found = part["found"].to_numpy(bool)
            if not found.all():
                yield self.labelled(part[~found], "miss", True, found=False)
            if found.any():
                known.append(part.loc[found, ["request_id", "uuid", "ts_ms"]])
        if known:
            new = pd.concat(known)
            before, after = self.update(as_moments(new))
            yield self.labelled(new, np.where(new["request_id"].isin(after.index), "miss", "hit"), True)
            for status, windows, others in (("miss", after, before), ("hit", before, after)):
                changed = windows[~windows.index.isin(others.index) & ~windows.index.isin(new["request_id"])]
                if len(changed):
                    yield self.labelled(changed.reset_index().rename(columns={"opened_ms": "ts_ms"}), status, False)

    @staticmethod
    def labelled(requests: pd.DataFrame, status, is_new: bool, found: bool = True) -> pd.DataFrame:
        return requests[["request_id", "uuid", "ts_ms"]].assign(found=found, status=status, is_new=is_new)


class CacheLookupStream:
    """Label a stream of id lookups under a time-to-live, per id, with the
    store held fixed. Labels and totals are tables in ``out_dir``."""

    def __init__(self, spark: SparkSession, store: DataFrame, out_dir: str, ttl_seconds: int = schemas.CACHE_TTL_SECONDS):
        self.spark, self.ttl_ms = spark, int(ttl_seconds) * 1000
        self.store_ids = store.select("uuid", F.lit(True).alias("held"))
        self.labels_path, self.totals_path = f"{out_dir}/labels", f"{out_dir}/totals"

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        """Append a batch's labels and the totals so far. A batch that is repeated after a stop appends equal rows."""
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("append").parquet(self.labels_path)
        written = self.spark.read.schema(f"{LABELS}, batch_id long").parquet(self.labels_path).where(F.col("batch_id") == batch_id)
        # Flags alone, as they are summed up by hash; whole labels would be sorted.
        hit, added, found = F.col("hit"), F.col("added"), F.col("found")
        once = written.groupBy("request_id").agg(F.max(F.col("status") == "hit").alias("hit"), F.max("is_new").alias("added"), F.max("found").alias("found"))
        change = once.agg(
            (F.count_if(hit) - F.count_if(~hit & ~added)).alias("hits"),
            (F.count_if(~hit) - F.count_if(hit & ~added)).alias("misses"),
            F.count_if(~found).alias("not_found"),
        )
        earlier = self._totals(F.col("batch_id") < batch_id).select("hits", "misses", "not_found")
        sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("hits", "misses", "not_found")]
        change.union(earlier).agg(*sums).select(F.lit(batch_id).cast("long").alias("batch_id"), "*").write.mode("append").parquet(self.totals_path)

    def _totals(self, batches) -> DataFrame:
        """The totals after the last of ``batches``: one row, or none."""
        return self.spark.read.schema(TOTALS).parquet(self.totals_path).where(batches).orderBy(F.desc("batch_id")).limit(1)

    def start(self, requests_stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start or resume the stream; ids' windows and the position in the input lie in ``checkpoint``."""
        for schema, path in ((f"{LABELS}, batch_id long", self.labels_path), (TOTALS, self.totals_path)):
            self.spark.createDataFrame([], schema).write.mode("append").parquet(path)
        known = requests_stream.join(self.store_ids, "uuid", "left").select(
            "uuid", "request_id", "ts_ms", F.coalesce("held", F.lit(False)).alias("found")
        )
        labels = by_id_group(known).transformWithStateInPandas(LabelKeeper(self.ttl_ms), LABELS, outputMode="Update", timeMode="None")
        return start_keyed(labels, self.publish, checkpoint, available_now)

    def labels(self) -> DataFrame:
        """The current label of every request read so far."""
        rows = self.spark.read.schema(f"{LABELS}, batch_id long").parquet(self.labels_path)
        latest = rows.groupBy("request_id").agg(F.max_by(F.struct("uuid", "ts_ms", "found", "status"), "batch_id").alias("l"))
        return latest.select("request_id", "l.uuid", "l.ts_ms", "l.found", F.when(F.col("l.found"), 200).otherwise(404).cast("int").alias("http_status"), "l.status")

    def tally(self) -> DataFrame:
        """The totals published after the last batch."""
        zeros = self.spark.createDataFrame([(-1, 0, 0, 0)], TOTALS)
        return self._totals(F.lit(True)).union(zeros).orderBy(F.desc("batch_id")).limit(1).select("hits", "misses", "not_found")
