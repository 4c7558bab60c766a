"""Cache entry lifetimes kept current from a live stream of lookups.

A late request can open a new window, move the following ones or turn one into a hit. So each id keeps the
moments at which it was asked for. Ids are dealt over a fixed number of groups, and a group's moments lie in chunks of
time that are entries of their own. A window never outlasts the chunk after its own; a batch therefore reads and rewrites
only the chunks that it touches, and later ones for as long as their first windows change. All ids of a chunk are
read, merged and scanned together, as most ids have only a few requests in a batch.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from roadpulse import schemas

CHANGES = "request_id long, uuid string, opened_ms long, expires_ms long, hits long, removed boolean"
#: The state store that keeps each chunk as an entry of its own, and saves a batch's changes instead of all entries.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: Groups of ids, each with a state of its own. A checkpoint is bound to this number.
ID_GROUPS = 256

#: When an id was asked for, with the smallest request id and the number of requests at that time.
MOMENTS = pa.schema([("uuid", pa.string()), ("ts_ms", pa.int64()), ("request_id", pa.int64()), ("requests", pa.int64())])
WINDOWS = pa.schema([("uuid", pa.string()), ("opened_ms", pa.int64()), ("request_id", pa.int64()), ("hits", pa.int64())])

#: Windows that reach into the next chunk, by id: time and request that opened them, hits so far.
Reaching = dict[str, tuple[int, int, int]]

# Workers need no installed copy of the package, as the module's code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_moments(requests: pd.DataFrame) -> pa.Table:
    """Each request as a moment of its own."""
    return pa.Table.from_pandas(requests[["uuid", "ts_ms", "request_id"]].assign(requests=1), MOMENTS, preserve_index=False)


def by_id(windows: pa.Table | pa.RecordBatch) -> Reaching:
    """One window for each id."""
    uuids, *rest = (column.to_pylist() for column in windows.columns)
    return dict(zip(uuids, zip(*rest)))


def merge_moments(moments: pa.Table) -> pa.Table:
    """One moment for each id and time, in this order."""
    merged = moments.group_by(["uuid", "ts_ms"], use_threads=False).aggregate([("request_id", "min"), ("requests", "sum")])
    return merged.sort_by([("uuid", "ascending"), ("ts_ms", "ascending")]).rename_columns(MOMENTS.names).combine_chunks()


def scan_chunk(moments: pa.Table, entering: Reaching, start_ms: int, chunk_ms: int, ttl_ms: int) -> tuple[pa.Table, Reaching]:
    """The windows that are open in a chunk, from its merged moments and the windows that reach into it; and those that reach
    into the next one."""
    ids = moments["uuid"].combine_chunks().dictionary_encode()
    place = {uuid: i for i, uuid in enumerate(ids.dictionary.to_pylist())}
    times, requests = moments["ts_ms"].to_numpy(), np.concatenate(([0], np.cumsum(moments["requests"].to_numpy())))
    # Ids follow one another on one time axis, each on a stretch that its last window can't leave.
    stretch = chunk_ms + ttl_ms
    axis = ids.indices.to_numpy().astype(np.int64) * stretch + times - start_ms
    firsts = np.searchsorted(axis, np.arange(len(place) + 1) * stretch)
    starts, carried = firsts[:-1].tolist(), []
    for uuid, (opened, request_id, hits) in entering.items():
        i = place.get(uuid)
        if i is not None:
            starts[i] = int(np.searchsorted(axis, i * stretch + opened + ttl_ms - start_ms))
            hits += int(requests[starts[i]] - requests[firsts[i]])
        carried.append((uuid, opened, request_id, hits))
    beyond = np.searchsorted(axis, axis + ttl_ms)
    following, opening = beyond.tolist(), []
    for at, end in zip(starts, firsts[1:].tolist()):
        while at < end:
            opening.append(at)
            at = following[at]
    chosen = np.array(opening, np.int64)
    hits = requests[beyond[chosen]] - requests[chosen] - 1
    opened = pa.table([moments["uuid"].take(chosen), times[chosen], moments["request_id"].take(chosen), hits], schema=WINDOWS)
    windows = pa.concat_tables([pa.table([list(x) for x in zip(*carried)] or [[]] * 4, schema=WINDOWS), opened])
    return windows, by_id(opened.filter(times[chosen] + ttl_ms > start_ms + chunk_ms))


class WindowKeeper(StatefulProcessor):
    """Per group of ids: its chunks of moments, each with the windows that reach into the next one."""

    def __init__(self, ttl_ms: int):
        self.ttl_ms = ttl_ms
        self.chunk_ms = 24 * ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.chunks = handle.getMapState("chunks", "chunk long", "moments binary, reaching binary")

    def _read(self, chunk: int) -> tuple[pa.Table, Reaching]:
        if not self.chunks.containsKey((chunk,)):
            return MOMENTS.empty_table(), {}
        moments, reaching = (pa.ipc.read_record_batch(pa.py_buffer(x), schema) for x, schema in zip(self.chunks.getValue((chunk,)), (MOMENTS, WINDOWS)))
        return pa.Table.from_batches([moments]), by_id(reaching)

    def _write(self, chunk: int, moments: pa.Table, reaching: Reaching) -> None:
        rows = pa.RecordBatch.from_pylist([dict(zip(WINDOWS.names, (uuid, *window))) for uuid, window in reaching.items()], WINDOWS)
        self.chunks.updateValue((chunk,), tuple(x.serialize().to_pybytes() for x in (moments.to_batches()[0], rows)))

    def update(self, new: pa.Table) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Add moments to the group's chunks; the windows around them before and after, by opening request."""
        new = new.sort_by("ts_ms")
        touched, at = np.unique(new["ts_ms"].to_numpy() // self.chunk_ms, return_index=True)
        added = {chunk: new.slice(a, b - a) for chunk, a, b in zip(touched.tolist(), at.tolist(), [*at[1:].tolist(), len(new)])}
        before, after = [WINDOWS.empty_table()], [WINDOWS.empty_table()]
        was = now = done = None
        for chunk in added:
            if done is not None and chunk <= done:
                continue  # reached from an earlier one
            if done is None or chunk != done + 1:
                was = now = self._read(chunk - 1)[1]
            while True:
                bounds = chunk * self.chunk_ms, self.chunk_ms, self.ttl_ms
                moments = self._read(chunk)[0]
                old, was = scan_chunk(moments, was, *bounds)
                if chunk in added:
                    moments = merge_moments(pa.concat_tables([moments, added[chunk]]))
                found, now = scan_chunk(moments, now, *bounds)
                self._write(chunk, moments, now)
                before.append(old)
                after.append(found)
                done, chunk = chunk, chunk + 1
                if chunk not in added and (was == now or not self.chunks.containsKey((chunk,))):
                    break
        # A window that reaches into the next chunk is listed there again, with all its hits.
        return tuple(pa.concat_tables(x).to_pandas().drop_duplicates("request_id", keep="last").set_index("request_id") for x in (before, after))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before, after = self.update(pa.concat_tables([as_moments(part) for part in rows]))
        earlier = before.reindex(after.index)
        changed = after[(after["opened_ms"] != earlier["opened_ms"]) | (after["hits"] != earlier["hits"])].assign(removed=False)
        gone = before[~before.index.isin(after.index)].assign(removed=True)
        for windows in (changed, gone):
            if len(windows):
                windows = windows.reset_index().assign(expires_ms=windows["opened_ms"].to_numpy() + self.ttl_ms)
                yield windows[["request_id", "uuid", "opened_ms", "expires_ms", "hits", "removed"]]

    def close(self) -> None:
        pass


def by_id_group(requests: DataFrame) -> GroupedData:
    """Rows grouped as :class:`WindowKeeper` keeps them: all rows of an id in one of :data:`ID_GROUPS` groups."""
    return requests.withColumn("id_group", F.pmod(F.xxhash64("uuid"), F.lit(ID_GROUPS)).cast("int")).groupBy("id_group")


def window_changes(requests: DataFrame, store: DataFrame, ttl_seconds: int = schemas.CACHE_TTL_SECONDS) -> DataFrame:
    """A stream of windows that requests open or change, and of those that late requests remove (``removed``)."""
    known = requests.join(store.select("uuid"), "uuid", "left_semi").select("uuid", "request_id", "ts_ms")
    return by_id_group(known).transformWithStateInPandas(WindowKeeper(ttl_seconds * 1000), CHANGES, outputMode="Update", timeMode="None")


def start_keyed(changes: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream whose state needs :data:`STATE_STORE`; other streams of the session keep their setting."""
    conf = changes.sparkSession.conf
    earlier = {setting: conf.get(setting, None) for setting in STATE_STORE}
    try:
        for setting, value in STATE_STORE.items():
            conf.set(setting, value)
        writer = changes.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for setting, value in earlier.items():
            conf.unset(setting) if value is None else conf.set(setting, value)


class CacheWindowStream:
    """Publish window changes after each batch to the table ``out_path``, from which :meth:`current` reads the windows that hold."""

    def __init__(self, spark: SparkSession, store: DataFrame, out_path: str, ttl_seconds: int = schemas.CACHE_TTL_SECONDS):
        self.spark, self.store, self.out_path, self.ttl_seconds = spark, store, out_path, ttl_seconds

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        """Append a batch's changes. A batch that is repeated after a stop appends equal rows, which change nothing."""
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(self.out_path)

    def start(self, requests: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start or resume the stream; the chunks and the position in the input lie in ``checkpoint``."""
        self.spark.createDataFrame([], f"{CHANGES}, batch_id long").write.mode("append").parquet(self.out_path)
        return start_keyed(window_changes(requests, self.store, self.ttl_seconds), self.publish, checkpoint, available_now)

    def current(self) -> DataFrame:
        """(request_id, uuid, opened_ms, expires_ms, hits) of all windows as of the last batch."""
        changes = self.spark.read.schema(f"{CHANGES}, batch_id long").parquet(self.out_path)
        window = F.struct("uuid", "opened_ms", "expires_ms", "hits", "removed")
        latest = changes.groupBy("request_id").agg(F.max_by(window, "batch_id").alias("w"))
        return latest.where("not w.removed").select("request_id", "w.uuid", "w.opened_ms", "w.expires_ms", "w.hits")
