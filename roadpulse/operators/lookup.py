"""Id lookups against the store, and the cache behaviour they imply.

The lookup service answers ``GET /evento/<uuid>`` from a cache with a fixed
time-to-live, falling back to the store on a miss. Over a logged request table
that becomes a labelling problem: per id, in (ts_ms, request_id) order, a
request is a *hit* if it falls before the expiry of the latest miss, else a
*miss* that opens a new window ``[ts, ts + ttl)``. Hits never extend a window,
and ids the store does not hold always miss and open nothing.

That rule is a recurrence, so it is computed in three steps:

1. **Nodes.** Requests of found ids collapse to one row per (uuid, ts_ms)
   with the smallest request id and the request count. The aggregate runs
   map-side first, so bursts of one id in one millisecond shrink before the
   shuffle, and the grouping key includes the time, so a hot id spreads
   over many reducers.
2. **Openings.** Nodes are hash-partitioned by id and sorted by time; one
   pass per partition (``mapInPandas``) streams the sorted Arrow batches and
   jumps from each opening straight to the first node at or after its expiry
   (a binary search), carrying only (id, expiry, open window) across batches.
   It emits one row per window: the opening request and how many hits the
   window served. Several time-to-live settings share one sort.
3. **Labels and tallies** join back on keys that are unique or include the
   time, or are unions of partial counts followed by one aggregate, so no
   step groups all requests of a hot id in one place.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schemas
from roadpulse.functions.jsonfields import is_json_object, json_envelope
from roadpulse.operators.partitioning import hot_keys, salted_left_join
from roadpulse.operators.ttl_split import split_window_openings
from roadpulse.sources.workspace import stored

OPENINGS_SCHEMA = T.StructType([
    T.StructField("ttl_ms", T.LongType(), False),
    T.StructField("uuid", T.StringType(), False),
    T.StructField("opened_ms", T.LongType(), False),
    T.StructField("request_id", T.LongType(), False),
    T.StructField("hits", T.LongType(), False),
])

_NO_EXPIRY = np.iinfo(np.int64).min

# Ids with at least this many requests have their timeline split across
# tasks instead of being scanned by one.
HOT_ID_REQUESTS = 2_000_000

# The per-partition scan runs in Python workers; shipping this module's code
# with the task means workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nodes(requests: DataFrame) -> DataFrame:
    return requests.groupBy("uuid", "ts_ms").agg(F.min("request_id").alias("rid"), F.count(F.lit(1)).alias("n"))


def found_nodes(requests: DataFrame, store: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """(uuid, ts_ms, rid, n) for requests of ids the store holds: one row per
    id and millisecond, with the smallest request id and the request count.

    Requests of ids in ``hot`` meet a broadcast list of those that the store
    holds, so no task receives all nodes of one id. ``is_hot`` then marks their
    nodes, so that later steps can read either kind without computing the other."""
    held = store.select("uuid")
    if hot is None:
        return _nodes(requests).join(held, "uuid", "left_semi")
    hot = F.broadcast(hot)
    cold = _nodes(requests.join(hot, "uuid", "left_anti")).join(held, "uuid", "left_semi")
    asked = _nodes(requests.join(F.broadcast(held.join(hot, "uuid", "left_semi")), "uuid", "left_semi"))
    return cold.withColumn("is_hot", F.lit(False)).unionByName(asked.withColumn("is_hot", F.lit(True)))


class _WindowScan:
    """Per-partition scan state for one time-to-live."""

    def __init__(self, ttl_ms: int):
        self.ttl = ttl_ms
        self.uuid = None
        self.expiry = _NO_EXPIRY
        self.open = None  # [uuid, opened_ms, request_id, hits]
        self.out: list[tuple] = []

    def _close(self):
        if self.open is not None:
            self.out.append((self.ttl, *self.open))
            self.open = None

    def segment(self, uuid, ts: np.ndarray, rid: np.ndarray, n: np.ndarray, init_expiry) -> None:
        """Consume one id's nodes (sorted by time) from one batch."""
        if uuid != self.uuid:
            self._close()
            self.uuid = uuid
            self.expiry = _NO_EXPIRY if init_expiry is None else int(init_expiry)
        csum = np.concatenate(([0], np.cumsum(n, dtype=np.int64)))
        size = len(ts)
        i = int(np.searchsorted(ts, self.expiry, side="left"))
        if self.open is not None:
            # Nodes before the next opening belong to the window still open.
            self.open[3] += int(csum[i])
        while i < size:
            self._close()
            opened = int(ts[i])
            self.expiry = opened + self.ttl
            j = int(np.searchsorted(ts, self.expiry, side="left"))
            # Every request in [i, j) falls in this window; all but the
            # opening request are hits.
            self.open = [uuid, opened, int(rid[i]), int(csum[j] - csum[i]) - 1]
            i = j

    def drain(self, final: bool = False) -> list[tuple]:
        if final:
            self._close()
        out, self.out = self.out, []
        return out


def _scan_windows(ttls_ms: Sequence[int]):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states = [_WindowScan(t) for t in ttls_ms]
        for pdf in batches:
            if pdf.empty:
                continue
            uuids = pdf["uuid"].to_numpy()
            ts = pdf["ts_ms"].to_numpy(dtype=np.int64)
            rid = pdf["rid"].to_numpy(dtype=np.int64)
            n = pdf["n"].to_numpy(dtype=np.int64)
            init = pdf["init_expiry"].to_numpy() if "init_expiry" in pdf.columns else None
            cuts = np.flatnonzero(uuids[1:] != uuids[:-1]) + 1
            bounds = np.concatenate(([0], cuts, [len(pdf)]))
            for a, b in zip(bounds[:-1], bounds[1:]):
                first_init = None
                if init is not None and not pd.isna(init[a]):
                    first_init = int(init[a])
                for st in states:
                    st.segment(uuids[a], ts[a:b], rid[a:b], n[a:b], first_init)
            rows = [r for st in states for r in st.drain()]
            if rows:
                yield pd.DataFrame.from_records(rows, columns=OPENINGS_SCHEMA.fieldNames())
        rows = [r for st in states for r in st.drain(final=True)]
        if rows:
            yield pd.DataFrame.from_records(rows, columns=OPENINGS_SCHEMA.fieldNames())

    return scan


def _scan_openings(nodes: DataFrame, ttls_seconds: Sequence[int], partitions: int | None = None) -> DataFrame:
    ttls_ms = [int(s) * 1000 for s in ttls_seconds]
    cols = ["uuid", "ts_ms", "rid", "n"] + (["init_expiry"] if "init_expiry" in nodes.columns else [])
    parts = [partitions] if partitions else []
    ordered = nodes.select(*cols).repartition(*parts, "uuid").sortWithinPartitions("uuid", "ts_ms")
    return ordered.mapInPandas(_scan_windows(ttls_ms), OPENINGS_SCHEMA)


def hot_ids(requests: DataFrame, min_requests: int = HOT_ID_REQUESTS) -> DataFrame:
    """(uuid) of the heaviest ids with at least ``min_requests`` requests, a
    list short enough to broadcast (:func:`roadpulse.operators.partitioning.hot_keys`)."""
    return hot_keys(requests.select("uuid"), "uuid", min_requests)


def hot_ids_or_none(requests: DataFrame, min_requests: int = HOT_ID_REQUESTS) -> DataFrame | None:
    """:func:`hot_ids`, or None when there are none, so that logs without hot ids
    get plans with no split or salted branches. The ids are counted once, here;
    the short list is held in the plan."""
    hot = hot_ids(requests, min_requests)
    found = hot.collect()
    return requests.sparkSession.createDataFrame(found, hot.schema) if found else None


def window_openings(nodes: DataFrame, ttls_seconds: Sequence[int] = (schemas.CACHE_TTL_SECONDS,),
                    hot: DataFrame | None = None) -> DataFrame:
    """(ttl_ms, uuid, opened_ms, request_id, hits): one row per cache window.

    ``nodes`` is :func:`found_nodes` output, optionally with ``init_expiry``
    (an expiry carried in from earlier data, used by the streaming job).
    Ids listed in ``hot`` (see :func:`hot_ids`) are split along their
    timeline (:mod:`roadpulse.operators.ttl_split`); the rest go through one
    sorted scan per partition. The split reads its nodes several times for each
    time-to-live, so they are stored once.
    """
    if hot is None or "init_expiry" in nodes.columns:
        return _scan_openings(nodes, ttls_seconds)
    if "is_hot" not in nodes.columns:
        marked = nodes.join(F.broadcast(hot.select("uuid", F.lit(True).alias("is_hot"))), "uuid", "left")
        nodes = marked.withColumn("is_hot", F.coalesce("is_hot", F.lit(False)))
    cold = _scan_openings(nodes.where(~F.col("is_hot")), ttls_seconds)
    hot_nodes = stored(nodes.sparkSession, nodes.where("is_hot").drop("is_hot"), "hot-nodes")
    for s in ttls_seconds:
        cold = cold.unionByName(split_window_openings(hot_nodes, s))
    return cold


def cache_windows(requests: DataFrame, store: DataFrame, ttl_seconds: int = schemas.CACHE_TTL_SECONDS) -> DataFrame:
    """(request_id, uuid, opened_ms, expires_ms, hits): every cache entry lifetime."""
    hot = hot_ids_or_none(requests)
    w = window_openings(found_nodes(requests, store, hot), [ttl_seconds], hot)
    return w.select(
        "request_id",
        "uuid",
        "opened_ms",
        (F.col("opened_ms") + F.col("ttl_ms")).alias("expires_ms"),
        "hits",
    )


def label_requests(requests: DataFrame, store: DataFrame, ttl_seconds: int = schemas.CACHE_TTL_SECONDS,
                   hot: DataFrame | None | str = "find") -> DataFrame:
    """(request_id, uuid, ts_ms, found, http_status, status) for every request.

    Requests join back to their node on (uuid, ts_ms), a key that spreads a
    hot id over time; the node carries whether its first request opened a window.
    ``hot`` is the hot-id list (None when there are none); by default it is
    found from ``requests``.
    """
    if isinstance(hot, str):
        hot = hot_ids_or_none(requests)
    nodes = found_nodes(requests, store, hot)
    opens = window_openings(nodes, [ttl_seconds], hot).select(
        "uuid", F.col("opened_ms").alias("ts_ms"), F.col("request_id").alias("opening_rid")
    )
    node_flags = nodes.select("uuid", "ts_ms", F.lit(True).alias("found")).join(opens, ["uuid", "ts_ms"], "left")
    found = F.coalesce(F.col("found"), F.lit(False))
    hit = found & ~F.coalesce(F.col("request_id") == F.col("opening_rid"), F.lit(False))
    return requests.join(node_flags, ["uuid", "ts_ms"], "left").select(
        "request_id",
        "uuid",
        "ts_ms",
        found.alias("found"),
        F.when(found, 200).otherwise(404).cast("int").alias("http_status"),
        F.when(hit, "hit").otherwise("miss").alias("status"),
    )


def hit_miss_summary(labelled: DataFrame) -> DataFrame:
    """(hits, misses, not_found) from labelled requests; an empty input gives zeros."""
    h = F.col("status").eqNullSafe("hit")
    return labelled.agg(
        F.count_if(h).alias("hits"),
        F.count_if(~h).alias("misses"),
        F.count_if(~h & (F.col("http_status") == 404)).alias("not_found"),
    )


def hit_miss_tally(requests: DataFrame, store: DataFrame, ttl_seconds: int = schemas.CACHE_TTL_SECONDS) -> DataFrame:
    """(hits, misses, not_found) over the whole log, from partial counts only."""
    hot = hot_ids_or_none(requests)
    nodes = found_nodes(requests, store, hot)
    opens = window_openings(nodes, [ttl_seconds], hot)
    parts = (
        requests.select(F.lit(1).cast("long").alias("req"), F.lit(0).cast("long").alias("found"), F.lit(0).cast("long").alias("hits"))
        .unionByName(nodes.select(F.lit(0).cast("long").alias("req"), F.col("n").alias("found"), F.lit(0).cast("long").alias("hits")))
        .unionByName(opens.select(F.lit(0).cast("long").alias("req"), F.lit(0).cast("long").alias("found"), F.col("hits")))
    )
    tot = parts.agg(
        F.coalesce(F.sum("req"), F.lit(0)).alias("req"),
        F.coalesce(F.sum("found"), F.lit(0)).alias("found"),
        F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
    )
    return tot.select(
        F.col("hits").cast("long").alias("hits"),
        (F.col("req") - F.col("hits")).cast("long").alias("misses"),
        (F.col("req") - F.col("found")).cast("long").alias("not_found"),
    )


def hit_miss_by_uuid(requests: DataFrame, store: DataFrame, ttl_seconds: int = schemas.CACHE_TTL_SECONDS) -> DataFrame:
    """(uuid, requests, hits, misses, found) per requested id, as typed."""
    hot = hot_ids_or_none(requests)
    opens = window_openings(found_nodes(requests, store, hot), [ttl_seconds], hot)
    zero = F.lit(0).cast("long")
    parts = (
        requests.select("uuid", F.lit(1).cast("long").alias("req"), zero.alias("hits"), F.lit(False).alias("found"))
        .unionByName(opens.select("uuid", zero.alias("req"), F.col("hits"), F.lit(False).alias("found")))
        .unionByName(store.select("uuid", zero.alias("req"), zero.alias("hits"), F.lit(True).alias("found")))
    )
    agg = parts.groupBy("uuid").agg(
        F.sum("req").alias("requests"),
        F.sum("hits").alias("hits"),
        F.max(F.col("found").cast("int")).alias("found"),
    )
    return agg.where(F.col("requests") > 0).select(
        "uuid",
        F.col("requests").cast("long").alias("requests"),
        F.col("hits").cast("long").alias("hits"),
        (F.col("requests") - F.col("hits")).cast("long").alias("misses"),
        (F.col("found") == 1).alias("found"),
    )


def hit_miss_by_hour(requests: DataFrame, store: DataFrame, ttl_seconds: int = schemas.CACHE_TTL_SECONDS) -> DataFrame:
    """(hour_start, requests, hits, misses) per UTC hour of request time.

    ``hour_start`` is a zone-less timestamp holding the UTC wall time, so it
    reads the same whatever the session's time zone."""
    hot = hot_ids_or_none(requests)
    nodes = found_nodes(requests, store, hot)
    opens = window_openings(nodes, [ttl_seconds], hot)
    hour_ms = 3600 * 1000

    def hour(c):
        return F.floor(c / F.lit(hour_ms)).cast("long")

    zero = F.lit(0).cast("long")
    parts = (
        requests.select(hour(F.col("ts_ms")).alias("h"), F.lit(1).cast("long").alias("req"), zero.alias("found"), zero.alias("opens"))
        .unionByName(nodes.select(hour(F.col("ts_ms")).alias("h"), zero.alias("req"), F.col("n").alias("found"), zero.alias("opens")))
        .unionByName(opens.select(hour(F.col("opened_ms")).alias("h"), zero.alias("req"), zero.alias("found"), F.lit(1).cast("long").alias("opens")))
    )
    agg = parts.groupBy("h").agg(F.sum("req").alias("req"), F.sum("found").alias("found"), F.sum("opens").alias("opens"))
    hits = F.col("found") - F.col("opens")
    return agg.select(
        F.timestamp_millis(F.col("h") * F.lit(hour_ms)).alias("hour_start"),
        F.col("req").cast("long").alias("requests"),
        hits.cast("long").alias("hits"),
        (F.col("req") - hits).cast("long").alias("misses"),
    )


def hit_rate_by_ttl(requests: DataFrame, store: DataFrame,
                    ttls_seconds: Sequence[int] = schemas.TTL_CHOICES_SECONDS) -> DataFrame:
    """(ttl_seconds, hits, misses, hit_rate) for each time-to-live; one sort serves all."""
    hot = hot_ids_or_none(requests)
    opens = window_openings(found_nodes(requests, store, hot), list(ttls_seconds), hot)
    ttl_array = F.array(*[F.lit(int(s) * 1000).cast("long") for s in ttls_seconds])
    totals = requests.agg(F.count(F.lit(1)).alias("req")).select(
        F.explode(ttl_array).alias("ttl_ms"), F.col("req").cast("long").alias("req"), F.lit(0).cast("long").alias("hits")
    )
    parts = totals.unionByName(opens.select("ttl_ms", F.lit(0).cast("long").alias("req"), "hits"))
    agg = parts.groupBy("ttl_ms").agg(F.sum("req").alias("req"), F.sum("hits").alias("hits"))
    return agg.select(
        (F.col("ttl_ms") / 1000).cast("int").alias("ttl_seconds"),
        F.col("hits").cast("long").alias("hits"),
        (F.col("req") - F.col("hits")).cast("long").alias("misses"),
        F.when(F.col("req") > 0, F.col("hits") / F.col("req")).alias("hit_rate"),
    )


def lookup_alerts(requests: DataFrame, store: DataFrame) -> DataFrame:
    """(request_id, uuid, found, http_status, doc) for every request; no time-to-live.

    The store side is unique per id. Requests of hot ids are salted by
    request id and meet a copy of their stored row per salt, so no task
    receives all requests of one id.
    """
    docs = store.select("uuid", "doc", F.lit(True).alias("_found"))
    found = F.coalesce(F.col("_found"), F.lit(False))
    joined = salted_left_join(requests, docs, "uuid", hot_ids_or_none(requests), F.xxhash64("request_id"))
    return joined.select(
        "request_id",
        "uuid",
        found.alias("found"),
        F.when(found, 200).otherwise(404).cast("int").alias("http_status"),
        "doc",
    )


def lookup_responses(requests: DataFrame, store: DataFrame, ttl_seconds: int = schemas.CACHE_TTL_SECONDS) -> DataFrame:
    """(request_id, http_status, response): the service's JSON body per request,
    ``{"status": "hit"|"miss", "evento": <stored alert or null>}``.

    Stored documents are validated once on the store side and spliced in as
    text, so every field survives and no request re-parses a document.
    """
    hot = hot_ids_or_none(requests)
    labels = label_requests(requests, store, ttl_seconds, hot)
    evento = store.select("uuid", F.when(is_json_object(F.col("doc")), F.col("doc")).alias("evento"))
    body = json_envelope(F.col("status"), F.col("evento"))
    joined = salted_left_join(labels, evento, "uuid", hot, F.xxhash64("request_id"))
    return joined.select("request_id", "http_status", body.alias("response"))


def approx_top_requested(requests: DataFrame, k: int = 100) -> DataFrame:
    """(uuid, requests_est): the ``k`` most requested ids with their counts.

    Counts are exact (a partial aggregate per id, so a hot id costs one row
    per input partition) and the top-k is a per-partition top-k plus a merge,
    so the estimate carries no error at all.
    """
    counts = requests.groupBy("uuid").agg(F.count(F.lit(1)).alias("c"))
    return counts.orderBy(F.col("c").desc(), F.col("uuid")).limit(k).select(
        "uuid", F.col("c").cast("double").alias("requests_est")
    )
