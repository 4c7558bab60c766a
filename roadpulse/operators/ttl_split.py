"""Cache windows of hot ids, computed with each id's timeline split into chunks.

The window rule is a recurrence along one id's requests: the next miss is
the first request at or after the previous miss plus the time-to-live. One
id can draw a large share of all requests, and a plain per-id scan would put
all of its timeline in one task. Here the timeline is cut into chunks of
``chunk_ms`` (a multiple of the time-to-live), and three passes compute the
same windows:

1. **Chunk maps** (one task per id and chunk). Whatever happened before, the
   expiry entering a chunk is below ``chunk_start + ttl`` (the last miss came
   before the chunk). So the chunk's behaviour depends only on which of its
   first ``ttl`` milliseconds of requests opens its first window. The pass
   follows the chains from every such start at once, merging chains that
   meet, and records, per run of starts with the same outcome, the expiry
   leaving the chunk.
2. **Hand-off** (one task per id, over those small run tables only). The
   true entering expiry of each chunk is found by walking the chunks in
   order, one lookup per chunk.
3. **Windows** (one task per id and chunk). Each chunk is scanned from its
   true entering expiry. Requests before that expiry are hits of the
   previous chunk's last window and are handed back to it.

Every group is bounded by one chunk's distinct milliseconds, or by one id's
run tables, never by the id's whole request count.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NONE = np.iinfo(np.int64).min
_PASS = np.iinfo(np.int64).max  # run that leaves the entering expiry unchanged

RUNS_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType(), False),
    T.StructField("chunk", T.LongType(), False),
    T.StructField("e_hi", T.LongType(), False),
    T.StructField("exit", T.LongType(), False),
])
ENTRY_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType(), False),
    T.StructField("chunk", T.LongType(), False),
    T.StructField("e_in", T.LongType(), False),
])
CHUNK_WINDOWS_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType(), False),
    T.StructField("chunk", T.LongType(), False),
    T.StructField("opened_ms", T.LongType(), True),
    T.StructField("request_id", T.LongType(), True),
    T.StructField("hits", T.LongType(), True),
    T.StructField("last", T.BooleanType(), True),
    T.StructField("carry", T.LongType(), True),
])


def _chunk_runs(ttl: int, chunk_ms: int):
    def runs(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts_ms")
        ts = pdf["ts_ms"].to_numpy(dtype=np.int64)
        uuid, chunk = pdf["uuid"].iloc[0], int(pdf["chunk"].iloc[0])
        first_edge = chunk * chunk_ms + ttl
        k = int(np.searchsorted(ts, first_edge, side="left"))
        cand = np.arange(min(k + 1, len(ts)))
        cur = cand.copy()
        exit_ = np.empty(len(cand), dtype=np.int64)
        active = np.arange(len(cand))
        while active.size:
            heads = cur[active]
            uniq, inv = np.unique(heads, return_inverse=True)
            nxt = np.searchsorted(ts, ts[uniq] + ttl, side="left")
            done = (nxt >= len(ts))[inv]
            exit_[active[done]] = ts[heads[done]] + ttl
            cur[active[~done]] = nxt[inv[~done]]
            active = active[~done]
        # Runs of consecutive starts with the same exit; an entering expiry e
        # starts at the first request at or after e.
        last_of_run = np.flatnonzero(np.append(exit_[1:] != exit_[:-1], True))
        e_hi = ts[cand[last_of_run]]
        exits = exit_[last_of_run]
        if k >= len(ts):
            # No request after the first ttl: an expiry past the last request
            # covers the whole chunk and passes through unchanged.
            e_hi = np.append(e_hi, _PASS)
            exits = np.append(exits, _PASS)
        return pd.DataFrame({"uuid": uuid, "chunk": chunk, "e_hi": e_hi, "exit": exits})

    return runs


def _hand_off(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["chunk", "e_hi"])
    uuid = pdf["uuid"].iloc[0]
    e = _NONE
    out_chunks, out_e = [], []
    for chunk, g in pdf.groupby("chunk", sort=True):
        out_chunks.append(int(chunk))
        out_e.append(e)
        e_hi = g["e_hi"].to_numpy(dtype=np.int64)
        exits = g["exit"].to_numpy(dtype=np.int64)
        i = int(np.searchsorted(e_hi, e, side="left"))
        if i < len(e_hi) and exits[i] != _PASS:
            e = int(exits[i])
    return pd.DataFrame({"uuid": uuid, "chunk": out_chunks, "e_in": out_e})


def _chunk_windows(ttl: int):
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts_ms")
        ts = pdf["ts_ms"].to_numpy(dtype=np.int64)
        rid = pdf["rid"].to_numpy(dtype=np.int64)
        n = pdf["n"].to_numpy(dtype=np.int64)
        uuid, chunk, e = pdf["uuid"].iloc[0], int(pdf["chunk"].iloc[0]), int(pdf["e_in"].iloc[0])
        csum = np.concatenate(([0], np.cumsum(n)))
        i = int(np.searchsorted(ts, e, side="left"))
        carry = int(csum[i])
        opened, rids, hits = [], [], []
        while i < len(ts):
            j = int(np.searchsorted(ts, ts[i] + ttl, side="left"))
            opened.append(int(ts[i]))
            rids.append(int(rid[i]))
            hits.append(int(csum[j] - csum[i]) - 1)
            i = j
        rows = pd.DataFrame({"uuid": uuid, "chunk": chunk, "opened_ms": opened, "request_id": rids, "hits": hits,
                             "last": [k == len(opened) - 1 for k in range(len(opened))], "carry": None})
        carry_row = pd.DataFrame({"uuid": [uuid], "chunk": [chunk], "opened_ms": [None], "request_id": [None],
                                  "hits": [None], "last": [None], "carry": [carry]})
        return pd.concat([rows, carry_row], ignore_index=True)

    return scan


def split_window_openings(nodes: DataFrame, ttl_seconds: int, chunk_ttls: int = 64) -> DataFrame:
    """(ttl_ms, uuid, opened_ms, request_id, hits) for ``nodes`` (uuid, ts_ms,
    rid, n), computed chunk by chunk; equal to the single-scan result.

    Every id starts with no cache entry (nodes carrying an earlier expiry are
    scanned whole, see :func:`roadpulse.operators.lookup.window_openings`)."""
    ttl = int(ttl_seconds) * 1000
    chunk_ms = ttl * int(chunk_ttls)
    chunked = nodes.withColumn("chunk", F.floor(F.col("ts_ms") / F.lit(chunk_ms)).cast("long"))
    runs = chunked.select("uuid", "chunk", "ts_ms").groupBy("uuid", "chunk").applyInPandas(
        _chunk_runs(ttl, chunk_ms), RUNS_SCHEMA)
    entries = runs.groupBy("uuid").applyInPandas(_hand_off, ENTRY_SCHEMA)
    windows = (
        chunked.select("uuid", "chunk", "ts_ms", "rid", "n")
        .join(entries, ["uuid", "chunk"])
        .groupBy("uuid", "chunk")
        .applyInPandas(_chunk_windows(ttl), CHUNK_WINDOWS_SCHEMA)
    )
    opens = windows.where(F.col("opened_ms").isNotNull())
    carried = windows.where(F.col("carry").isNotNull() & (F.col("carry") > 0)).select(
        "uuid", (F.col("chunk") - 1).alias("chunk"), F.lit(True).alias("last"), F.col("carry").alias("extra"))
    return (
        opens.join(carried, ["uuid", "chunk", "last"], "left")
        .select(
            F.lit(ttl).cast("long").alias("ttl_ms"),
            "uuid",
            "opened_ms",
            "request_id",
            (F.col("hits") + F.coalesce(F.col("extra"), F.lit(0))).cast("long").alias("hits"),
        )
    )
