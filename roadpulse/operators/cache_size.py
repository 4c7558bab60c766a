"""Hit rates of caches with little memory, which evict the alert that was requested least recently.

Such a cache still holds an alert if the different alerts requested since its last request fit in together. Their size,
the reuse distance, is found once for each request and answers for every cache size. With ``prev(j)`` for the previous
request of the same alert, the alerts requested between ``p`` and ``i`` are the requests ``j`` in between with
``prev(j) < p``, each counted once.

The log is cut into blocks of successive requests. Requests between ``p`` in block ``a`` and ``i`` in block ``b`` lie in ``a``,
in ``b`` or in blocks between them. The first two parts are sums within one block, found there; the third is a sum over
a small table of blocks. So each task holds one block, and an alert's requests are never gathered.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.sources.workspace import stored

#: Requests in a block, about.
BLOCK_REQUESTS = 200_000
#: Cache sizes to compare, in bytes.
CACHE_BYTES = (4_096, 65_536, 1_048_576, 52_428_800, 104_857_600)
#: ``monotonically_increasing_id`` holds the partition above this bit, the row below it.
BLOCK_BIT = 33
LAST_BLOCK = 1 << 30

# Workers need no installed copy of the package, as the module's code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sum_below(keys: np.ndarray, weights: np.ndarray, ends: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each ``end`` and ``limit``: the weights of the first ``end`` entries whose key is below ``limit``.

    The first ``end`` entries fall into the runs of a Fenwick tree, one for each bit set in ``end``. All runs of a length are
    sorted by key together, so that one binary search answers all questions about them.
    """
    size = len(keys)
    total = np.zeros(len(ends), np.int64)
    ranked = np.sort(keys)
    rank, below = np.searchsorted(ranked, keys), np.searchsorted(ranked, limits)
    for bit in range(size.bit_length()):
        asked = np.flatnonzero(ends >> bit & 1)
        if asked.size:
            placed = (np.arange(size) >> bit) * (size + 1) + rank
            order = np.argsort(placed, kind="stable")
            sums = np.concatenate(([0], np.cumsum(weights[order])))
            run = (ends[asked] >> bit) - 1
            total[asked] += sums[np.searchsorted(placed[order], run * (size + 1) + below[asked])] - sums[run << bit]
    return total


def scan_block(block: pd.DataFrame) -> pd.DataFrame:
    """What one block knows of reuse distances: ``at_end`` of each request's reuse, and ``at_start`` of that of the alert's next request."""
    block = block.sort_values("position", ignore_index=True)
    position, size = block["position"].to_numpy(), block["bytes"].to_numpy()
    number, rows = int(position[0]) >> BLOCK_BIT, np.arange(len(block))
    grouped = block.groupby("uuid", sort=False)["position"]
    before = grouped.shift(1).astype("Int64").fillna(block["earlier"].astype("Int64")).fillna(-1).to_numpy(np.int64)
    later = grouped.shift(-1)
    next_block = np.where(later.notna(), number, block["later_block"].fillna(LAST_BLOCK)).astype(np.int64)
    sums = np.concatenate(([0], np.cumsum(size)))

    here = np.searchsorted(position, before)
    inside = (before >> BLOCK_BIT == number) & (before >= 0)
    at_end = sum_below(before, size, rows, before) - np.where(inside, sums[np.minimum(here + 1, len(size))], 0)
    block["at_end"] = pd.array(np.where(before >= 0, at_end, 0), "Int64")
    block["before"] = before
    after = sum_below(before, size, np.full(len(size), len(size)), position) - sums[1:]
    between = sum_below(next_block, size, rows, next_block) - sum_below(next_block, size, rows, np.full(len(size), number + 1))
    leaves = (next_block > number) & (next_block < LAST_BLOCK)
    block["at_start"] = pd.array(np.where(leaves, after + between, 0), "Int64")
    return block[["position", "uuid", "ts_ms", "bytes", "before", "at_end", "at_start"]]


def reuse_distances(requests: DataFrame, store: DataFrame, within_ms: int, block_requests: int = BLOCK_REQUESTS) -> DataFrame:
    """(uuid, position, ts_ms, reuse_bytes) of each request for a stored alert, ``position`` giving the order of all requests.

    ``reuse_bytes`` is null for an alert's first request, and where its previous one is ``within_ms`` or longer ago.
    """
    spark = requests.sparkSession
    known = requests.join(store.select("uuid", F.octet_length("doc").cast("long").alias("bytes")), "uuid")
    blocks = max(1, -(-requests.count() // block_requests))
    ordered = known.select("uuid", "ts_ms", "request_id", "bytes").repartitionByRange(blocks, "ts_ms", "request_id").sortWithinPartitions("ts_ms", "request_id")
    rows = stored(spark, ordered.select("uuid", "ts_ms", "bytes", F.monotonically_increasing_id().alias("position")), "ordered-requests")
    number = lambda c: F.shiftright(c, BLOCK_BIT)

    # An alert's requests in other blocks: only its first and last request in each block matter.
    ends = rows.groupBy("uuid", number("position").alias("block")).agg(F.min("position").alias("first"), F.max("position").alias("last"), F.first("bytes").alias("bytes"))
    ends = stored(spark, ends.selectExpr(
        "*", "lag(last) over (partition by uuid order by block) as earlier", "lead(block) over (partition by uuid order by block) as later_block"
    ), "request-blocks")
    edges = ends.select("uuid", "block", "earlier", "later_block")
    located = rows.withColumn("block", number("position")).join(edges, ["uuid", "block"])
    scanned = located.groupBy("block").applyInPandas(
        scan_block, "position long, uuid string, ts_ms long, bytes long, before long, at_end long, at_start long"
    )
    scanned = stored(spark, scanned, "scanned-requests")

    start = scanned.select(F.col("position").alias("before"), F.col("ts_ms").alias("before_ms"), "at_start")
    reused = scanned.drop("at_start").join(start, "before", "left").withColumns({"a": number("before"), "b": number("position")})
    recent = F.col("ts_ms") - F.col("before_ms") < within_ms
    # Sizes of alerts first requested, since a request in block a, in a block between a and b.
    cells = ends.groupBy(F.col("block").alias("c"), F.coalesce(number("earlier"), F.lit(-1)).alias("from")).agg(F.sum("bytes").alias("bytes"))
    apart = reused.where(recent & (F.col("b") > F.col("a") + 1)).select("a", "b").distinct()
    between = apart.withColumn("c", F.explode(F.sequence(F.col("a") + 1, F.col("b") - 1))).join(cells, "c").where("from < a")
    between = between.groupBy("a", "b").agg(F.sum("bytes").alias("between"))
    across = F.when(F.col("a") < F.col("b"), F.col("at_start") + F.coalesce("between", F.lit(0))).otherwise(0)
    return reused.join(between, ["a", "b"], "left").select(
        "uuid", "position", "ts_ms", F.when(recent, F.col("bytes") + F.col("at_end") + across).alias("reuse_bytes")
    )


def hit_rate_by_cache_size(requests: DataFrame, store: DataFrame, sizes: Sequence[int] = CACHE_BYTES,
                           ttl_seconds: int = schemas.CACHE_TTL_SECONDS, block_requests: int = BLOCK_REQUESTS) -> DataFrame:
    """(cache_bytes, hits, misses, hit_rate) for each of ``sizes``.

    A request is a hit if the alert is still held and its last miss less than the time-to-live ago. Each alert's
    requests stream through one task in order, with one time for each cache size in memory.
    """
    ttl_ms, sizes = ttl_seconds * 1000, list(sizes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits, missed, current = [0] * len(sizes), [], None
        numbers = list(enumerate(sizes))
        for batch in batches:
            reuse = batch["reuse_bytes"].fillna(np.inf).tolist()
            for uuid, ts, size in zip(batch["uuid"].tolist(), batch["ts_ms"].tolist(), reuse, strict=True):
                if uuid != current:
                    current, missed = uuid, [ts - ttl_ms] * len(sizes)
                for i, held in numbers:
                    if size <= held and ts < missed[i] + ttl_ms:
                        hits[i] += 1
                    else:
                        missed[i] = ts
        yield pd.DataFrame({"cache_bytes": sizes, "hits": hits})

    distances = reuse_distances(requests, store, ttl_ms, block_requests)
    ordered = distances.repartition("uuid").sortWithinPartitions("uuid", "position").select("uuid", "ts_ms", "reuse_bytes")
    counted = ordered.mapInPandas(count, "cache_bytes long, hits long")
    none = requests.sparkSession.createDataFrame([(size, 0) for size in sizes], "cache_bytes long, hits long")
    hits = counted.union(none).groupBy("cache_bytes").agg(F.sum("hits").alias("hits"))
    total = F.lit(requests.count())
    return hits.select("cache_bytes", "hits", (total - F.col("hits")).alias("misses"), F.try_divide("hits", total).alias("hit_rate"))
