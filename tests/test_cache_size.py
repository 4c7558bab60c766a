"""Caches of limited memory against a replay of the log. All requests are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roadpulse import schemas
from roadpulse.operators.cache_size import hit_rate_by_cache_size, sum_below
from roadpulse.operators.lookup import hit_miss_tally

DOCS = {f"id{i}": "é" * (i * 7 % 50 + 1) for i in range(40)}


def replayed(requests, size, ttl_ms=300_000):
    """Hits of one cache, from the definition: all alerts between two requests of an id, each once."""
    log = [(uuid, ts) for ts, _, uuid in sorted((ts, i, uuid) for i, uuid, ts in requests) if uuid in DOCS]
    hits, missed, last = 0, {}, {}
    for at, (uuid, ts) in enumerate(log):
        held = uuid in last and sum(len(DOCS[x].encode()) for x in {x for x, _ in log[last[uuid] : at + 1]}) <= size
        if held and ts < missed[uuid] + ttl_ms:
            hits += 1
        else:
            missed[uuid] = ts
        last[uuid] = at
    return hits


def test_hits_equal_a_replay_of_the_log(spark):
    rng = random.Random(9)
    ids = [*DOCS, *["id1"] * 15, *["id2"] * 10, "unknown", "ID1"]
    requests = [(i, rng.choice(ids), rng.randrange(3_000) * 1000) for i in range(3_000)]
    sizes = (10, 100, 400, 900, 1_500, 10_000)
    log = spark.createDataFrame(requests, schemas.REQUESTS_SCHEMA)
    store = spark.createDataFrame([(uuid, 0, 0, doc) for uuid, doc in DOCS.items()], schemas.STORE_SCHEMA)
    expected = {size: (replayed(requests, size), len(requests)) for size in sizes}
    for block_requests in (150, 100_000):  # many blocks, then one
        got = hit_rate_by_cache_size(log, store, sizes, block_requests=block_requests).collect()
        assert {r.cache_bytes: (r.hits, r.hits + r.misses) for r in got} == expected
        assert all(r.hit_rate == r.hits / len(requests) for r in got)
    assert hit_miss_tally(log, store).first().hits == expected[10_000][0]


def test_empty_log(spark):
    nothing = spark.createDataFrame([], schemas.REQUESTS_SCHEMA)
    got = hit_rate_by_cache_size(nothing, spark.createDataFrame([], schemas.STORE_SCHEMA), (10, 20)).collect()
    assert sorted(map(tuple, got)) == [(10, 0, 0, None), (20, 0, 0, None)]


@pytest.mark.parametrize("size", [1, 2, 7, 64, 100])
def test_sums_below_a_limit(size):
    rng = np.random.default_rng(size)
    keys, weights = rng.integers(0, 20, size), rng.integers(0, 9, size)
    ends, limits = rng.integers(0, size + 1, 50), rng.integers(0, 25, 50)
    assert sum_below(keys, weights, ends, limits).tolist() == [weights[:end][keys[:end] < limit].sum() for end, limit in zip(ends, limits)]
