"""Cache windows from a stream equal the batch job's, whatever the order and size of batches. All requests are made up."""

from __future__ import annotations

import os
import random

from roadpulse import schemas
from roadpulse.operators.lookup import cache_windows
from roadpulse.streaming.cache_windows import ID_GROUPS, CacheWindowStream
from roadpulse.streaming.lookups import CacheLookupStream
from tests.conftest import normalized

STORE = [(x, 0, 0, "{}") for x in ("hot", "a", "b ")]


def test_windows_follow_late_requests_and_restarts(spark, tmp_out):
    rng = random.Random(4)
    minute = 60_000
    spread = [(rng.choice(["hot", "hot", "a", "b ", "A", "b", "gone"]), rng.randrange(60) * minute + rng.randrange(3)) for _ in range(600)]
    edges = [("a", 200 * minute), ("a", 205 * minute), ("a", 210 * minute - 1), ("a", 199 * minute), ("b ", 300 * minute), ("b ", 300 * minute)]
    requests = [(i, uuid, ts) for i, (uuid, ts) in enumerate(spread + edges)]
    store = spark.createDataFrame(STORE, schemas.STORE_SCHEMA)
    landing, checkpoint = (os.path.join(tmp_out, x) for x in ("landing", "checkpoint"))
    stream = spark.readStream.schema(schemas.REQUESTS_SCHEMA).option("maxFilesPerTrigger", 2).parquet(f"{landing}/*/*.parquet")
    job = CacheWindowStream(spark, store, os.path.join(tmp_out, "windows"))
    removed = 0
    for leg, end in enumerate((150, 154, 400, len(requests))):
        landed = spark.createDataFrame(requests[(0, 150, 154, 400)[leg] : end], schemas.REQUESTS_SCHEMA)
        landed.repartition(3).write.parquet(os.path.join(landing, f"leg{leg}"))
        job.start(stream, checkpoint).awaitTermination()
        expected = cache_windows(spark.createDataFrame(requests[:end], schemas.REQUESTS_SCHEMA), store).collect()
        assert normalized(job.current().collect()) == normalized(expected), f"after {end} requests"
        removed = spark.read.parquet(job.out_path).where("removed").count()
    assert removed > 0
    job.publish(spark.read.parquet(job.out_path).where("batch_id = 3").drop("batch_id"), 3)  # a batch repeated after a stop
    assert normalized(job.current().collect()) == normalized(expected)


def test_state_entries_do_not_grow_with_the_number_of_ids(spark, tmp_out):
    store = spark.range(5 * ID_GROUPS).selectExpr("cast(id as string) as uuid", "0L as poll_id", "0 as pos", "'{}' as doc")
    requests = store.selectExpr("cast(uuid as long) as request_id", "uuid", "cast(uuid as long) as ts_ms")
    requests.write.parquet(os.path.join(tmp_out, "landing"))
    stream = spark.readStream.schema(requests.schema).parquet(os.path.join(tmp_out, "landing"))
    job = CacheLookupStream(spark, store, os.path.join(tmp_out, "state"))
    query = job.start(stream, os.path.join(tmp_out, "checkpoint"))
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= ID_GROUPS
    assert job.tally().first() == (0, 5 * ID_GROUPS, 0)
