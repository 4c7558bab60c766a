"""The chunked computation of cache windows equals the single per-id scan."""

from __future__ import annotations

import random

import pytest

from roadpulse import schemas
from roadpulse.operators import lookup
from roadpulse.operators.ttl_split import split_window_openings
from roadpulse.plans.lookups import _requests, _store
from tests.conftest import normalized, table_dir


def _both(nodes, ttl, chunk_ttls):
    whole = lookup.window_openings(nodes, [ttl])
    split = split_window_openings(nodes, ttl, chunk_ttls=chunk_ttls)
    return normalized(whole.collect()), normalized(split.collect())


@pytest.mark.parametrize("chunk_ttls", [1, 5])
def test_split_equals_scan_on_built_rows(spark, chunk_ttls):
    rng = random.Random(7)
    rows, rid = [], 0
    # Made-up ids: a dense one, a bursty one, a sparse one.
    for uid, gaps in (("dense", [1, 2, 3]), ("bursty", [0, 0, 1, 250_000, 299_999, 300_001]), ("sparse", [400_000, 900_000])):
        t = rng.randrange(0, 10_000)
        for _ in range(400):
            rows.append((rid, uid, t))
            rid += 1
            t += rng.choice(gaps) * (1000 if uid == "dense" else 1)
    requests = spark.createDataFrame(rows, schemas.REQUESTS_SCHEMA)
    store = spark.createDataFrame([(u, 0, i, "{}") for i, u in enumerate(("dense", "bursty", "sparse"))], schemas.STORE_SCHEMA)
    nodes = lookup.found_nodes(requests, store)
    for ttl in (1, 300):
        whole, split = _both(nodes, ttl, chunk_ttls)
        assert whole == split


@pytest.mark.parametrize("ttl", [60, 3600])
def test_split_equals_scan_on_sample_log(spark, ttl):
    tables = table_dir("sf0.01")
    nodes = lookup.found_nodes(_requests(spark, tables), _store(spark, tables))
    whole, split = _both(nodes, ttl, 64)
    assert whole == split


def test_hot_ids_take_the_split_path(spark):
    tables = table_dir("sf0.01")
    requests, store = _requests(spark, tables), _store(spark, tables)
    nodes = lookup.found_nodes(requests, store)
    mixed = lookup.window_openings(nodes, [60, 300], lookup.hot_ids(requests, 2000))
    whole = lookup.window_openings(nodes, [60, 300])
    assert normalized(mixed.collect()) == normalized(whole.collect())


def test_salted_join_equals_plain_join(spark):
    from pyspark.sql import functions as F

    from roadpulse.operators.partitioning import salted_left_join

    tables = table_dir("sf0.01")
    requests, store = _requests(spark, tables), _store(spark, tables)
    hot = lookup.hot_ids(requests, 2000)
    assert hot.count() >= 1
    docs = store.select("uuid", "doc")
    salted = salted_left_join(requests, docs, "uuid", hot, F.xxhash64("request_id"), salts=7)
    plain = requests.join(docs, "uuid", "left")
    cols = ["request_id", "uuid", "ts_ms", "doc"]
    assert normalized(salted.select(*cols).collect()) == normalized(plain.select(*cols).collect())


def test_lookup_jobs_equal_with_hot_paths_forced(spark, monkeypatch):
    tables = table_dir("sf0.01")
    requests, store = _requests(spark, tables), _store(spark, tables)
    jobs = {
        "labels": lambda: lookup.label_requests(requests, store),
        "tally": lambda: lookup.hit_miss_tally(requests, store),
        "by_ttl": lambda: lookup.hit_rate_by_ttl(requests, store, [60, 300]),
        "alerts": lambda: lookup.lookup_alerts(requests, store),
        "responses": lambda: lookup.lookup_responses(requests, store),
    }
    plain = {name: normalized(job().collect()) for name, job in jobs.items()}
    real_hot_ids = lookup.hot_ids
    monkeypatch.setattr(lookup, "hot_ids", lambda r, min_requests=2000: real_hot_ids(r, min_requests))
    for name, job in jobs.items():
        assert normalized(job().collect()) == plain[name], name


def test_hot_requests_are_read_once_for_all_times_to_live(spark, monkeypatch, capsys):
    tables = table_dir("sf0.01")
    requests, store = _requests(spark, tables), _store(spark, tables)
    jobs = [lookup.hit_rate_by_ttl, lookup.cache_windows, lookup.label_requests, lookup.hit_miss_tally, lookup.hit_miss_by_uuid, lookup.hit_miss_by_hour]
    plain = [normalized(job(requests, store).collect()) for job in jobs]
    real_hot_ids = lookup.hot_ids
    monkeypatch.setattr(lookup, "hot_ids", lambda r, min_requests: real_hot_ids(r, 2000))
    assert lookup.hot_ids_or_none(requests) is not None
    assert [normalized(job(requests, store).collect()) for job in jobs] == plain

    def reads(ttls):
        capsys.readouterr()
        lookup.hit_rate_by_ttl(requests, store, ttls).explain("extended")
        return capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].count("Relation [request_id")

    assert 0 < reads([60, 300, 900]) == reads([60])
