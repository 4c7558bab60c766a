"""Streaming jobs on small inputs landed here in slices, with a restart
between legs: each final result must equal the batch job's."""

from __future__ import annotations

import os

from roadpulse import schemas
from roadpulse.operators import cleaning, lookup, reports
from roadpulse.streaming.incidents import ReportStream, read_report, start_clean_incidents
from roadpulse.streaming.lookups import CacheLookupStream
from roadpulse.operators.polls import first_seen_alerts, poll_quality
from tests.conftest import normalized
from tests.test_edge_cases import EDGE_ROWS, POLLS


def _run_in_legs(spark, slices, schema, start, base):
    """Land each slice as its own file; run ``start`` after the first half and
    again (resuming from the checkpoint) after the rest."""
    landing, checkpoint = os.path.join(base, "landing"), os.path.join(base, "checkpoint")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*/*.parquet")
    half = len(slices) // 2
    for leg in (slices[:half], slices[half:]):
        for i, rows in leg:
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"s{i:04d}"))
        start(stream, checkpoint).awaitTermination()


def _polls_slices():
    # The repeated copy of poll 6 lands two slices after the original.
    rows = [(p, None, s, b) for p, s, b in POLLS]
    return list(enumerate([rows[0:2], rows[2:4], rows[4:6], [rows[5]] + rows[6:]]))


def _raw_slices():
    rows = []
    for r in EDGE_ROWS + EDGE_ROWS[1:4]:
        fields = dict.fromkeys(schemas.RAW_NAMES, None)
        for name, v in zip(("city", "tipo", "pubMillis", "reportDescription", "nThumbsUp", "reliability", "uuid"), r):
            fields[name] = v
        rows.append(tuple(fields[n] for n in schemas.RAW_NAMES))
    return list(enumerate([rows[i::3] for i in range(3)]))


def test_stream_clean_and_reports(spark, tmp_out):
    slices = _raw_slices()
    all_rows = [r for _, rows in slices for r in rows]
    raw = spark.createDataFrame(all_rows, schemas.RAW_TEXT_SCHEMA)
    out = os.path.join(tmp_out, "clean")
    _run_in_legs(spark, slices, schemas.RAW_TEXT_SCHEMA, lambda s, ck: start_clean_incidents(s, out, ck),
                 os.path.join(tmp_out, "c"))
    assert normalized(spark.read.parquet(out).collect()) == normalized(cleaning.clean_incidents(raw).collect())
    for kind, build in (("commune_type", reports.report_by_commune_type), ("day_type", reports.report_by_day_type)):
        job = ReportStream(spark, kind, os.path.join(tmp_out, f"state-{kind}"))
        _run_in_legs(spark, slices, schemas.RAW_TEXT_SCHEMA, job.start, os.path.join(tmp_out, kind))
        got = read_report(spark, kind, os.path.join(tmp_out, f"state-{kind}"))
        assert normalized(got.collect()) == normalized(build(cleaning.clean_incidents(raw)).collect())


def test_stream_cache_lookups_with_late_rows(spark, tmp_out):
    # Request ids follow logging order; some rows are logged late (ts earlier
    # than rows already seen). Invented for the test.
    rows = [(1, "a", 0), (2, "a", 200000), (3, "b", 50000), (4, "a", 400000), (5, "a", 100000),
            (6, "nope", 1000), (7, "b", 340000), (8, "a", 650000), (9, "a", 350000), (10, "b", 10000),
            (11, "a", 500000), (12, "a", 0)]
    slices = list(enumerate([rows[0:3], rows[3:6], rows[6:9], rows[9:]]))
    store = spark.createDataFrame([("a", 0, 0, "{}"), ("b", 0, 1, "{}")], schemas.STORE_SCHEMA)
    requests = spark.createDataFrame(rows, schemas.REQUESTS_SCHEMA)
    expected = lookup.label_requests(requests, store).collect()
    job = CacheLookupStream(spark, store, os.path.join(tmp_out, "state"))
    _run_in_legs(spark, slices, schemas.REQUESTS_SCHEMA, job.start, tmp_out)
    assert normalized(job.labels().collect()) == normalized(expected)
    t = job.tally().first()
    e = lookup.hit_miss_summary(spark.createDataFrame(expected)).first()
    assert (t["hits"], t["misses"], t["not_found"]) == (e["hits"], e["misses"], e["not_found"])
