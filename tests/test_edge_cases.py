"""Hand-worked edge cases on small rows built here: cleaning and reports,
feed polls into a store with a cap, and cache labels of a request log."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.operators import cleaning, lookup, reports
from roadpulse.operators.polls import feed_outages
from roadpulse.sources.polls import read_polls, write_polls_json
from tests.conftest import normalized

# Raw export lines: (city, tipo, pubMillis, reportDescription, nThumbsUp,
# reliability, uuid); every other field empty. Invented for the test.
EDGE_ROWS = [
    ("city", "tipo", "pubMillis", "reportDescription", "nThumbsUp", "reliability", "uuid"),  # header
    ("Ñuñoa", "JAM", "1748563200000", "", "2.0", "6", "a"),
    (" ÑUÑOA ", "jam ", "1748563200000", "  ", "2", "6", "a"),          # equal once normalised
    ("Ñuñoa", "JAM", "1748563200000", "", "4.0", "6", "a"),             # same id, other votes
    ("Ñuñoa", "JAM", "1748563200000", "", "2.0", "6", "b"),             # only the id differs
    ("Ñuñoa", "JAM", "1748649599999", "", "", "", ""),                   # defaults, last ms of day
    ("Maipú", "HAZARD", "1748649600000", '"hoyo', "x", "7.0", "c"),     # lone quote, bad float
    ("", "JAM", "1748563200000", "", "1.0", "5", "d"),                  # no city
    ("Maipú", "", "1748563200000", "", "1.0", "5", "e"),                # no type
    ("Maipú", "JAM", "ayer", "", "1.0", "5", "f"),                      # bad time
    ("  ", "HAZARD", "1748649600000", "", "3.0", "5", "g"),             # blank city
    ("Maipú", "POLICE", "-1", "", "1.0", "5", "h"),                     # truncates to day 0
]


def _raw_line(city, tipo, pub, desc, thumbs, rel, uid):
    fields = [""] * 32
    pos = {n: i for i, n in enumerate(schemas.RAW_NAMES)}
    for name, value in (("city", city), ("tipo", tipo), ("pubMillis", pub), ("reportDescription", desc),
                        ("nThumbsUp", thumbs), ("reliability", rel), ("uuid", uid)):
        fields[pos[name]] = value
    return "\t".join(fields)


EXPECTED_BY_COMMUNE = [
    ("ñuñoa", "jam", 4, 2.0, 4.5),
    ("maipú", "hazard", 1, 0.0, 7.0),
    ("maipú", "police", 1, 1.0, 5.0),
    (None, "hazard", 0, 3.0, 5.0),
]
EXPECTED_BY_DAY = [(20238, "jam", 4, 2.0), (20239, "hazard", 1, 1.5), (0, "police", 1, 1.0)]


def _part_files(folder):
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-")]


# Feed responses modelled on the collector; the bodies are made up for the test.
POLLS = [
    (1, 200, '{"alerts":[{"uuid":"a","v":1},{"uuid":"b"},{"uuid":"a","v":2}]}'),
    (2, 500, '{"alerts":[{"uuid":"c"}]}'),
    (3, 200, "{}"),
    (4, 200, "not json"),
    (5, 200, '{"alerts":[{"uuid":"b"},{"uuid":""},{},{"uuid":"z"}]}'),
    (6, 200, '{"alerts":[{"uuid":"c"},{"uuid":"d"},{"uuid":"z"}]}'),
    (7, 200, '{"alerts":[{"uuid":"e"}]}'),
]


def _polls_df(spark):
    return spark.createDataFrame([(p, None, s, b) for p, s, b in POLLS], schemas.POLLS_SCHEMA)


# A request log modelled on the lookup service; ids are made up for the test.
REQUESTS = [
    (1, "a", 0, "miss", 200), (2, "nope", 10000, "miss", 404), (3, "nope", 20000, "miss", 404),
    (4, "b", 100000, "miss", 200), (5, "b", 100000, "hit", 200), (6, "a", 299999, "hit", 200),
    (7, "a", 300000, "miss", 200), (8, "b", 350000, "hit", 200), (9, "a", 600000, "miss", 200),
]


def test_cache_labels(spark):
    requests = spark.createDataFrame([(r, u, t) for r, u, t, _, _ in REQUESTS], schemas.REQUESTS_SCHEMA)
    store = spark.createDataFrame([("a", 0, 0, '{"uuid":"a"}'), ("b", 0, 1, '{"uuid":"b"}')], schemas.STORE_SCHEMA)
    labels = {r["request_id"]: (r["status"], r["http_status"]) for r in lookup.label_requests(requests, store).collect()}
    assert labels == {r: (s, h) for r, _, _, s, h in REQUESTS}
    tally = lookup.hit_miss_tally(requests, store).first()
    assert (tally["hits"], tally["misses"], tally["not_found"]) == (3, 6, 2)
    windows = sorted(tuple(r) for r in lookup.cache_windows(requests, store).collect())
    assert windows == [(1, "a", 0, 300000, 1), (4, "b", 100000, 400000, 2), (7, "a", 300000, 600000, 0),
                       (9, "a", 600000, 900000, 0)]


def test_cache_labels_across_arrow_batches(spark):
    """One id with more requests than an Arrow batch holds: the window state
    must carry across batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(i, "a", i * 50000) for i in range(40)] + [(100 + i, "b", i * 1000) for i in range(30)]
        requests = spark.createDataFrame(rows, schemas.REQUESTS_SCHEMA)
        store = spark.createDataFrame([("a", 0, 0, "{}"), ("b", 0, 1, "{}")], schemas.STORE_SCHEMA)
        got = {r["request_id"]: r["status"] for r in lookup.label_requests(requests, store).collect()}
        expected = {}
        for uid in ("a", "b"):
            expiry = None
            for rid, u, ts in sorted((r for r in rows if r[1] == uid), key=lambda r: (r[2], r[0])):
                if expiry is not None and ts < expiry:
                    expected[rid] = "hit"
                else:
                    expected[rid] = "miss"
                    expiry = ts + 300000
        assert got == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


# Feed bodies, made up for the test: one JSON value, or text that only
# starts like one.
BODIES = [
    '{"alerts":[{"uuid":"a"}]}',
    ' {"alerts":[{"uuid":"b"},{"uuid":""}]} ',
    '{"alerts":[{"uuid":"c"}]}}',                 # extra closing brace
    '{"alerts":[{"uuid":"d"}]} {"alerts":[]}',    # a second value after the first
    '{"alerts":[{"uuid":"e"}]}],[{"x":1}',        # would close a wrapping array early
    '[1] [2]',
    '"a" "b"',
    '{} junk',
    '   ',
    '',
    '{"alerts":[{"uuid":"f"}],"x":1,"x":2}',      # repeated key: still one valid value
    '{"alerts":null}',
    '{"note":"~roadpulse-end~","alerts":[{"uuid":"g"}]}',
    '502 Bad Gateway',
    None,
]


def test_poll_bodies_count_as_one_json_value_or_unreadable(spark):
    import duckdb

    from roadpulse.operators import polls as P
    from roadpulse.plans.feed import POLL_QUALITY_SQL
    from roadpulse.session import apply_job_settings

    apply_job_settings(spark)
    rows = [(i, None, 200, b) for i, b in enumerate(BODIES)]
    df = spark.createDataFrame(rows, schemas.POLLS_SCHEMA)
    got = normalized(P.poll_quality(df).collect())
    assert got == normalized([(200, 15, 0, 1, 9, 1, 5, 1)])
    duck = duckdb.connect()
    duck.register("feed_polls", df.toPandas())
    assert got == normalized(duck.sql(POLL_QUALITY_SQL).fetchall())
    uuids = sorted(r.uuid for r in P.explode_alerts(df).collect())
    assert uuids == ["", "a", "b", "f", "g"]


def test_outages_across_hours_and_cut_off_bodies(spark, tmp_out):
    """Responses made up for the test: an outage over three hours, one at the end, a late landing and a cut-off body."""
    at = lambda hour, minute: datetime.datetime(2025, 3, 10, hour, minute, 0, 123456, tzinfo=datetime.timezone.utc)
    good = '{"alerts":[]}'
    rows = [
        (1, at(0, 5), 200, good), (2, at(0, 50), 500, good), (4, at(1, 10), 200, '{"alerts":[{"uuid":"a'), (4, at(1, 10), 200, '{"alerts":[{"uuid":"a'),
        (3, at(2, 1), 503, None), (5, at(2, 30), 200, good), (6, at(5, 0), 200, "línea 1\n\"2\" 😀"),
    ]
    polls = spark.createDataFrame(rows, schemas.POLLS_SCHEMA)
    write_polls_json(polls, f"{tmp_out}/landed")
    landed = read_polls(spark, f"{tmp_out}/landed", "json")
    assert sorted(landed.collect(), key=str) == sorted(polls.collect(), key=str)
    seconds = [F.unix_millis(c).alias(c) for c in ("started_at", "last_ok_at", "next_ok_at")]
    ms = lambda *when: int(at(*when).timestamp() * 1000)
    got = {tuple(r) for r in feed_outages(landed).select("first_poll_id", "polls", *seconds).collect()}
    assert got == {(2, 3, ms(0, 50), ms(0, 5), ms(2, 30)), (6, 1, ms(5, 0), ms(2, 30), None)}
