"""Jobs whose output holds JSON text or formatted lines, checked against
DuckDB or a plain-Python brute force with JSON compared as parsed values."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pytest
from roadpulse.plans import duckdb_sql as D
from roadpulse.plans import feed, lookups
from tests.conftest import duck, table_dir

SCALES = ["sf0.01", "odd"]


def _parsed(rows, doc_index):
    out = []
    for r in rows:
        r = list(r)
        r[doc_index] = json.dumps(json.loads(r[doc_index]), sort_keys=True)
        out.append(tuple(r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_explode_poll_alerts(spark, scale):
    tables = table_dir(scale)
    got = feed.explode_poll_alerts_job(spark, tables).select("poll_id", "pos", "uuid", "doc").collect()
    sql = f"""SELECT poll_id, pos, CASE WHEN json_type(elem, '$.uuid') = 'VARCHAR' THEN json_extract_string(elem, '$.uuid') END,
                     CAST(elem AS VARCHAR) FROM ({D.POLL_ELEMENTS}) e"""
    expected = duck(tables).sql(sql).fetchall()
    assert _parsed(got, 3) == _parsed(expected, 3)


@pytest.mark.parametrize("scale", SCALES)
def test_first_seen_and_unstored(spark, scale):
    tables = table_dir(scale)
    con = duck(tables)
    first = feed.first_seen_alerts_job(spark, tables).collect()
    expected = con.sql(f"SELECT uuid, poll_id, pos, CAST(elem AS VARCHAR) FROM ({D.FIRST_SEEN}) f").fetchall()
    assert _parsed(first, 3) == _parsed(expected, 3)
    unstored = feed.unstored_alerts_job(spark, tables).collect()
    expected_u = con.sql(f"SELECT uuid, poll_id, pos, CAST(elem AS VARCHAR) FROM ({D.FIRST_SEEN}) f "
                         "WHERE uuid NOT IN (SELECT uuid FROM alert_store)").fetchall()
    assert _parsed(unstored, 3) == _parsed(expected_u, 3)
    inserted = con.sql(f"SELECT sum(inserted) FROM ({feed.INGEST_POLLS_SQL}) c").fetchall()[0][0]
    assert len(unstored) == inserted


def _brute_force_elements(polls):
    """(poll_id, pos, uuid, canonical doc) of distinct status-200 polls, in Python."""
    seen, out = set(), []
    for poll_id, status, body in polls:
        if poll_id in seen or status != 200 or body is None:
            continue
        seen.add(poll_id)
        try:
            data = json.loads(body)
        except ValueError:
            continue
        if not isinstance(data, dict) or not isinstance(data.get("alerts"), list):
            continue
        for pos, e in enumerate(data["alerts"]):
            uid = e.get("uuid") if isinstance(e, dict) else None
            out.append((poll_id, pos, uid if isinstance(uid, str) else None, json.dumps(e, sort_keys=True)))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_dropped_alert_versions_brute_force(spark, scale):
    tables = table_dir(scale)
    polls = duck(tables).sql("SELECT poll_id, status_code, body FROM feed_polls").fetchall()
    groups = defaultdict(list)
    for poll_id, pos, uid, doc in _brute_force_elements(polls):
        if uid:
            groups[uid].append((poll_id, doc))
    expected = sorted(
        (u, len(v), len({p for p, _ in v}), min(p for p, _ in v), max(p for p, _ in v), len({d for _, d in v}),
         len({d for _, d in v}) - 1)
        for u, v in groups.items() if len(v) > 1
    )
    got = sorted(tuple(r) for r in feed.dropped_alert_versions_job(spark, tables).collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_lookup_responses(spark, scale):
    tables = table_dir(scale)
    con = duck(tables)
    labels = {r[0]: r for r in con.sql(lookups.CACHE_LOOKUPS_SQL).fetchall()}
    docs = dict(con.sql("SELECT uuid, doc FROM alert_store").fetchall())
    got = lookups.lookup_responses_job(spark, tables).collect()
    assert len(got) == len(labels)
    for r in got:
        request_id, uid, ts, found, http_status, status = labels[r["request_id"]]
        assert r["http_status"] == http_status
        body = json.loads(r["response"])
        assert set(body) == {"status", "evento"} and body["status"] == status
        assert body["evento"] == (json.loads(docs[uid]) if found else None)
