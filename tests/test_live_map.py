"""Live-map jobs against plain Python over the sample tables. Versions with odd number spellings are made up."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import parse_json, same_json
from roadpulse.operators.polls import dropped_alert_versions

EPOCH = datetime(1970, 1, 1)


def parsed(text):
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def elements(tables):
    """(fetched microseconds, poll_id, pos, element) of all alerts in distinct good responses."""
    table = pq.read_table(f"{tables}/feed_polls.parquet")
    micros = pc.cast(pc.cast(table["fetched_at"], "timestamp[us]"), "int64").to_pylist()
    polls = {p: (at, body) for p, at, status, body in zip(table["poll_id"].to_pylist(), micros, table["status_code"].to_pylist(), table["body"].to_pylist()) if status == 200}
    for poll_id, (at, body) in polls.items():
        value = parsed(body)
        alerts = value.get("alerts") if isinstance(value, dict) else None
        yield from ((at, poll_id, pos, x) for pos, x in enumerate(alerts if isinstance(alerts, list) else []))


def uuid_of(element):
    uuid = element.get("uuid") if isinstance(element, dict) else None
    return uuid if isinstance(uuid, str) and uuid else None


def test_versions_that_spell_numbers_differently_are_one(spark):
    bodies = ['{"alerts":[{"uuid":"a","n":%s,"s":"1.0"}]}' % n for n in ("1", "1.0", "1e0", "10E-1", "1.5", "15e-1")]
    bodies.append('{"alerts":[{"uuid":"a","n":1.5,"s":"1"}]}')
    polls = spark.createDataFrame([(i, None, 200, body) for i, body in enumerate(bodies)], schemas.POLLS_SCHEMA)
    row = dropped_alert_versions(polls).first()
    assert (row.occurrences, row.versions, row.dropped_versions) == (7, 3, 2)


def test_number_spelling_in_long_texts_with_escapes(spark):
    long = json.dumps('say "1.0" \\\\ or \\ 2.50\n' * 20_000)
    docs = ['{"n":%s,"s":%s}' % (n, long) for n in ("2", "2.0", "2e0", "-2.50", "-2.5")]
    rows = spark.createDataFrame([(x,) for x in docs], "doc string")
    text = same_json(F.to_json(parse_json(F.col("doc"))))
    found = [r[0] for r in rows.select(text).collect()]
    assert found[0] == found[1] == found[2] and found[3] == found[4] and json.loads(found[1]) == json.loads(docs[1])
