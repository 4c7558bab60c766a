"""Alert versions against plain Python, over the sample tables and made-up responses."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from roadpulse import schemas
from roadpulse.operators.history import alert_history, hourly_runs
from tests.test_live_map import EPOCH, uuid_of


def expected_history(found):
    """Rows of the history, with documents parsed, from (fetched microseconds, poll_id, pos, element)."""
    first = {}
    for at, poll_id, pos, element in sorted(found, key=lambda x: x[:3]):
        if uuid_of(element):
            first.setdefault((uuid_of(element), at, poll_id), (pos, element))
    rows = []
    for uuid, seen in groupby(sorted(first), key=lambda x: x[0]):
        runs = [list(run) for _, run in groupby(seen, key=lambda x: json.dumps(spelt(first[x][1]), sort_keys=True))]
        for version, run in enumerate(runs, 1):
            ends = EPOCH + timedelta(microseconds=runs[version][0][1]) if version < len(runs) else None
            pos, element = first[run[0]]
            rows.append((uuid, version, run[0][2], pos, spelt(element), len(run), EPOCH + timedelta(microseconds=run[0][1]), ends))
    return rows


def spelt(value):
    """``value`` with whole floats as integers, as JSON doesn't tell them apart."""
    if isinstance(value, dict):
        return {k: spelt(v) for k, v in value.items()}
    if isinstance(value, list):
        return [spelt(v) for v in value]
    return int(value) if isinstance(value, float) and value.is_integer() else value


def rows_of(history):
    plain = lambda at: at and at.replace(tzinfo=None)
    return sorted((r.uuid, r.version, r.poll_id, r.pos, spelt(json.loads(r.doc)), r.polls, plain(r.valid_from), plain(r.valid_to)) for r in history.collect())


def test_versions_across_hours_late_and_repeated_responses(spark):
    rng, start, polls, found = random.Random(4), datetime(2024, 3, 1), [], []
    spellings = ['{"uuid":"%s","n":1}', '{"n":1.0, "uuid":"%s"}', '{"uuid":"%s","n":2}', '{"uuid":"%s","n":"1.0"}']
    for poll_id in range(400):
        at = start + timedelta(minutes=rng.randrange(0, 1500, 5))  # equal and falling times
        steady = spellings[0 if at < start + timedelta(hours=20) else 2] % "steady"  # one version over many hours
        alerts = [steady, *(rng.choice(spellings) % rng.choice("ab") for _ in range(rng.randrange(4)))]
        polls += [(poll_id, at, 200, f'{{"alerts":[{",".join(alerts)}]}}')] * rng.choice([1, 1, 2])
        found += [((at - EPOCH) // timedelta(microseconds=1), poll_id, pos, json.loads(x)) for pos, x in enumerate(alerts)]
    table = spark.createDataFrame(polls, "poll_id long, fetched_at timestamp, status_code int, body string")
    got = rows_of(alert_history(hourly_runs(table)))
    assert got == expected_history(found)
    assert [r[:2] for r in got if r[0] == "steady"] == [("steady", 1), ("steady", 2)]
    assert alert_history(hourly_runs(spark.createDataFrame([], schemas.POLLS_SCHEMA))).count() == 0
