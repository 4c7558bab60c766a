"""The live map from a stream equals a plain replay, whatever the order and size of batches. All responses are made up."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta

from roadpulse import schemas
from roadpulse.streaming.live_map import LiveMapStream

START = datetime(2024, 3, 1)


def expected_map(polls):
    usable = []
    for poll_id, at, status, body in polls:
        value = json.loads(body) if status == 200 and body and body[0] in "{[" else None
        if isinstance(value, dict) and isinstance(value.get("alerts"), list):
            usable.append((at, poll_id, value["alerts"]))
    found, now = {}, max((x[0] for x in usable), default=None)
    for at, poll_id, alerts in sorted(usable, key=lambda x: x[:2]):
        for pos, alert in reversed(list(enumerate(alerts))):
            if isinstance(alert, dict) and alert.get("uuid") and at > now - timedelta(seconds=300):
                found[alert["uuid"]] = (alert["uuid"], at, poll_id, pos, alert)
    return sorted(found.values(), key=lambda x: x[0])


def test_map_follows_late_empty_and_repeated_responses_and_restarts(spark, tmp_out):
    rng, polls = random.Random(8), [(0, START, 500, None), (1, START, 200, "no json")]
    for poll_id in range(2, 200):
        at = START + timedelta(seconds=20 * poll_id - rng.choice([0, 0, 0, 30, 290, 900]))
        alerts = [{"uuid": rng.choice(["a", "b", "b ", "c", "d", "", None]), "n": rng.randrange(99)} for _ in range(rng.randrange(3))]
        body = json.dumps({"alerts": alerts} if rng.random() < 0.9 else {"alerts": None})
        polls += [(poll_id, at, rng.choice([200, 200, 200, 404]), body)] * rng.choice([1, 1, 2])
    polls += [(300, START + timedelta(days=1), 200, '{"alerts":[]}'), (301, START + timedelta(hours=23), 200, '{"alerts":[{"uuid":"late"}]}')]
    polls.append((302, START + timedelta(days=1, seconds=-299), 200, '{"alerts":[7,{"uuid":"back"},{"uuid":"back","n":1}]}'))
    landing = os.path.join(tmp_out, "landing")
    stream = spark.readStream.schema(schemas.POLLS_SCHEMA).option("maxFilesPerTrigger", 2).parquet(f"{landing}/*/*.parquet")
    job, done = LiveMapStream(spark, os.path.join(tmp_out, "map")), 0
    sizes = []
    for end in (2, 90, len(polls) - 3, len(polls) - 2, len(polls)):
        rows = spark.createDataFrame(polls[done:end], schemas.POLLS_SCHEMA)
        rows.repartition(3).write.parquet(os.path.join(landing, f"leg{end}"))
        job.start(stream, os.path.join(tmp_out, "checkpoint")).awaitTermination()
        got = sorted((r.uuid, r.last_seen_at, r.poll_id, r.pos, json.loads(r.doc)) for r in job.current().collect())
        assert got == expected_map(polls[:end]), f"after {end} responses"
        sizes.append(len(got))
        done = end
    assert sizes[0] == 0 and min(sizes[1:3]) > 1 and sizes[3:] == [0, 1]
