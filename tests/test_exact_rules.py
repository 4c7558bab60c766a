"""Rules on values that the sample tables rarely or never hold. All rows are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.jsonfields import parse_json
from roadpulse.functions.numbers import lenient_integral
from roadpulse.operators.cleaning import normalize
from roadpulse.sources.polls import read_polls


def test_whole_numbers_are_cut_not_rounded(spark):
    expected = {
        "7.9999999": 7, "-0.9999999": 0, "1748563199999.9999999": 1748563199999, ".5": 0, "-7.9": -7, " 6": 6, "1.5e3": 1500, "7.": 7,
        "9223372036854775807": 9223372036854775807, "9223372036854775808": None, "alta": None, "": None, "-": None,
    }
    rows = spark.createDataFrame([(x,) for x in [*expected, None]], "x string")
    got = {r.x: r.n for r in rows.select("x", lenient_integral(F.col("x"), T.LongType()).alias("n")).collect()}
    assert got == expected | {None: None}


def test_negative_zero_votes_become_zero(spark):
    row = spark.sql("select 'a' city, 'b' tipo, 1L pubMillis, '' reportDescription, float('-0.0') nThumbsUp, 1 reliability, 'u' uuid")
    assert str(normalize(row).first().votos_positivos) == "0.0"


def test_only_whole_json_values_parse(spark):
    texts = {'{"a":1}': True, ' [1] ': True, '{"x":"~end~"} {"a":1}': False, "1,2": False, '{"a":1': False, '1,"end 5"': False, "null": True}
    rows = spark.createDataFrame([(x,) for x in texts], "x string")
    assert {r.x: r.ok for r in rows.select("x", parse_json(F.col("x")).isNotNull().alias("ok")).collect()} == texts


def test_polls_read_from_json_lines(spark, tmp_path):
    polls = [{"poll_id": i, "fetched_at": "2025-03-10T00:00:00Z", "status_code": 200, "body": b} for i, b in enumerate(['{"alerts":[]}', '{"alerts":[{"uu', None])]
    (tmp_path / "polls.json").write_text("\n".join(map(json.dumps, polls)))
    got = read_polls(spark, str(tmp_path / "polls.json"), "json").orderBy("poll_id").collect()
    assert [(r.poll_id, r.status_code, r.body) for r in got] == [(p["poll_id"], 200, p["body"]) for p in polls]
