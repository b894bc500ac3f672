"""Operators checked against brute-force Python over small rows built here.

The rows are made up for the tests; they include nulls, repeated positions across files, resets in
counters and ties in rankings. Chunk sizes are set small so that carries across chunks are used.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from logspark.functions import text as T
from logspark.operators.counters import series_increase, with_increase
from logspark.operators.positional import last_marker_at_or_before, running_max_before


def _lines(n_files=3, n=200, seed=7):
    rnd = random.Random(seed)
    rows = []
    for f in range(n_files):
        for pos in range(n):
            v = rnd.choice([None, rnd.randint(-50, 50)])
            rows.append((f"f{f}", pos, v, rnd.random() < 0.1))
    return rows


def test_running_max_before_matches_brute_force(spark):
    rows = _lines()
    df = spark.createDataFrame(rows, "file string, pos long, v long, mark boolean")
    got = {(r.file, r.pos): r.m for r in running_max_before(df, "file", "pos", "v", "m", chunk=16).collect()}
    for f in {r[0] for r in rows}:
        best = None
        for _, pos, v, _ in sorted((r for r in rows if r[0] == f), key=lambda r: r[1]):
            assert got[(f, pos)] == best
            if v is not None:
                best = v if best is None else max(best, v)


def test_last_marker_matches_brute_force(spark):
    rows = _lines(seed=11)
    df = spark.createDataFrame(rows, "file string, pos long, v long, mark boolean")
    res = last_marker_at_or_before(df, "file", "pos", F.col("mark"), "at", chunk=16).collect()
    got = {(r.file, r.pos): r.at for r in res}
    assert len(got) == len(rows)
    for f in {r[0] for r in rows}:
        last = None
        for _, pos, _, mark in sorted((r for r in rows if r[0] == f), key=lambda r: r[1]):
            if mark:
                last = pos
            assert got[(f, pos)] == last


def test_counter_increase_handles_resets(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    vals = [5.0, 7.0, 7.0, 2.0, 9.0, 1.0]
    rows = [("req", {"pod": "a"}, t0 + dt.timedelta(seconds=15 * i), v) for i, v in enumerate(vals)]
    rows += [("req", {"pod": "b"}, t0, 3.0)]
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    by_pod = {r.labels["pod"]: r for r in series_increase(df).collect()}
    # 5->7 (+2), 7->7 (0), reset to 2 (+2), 2->9 (+7), reset to 1 (+1)
    assert by_pod["a"].increase == 12.0 and by_pod["a"].samples == 6
    assert by_pod["b"].increase == 0.0 and by_pod["b"].samples == 1
    dts = sorted(r.dt for r in with_increase(df).collect() if r.dt is not None)
    assert dts == [15.0] * 5


def test_text_predicates_match_python(spark):
    # Made-up log bodies with unicode, repeated tokens and a null.
    bodies = ["timeout contacting db-01", "Timeout; retry 3", "no timeouts here", "ÜBER timeout\nnext",
              "db timeout db", "", None, "payment failed: card declined", "a*b?c literal"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    cases = [
        (T.has_token(F.col("body"), "timeout"),
         lambda s: "timeout" in re.findall("[0-9A-Za-z]+", s)),
        (T.has_substring(F.col("body"), "timeout"), lambda s: "timeout" in s),
        (T.matches_glob(F.col("body"), "*timeout*"), lambda s: "timeout" in s),
        (T.matches_glob(F.col("body"), "db?timeout*"), lambda s: re.fullmatch(r"(?s)db.timeout.*", s) is not None),
        (T.matches_glob(F.col("body"), "a*b?c*"), lambda s: re.fullmatch(r"(?s)a.*b.c.*", s) is not None),
    ]
    for pred, py in cases:
        got = [r.hit for r in df.select(pred.alias("hit")).collect()]
        want = [None if b is None else py(b) for b in bodies]
        assert [bool(g) if g is not None else None for g in got] == want
