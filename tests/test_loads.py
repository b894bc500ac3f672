"""Loads and derived tables on made-up rows: nothing is lost, repeated or replaced."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from logspark.plans import loads, tables
from logspark.session import run_path


def test_event_files_keep_lines_that_hold_no_event(spark, tmp_path):
    whole = {"timestamp": "2026-09-01T00:00:01.000002Z", "app": "a", "host": {"name": "n"}, "http": {"status": 200},
             "attributes": {"k": None}, "body": "é\r\n\tx"}
    text = json.dumps(whole, ensure_ascii=False)
    bad = [text[:40], "", text + " {}", json.dumps({**whole, "duration_ms": "long"}), "[]"]
    (tmp_path / "events.json").write_text("\n".join([text, *bad, "{}"]) + "\n", encoding="utf-8")
    kept = run_path(spark, "kept")
    rows = loads.load_event_files(spark, str(tmp_path), run_path(spark, "table"), kept).orderBy(F.col("app").desc()).collect()
    assert [(r.app, r.host_name, r.http_method, r.http_status, r.duration_ms, r.attributes, r.body) for r in rows] == [
        ("a", "n", "", 200, 0, {"k": None}, "é\r\n\tx"), ("", "", "", 0, 0, {}, "")]
    assert rows[0].timestamp.microsecond == 2
    left = spark.read.parquet(kept).collect()
    assert sorted(r.line for r in left) == sorted(bad)
    assert all(r.file.endswith("events.json") for r in left)


def test_event_lines_are_parsed_once(spark, tmp_path):
    (tmp_path / "events.json").write_text('{"app":"a"}\n')
    events = loads.read_event_lines(spark, str(tmp_path)).filter("event IS NOT NULL").select("event.*")
    assert events._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def topic(spark, payloads):
    rows = [(0, n, f"2026-09-01 00:00:{at:02d}", p) for n, (at, p) in enumerate(payloads)]
    return spark.createDataFrame(rows, "topic_partition int, record_offset long, at string, payload string") \
        .withColumn("delivered_at", F.to_timestamp("at")).drop("at")


def test_only_days_that_differ_are_loaded_again(spark):
    events = spark.sql("""SELECT cast(t AS timestamp) AS timestamp, s AS span_id FROM VALUES ('2026-09-01 01:00:00', 'a'),
        ('2026-09-01 02:00:00', 'b'), ('2026-09-02 01:00:00', 'c'), ('2026-09-02 01:00:00', 'c'), ('2026-09-03 01:00:00', 'd') AS v(t, s)""")
    store = run_path(spark, "days")
    loads.write_days(events.filter("span_id in ('a', 'c')"), store)
    before = {r.day.day: r.folder for r in loads.day_versions(spark, store).collect()}
    report = loads.finish_load(events, store).orderBy("day").collect()
    assert [tuple(r)[1:] for r in report] == [(2, 1, "reloaded", 2), (2, 2, "kept", 2), (1, 0, "reloaded", 1)]
    after = {r.day.day: r.folder for r in loads.day_versions(spark, store).collect()}
    assert after[2] == before[2] and after[1] != before[1]
    stored = loads.read_days(spark, store, events.schema)
    assert stored.exceptAll(events).isEmpty() and events.exceptAll(stored).isEmpty()
    assert {r.action for r in loads.finish_load(events, store).collect()} == {"kept"}


def test_days_expire_without_disturbing_readers(spark):
    events = spark.sql("""SELECT cast(t AS timestamp) AS timestamp, s AS span_id FROM VALUES ('2026-09-01 01:00:00', 'a'),
        ('2026-09-02 02:00:00', 'b'), ('2026-09-02 03:00:00', 'b'), ('2026-09-05 01:00:00', 'c') AS v(t, s)""")
    store = run_path(spark, "retention")
    days = [datetime.date(2026, 9, d) for d in (1, 2, 5)]
    for day in days[:2]:
        loads.load_day(events, day, store, keep_days=3)
    reader = loads.read_days(spark, store, events.schema)
    for _ in range(2):  # a repeated load changes nothing
        loads.load_day(events, days[2], store, keep_days=3)
    assert sorted(r.span_id for r in reader.collect()) == ["a", "b", "b"]
    assert [r.span_id for r in loads.read_days(spark, store, events.schema).collect()] == ["c"]
    history = [tuple(r) for r in loads.load_history(spark, store).orderBy("day").collect()]
    assert history == [(days[0], 1, 0, 1, days[0]), (days[1], 2, 0, 3, days[0]), (days[2], 1, 3, 1, days[2])]
    hour, none = datetime.timedelta(hours=1), datetime.timedelta(0)
    assert loads.unlisted_folders(spark, store, hour) == []
    assert [f.rpartition("=")[2] for f in loads.unlisted_folders(spark, store, none)] == ["2026-09-01", "2026-09-02"]


def test_an_empty_table_leaves_an_empty_store(spark):
    events = spark.createDataFrame([], "timestamp timestamp, span_id string")
    store = run_path(spark, "days")
    loads.write_days(events, store)
    assert loads.finish_load(events, store).count() == 0


def test_window_sums_equal_direct_counts(spark, data_root):
    root = f"{data_root}/odd"
    manifest = tables.hourly_manifest(spark, root)
    window = ("2026-09-02 00:00:00", "2026-09-04 07:00:00")
    events = spark.read.parquet(f"{root}/log_events.parquet").filter(F.col("timestamp").between(*map(F.lit, window)) & (F.col("timestamp") < window[1]))
    row = tables.window_tally(manifest, *window).first()
    assert row.events == events.count() > 0
    assert row.phrase == events.filter(F.col("body").contains("connection refused")).count()
    assert tables.window_tally(manifest, "2030-01-01 00:00:00").first().events == 0


def test_loading_again_replaces_the_table(spark, data_root):
    out = run_path(spark, "corpus")
    first = tables.corpus_load(spark, f"{data_root}/odd", out)
    count = first.count()
    second = tables.corpus_load(spark, f"{data_root}/sf0.001", out)
    assert tables.read_event_table(spark, out).count() == second.count() < count == first.count()
