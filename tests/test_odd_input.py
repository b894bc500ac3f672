"""Lines, texts and tables that are wrong or change: every row and every window must be accounted for."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logspark.functions.jsonx import is_strict_object
from logspark.plans import detect, events, index
from logspark.plans.gateway import failure_reason, live_rows
from logspark.session import run_path
from logspark.streaming.common import read_batches, start_available_now, write_batch
from logspark.streaming.events import sliding_error_rates


@pytest.mark.parametrize("body, reason", [
    ("\nreason: too big\r\nmore", "too big"), ("\r\n quota \r\n", "quota"), ("a" * 179 + "é", "a" * 179), ("", "request rejected")])
def test_reason_is_the_first_line_cut_at_a_character(spark, body, reason):
    assert spark.range(1).select(failure_reason(F.lit(400), F.lit(body))).first()[0] == reason


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), ('{"a":1}] junk', False), ('{"a":1}]', False), ('{"a":[{"b":1}]}', True), ('{"a":"}]"}', True),
    ('{"a":1} x', False), ('{"a":1}, {}', False), ("[1]", False)])
def test_text_behind_an_object_is_no_json(spark, text, valid):
    assert spark.range(1).select(is_strict_object(F.lit(text))).first()[0] == valid


@pytest.fixture
def event_table(spark, data_root, tmp_path):
    """A small copy of the event table that a test may add to."""
    path = str(tmp_path / "log_events.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/log_events.parquet").limit(50).write.parquet(path)
    return str(tmp_path), path


def test_index_search_finds_rows_added_later(spark, event_table):
    root, path = event_table
    assert index.indexed_token_search(spark, root, query="zzadded").count() == 0
    row = spark.read.parquet(path).filter("span_id is not null").limit(1).withColumn("body", F.lit("one zzadded row"))
    row.write.mode("append").parquet(path)
    found = index.indexed_token_search(spark, root, query="zzadded")
    assert found.count() == 1
    assert len([file for file in found.inputFiles() if "log_events.parquet" in file]) == 1


def test_index_search_finds_rows_without_id_or_time(spark, event_table):
    root, path = event_table
    row = spark.read.parquet(path).filter("span_id is not null").limit(1).withColumn("body", F.lit("one zznull row"))
    schema = row.schema
    for column in ("span_id", "timestamp"):
        row.withColumn(column, F.lit(None).cast(schema[column].dataType)).write.mode("append").parquet(path)
    assert index.indexed_token_search(spark, root, query="zznull").count() == 2
    assert index.ngram_substring_search(spark, root, needle="zznull").count() == 2


def test_digest_tells_null_from_empty_attributes(spark, event_table):
    root, path = event_table
    rows = spark.read.parquet(path).limit(1)
    digests = set()
    for n, value in enumerate(["cast(null as map<string,string>)", "cast(map() as map<string,string>)"]):
        rows.withColumn("attributes", F.expr(value)).write.parquet(f"{root}/{n}/log_events.parquet")
        digests.add(events.dataset_digest(spark, f"{root}/{n}").first().digest)
    assert len(digests) == 2


def test_last_windows_of_a_stream_close(spark, event_table):
    """The last event lies in the last window; a row without an app a day later closes it."""
    _, path = event_table
    source, sink = run_path(spark, "source"), run_path(spark, "sink")
    schema = spark.read.parquet(path).schema
    at = datetime(2026, 9, 1, 12)
    for app, level, time in [("a", "error", at), (None, None, at + timedelta(days=1))]:
        one = spark.read.parquet(path).limit(1).withColumns({"app": F.lit(app).cast("string"), "level": F.lit(level).cast("string"), "timestamp": F.lit(time)})
        one.select(*schema.names).coalesce(1).write.mode("append").parquet(source)
    stream = sliding_error_rates(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source))
    start_available_now(stream.writeStream.foreachBatch(lambda d, n: write_batch(d, sink, n)), run_path(spark, "state")).awaitTermination()
    assert read_batches(spark, sink).count() == 12


def test_missed_incidents_have_no_delay(spark, data_root):
    rows = detect.detection_score(spark, f"{data_root}/sf0.001").collect()
    assert rows and all((r.delay_seconds is None) == (not r.found) for r in rows)
    assert all(r.delay_seconds >= 0 for r in rows if r.found)


def test_cascade_names_the_first_app_only(spark, data_root):
    rows = detect.detect_cascade(spark, f"{data_root}/sf0.1").collect()
    assert [(r.root_app, r.downstream_apps) for r in rows] == [("payment-gateway", ["checkout-api", "orders-api"])]


def test_lines_before_the_first_record_are_quarantined(spark):
    lines = [(1, "stray"), (2, "2026-09-01T00:00:00Z a/1.1.1.1 INFO c started"), (3, "more")]
    raw = spark.createDataFrame([("x-backend.log", *line) for line in lines], "source_file string, line_no long, line string")
    rows, bad = live_rows(raw)
    assert [r.body for r in rows.collect()] == ["started\nmore"]
    assert [r.text for r in bad.collect()] == ["stray"]
