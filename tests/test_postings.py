"""Posting tables: what they hold against plain Python, and how large they are."""

import datetime as dt

import pytest

from logspark import storage
from logspark.plans import index
from logspark.session import run_path


def _write_events(spark, n: int) -> str:
    """Made-up events, each span_id twice, with bodies that share most of their words."""
    root = run_path(spark, "posting_events")
    start = dt.datetime(2026, 9, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(days=k % 2), f"{k // 4:016x}", f"gadget {k % 7} spun niño 🙂 turn {k % 97} of the wheel") for k in range(n)]
    spark.createDataFrame(rows, "timestamp timestamp, span_id string, body string").repartition(3).write.parquet(f"{root}/log_events.parquet")
    return root


@pytest.mark.parametrize("build, cut", [
    (index.ngram_index_build, lambda body: {body[k:k + 3] for k in range(len(body) - 2)}),
    (index.token_index_build, lambda body: set(index.T.query_tokens(body)))])
def test_posting_table_is_whole_and_small(spark, build, cut):
    root, out = _write_events(spark, 20_000), run_path(spark, "postings")
    events = spark.read.parquet(f"{root}/log_events.parquet").selectExpr("span_id", "to_date(timestamp) day", "body").collect()
    wanted = {(key, row.span_id, row.day) for row in events for key in cut(row.body)}
    found = [tuple(row) for row in build(spark, root, out).collect()]
    assert len(found) == len(wanted) and set(found) == wanted
    assert sum(file.size for file in storage.table_files(spark, f"{out}/postings")) < 3 * len(wanted)
