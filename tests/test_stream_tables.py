"""Tables that streams keep up to date, over small batches made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logspark import storage
from logspark.plans.ingest import CANARY_COMPONENT
from logspark.session import run_path
from logspark.streaming.latency import latency_so_far, run_visible_latency
from logspark.streaming.upserts import KeyedTable

SCHEMA = StructType([StructField("a", StringType()), StructField("b", StringType()), StructField("n", LongType())])


def test_upserts_replace_rows_by_key(spark):
    path, rng, expected = run_path(spark, "keyed"), random.Random(9), {}
    table, sizes = KeyedTable(spark, path, SCHEMA, ["a", "b"], n_buckets=3), []
    assert table.read().count() == 0
    for batch_id in range(5):
        rows = {(rng.choice(["x", None]), str(rng.randint(0, 9))): batch_id * 100 + i for i in range(8)}
        expected |= rows
        batch = spark.createDataFrame([(*key, n) for key, n in rows.items()], SCHEMA)
        reader = table.read()
        before = sorted(map(str, reader.collect()))
        for _ in range(2 if batch_id == 3 else 1):  # a batch that is repeated after a failure
            table.upsert(batch, batch_id)
        assert sorted(map(str, reader.collect())) == before
        found = table.read().collect()
        assert {(r.a, r.b): r.n for r in found} == expected and len(found) == len(expected)
        sizes.append(len(storage.table_files(spark, f"{path}/buckets")))
    assert sizes[-1] <= 2 * 3
    table.upsert(batch.limit(0), 5)
    assert KeyedTable(spark, path, SCHEMA, ["a", "b"], n_buckets=3).read().count() == len(expected)


def test_latency_of_a_stream_that_is_stopped_and_restarted(spark):
    rng = random.Random(1)
    delays = {"fast": [rng.randint(-5, 400) for _ in range(6000)], "slow": [7]}
    rows = [(1, arm, CANARY_COMPONENT, 10_000 + d, "probe 10000 x") for arm, ds in delays.items() for d in ds]
    rows += [(1, "slow", CANARY_COMPONENT, 1, "probe"), (1, "none", CANARY_COMPONENT, 1, "probe x"), (1, "slow", "other", 1, "a 1")]
    table = spark.createDataFrame(rows, "run_id long, arm string, component string, at long, body string") \
        .select("run_id", "arm", "component", "body", F.timestamp_millis("at").alias("ingested_at"))
    base = run_path(spark, "latency")
    for part in table.randomSplit([0.5, 0.5], 3):
        part.repartition(2).write.mode("append").parquet(f"{base}/source")
        run_visible_latency(spark, f"{base}/source", table.schema, f"{base}/sink", f"{base}/checkpoint", max_files_per_trigger=1)
    found = {r.arm: r for r in latency_so_far(spark, f"{base}/sink").collect()}
    assert {a: (r.canaries, r.dropped) for a, r in found.items()} == {"fast": (6000, 0), "slow": (1, 1), "none": (0, 1)}
    assert (found["none"].p50_ms, found["slow"].p50_ms, found["slow"].p99_ms) == (None, 7, 7)
    values = sorted(delays["fast"])
    for share, value in ((0.5, found["fast"].p50_ms), (0.99, found["fast"].p99_ms)):
        low, high = values.index(value), len(values) - values[::-1].index(value)
        assert low - 61 <= share * 6000 <= high + 61
