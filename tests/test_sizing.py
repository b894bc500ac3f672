"""Sizing jobs on made-up rows whose results can be told by hand."""

from __future__ import annotations

import pytest

from logspark.plans import sizing


def test_events_are_counted_in_the_segment_they_fall_in(spark):
    segments = spark.sql("""SELECT * FROM VALUES
        (1L, 0L, 'a', 'linear', timestamp'2026-09-01 00:30:00', timestamp'2026-09-01 02:30:00', 1D, 3D),
        (2L, 0L, 'b', 'spike', timestamp'2026-09-01 02:30:00', timestamp'2026-09-01 02:31:00', 9D, 2D),
        (3L, 1L, 'c', 'linear', timestamp'2026-09-01 00:00:00', timestamp'2026-09-01 01:00:00', 0D, 0D)
        AS t(segment_id, topic_partition, name, kind, starts_at, ends_at, rps_min, rps_max)""")
    events = spark.sql("""SELECT topic_partition, cast(time AS timestamp) AS time FROM VALUES (0L, '2026-09-01 00:29:59'),
        (0L, '2026-09-01 00:30:00'), (0L, '2026-09-01 01:59:00'), (0L, '2026-09-01 02:30:00'), (2L, '2026-09-01 01:00:00'),
        (0L, NULL) AS t(topic_partition, time)""")
    rows = sizing.reconcile_segments(events, segments).orderBy("segment_id").collect()
    assert [(r.scheduled_events, r.accepted_events) for r in rows] == [(14_400, 2), (120, 1), (0, 0)]
    assert rows[2].accepted_share is None


@pytest.fixture
def root(spark, tmp_path) -> str:
    tables = {
        "cluster_trials": """SELECT * FROM VALUES ('x', 'T1', 1, 10D, 0L, 1000000000L, 500000000L, 100D), ('x', 'T2', 3, 15D, 0L,
            1000000000L, 1000000000L, 200D), ('y', 'T1', 1, 20D, 0L, 1000000000L, NULL, NULL), ('y', 'T1', 1, 20D, 0L, 1000000000L,
            100000000L, 50D), ('y', 'T1', 1, 900D, 5L, 1L, 1L, 1D)
            AS t(engine, tier, nodes, knee_mb_s, lines_lost, raw_bytes, disk_bytes, cpu_seconds)""",
        "query_probes": """SELECT * FROM VALUES ('x', 0.5D, 100D, 1D), ('x', 8D, 150D, 3D), ('y', 0.5D, 900D, 1D), ('y', 9D, NULL, NULL)
            AS t(engine, data_age_days, latency_ms, cpu_seconds)""",
        "store_prices": "SELECT * FROM VALUES ('x', 1D, 0.01D), ('y', 1D, 0.01D) AS t(engine, node_hour_price, gb_day_price)",
    }
    for name, query in tables.items():
        spark.sql(query).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_replication_needs_twice_the_nodes(spark, root):
    rows = {r.engine: r.node_ratio for r in sizing.ha_multiplier(spark, root).collect()}
    assert rows == {"x": 2.0, "y": None}


def test_capacity_for_a_daily_volume(spark, root):
    rows = sizing.capacity_sizing(spark, root, daily_gb=864, retention_days=10, queries_per_second=8, busy_share=0.5)
    found = {(r.engine, r.tier): (round(r.cores, 6), r.nodes, r.disk_gb) for r in rows.collect()}
    assert found == {("x", "T1"): (34, 3, 4320), ("x", "T2"): (36, 3, 8640), ("y", "T1"): (17, 2, 864)}


def test_cheapest_engine_in_time(spark, root):
    rows = sizing.tier_crossover(spark, root, targets_ms=(50, 200, 1000), bands_days=(0, 7)).collect()
    assert {(r.from_days, r.target_ms): r.engine for r in rows} == {
        (0, 50): None, (0, 200): "x", (0, 1000): "y", (7, 50): None, (7, 200): "x", (7, 1000): "x"}


def test_jobs_over_stored_tables(spark, data_root):
    parts = {r.part: r.stored_bytes for r in sizing.storage_bytes_per_gb(spark, f"{data_root}/sf0.001").collect()}
    assert set(parts) == {"body", "columns", "index", "remainder"} and min(parts.values()) > 0
    rows = sizing.segment_reconcile(spark, f"{data_root}/sf0.01").collect()
    assert sum(r.accepted_events for r in rows) > 0.5 * sum(r.scheduled_events for r in rows)
