"""Scores of made-up detections against made-up incidents."""

from __future__ import annotations

from pyspark.sql import functions as F

from logspark.plans.detect import score_detections


def test_only_detections_outside_all_incidents_of_the_app_are_false(spark):
    incidents = spark.sql("""SELECT id AS incident_id, kind, app, cast(o AS timestamp) AS onset, cast(e AS timestamp) AS ends FROM VALUES
        (1, 'latency', 'a', '2026-09-01 10:00:00', '2026-09-01 12:00:00'), (2, 'silence', 'a', '2026-09-02 00:00:00', '2026-09-02 05:00:00'),
        (3, 'novel_shape', 'b', '2026-09-01 00:00:00', '2026-09-01 01:00:00') AS t(id, kind, app, o, e)""")
    found = spark.sql("""SELECT kind, app, cast(s AS timestamp) AS since FROM VALUES
        ('latency', 'a', '2026-09-01 11:00:00'), ('latency', 'a', '2026-09-01 10:30:00'), ('latency', 'a', '2026-09-02 01:00:00'),
        ('latency', 'a', '2026-09-01 12:00:00'), ('latency', 'a', '2026-09-03 00:00:00'), ('latency', 'b', '2026-09-03 00:00:00'),
        ('novel_shape', NULL, '2026-09-01 00:00:10'), ('novel_shape', NULL, '2026-09-05 00:00:00') AS t(kind, app, s)""") \
        .withColumn("at", F.col("since") + F.expr("INTERVAL 1 MINUTE"))
    rows = {r.incident_id: r for r in score_detections(found, incidents).collect()}
    assert {i: (r.found, r.delay_seconds, r.false_positives) for i, r in rows.items()} == {
        1: (True, 1860, 2), 2: (False, None, 0), 3: (True, 70, 1)}
    assert rows[2].median_delay_seconds == 965
