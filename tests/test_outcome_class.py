"""Outcome classes of engine ratios, on made-up repetition rows written to a scratch folder."""

from __future__ import annotations

import os
import tempfile

from logspark.plans.records import outcome_class

SCHEMA = ("run_id long, query_id string, semantic string, arm string, engine string, size_gb int, rep int, "
          "hits long, client_wall_ms double, engine_wall_ms long, cpu_seconds double, read_rows long, "
          "read_bytes long")


def _reps(cells):
    rows = []
    for (size, q, arm), (col_cpu, search_cpu) in cells.items():
        for engine, cpu in (("colstore", col_cpu), ("searchstore", search_cpu)):
            if cpu is None:
                continue
            for rep in (1, 2, 3):
                # rep 1 is cold and must not enter the warm mean.
                rows.append((1, q, "s", arm, engine, size, rep, 10, 1.0, 1, cpu * (5 if rep == 1 else 1), 1, 1))
    return rows


def test_outcomes_per_size(spark):
    cells = {
        (1, "q01", "index"): (1.0, 1.5), (1, "q08", "plain"): (1.0, 4.0),   # columnar covers both
        (2, "q01", "index"): (1.0, 3.5), (2, "q08", "plain"): (1.0, 1.0),   # index wins search
        (5, "q01", "index"): (1.0, 0.8), (5, "q08", "plain"): (1.0, 1.9),   # inside 2x
        (10, "q01", "index"): (1.0, 2.5), (10, "q08", "plain"): (1.0, 2.5),  # unclassified
        (20, "q01", "index"): (1.0, None), (20, "q08", "plain"): (1.0, 1.0),  # unmeasured
    }
    root = tempfile.mkdtemp(prefix="outcome-")
    spark.createDataFrame(_reps(cells), SCHEMA).write.parquet(os.path.join(root, "bench_reps.parquet"))
    got = {r.size_gb: r.outcome for r in outcome_class(spark, root, measure="cpu_seconds").collect()}
    assert got == {1: "columnar_covers_both", 2: "index_wins_search", 5: "inside_2x", 10: "unclassified",
                   20: "unmeasured"}
    # Every wall time is 1, so by that measure the engines agree wherever both ran.
    got = {r.size_gb: r.outcome for r in outcome_class(spark, root).collect()}
    assert got == {1: "inside_2x", 2: "inside_2x", 5: "inside_2x", 10: "inside_2x", 20: "unmeasured"}
