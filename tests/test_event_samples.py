"""The sample of events depends on the rows alone, not on how they are stored or split."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from logspark.plans.events import sample_events


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_sample_is_the_same_for_every_copy(spark, data_root, table):
    events = spark.read.parquet(os.path.join(data_root, table, "log_events.parquet"))

    def group(row):
        return row.timestamp and row.timestamp.replace(minute=0, second=0, microsecond=0), row.level and row.level.strip().lower()

    rows = sample_events(events).collect()
    sizes = Counter(map(group, events.select("timestamp", "level").collect()))
    assert Counter(map(group, rows)) == {g: min(n, 3) for g, n in sizes.items()}
    assert Counter(map(str, rows)) <= Counter(map(str, events.collect()))

    in_order = sorted(map(str, rows))
    assert sorted(map(str, sample_events(events.repartition(7)).collect())) == in_order
    early = events["span_id"] < "8"
    halves = sample_events(events.filter(early)).unionByName(sample_events(events.filter(~early | early.isNull())))
    assert sorted(map(str, sample_events(halves).collect())) == in_order
    assert sample_events(events.limit(0)).isEmpty()
