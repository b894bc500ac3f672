"""Places, percentiles, row hashes and table comparison against plain Python on small rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logspark.functions.rows import row_hash
from logspark.operators.ordering import exact_percentiles, number_in_order
from logspark.plans import compare, corpora
from logspark.session import run_path


def percentile(values, share):
    values, place = sorted(values), share * (len(values) - 1)
    low, high = values[math.floor(place)], values[math.ceil(place)]
    return low + (high - low) * (place - math.floor(place))


@pytest.mark.parametrize("spread", [1, 60_000, 10**7, 10**15])
def test_percentiles_equal_those_of_a_sorted_list(spark, spread):
    rng = random.Random(spread)
    groups = {"half of all": 900, "b": 500, "few": 3, "one": 1, None: 40}
    lists = {g: [rng.randint(-spread, spread) for _ in range(n)] for g, n in groups.items()}
    counts = [(g, v, n) for g, values in lists.items() for v, n in Counter(values).items()]
    found = exact_percentiles(spark.createDataFrame(counts, "g string, v bigint, n bigint"), ["g"], "v", "n", [0.0, 0.5, 0.95, 1.0]).collect()
    assert len(found) == 4 * len(groups)
    for row in found:
        assert row.n == groups[row.g]
        assert row.percentile == pytest.approx(percentile(lists[row.g], row.share))


def test_percentiles_of_nothing(spark):
    assert exact_percentiles(spark.createDataFrame([], "g string, v int, n bigint"), ["g"], "v", "n", [0.5]).count() == 0


def test_places_across_ranges(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["hot"] * 9 + ["a", None]), i, rng.choice([None, "x", "y"])) for i in range(3000)]
    rng.shuffle(rows)
    found = number_in_order(spark.createDataFrame(rows, "g string, at int, v string").repartition(5), ["g"], ["at"], "place", {"v": "v_before"})
    assert found.columns == ["g", "at", "v", "place", "v_before"]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[1]):
        groups[row[0]].append(row)
    expected = {(*row, i + 1, group[i - 1][2] if i else None) for group in groups.values() for i, row in enumerate(group)}
    assert {tuple(r) for r in found.collect()} == expected


NESTED = "id int, s struct<a: string, b: string>, m map<string, string>, l array<struct<x: string, y: string>>"


def test_row_hashes_tell_nested_values_apart(spark):
    rows = [(1, ("x", None), {}, []), (1, (None, "x"), {}, []), (1, None, {}, []), (1, (None, None), {}, []), (1, (None, None), None, []),
            (1, None, {"a": None, "b": "x"}, []), (1, None, {"a": "x", "b": None}, []), (1, None, {}, None), (1, None, {}, [("x", None)]),
            (1, None, {}, [(None, "x")]), (1, None, {}, [None]), (None, None, {}, [])]
    table = spark.createDataFrame(rows, NESTED)
    assert table.select(row_hash(table)).distinct().count() == len(rows)
    swapped = spark.createDataFrame([(1, None, {"b": "x", "a": None}, [])], NESTED)
    assert swapped.select(row_hash(swapped)).first()[0] in {r[0] for r in table.select(row_hash(table)).collect()}


def test_comparison_finds_a_missing_and_a_repeated_row(spark):
    rows = [(i, "même texte", {"k": None}) for i in range(500)] + [(3, "même texte", {"k": None})]
    source = spark.createDataFrame(rows, "id int, t string, m map<string, string>")
    copy = spark.createDataFrame([*rows[1:], rows[7]], source.schema).select("m", "t", "id")
    found = compare.compare_tables(source, copy, run_path(spark, "compare"))
    assert {(r.id, r.source_rows, r.copy_rows) for r in found.collect()} == {(0, 1, 0), (7, 1, 2)}
    assert tuple(compare.containment(found).first()) == (False, False)
    more = compare.compare_tables(source, source.union(source.limit(1)), run_path(spark, "compare"))
    assert tuple(compare.containment(more).first()) == (True, False)
    equal = compare.compare_tables(source, source.repartition(3), run_path(spark, "compare"))
    assert equal.count() == 0 and tuple(compare.containment(equal).first()) == (True, True)


def test_corpora_are_nested_and_cover_every_hour(spark):
    rows = [(f"2026-09-01 {h:02d}:00:{i % 60:02d}", i % 50) for h, n in ((0, 41), (1, 1), (5, 300)) for i in range(n)]
    events = spark.createDataFrame(rows, "t string, id int").select(F.to_timestamp("t").alias("timestamp"), "id")
    split = corpora.smallest_corpus(events)
    path = run_path(spark, "corpora")
    split.write.partitionBy("corpus").parquet(path)
    for size in corpora.CORPUS_SIZES:
        hours = corpora.read_corpus(spark, path, size).groupBy(F.hour("timestamp")).count().collect()
        assert {tuple(r) for r in hours} == {(h, math.ceil(n * size / 20)) for h, n in ((0, 41), (1, 1), (5, 300))}
    again = corpora.smallest_corpus(events.repartition(7))
    assert split.exceptAll(again).isEmpty()
