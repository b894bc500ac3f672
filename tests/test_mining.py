"""Templates learned from made-up lines and from stored ones, judged by the templates that people wrote."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logspark.plans import mining


def test_words_that_change_become_holes(spark):
    names = ["ann", "bob", "cy", "dee", "eve", "fay", "gus", "hal", "ida", "jo"]
    texts = [f"user {a} paid {i} coins 7c to {b}" for i, a in enumerate(names) for b in names]
    texts += ["state is idle", "state is busy", "7 8 9", "", "word " * 3000 + "end"]
    lines = spark.createDataFrame([(t,) for t in texts], "content string").select("content", mining.line_shape(F.col("content")).alias("shape"))
    learned = {r.shape: r.template for r in mining.learn_templates(lines.select("shape").distinct()).collect()}
    found = Counter(learned[r.shape] for r in lines.collect())
    assert found == {"user [*] paid [*] coins [*] to [*]": 90 + 10, "state is idle": 1, "state is busy": 1, "[*]": 1, "": 1, texts[-1]: 1}


def pairs(counts) -> int:
    return sum(n * (n - 1) // 2 for n in counts.values())
