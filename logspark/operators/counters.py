"""Counter-series arithmetic: reset-aware increases between consecutive samples.

A series is (metric, labels). Labels are a map, which Spark cannot group or order by, so the series
key is the sorted array of its entries. Windows are partitioned by series, whose length is bounded
by the scrape interval and run time, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_key(labels: Column) -> Column:
    return F.array_sort(F.map_entries(labels))


def label(name: str) -> Column:
    return F.coalesce(F.try_element_at(F.col("labels"), F.lit(name)), F.lit(""))


def with_increase(samples: DataFrame) -> DataFrame:
    """Add ``inc`` (v - prev, or v after a reset; null for the first sample) and ``dt`` seconds."""
    d = samples.withColumn("_series", series_key(F.col("labels")))
    w = Window.partitionBy("metric", "_series").orderBy("ts")
    prev = F.lag("value").over(w)
    prev_ts = F.lag("ts").over(w)
    inc = F.when(prev.isNull(), F.lit(None).cast("double")) \
           .when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    return d.withColumn("inc", inc) \
            .withColumn("dt", (F.unix_micros("ts") - F.unix_micros(prev_ts)) / F.lit(1e6))


def series_increase(samples: DataFrame) -> DataFrame:
    """One row per series: labels, samples, total increase, first and last sample time."""
    d = with_increase(samples)
    return d.groupBy("metric", "_series").agg(
        F.first("labels").alias("labels"), F.count("*").alias("samples"),
        F.coalesce(F.sum("inc"), F.lit(0.0)).alias("increase"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
