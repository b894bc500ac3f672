"""Scraped-metric analytics: counter increase and rate, average latency, histogram quantiles,
resource peaks, per-minute rate timeline, query-class mix and disk growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.counters import label, series_increase, with_increase
from ..operators.timebuckets import dense_buckets
from ..sources.tables import read_table

COUNTER_SUFFIXES = ("_total", "_sum", "_count", "_bucket")
QUERY_DURATION = "bench_query_duration_seconds"


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def is_counter() -> "F.Column":
    m = F.col("metric")
    pred = F.lit(False)
    for s in COUNTER_SUFFIXES:
        pred = pred | m.endswith(s)
    return pred


def counter_increase(spark: SparkSession, root: str) -> DataFrame:
    s = series_increase(_samples(spark, root).filter(is_counter()))
    span = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1e6)
    return s.select("metric", label("storage").alias("storage"), label("scenario").alias("scenario"),
                    label("query_class").alias("query_class"), label("le").alias("le"), "samples", "increase",
                    F.when(F.col("samples") > 1, F.col("increase") / span).alias("rate"))


def avg_query_latency(spark: SparkSession, root: str) -> DataFrame:
    s = series_increase(_samples(spark, root).filter(
        F.col("metric").isin(f"{QUERY_DURATION}_sum", f"{QUERY_DURATION}_count")))
    g = s.groupBy(label("scenario").alias("scenario"), label("storage").alias("storage"),
                  label("query_class").alias("query_class")).agg(
        F.sum(F.when(F.col("metric").endswith("_sum"), F.col("increase"))).alias("_s"),
        F.sum(F.when(F.col("metric").endswith("_count"), F.col("increase"))).alias("_c"))
    return g.select("scenario", "storage", "query_class",
                    F.when(F.col("_c") != 0, 1000.0 * F.col("_s") / F.col("_c")).alias("avg_ms"))


QUANTILES = [0.5, 0.95, 0.99]


def histogram_quantile(spark: SparkSession, root: str, quantiles=QUANTILES) -> DataFrame:
    """Bucket-interpolated quantiles from cumulative ``le`` buckets per scenario and class.

    The buckets of one group (a fixed, small set of bounds) are gathered into one sorted array and
    interpolated with array functions.
    """
    s = series_increase(_samples(spark, root).filter(F.col("metric") == f"{QUERY_DURATION}_bucket"))
    le = label("le")
    bound = F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.try_cast("double"))
    b = s.groupBy(label("scenario").alias("scenario"), label("query_class").alias("query_class"),
                  bound.alias("bound")).agg(F.sum("increase").alias("cum"))
    g = b.groupBy("scenario", "query_class").agg(F.array_sort(F.collect_list(F.struct("bound", "cum"))).alias("bk"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    d = g.select("scenario", "query_class", "bk", F.explode(qs).alias("q"))
    total = F.element_at(F.filter("bk", lambda x: x["bound"] == float("inf")), 1)["cum"]
    d = d.withColumn("total", F.coalesce(total, F.lit(0.0))).withColumn("rank", F.col("q") * F.col("total"))
    idx = F.array_position(F.transform("bk", lambda x: x["cum"] >= F.col("rank")), True)
    d = d.withColumn("i", idx)
    cur = F.element_at("bk", F.col("i").cast("int"))
    prev = F.when(F.col("i") > 1, F.element_at("bk", (F.col("i") - 1).cast("int")))
    lower = F.coalesce(prev["bound"], F.lit(0.0))
    below = F.coalesce(prev["cum"], F.lit(0.0))
    finite = F.filter("bk", lambda x: x["bound"] != float("inf"))
    largest_finite = F.element_at(finite, -1)["bound"]
    interp = lower + (cur["bound"] - lower) * F.try_divide(F.col("rank") - below, cur["cum"] - below)
    value = F.when(F.col("total") == 0, F.lit(None).cast("double")) \
             .when(F.col("i") == 0, F.lit(None).cast("double")) \
             .when(cur["bound"] == float("inf"), largest_finite).otherwise(interp)
    return d.select("scenario", "query_class", "q", value.alias("seconds"))


def resource_peaks(spark: SparkSession, root: str) -> DataFrame:
    s = _samples(spark, root)
    mem = s.filter(F.col("metric") == "process_resident_memory_bytes").groupBy(
        label("scenario").alias("scenario")).agg(F.max("value").alias("mem_peak"))
    cpu = with_increase(s.filter(F.col("metric") == "process_cpu_seconds_total"))
    rates = cpu.filter(F.col("inc").isNotNull() & (F.col("dt") > 0)).select(
        label("scenario").alias("scenario"), (F.col("inc") / F.col("dt")).alias("r"))
    p99 = rates.groupBy("scenario").agg(F.percentile("r", 0.99).alias("cpu_p99"))
    scen = s.groupBy(label("scenario").alias("scenario")).agg(
        F.max(F.when(label("storage") != "", label("storage"))).alias("storage"))
    return scen.join(mem, "scenario", "left").join(p99, "scenario", "left") \
               .select("scenario", "storage", "mem_peak", "cpu_p99")


def rate_timeline(spark: SparkSession, root: str, metric: str = "bench_ingest_events_total") -> DataFrame:
    d = with_increase(_samples(spark, root).filter(F.col("metric") == metric))
    d = d.withColumn("scenario", label("scenario")).withColumn("minute", F.date_trunc("minute", "ts"))
    inc = d.filter(F.col("inc").isNotNull()).groupBy("scenario", "minute").agg(F.sum("inc").alias("increase"))
    span = d.groupBy("scenario").agg(F.min("minute").alias("s"), F.max("minute").alias("e"))
    minutes = dense_buckets(span, "s", "e", 60, "minute")
    j = minutes.join(inc, ["scenario", "minute"], "left")
    v = F.coalesce(F.col("increase"), F.lit(0.0))
    return j.select("scenario", "minute", v.alias("increase"), (v / 60.0).alias("per_second"))


def query_class_mix(spark: SparkSession, root: str) -> DataFrame:
    s = series_increase(_samples(spark, root).filter(
        F.col("metric").isin(f"{QUERY_DURATION}_count", "bench_query_errors_total")))
    g = s.groupBy(label("scenario").alias("scenario"), label("query_class").alias("query_class")).agg(
        F.coalesce(F.sum(F.when(F.col("metric").endswith("_count"), F.col("increase"))), F.lit(0.0)).alias("queries"),
        F.coalesce(F.sum(F.when(F.col("metric") == "bench_query_errors_total", F.col("increase"))), F.lit(0.0))
        .alias("errors"))
    tot = F.col("queries") + F.col("errors")
    return g.select("scenario", "query_class", "queries", "errors",
                    F.when(tot != 0, F.col("errors") / tot).alias("error_share"))


def disk_added(spark: SparkSession, root: str, metric: str = "disk_used_bytes") -> DataFrame:
    s = _samples(spark, root).withColumn("scenario", label("scenario"))
    scen = s.select("scenario").distinct()
    disk = s.filter(F.col("metric") == metric).groupBy("scenario").agg(
        F.min_by("value", "ts").alias("before"), F.max_by("value", "ts").alias("used"))
    j = scen.join(disk, "scenario", "left")
    return j.select("scenario", "before", "used", (F.col("used") - F.col("before")).alias("added"))


_INC = """
with s as (select metric, labels, ts, value,
                  lag(value) over (partition by metric, labels order by ts) as prev,
                  lag(ts) over (partition by metric, labels order by ts) as prev_ts from metric_samples),
i as (select *, case when prev is null then null when value >= prev then value - prev else value end as inc from s)
"""
COUNTER_INCREASE_SQL = _INC + """
select metric, coalesce(labels['storage'], '') as storage, coalesce(labels['scenario'], '') as scenario,
       coalesce(labels['query_class'], '') as query_class, coalesce(labels['le'], '') as le,
       count(*) as samples, coalesce(sum(inc), 0) as increase,
       case when count(*) > 1 then coalesce(sum(inc), 0) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) end as rate
from i where metric like '%\\_total' escape '\\' or metric like '%\\_sum' escape '\\'
          or metric like '%\\_count' escape '\\' or metric like '%\\_bucket' escape '\\'
group by metric, labels
"""
AVG_QUERY_LATENCY_SQL = _INC + """
select coalesce(labels['scenario'], '') as scenario, coalesce(labels['storage'], '') as storage,
       coalesce(labels['query_class'], '') as query_class,
       case when sum(inc) filter (where metric = 'bench_query_duration_seconds_count') <> 0 then
         1000 * sum(inc) filter (where metric = 'bench_query_duration_seconds_sum')
              / sum(inc) filter (where metric = 'bench_query_duration_seconds_count') end as avg_ms
from i where metric in ('bench_query_duration_seconds_sum', 'bench_query_duration_seconds_count')
group by all
"""
QUERY_CLASS_MIX_SQL = _INC + """
select coalesce(labels['scenario'], '') as scenario, coalesce(labels['query_class'], '') as query_class,
       coalesce(sum(inc) filter (where metric = 'bench_query_duration_seconds_count'), 0) as queries,
       coalesce(sum(inc) filter (where metric = 'bench_query_errors_total'), 0) as errors,
       case when coalesce(sum(inc), 0) <> 0 then
         coalesce(sum(inc) filter (where metric = 'bench_query_errors_total'), 0) / sum(inc) end as error_share
from i where metric in ('bench_query_duration_seconds_count', 'bench_query_errors_total') group by all
"""
DISK_ADDED_SQL = """
with s as (select coalesce(labels['scenario'], '') as scenario, metric, ts, value from metric_samples),
d as (select scenario, arg_min(value, ts) as before, arg_max(value, ts) as used from s
      where metric = 'disk_used_bytes' group by 1)
select sc.scenario, before, used, used - before as added
from (select distinct scenario from s) sc left join d using (scenario)
"""
