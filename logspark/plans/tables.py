"""Jobs that persist tables: the flat event table, the error rollup and tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..functions import text as T
from ..operators.timebuckets import in_window
from ..session import run_path
from ..sources.events import FLAT_COLUMNS, flatten_events, is_error, log_events

EVENT_TABLE_SORT = ["cluster", "namespace", "app", "timestamp"]


def write_event_table(df: DataFrame, path: str) -> None:
    """Flat event table, one folder per UTC day, rows ordered by cluster, namespace, app, time.

    ``trace_id`` gets a Parquet bloom filter so point lookups by trace skip row groups.
    """
    storage.write_partitioned(
        flatten_events(df), path, "day", EVENT_TABLE_SORT,
        options={"parquet.bloom.filter.enabled#trace_id": "true",
                 "parquet.bloom.filter.expected.ndv#trace_id": "1000000"})


def corpus_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load raw events into the flat day-partitioned table and return the stored table.

    Loading to the same ``out`` again replaces the table at once, when the new one is complete. By default each run
    writes a table of its own. ``read_event_table`` reads it again.
    """
    path = out or run_path(spark, "event_table")
    version = storage.new_version(path)
    write_event_table(log_events(spark, root), version)
    storage.publish_version(spark, path, version)
    return read_event_table(spark, path)


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """The event table that ``corpus_load`` wrote last."""
    return spark.read.parquet(storage.published_version(spark, path)).select(*FLAT_COLUMNS)


def errors_rollup(df: DataFrame) -> DataFrame:
    return (df.select("timestamp", "cluster", "namespace", "app", "level").filter(is_error())
            .groupBy(F.date_trunc("minute", "timestamp").alias("minute"), "cluster", "namespace", "app")
            .agg(F.count("*").alias("errors")))


def errors_rollup_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Persist errors per (minute, cluster, namespace, app), partitioned by day."""
    path = out or run_path(spark, "errors_rollup")
    roll = errors_rollup(log_events(spark, root)).withColumn("day", F.to_date("minute"))
    roll.write.partitionBy("day").parquet(path)
    return spark.read.parquet(path).select("minute", "cluster", "namespace", "app", "errors")


def multiline_roundtrip(spark: SparkSession, root: str, min_newlines: int = 19,
                        out: str | None = None) -> DataFrame:
    """Load the event table, read it back, and compare every stack body byte for byte.

    Rows are matched by (span_id, timestamp, app, pod, body) with multiplicities, so repeats are
    counted and nothing is joined pair-wise.
    """
    path = out or run_path(spark, "roundtrip_event_table")
    src = log_events(spark, root)
    write_event_table(src, path)
    nl = F.length("body") - F.length(F.regexp_replace("body", "\n", ""))
    key = ["span_id", "timestamp", "app", "pod", "body"]
    s = (src.select(*key).withColumn("nl", nl).filter(F.col("nl") >= min_newlines)
         .groupBy(*key).agg(F.count("*").alias("n"), F.min("nl").alias("nl")))
    loaded = (spark.read.parquet(path).select(*key).filter(nl >= min_newlines)
              .groupBy(*key).agg(F.count("*").alias("m")))
    j = s.join(loaded, key, "left")
    return j.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("stacks"),
                 F.coalesce(F.sum(F.least(F.col("n"), F.coalesce(F.col("m"), F.lit(0)))), F.lit(0))
                 .cast("long").alias("equal"),
                 F.min("nl").cast("long").alias("min_newlines"))


# ---- derived tables -------------------------------------------------------------------------

def hourly_tallies(events: DataFrame) -> DataFrame:
    """Rows per UTC hour, and how many of them meet each of the frozen search and filter conditions."""
    body = F.col("body")
    tallies = {
        "dc1": F.col("cluster") == "dc1",
        "error_checkout": (F.col("app") == "checkout-api") & is_error(),
        "multiline": body.contains("\n"),
        "needle_rare": T.has_token(body, "qvkrare"),
        "needle_mid": T.has_token(body, "qvkmid"),
        "needle_hot": T.has_token(body, "qvkhot"),
        "pair": T.has_all_tokens(body, "qvkpa qvkpb"),
        "phrase": T.has_substring(body, "connection refused"),
    }
    return (events.groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count("*").alias("events"), *[F.count_if(met).alias(name) for name, met in tallies.items()]))


def hourly_manifest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the hourly tallies of the event table, from which ``window_tally`` answers without the events."""
    path = out or run_path(spark, "hourly_manifest")
    hourly_tallies(log_events(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def window_tally(manifest: DataFrame, t0=None, t1=None) -> DataFrame:
    """Each tally summed over the whole hours in [t0, t1); 0 where the window holds no events."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in manifest.columns if c != "hour"]
    return manifest.filter(in_window(F.col("hour"), t0, t1)).agg(*sums)


def summarize_traces(events: DataFrame) -> DataFrame:
    """One row per trace: its time span, distinct events and errors, its apps in order of their first event
    and the app of its first error. Rows without a trace id are left out.

    Both groupings aggregate inside each task first, so a trace that holds much of the table moves one row
    per task and distinct event."""
    rows = events.filter(F.col("trace_id") != "").select("trace_id", "span_id", "app", "timestamp", is_error().alias("error"))
    first_app = F.struct(F.min("timestamp").alias("at"), F.first("app").alias("name"))
    apps = rows.groupBy("trace_id", "app").agg(first_app.alias("a")).groupBy("trace_id") \
        .agg(F.array_sort(F.collect_list("a"))["name"].alias("apps"))
    first_error = F.min(F.when(F.col("error"), F.struct("timestamp", "app")))
    spans = rows.groupBy("trace_id").agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.countDistinct("span_id").alias("events"),
        F.countDistinct(F.when(F.col("error"), F.col("span_id"))).alias("errors"), first_error["app"].alias("first_error_app"))
    return spans.join(apps, "trace_id").select("trace_id", "started", "ended", "events", "apps", "errors", "first_error_app")


def trace_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the trace table and return it."""
    path = out or run_path(spark, "trace_summary")
    summarize_traces(log_events(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


HOURLY_MANIFEST_SQL = """
with e as (select *, regexp_extract_all(body, '[0-9A-Za-z]+') as t from log_events)
select date_trunc('hour', timestamp) as hour, count(*) as events, count(*) filter (where cluster = 'dc1') as dc1,
       count(*) filter (where app = 'checkout-api' and lower(trim(level)) = 'error') as error_checkout,
       count(*) filter (where contains(body, chr(10))) as multiline,
       count(*) filter (where list_contains(t, 'qvkrare')) as needle_rare,
       count(*) filter (where list_contains(t, 'qvkmid')) as needle_mid,
       count(*) filter (where list_contains(t, 'qvkhot')) as needle_hot,
       count(*) filter (where list_contains(t, 'qvkpa') and list_contains(t, 'qvkpb')) as pair,
       count(*) filter (where contains(body, 'connection refused')) as phrase
from e group by 1
"""
TRACE_SUMMARY_SQL = """
with e as (select *, coalesce(lower(trim(level)) = 'error', false) as bad from log_events where trace_id <> ''),
a as (select trace_id, list(app order by first_at, app) as apps
      from (select trace_id, app, min(timestamp) as first_at from e group by all) group by trace_id)
select trace_id, min(timestamp) as started, max(timestamp) as ended, count(distinct span_id) as events,
       any_value(apps) as apps, count(distinct span_id) filter (where bad) as errors,
       arg_min(app, (timestamp, app)) filter (where bad) as first_error_app
from e join a using (trace_id) group by trace_id
"""
ERRORS_ROLLUP_BUILD_SQL = """
select date_trunc('minute', timestamp) as minute, cluster, namespace, app, count(*) as errors
from log_events where lower(trim(level)) = 'error' group by all
"""
MULTILINE_ROUNDTRIP_SQL = """
select count(*) as stacks, count(*) as equal,
       min(length(body) - length(replace(body, chr(10), ''))) as min_newlines
from log_events where length(body) - length(replace(body, chr(10), '')) >= 19
"""
