"""Aggregations, top-k reports and summaries over the application log event table.

All group-bys run as partial (map-side) plus final hash aggregation, so a hot key such as the one
pod that carries a tenth of the rows is pre-aggregated inside each task before the shuffle.
Windows only ever run over aggregated rows (hours, minutes, streams), never over raw events.
"""

from __future__ import annotations

import logging
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import shapes as S
from ..functions import text as T
from ..functions.rows import row_hash
from ..operators.ordering import exact_percentiles
from ..operators.ranking import top_k, top_n_total
from ..operators.timebuckets import dense_buckets, floor_time, in_window, ts_lit
from ..session import run_path
from ..sources.events import is_error, is_rejected, level_norm, log_events

log = logging.getLogger(__name__)


def minute() -> Column:
    return F.date_trunc("minute", F.col("timestamp"))


def hour() -> Column:
    return F.date_trunc("hour", F.col("timestamp"))


def errors_per_minute_by_app(spark: SparkSession, root: str, t0=None, t1=None) -> DataFrame:
    df = (log_events(spark, root).select("timestamp", "app", "level")
          .filter(in_window(F.col("timestamp"), t0, t1) & is_error()))
    return (df.groupBy(minute().alias("minute"), "app").agg(F.count("*").alias("errors"))
            .orderBy("minute", "app"))


def apps_over_threshold(spark: SparkSession, root: str, threshold: int = 100,
                        t0=None, t1=None) -> DataFrame:
    """Minute/app pairs with strictly more than ``threshold`` errors."""
    df = (log_events(spark, root).select("timestamp", "app", "level")
          .filter(in_window(F.col("timestamp"), t0, t1) & is_error()))
    return (df.groupBy(minute().alias("minute"), "app").agg(F.count("*").alias("errors"))
            .filter(F.col("errors") > threshold))


def top_pods_by_errors(spark: SparkSession, root: str, k: int = 10, t0=None, t1=None) -> DataFrame:
    df = (log_events(spark, root).select("timestamp", "pod", "level")
          .filter(in_window(F.col("timestamp"), t0, t1) & is_error()))
    counts = df.groupBy("pod").agg(F.count("*").alias("errors"))
    return top_k(counts, [F.col("errors").desc(), F.col("pod").asc()], k).select("rank", "pod", "errors")


def rejected_ratio_by_hour(spark: SparkSession, root: str, app: str = "checkout-api",
                           t0="2026-09-04 00:00:00", t1="2026-09-06 00:00:00") -> DataFrame:
    """Every hour of [t0, t1) is present; hours without rows have total 0 and a null ratio."""
    counts = (log_events(spark, root).select("timestamp", "app", "status")
              .filter((F.col("app") == app) & in_window(F.col("timestamp"), t0, t1))
              .groupBy(hour().alias("hour"))
              .agg(F.count("*").alias("total"), F.count_if(is_rejected()).alias("rejected")))
    span = spark.range(1).select(ts_lit(t0).alias("s"),
                                 (ts_lit(t1) - F.expr("INTERVAL 1 HOUR")).alias("e"))
    hours = dense_buckets(span, "s", "e", 3600, "hour")
    out = hours.join(counts, "hour", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    rejected = F.coalesce(F.col("rejected"), F.lit(0)).cast("long")
    return out.select("hour", total.alias("total"), rejected.alias("rejected"),
                      F.try_divide(rejected.cast("double"), F.nullif(total, F.lit(0)).cast("double"))
                      .alias("ratio"))


def trace_event_counts(spark: SparkSession, root: str, t0=None, t1=None) -> DataFrame:
    df = (log_events(spark, root).select("timestamp", "trace_id", "app")
          .filter(in_window(F.col("timestamp"), t0, t1)
                  & F.col("trace_id").isNotNull() & (F.col("trace_id") != "")))
    return df.groupBy("trace_id").agg(
        F.count("*").alias("events"), F.countDistinct("app").alias("apps"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def log_templates(spark: SparkSession, root: str, k: int = 50, t0=None, t1=None) -> DataFrame:
    df = (log_events(spark, root).select("timestamp", "body")
          .filter(in_window(F.col("timestamp"), t0, t1) & F.col("body").isNotNull()))
    shapes = (df.groupBy(S.to_template(F.col("body")).alias("template"))
              .agg(F.count("*").alias("rows"), F.min("timestamp").alias("first_seen")))
    return top_k(shapes, [F.col("rows").desc(), F.col("template").asc()], k) \
        .select("rank", "template", "rows", "first_seen")


def _latest(events: DataFrame) -> Column:
    """The latest timestamp as a plain value, so that a bound on it reaches the scan."""
    return F.timestamp_micros(F.lit(events.agg(F.unix_micros(F.max("timestamp"))).first()[0]).cast("bigint"))


def rows_per_5s_by_level(spark: SparkSession, root: str, now=None) -> DataFrame:
    """5-second buckets over [now - 15 min, now); ``now`` defaults to the latest timestamp."""
    ev = log_events(spark, root).select("timestamp", "level")
    n = _latest(ev) if now is None else ts_lit(now)
    df = ev.filter((F.col("timestamp") >= n - F.expr("INTERVAL 15 MINUTES")) & (F.col("timestamp") < n))
    return df.groupBy(floor_time(F.col("timestamp"), 5).alias("bucket"),
                      F.coalesce(level_norm(), F.lit("")).alias("level_norm")) \
             .agg(F.count("*").alias("rows"))


def level_mix(spark: SparkSession, root: str) -> DataFrame:
    counts = (log_events(spark, root).select("level")
              .groupBy(F.coalesce(level_norm(), F.lit("(null)")).alias("level_norm"))
              .agg(F.count("*").alias("rows")))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def stream_skew(spark: SparkSession, root: str) -> DataFrame:
    """Streams and the share of volume in the busiest tenth of them.

    The top-decile sum is computed from a histogram of per-stream counts, so no global ranking of
    all streams (one task) is needed.
    """
    per = (log_events(spark, root).select("cluster", "namespace", "app", "pod")
           .groupBy("cluster", "namespace", "app", "pod").agg(F.count("*").alias("n")))
    summary = per.agg(F.count("*").alias("streams"), F.sum("n").alias("rows"),
                      F.max("n").alias("max_n"))
    n_df = summary.select(F.ceil(F.col("streams") / 10).cast("long").alias("top_n"))
    top = top_n_total(per, "n", n_df, "top_n")
    return summary.crossJoin(top).select(
        F.col("streams"), F.col("rows").cast("long").alias("rows"),
        F.col("top_total").alias("top_decile_rows"),
        (F.col("top_total") / F.col("rows")).alias("top_decile_share"),
        (F.col("max_n") / F.col("rows")).alias("max_stream_share"))


def attribute_key_frequency(spark: SparkSession, root: str) -> DataFrame:
    ev = log_events(spark, root).select("attributes")
    keys = (ev.select(F.explode(F.map_keys("attributes")).alias("key"))
            .groupBy("key").agg(F.count("*").alias("events")))
    total = ev.agg(F.count("*").alias("_total"))
    share = F.col("events") / F.col("_total")
    return keys.crossJoin(F.broadcast(total)).select(
        "key", "events", share.alias("share"), (share < 0.001).alias("long_tail"))


def attribute_value_counts(spark: SparkSession, root: str, key: str = "region",
                           value: str = "reg-7") -> DataFrame:
    df = log_events(spark, root).select("app", "attributes")
    return (df.filter(F.coalesce(F.try_element_at("attributes", F.lit(key)) == value, F.lit(False)))
            .groupBy("app").agg(F.count("*").alias("rows")))


def token_doc_frequency(spark: SparkSession, root: str) -> DataFrame:
    ev = log_events(spark, root).select("body")
    docs = (ev.select(F.explode(F.array_distinct(T.unicode_tokens_min4(F.col("body")))).alias("token"))
            .groupBy("token").agg(F.count("*").alias("docs")))
    total = ev.agg(F.count("*").alias("_total"))
    return docs.crossJoin(F.broadcast(total)).select(
        "token", "docs", (F.col("docs") / F.col("_total")).alias("rate"))


def traffic_shape(spark: SparkSession, root: str) -> DataFrame:
    hours = (log_events(spark, root).select("timestamp")
             .groupBy(F.hour("timestamp").cast("int").alias("hour_of_day"))
             .agg(F.count("*").alias("rows")))
    return hours.withColumn("ratio_to_min",
                            F.col("rows") / F.min("rows").over(Window.partitionBy()))


NEEDLES = ["qvkrare", "qvkmid", "qvkhot", "qvkpa", "qvkpb"]


def coverage_manifest(spark: SparkSession, root: str) -> DataFrame:
    ev = log_events(spark, root).select("timestamp", "cluster", "namespace", "app", "pod", "level", "body")
    b = F.col("body")
    newline = F.coalesce(b.contains("\n"), F.lit(False))
    out = ev.agg(
        F.count("*").alias("rows"),
        F.countDistinct("cluster", "namespace", "app", "pod").alias("streams"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count_if(is_error()).alias("errors"),
        F.count_if(newline).alias("multiline"),
        F.count_if(F.coalesce(T.has_token(b, "qvkrare"), F.lit(False))).alias("needle_rare"),
        F.count_if(F.coalesce(T.has_token(b, "qvkmid"), F.lit(False))).alias("needle_mid"),
        F.count_if(F.coalesce(T.has_token(b, "qvkhot"), F.lit(False))).alias("needle_hot"),
        F.count_if(F.coalesce(T.has_all_tokens(b, "qvkpa qvkpb"), F.lit(False))).alias("pair"),
    )
    span = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(3_600_000_000.0)
    return out.select("rows", "streams", "first_ts", "last_ts", span.alias("span_hours"),
                      "errors", "multiline", "needle_rare", "needle_mid", "needle_hot", "pair")


def needle_count_check(spark: SparkSession, root: str, needles: list[str] | None = None) -> DataFrame:
    """Token hits vs raw substring hits per needle in one pass; the difference is accidental."""
    needles = needles or NEEDLES
    b = F.col("body")
    aggs = []
    for i, nd in enumerate(needles):
        aggs.append(F.count_if(F.coalesce(T.has_token(b, nd), F.lit(False))).alias(f"t{i}"))
        aggs.append(F.count_if(F.coalesce(b.contains(nd), F.lit(False))).alias(f"s{i}"))
    wide = log_events(spark, root).select("body").agg(*aggs)
    stack = ", ".join(f"'{nd}', t{i}, s{i}" for i, nd in enumerate(needles))
    long = wide.selectExpr(f"stack({len(needles)}, {stack}) as (needle, token_rows, substring_rows)")
    return long.withColumn("accidental", F.col("substring_rows") - F.col("token_rows"))


LATENCY_BOUNDS = ["0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "10",
                  "30", "60", "+Inf"]


def latency_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative ``le`` bucket counts per app, every bound present, in one aggregation pass."""
    d = F.col("duration_ms")
    aggs = []
    for i, b in enumerate(LATENCY_BOUNDS):
        if b == "+Inf":
            aggs.append(F.count("*").alias(f"c{i}"))
        else:
            # seconds <= bound, compared exactly in integer milliseconds
            ms = Fraction(b) * 1000
            aggs.append(F.count_if(d * ms.denominator <= F.lit(ms.numerator)).alias(f"c{i}"))
    wide = (log_events(spark, root).select("app", "duration_ms").filter(d.isNotNull())
            .groupBy("app").agg(*aggs))
    stack = ", ".join(f"'{b}', c{i}" for i, b in enumerate(LATENCY_BOUNDS))
    return wide.selectExpr("app", f"stack({len(LATENCY_BOUNDS)}, {stack}) as (le, count)")


def _hourly_app(spark: SparkSession, root: str, app: str) -> DataFrame:
    return (log_events(spark, root).select("timestamp", "app", "status")
            .filter(F.col("app") == app)
            .groupBy(hour().alias("hour"))
            .agg(F.count("*").alias("total"), F.count_if(is_rejected()).alias("rejected")))


def ratio_first_exceeds(spark: SparkSession, root: str, app: str = "checkout-api",
                        thresholds: tuple = (0.03, 0.04, 0.05)) -> DataFrame:
    """First hour whose rejected share is strictly above each threshold (exact rational compare).

    A threshold that is never exceeded yields a null ``first_hour`` and is logged as an error.
    """
    hourly = _hourly_app(spark, root, app)
    parts = []
    for th in thresholds:
        fr = Fraction(str(th))
        above = (F.col("rejected") * fr.denominator) > (F.col("total") * fr.numerator)
        parts.append(hourly.agg(
            F.lit(float(th)).alias("threshold"),
            F.min(F.when(above, F.col("hour"))).alias("first_hour"),
            F.min_by(F.col("rejected") / F.col("total"), F.when(above, F.col("hour"))).alias("ratio")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    path = run_path(spark, "ratio_first_exceeds")
    out.coalesce(1).write.parquet(path)
    result = spark.read.parquet(path)
    for row in never_exceeded(result).collect():
        log.error("the rejected share of %s never exceeds %s", app, row.threshold)
    return result


def never_exceeded(result: DataFrame) -> DataFrame:
    """Thresholds of ``ratio_first_exceeds`` that were never exceeded (the failure report)."""
    return result.filter(F.col("first_hour").isNull()).select("threshold")


def rate_up_count_down(spark: SparkSession, root: str, app: str = "checkout-api") -> DataFrame:
    hourly = _hourly_app(spark, root, app)
    prev = hourly.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                         F.col("total").alias("prev_total"), F.col("rejected").alias("prev_rejected"))
    j = hourly.join(prev, "hour")
    up = F.col("rejected") * F.col("prev_total") > F.col("prev_rejected") * F.col("total")
    return j.filter(up & (F.col("rejected") < F.col("prev_rejected"))) \
            .select("hour", "total", "rejected", "prev_total", "prev_rejected")


WINDOWS = [("1h", 3600), ("24h", 86400), ("48h", 172800), ("7d", 604800)]


def window_counts(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Rows, errors and rejected rows over [now - d, now) for the four look-back windows."""
    ev = log_events(spark, root).select("timestamp", "level", "status")
    n = _latest(ev) + F.expr("INTERVAL 1 MICROSECOND") if now is None else ts_lit(now)
    widest = max(s for _, s in WINDOWS)
    ev = ev.filter((F.col("timestamp") >= n - F.make_dt_interval(secs=F.lit(widest)))
                   & (F.col("timestamp") < n))
    aggs = []
    for name, secs in WINDOWS:
        inside = F.col("timestamp") >= n - F.make_dt_interval(secs=F.lit(secs))
        aggs += [F.count_if(inside).alias(f"r_{name}"),
                 F.count_if(inside & is_error()).alias(f"e_{name}"),
                 F.count_if(inside & is_rejected()).alias(f"j_{name}")]
    wide = ev.agg(*aggs)
    stack = ", ".join(f"'{name}', r_{name}, e_{name}, j_{name}" for name, _ in WINDOWS)
    return wide.selectExpr(f"stack({len(WINDOWS)}, {stack}) as (window, rows, errors, rejected)")


def last_error_per_app(spark: SparkSession, root: str) -> DataFrame:
    df = log_events(spark, root).select("timestamp", "app", "level", "span_id", "body").filter(is_error())
    latest = F.max(F.struct("timestamp", "span_id", "body"))
    return df.groupBy("app").agg(F.count("*").alias("errors"), latest.alias("_l")) \
             .select("app", "errors", F.col("_l.timestamp").alias("last_ts"),
                     F.col("_l.body").alias("last_body"))


def recent_problems(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    df = (log_events(spark, root).select("timestamp", "app", "pod", "level", "span_id", "body")
          .filter(F.coalesce(level_norm().isin("error", "warn"), F.lit(False))))
    order = [F.col("timestamp").desc(), F.col("span_id").asc(), F.col("body").asc()]
    return top_k(df, order, k).select("rank", "timestamp", "app", "pod", "level",
                                      T.preview(F.col("body"), 300).alias("preview"))


def recent_tail(spark: SparkSession, root: str, app: str = "orders-api", now=None,
                k: int = 100) -> DataFrame:
    ev = log_events(spark, root).select("timestamp", "app", "pod", "level", "span_id", "body")
    n = _latest(ev) if now is None else ts_lit(now)
    df = ev.filter((F.col("app") == app) & (F.col("timestamp") >= n - F.expr("INTERVAL 5 MINUTES"))
                   & (F.col("timestamp") <= n))
    order = [F.col("timestamp").desc(), F.col("span_id").asc(), F.col("body").asc()]
    return top_k(df, order, k).select("rank", "timestamp", "pod", "level", "body")


def most_common_trace(df: DataFrame) -> DataFrame:
    """One row: the non-null trace id held by most rows, ties by smallest id."""
    counts = df.filter(F.col("trace_id").isNotNull()).groupBy("trace_id").agg(F.count("*").alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("trace_id").asc()).limit(1).select("trace_id")


def trace_lookup(spark: SparkSession, root: str, trace_id: str | None = None, k: int = 100) -> DataFrame:
    ev = log_events(spark, root).select("timestamp", "app", "pod", "level", "span_id", "body", "trace_id")
    if trace_id is None:
        seed = most_common_trace(log_events(spark, root).select("trace_id"))
        df = ev.join(F.broadcast(seed), "trace_id", "left_semi")
    else:
        df = ev.filter(F.col("trace_id") == trace_id)
    order = [F.col("timestamp").asc(), F.col("span_id").asc(), F.col("body").asc()]
    return top_k(df, order, k).select("rank", "timestamp", "app", "pod", "level", "span_id", "body")


def masked_message_shapes(spark: SparkSession, root: str, min_rows: int = 2) -> DataFrame:
    df = log_events(spark, root).select("body")
    return (df.groupBy(S.mask_ids(F.col("body")).alias("shape")).agg(F.count("*").alias("rows"))
            .filter(F.col("rows") >= min_rows))


def approx_distinct_traces(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct traces per app and day; state per group is a fixed-size sketch."""
    df = (log_events(spark, root).select("timestamp", "app", "trace_id")
          .filter(F.col("trace_id").isNotNull() & (F.col("trace_id") != "")))
    return df.groupBy("app", F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("trace_id", rsd).alias("traces"), F.count("*").alias("rows"))


def approx_p95_by_path(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna sketch per path: bounded memory however large a path's group is."""
    df = (log_events(spark, root).select(F.col("http.path").alias("http_path"), "duration_ms")
          .filter(F.col("http_path").isNotNull() & F.col("duration_ms").isNotNull()))
    return df.groupBy("http_path").agg(
        F.count("*").alias("requests"),
        F.percentile_approx("duration_ms", 0.95, accuracy).cast("double").alias("p95_ms"))


def latency_by_path(spark: SparkSession, root: str, end="2026-09-08 00:00:00") -> DataFrame:
    """Exact 95th percentile of request duration per HTTP path over the hour, day and week before ``end``.

    Durations are counted first, and the percentiles are found from these counts, so a path that holds half
    of all requests is no larger a task than any other."""
    hours = {"p95_1h": 1, "p95_24h": 24, "p95_7d": 7 * 24}
    until = ts_lit(end)
    since = {name: F.col("timestamp") >= until - F.make_dt_interval(hours=F.lit(n)) for name, n in hours.items()}
    path = F.col("http.path")
    counts = (log_events(spark, root).filter((F.col("timestamp") < until) & since["p95_7d"] & path.isNotNull() & F.col("duration_ms").isNotNull())
              .groupBy(path.alias("http_path"), "duration_ms").agg(*[F.count_if(inside).alias(name) for name, inside in since.items()])
              .unpivot(["http_path", "duration_ms"], list(hours), "period", "n").filter(F.col("n") > 0).checkpoint())
    found = exact_percentiles(counts, ["http_path", "period"], "duration_ms", "n", [0.95])
    return found.groupBy("http_path").agg(
        F.max(F.when(F.col("period") == "p95_7d", F.col("n"))).alias("requests"),
        *[F.max(F.when(F.col("period") == name, F.col("percentile"))).alias(name) for name in hours])


def approx_top_tokens(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Most frequent body tokens by number of rows holding them.

    Token document counts are pre-aggregated inside every task before the shuffle, so even a
    token present in every row moves only one partial count per task; the report keeps k rows.
    """
    ev = log_events(spark, root).select("body")
    docs = (ev.select(F.explode(F.array_distinct(T.ascii_tokens(F.col("body")))).alias("token"))
            .groupBy("token").agg(F.count("*").alias("docs")))
    return docs.orderBy(F.col("docs").desc(), F.col("token").asc()).limit(k)


def dataset_digest(spark: SparkSession, root: str) -> DataFrame:
    """Order-free per-day digest: the wrapping 64-bit sum of a 64-bit hash of every row.

    Any change of a column, a nested field or a map value changes the hash. The sum is taken in DECIMAL(38,0)
    and folded to signed 64 bits, so it never overflows.
    """
    ev = log_events(spark, root)
    hashes = [row_hash(ev, seed).alias(name) for seed, name in enumerate(["_h", "_h2"])]
    daily = ev.select(F.to_date("timestamp").alias("day"), *hashes) \
              .groupBy("day").agg(F.count("*").alias("rows"),
                                  F.countDistinct("_h", "_h2").alias("distinct_rows"),
                                  F.sum(F.col("_h").cast("decimal(38,0)")).alias("_s"))
    two64 = F.lit("18446744073709551616").cast("decimal(38,0)")
    m = F.pmod(F.col("_s"), two64)
    signed = F.when(m >= F.lit("9223372036854775808").cast("decimal(38,0)"), m - two64).otherwise(m)
    return daily.select("day", "rows", "distinct_rows", signed.cast("long").alias("digest"))


def sample_events(events: DataFrame, per_group: int = 3) -> DataFrame:
    """``per_group`` events of every hour and level: those whose row hashes are smallest.

    The choice depends on the rows alone, so copies of a table give the same sample however they are stored, and
    the sample of two samples is that of both tables together. Levels are compared in lower case; events without
    time or level are groups of their own. An event that is stored twice can be chosen twice. Each task sends
    ``per_group`` rows of a group at most.
    """
    group = [hour(), level_norm()]
    by_hash = Window.partitionBy(*group).orderBy(row_hash(events), row_hash(events, 1))
    place = "_place"
    return events.withColumn(place, F.row_number().over(by_hash)).filter(F.col(place) <= per_group).drop(place)


def event_samples(spark: SparkSession, root: str) -> DataFrame:
    """Three example events of every hour and level, to look at beside the tallies of the event table."""
    return sample_events(log_events(spark, root))


# DuckDB statements stating the same answers over the stored tables.
ERRORS_PER_MINUTE_BY_APP_SQL = """
select date_trunc('minute', timestamp) as minute, app, count(*) as errors
from log_events where lower(trim(level)) = 'error' group by all order by minute, app
"""
APPS_OVER_THRESHOLD_SQL = """
select date_trunc('minute', timestamp) as minute, app, count(*) as errors
from log_events where lower(trim(level)) = 'error' group by all having count(*) > 100
"""
TOP_PODS_BY_ERRORS_SQL = """
select cast(row_number() over (order by count(*) desc, pod) as integer) as rank, pod, count(*) as errors
from log_events where lower(trim(level)) = 'error' group by pod order by errors desc, pod limit 10
"""
REJECTED_RATIO_BY_HOUR_SQL = """
with hours as (
  select unnest(range(timestamptz '2026-09-04 00:00:00+00', timestamptz '2026-09-06 00:00:00+00',
                      interval 1 hour)) as hour),
c as (select date_trunc('hour', timestamp) as hour, count(*) as total,
             count(*) filter (where lower(trim(status)) = 'rejected') as rejected
      from log_events where app = 'checkout-api'
        and timestamp >= timestamptz '2026-09-04 00:00:00+00' and timestamp < timestamptz '2026-09-06 00:00:00+00'
      group by 1)
select h.hour, coalesce(total, 0) as total, coalesce(rejected, 0) as rejected,
       case when coalesce(total, 0) = 0 then null else rejected / total end as ratio
from hours h left join c using (hour)
"""
TRACE_EVENT_COUNTS_SQL = """
select trace_id, count(*) as events, count(distinct app) as apps, min(timestamp) as first_ts,
       max(timestamp) as last_ts
from log_events where trace_id is not null and trace_id <> '' group by trace_id
"""
LOG_TEMPLATES_SQL = """
with t as (select regexp_replace(body, '[0-9a-f]{8,}|[0-9]+', '?', 'g') as template, timestamp
           from log_events where body is not null)
select cast(row_number() over (order by count(*) desc, template) as integer) as rank, template,
       count(*) as rows, min(timestamp) as first_seen
from t group by template order by rows desc, template limit 50
"""
ROWS_PER_5S_BY_LEVEL_SQL = """
with n as (select max(timestamp) as now from log_events)
select to_timestamp(floor(epoch_us(timestamp) / 5000000) * 5) as bucket,
       coalesce(lower(trim(level)), '') as level_norm, count(*) as rows
from log_events, n where timestamp >= now - interval 15 minute and timestamp < now group by all
"""
LEVEL_MIX_SQL = """
select coalesce(lower(trim(level)), '(null)') as level_norm, count(*) as rows,
       count(*) / sum(count(*)) over () as share
from log_events group by 1
"""
STREAM_SKEW_SQL = """
with s as (select cluster, namespace, app, pod, count(*) as n from log_events group by all),
r as (select n, row_number() over (order by n desc, cluster, namespace, app, pod) as rn,
             count(*) over () as streams, sum(n) over () as rows from s)
select max(streams) as streams, cast(max(rows) as bigint) as rows,
       cast(sum(n) filter (where rn <= ceil(streams / 10)) as bigint) as top_decile_rows,
       sum(n) filter (where rn <= ceil(streams / 10)) / max(rows) as top_decile_share,
       max(n) / max(rows) as max_stream_share
from r
"""
ATTRIBUTE_KEY_FREQUENCY_SQL = """
with k as (select unnest(map_keys(attributes)) as key from log_events),
t as (select count(*) as total from log_events)
select key, count(*) as events, count(*) / max(total) as share, count(*) / max(total) < 0.001 as long_tail
from k, t group by key
"""
TOKEN_DOC_FREQUENCY_SQL = """
with toks as (
  select list_distinct(regexp_extract_all(body, '[\\p{L}\\p{Nd}]{4,}')[1:32]) as ts from log_events),
t as (select count(*) as total from log_events)
select token, count(*) as docs, count(*) / max(total) as rate
from (select unnest(ts) as token from toks), t group by token
"""
TRAFFIC_SHAPE_SQL = """
select cast(hour(timestamp) as integer) as hour_of_day, count(*) as rows,
       count(*) / min(count(*)) over () as ratio_to_min
from log_events group by 1
"""
COVERAGE_MANIFEST_SQL = """
with e as (select *, regexp_extract_all(body, '[0-9A-Za-z]+') as toks from log_events)
select count(*) as rows,
       (select count(*) from (select distinct cluster, namespace, app, pod from log_events)) as streams,
       min(timestamp) as first_ts, max(timestamp) as last_ts,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 3600000000.0 as span_hours,
       count(*) filter (where lower(trim(level)) = 'error') as errors,
       count(*) filter (where strpos(body, chr(10)) > 0) as multiline,
       count(*) filter (where list_contains(toks, 'qvkrare')) as needle_rare,
       count(*) filter (where list_contains(toks, 'qvkmid')) as needle_mid,
       count(*) filter (where list_contains(toks, 'qvkhot')) as needle_hot,
       count(*) filter (where list_contains(toks, 'qvkpa') and list_contains(toks, 'qvkpb')) as pair
from e
"""
NEEDLE_COUNT_CHECK_SQL = """
with n as (select unnest(['qvkrare', 'qvkmid', 'qvkhot', 'qvkpa', 'qvkpb']) as needle)
select needle,
  count(*) filter (where list_contains(regexp_extract_all(body, '[0-9A-Za-z]+'), needle)) as token_rows,
  count(*) filter (where strpos(body, needle) > 0) as substring_rows,
  count(*) filter (where strpos(body, needle) > 0)
    - count(*) filter (where list_contains(regexp_extract_all(body, '[0-9A-Za-z]+'), needle)) as accidental
from n, log_events group by needle
"""
LATENCY_BUCKETS_SQL = """
with b as (select unnest(['0.005','0.01','0.025','0.05','0.1','0.25','0.5','1','2.5','5','10','30','60','+Inf']) as le),
apps as (select distinct app from log_events where duration_ms is not null)
select a.app, b.le,
  (select count(*) from log_events e where e.app = a.app and e.duration_ms is not null
     and (b.le = '+Inf' or e.duration_ms / 1000.0 <= cast(b.le as double))) as count
from apps a, b
"""
RATIO_FIRST_EXCEEDS_SQL = """
with h as (select date_trunc('hour', timestamp) as hour, count(*) as total,
                  count(*) filter (where lower(trim(status)) = 'rejected') as rejected
           from log_events where app = 'checkout-api' group by 1),
t as (select unnest([0.03, 0.04, 0.05]) as threshold)
select t.threshold::double as threshold,
  min(hour) filter (where rejected / total > t.threshold) as first_hour,
  arg_min(rejected / total, hour) filter (where rejected / total > t.threshold) as ratio
from t, h group by t.threshold
"""
RATE_UP_COUNT_DOWN_SQL = """
with h as (select date_trunc('hour', timestamp) as hour, count(*) as total,
                  count(*) filter (where lower(trim(status)) = 'rejected') as rejected
           from log_events where app = 'checkout-api' group by 1)
select c.hour, c.total, c.rejected, p.total as prev_total, p.rejected as prev_rejected
from h c join h p on p.hour = c.hour - interval 1 hour
where c.rejected * p.total > p.rejected * c.total and c.rejected < p.rejected
"""
WINDOW_COUNTS_SQL = """
with n as (select max(timestamp) + interval 1 microsecond as now from log_events),
w as (select * from (values ('1h', interval 1 hour), ('24h', interval 24 hour), ('48h', interval 48 hour),
                            ('7d', interval 7 day)) v("window", d))
select w."window", count(e.timestamp) as rows,
       count(*) filter (where lower(trim(e.level)) = 'error') as errors,
       count(*) filter (where lower(trim(e.status)) = 'rejected') as rejected
from w, n left join log_events e on true
where e.timestamp >= n.now - w.d and e.timestamp < n.now
group by w."window"
"""
LAST_ERROR_PER_APP_SQL = """
select app, count(*) as errors, max(timestamp) as last_ts,
       arg_max(body, (timestamp, span_id, body)) as last_body
from log_events where lower(trim(level)) = 'error' group by app
"""
RECENT_PROBLEMS_SQL = """
select cast(row_number() over (order by timestamp desc, span_id, body) as integer) as rank,
       timestamp, app, pod, level, substr(body, 1, 300) as preview
from log_events where lower(trim(level)) in ('error', 'warn')
order by timestamp desc, span_id, body limit 100
"""
RECENT_TAIL_SQL = """
with n as (select max(timestamp) as now from log_events)
select cast(row_number() over (order by timestamp desc, span_id, body) as integer) as rank,
       timestamp, pod, level, body
from log_events, n where app = 'orders-api' and timestamp >= now - interval 5 minute and timestamp <= now
order by timestamp desc, span_id, body limit 100
"""
TRACE_LOOKUP_SQL = """
with x as (select trace_id from log_events where trace_id is not null group by trace_id
           order by count(*) desc, trace_id limit 1)
select cast(row_number() over (order by timestamp, span_id, body) as integer) as rank,
       timestamp, app, pod, level, span_id, body
from log_events where trace_id = (select trace_id from x)
order by timestamp, span_id, body limit 100
"""
# Exact distinct traces per app and day; the approximate job must stay within 5 % of it.
EXACT_DISTINCT_TRACES = """
select app, cast(timestamp as date) as day, count(distinct trace_id) as traces, count(*) as rows
from log_events where trace_id is not null and trace_id <> '' group by all
"""
LATENCY_BY_PATH_SQL = """
with e as (select http.path as http_path, duration_ms, timestamp '2026-09-08' - timestamp as age from log_events
           where http.path is not null and duration_ms is not null)
select http_path, count(*) as requests,
       quantile_cont(duration_ms, 0.95) filter (where age <= interval 1 hour) as p95_1h,
       quantile_cont(duration_ms, 0.95) filter (where age <= interval 24 hours) as p95_24h,
       quantile_cont(duration_ms, 0.95) as p95_7d
from e where age > interval 0 hours and age <= interval 168 hours group by http_path
"""
