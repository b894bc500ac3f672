"""Incident detection and investigation over the event table.

Every detector aggregates events first (per minute, hour or bucket) and runs its windows over those
bounded rows. Joins between events use an equality key (trace id, time bucket) plus a range
predicate, never a cartesian product.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import shapes as S
from ..operators.timebuckets import dense_buckets, floor_time, in_window, ts_lit
from ..sources.events import is_error, is_rejected, level_norm, log_events
from ..sources.tables import read_table


def hour() -> Column:
    return F.date_trunc("hour", F.col("timestamp"))


def minute() -> Column:
    return F.date_trunc("minute", F.col("timestamp"))


# ---- standing alert rules -------------------------------------------------------------------

def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_rules")


def rule_base_seconds(rules: DataFrame) -> int:
    """Greatest common divisor of the rule window lengths (a handful of distinct values)."""
    sizes = [r[0] for r in rules.select("window_seconds").distinct().collect()]
    g = 0
    for s in sizes:
        g = math.gcd(g, int(s))
    return g or 60


def base_counts(events: DataFrame, base_seconds: int) -> DataFrame:
    """Rows, rejected rows and rows per normalized level per (app, base bucket): one pass."""
    return events.select("timestamp", "app", "level", "status").groupBy(
        "app", floor_time(F.col("timestamp"), base_seconds).alias("bucket"),
        level_norm().alias("lv")).agg(F.count("*").alias("rows"), F.count_if(is_rejected()).alias("rejected"))


def rule_windows(base: DataFrame, rules: DataFrame) -> DataFrame:
    """Value of every rule in every tumbling window where its app has rows.

    Base buckets are joined to the rules covering their app (a rule with a null app covers every
    app), then rolled up to each rule's window. The rule table is a small fixed rule list.
    """
    r = rules.select("rule_id", F.col("app").alias("rule_app"), "kind", F.lower(F.trim("level")).alias("rule_level"),
                     "window_seconds", "min_count", "max_ratio")
    j = base.join(r, F.col("rule_app").isNull() | (F.col("rule_app") == F.col("app")))
    ws = floor_time(F.col("bucket"), F.col("window_seconds"))
    g = j.groupBy("rule_id", "app", ws.alias("window_start")).agg(
        F.first("kind").alias("kind"), F.first("window_seconds").alias("window_seconds"),
        F.first("min_count").alias("min_count"), F.first("max_ratio").alias("max_ratio"),
        F.sum("rows").alias("rows"), F.sum("rejected").alias("rejected"),
        F.sum(F.when(F.col("lv") == F.col("rule_level"), F.col("rows")).otherwise(0)).alias("level_rows"))
    value = F.when(F.col("kind") == "count", F.col("level_rows").cast("double")) \
             .otherwise(F.col("rejected") / F.col("rows"))
    fires = F.when(F.col("kind") == "count", F.col("level_rows") >= F.col("min_count")) \
             .otherwise(F.col("rejected") / F.col("rows") > F.col("max_ratio"))
    return g.withColumn("value", value).withColumn("fires", F.coalesce(fires, F.lit(False)))


def rule_firings(spark: SparkSession, root: str, events: DataFrame | None = None) -> DataFrame:
    rules = _rules(spark, root)
    ev = events if events is not None else log_events(spark, root)
    w = rule_windows(base_counts(ev, rule_base_seconds(rules)), rules)
    return w.filter("fires")


def rule_set_eval(spark: SparkSession, root: str) -> DataFrame:
    return rule_firings(spark, root).select("rule_id", "app", "window_start", "value", F.col("rows").cast("long"))


def alert_replay_score(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of each rule's replayed firings against the labelled incidents."""
    rules = _rules(spark, root)
    fire = rule_firings(spark, root).select("rule_id", "app", "window_start", "window_seconds")
    inc = read_table(spark, root, "incidents").select("incident_id", F.col("app").alias("i_app"), "onset", "ends")
    wend = F.col("window_start") + F.make_dt_interval(secs=F.col("window_seconds"))
    hit = fire.join(inc, (F.col("i_app") == F.col("app")) & (F.col("window_start") < F.col("ends"))
                    & (wend > F.col("onset")), "left")
    firing = F.struct("app", "window_start")
    per_rule = hit.groupBy("rule_id").agg(
        F.countDistinct(firing).alias("firings"),
        F.countDistinct(F.when(F.col("incident_id").isNotNull(), firing)).alias("true_firings"),
        F.countDistinct("incident_id").alias("found"))
    covered = rules.select("rule_id", F.col("app").alias("r_app")).join(
        inc, F.col("r_app").isNull() | (F.col("r_app") == F.col("i_app")), "left") \
        .groupBy("rule_id").agg(F.count("incident_id").alias("_cov"))
    j = rules.select("rule_id").join(per_rule, "rule_id", "left").join(covered, "rule_id", "left")
    firings = F.coalesce(F.col("firings"), F.lit(0)).cast("long")
    true_f = F.coalesce(F.col("true_firings"), F.lit(0)).cast("long")
    found = F.coalesce(F.col("found"), F.lit(0)).cast("long")
    return j.select("rule_id", firings.alias("firings"), true_f.alias("true_firings"),
                    F.when(firings > 0, true_f / firings).alias("precision"), found.alias("found"),
                    F.when(F.col("_cov") > 0, found / F.col("_cov")).alias("recall"))


# ---- ratio-drift ground truth ---------------------------------------------------------------

def incident_truth_check(spark: SparkSession, root: str, kind: str = "ratio_drift") -> DataFrame:
    """Rejected count per hour of the drift incident vs floor(total * rate(h)) in integer math."""
    inc = read_table(spark, root, "incidents").filter(F.col("kind") == kind).select(
        F.col("app").alias("i_app"), "onset", "ends")
    hours = dense_buckets(inc.select("i_app", "onset", F.col("onset").alias("s"),
                                     (F.col("ends") - F.expr("INTERVAL 1 HOUR")).alias("e")), "s", "e", 3600, "hour")
    ev = log_events(spark, root).select("timestamp", "app", "status")
    j = ev.join(inc, (F.col("app") == F.col("i_app")) & (F.col("timestamp") >= F.col("onset"))
                & (F.col("timestamp") < F.col("ends")))
    counts = j.groupBy(hour().alias("hour")).agg(F.count("*").alias("total"), F.count_if(is_rejected()).alias("rejected"))
    d = hours.join(counts, "hour", "left")
    h = ((F.unix_micros("hour") - F.unix_micros("onset")) / F.lit(3_600_000_000)).cast("long")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    rejected = F.coalesce(F.col("rejected"), F.lit(0)).cast("long")
    num = total.cast("decimal(38,0)") * (F.lit(20000 * 47) + F.lit(40000) * h).cast("decimal(38,0)")
    expected = F.floor(num / F.lit(47 * 10 ** 6).cast("decimal(38,0)")).cast("long")
    return d.select(h.cast("int").alias("h"), "hour", total.alias("total"), rejected.alias("rejected"),
                    expected.alias("expected"), (rejected == expected).alias("matches"))


# ---- silence, bursts, outliers, novel shapes, latency ---------------------------------------

def detect_silence(spark: SparkSession, root: str, min_gap_seconds: int = 4 * 3600) -> DataFrame:
    """Gaps longer than G between consecutive events of an app.

    Events are first reduced to (app, bucket) min/max with buckets of width G: two timestamps in
    one bucket are less than G apart, so every long gap lies between the last event of a bucket and
    the first event of the app's next non-empty bucket. The window runs over buckets only.
    """
    ev = log_events(spark, root).select("app", "timestamp")
    b = ev.groupBy("app", floor_time(F.col("timestamp"), min_gap_seconds).alias("b")).agg(
        F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    w = Window.partitionBy("app").orderBy("b")
    d = b.withColumn("next_lo", F.lead("lo").over(w))
    gap = (F.unix_micros("next_lo") - F.unix_micros("hi")) / F.lit(1e6)
    return d.filter(gap > min_gap_seconds).select("app", F.col("hi").alias("gap_start"),
                                                  F.col("next_lo").alias("gap_end"), gap.alias("gap_seconds"))


def error_burst_baseline(spark: SparkSession, root: str, factor: float = 50.0, min_errors: int = 10,
                         lookback_minutes: int = 60) -> DataFrame:
    """Minutes whose errors reach ``factor`` times the mean of the previous hour (dense minutes)."""
    ev = log_events(spark, root).select("app", "timestamp", "level")
    per = ev.groupBy("app", minute().alias("minute")).agg(F.count_if(is_error()).alias("errors"))
    span = per.groupBy("app").agg(F.min("minute").alias("s"), F.max("minute").alias("e"))
    dense = dense_buckets(span, "s", "e", 60, "minute").join(per, ["app", "minute"], "left") \
        .withColumn("errors", F.coalesce(F.col("errors"), F.lit(0)).cast("long"))
    w = Window.partitionBy("app").orderBy("minute").rowsBetween(-lookback_minutes, -1)
    d = dense.withColumn("baseline", F.avg("errors").over(w))
    return d.filter((F.col("errors") >= min_errors) & (F.col("errors") >= factor * F.col("baseline"))) \
            .select("app", "minute", "errors", F.col("baseline").cast("double"))


def detect_pod_outlier(spark: SparkSession, root: str, min_rows: int = 20, min_share: float = 0.25,
                       factor: float = 2.0) -> DataFrame:
    """Pod-hours whose error share stands far above the median share of the app's other pods."""
    ev = log_events(spark, root).select("app", "pod", "timestamp", "level")
    per = ev.groupBy("app", "pod", hour().alias("hour")).agg(
        F.count("*").alias("rows"), F.count_if(is_error()).alias("errors")) \
        .withColumn("share", F.col("errors") / F.col("rows"))
    peers = Window.partitionBy("app", "hour")
    ranked = per.withColumn("rank", F.row_number().over(peers.orderBy("share", "pod"))).withColumn("others", F.count("*").over(peers) - 1)

    def other(place: Column) -> Column:
        """Share at ``place`` of the order without this pod: one further on if the pod itself comes before."""
        def at(rank: Column) -> Column:
            return F.max(F.when(F.col("rank") == rank, F.col("share"))).over(peers)
        return F.when(F.col("rank") <= place, at(place + 1)).otherwise(at(place))

    n = F.col("others")
    d = ranked.withColumn("peer_median", (other(F.floor((n + 1) / 2)) + other(F.floor(n / 2) + 1)) / 2).filter(n > 0)
    return d.filter((F.col("rows") >= min_rows) & (F.col("share") >= min_share)
                    & (F.col("share") >= factor * F.col("peer_median"))) \
            .select("app", "pod", "hour", "rows", "errors", "share", "peer_median")


def detect_novel_shapes(spark: SparkSession, root: str, t0="2026-09-07 00:00:00",
                        t1="2026-09-08 00:00:00") -> DataFrame:
    """Templates whose first row lies in [t0, t1), with their rows and apps there."""
    inside = in_window(F.col("timestamp"), t0, t1)
    ev = log_events(spark, root).select("timestamp", "app", "body").filter(F.col("body").isNotNull() & in_window(F.col("timestamp"), None, t1))
    seen = ev.groupBy(S.to_template(F.col("body")).alias("template")).agg(
        F.count_if(inside).alias("rows"), F.countDistinct(F.when(inside, F.col("app"))).alias("apps"), F.min("timestamp").alias("first_seen"))
    return seen.filter(F.col("first_seen") >= ts_lit(t0))


def detect_latency_shift(spark: SparkSession, root: str, min_n: int = 20) -> DataFrame:
    """App-hours whose p95 at least doubles against the previous 24 hours while p50 stays flat.

    Durations are reduced to a (app, hour, value) -> count histogram; each hour's histogram is
    fanned out to the 24 hours it is a baseline for, and exact percentiles are taken with counts
    as frequencies. Work scales with distinct durations per hour, not with rows.
    """
    ev = log_events(spark, root).select("app", "timestamp", "duration_ms").filter(F.col("duration_ms").isNotNull())
    hist = ev.groupBy("app", hour().alias("hour"), F.col("duration_ms").alias("v")).agg(F.count("*").alias("c"))
    cur = hist.groupBy("app", "hour").agg(
        F.sum("c").alias("n"),
        F.percentile("v", F.array(F.lit(0.5), F.lit(0.95)), F.col("c")).alias("p"))
    fan = hist.select("app", F.explode(F.sequence(F.lit(1), F.lit(24))).alias("k"), "hour", "v", "c") \
              .select("app", (F.col("hour") + F.make_dt_interval(hours=F.col("k"))).alias("hour"), "v", "c")
    base = fan.groupBy("app", "hour", "v").agg(F.sum("c").alias("c")).groupBy("app", "hour").agg(
        F.sum("c").alias("bn"), F.percentile("v", F.array(F.lit(0.5), F.lit(0.95)), F.col("c")).alias("bp"))
    j = cur.filter(F.col("n") >= min_n).join(base.filter(F.col("bn") >= min_n), ["app", "hour"])
    p50, p95, b50, b95 = (F.col("p")[0], F.col("p")[1], F.col("bp")[0], F.col("bp")[1])
    ok = (p95 >= 2 * b95) & (b50 > 0) & (F.abs(p50 / b50 - 1) <= 0.2)
    return j.filter(ok).select("app", "hour", p50.alias("p50"), p95.alias("p95"), b50.alias("base_p50"),
                               b95.alias("base_p95"))


# ---- trace pivot and causal lag -------------------------------------------------------------

def seed_traces(ev: DataFrame, app: str, t0, t1) -> DataFrame:
    return (ev.filter((F.col("app") == app) & in_window(F.col("timestamp"), t0, t1) & is_error()
                      & F.col("trace_id").isNotNull() & (F.col("trace_id") != ""))
            .select("trace_id").distinct())


def trace_pivot(spark: SparkSession, root: str, app: str = "payment-gateway", t0="2026-09-03 14:00:00",
                t1="2026-09-03 14:02:00") -> DataFrame:
    """Every row sharing a trace with the app's error rows in the window (a semi join)."""
    ev = log_events(spark, root).select("trace_id", "timestamp", "app", "pod", "level", "span_id", "body")
    seeds = seed_traces(ev, app, t0, t1)
    return ev.join(seeds, "trace_id", "left_semi")


def causal_lag(spark: SparkSession, root: str, upstream: str = "payment-gateway", min_lag: int = 5,
               max_lag: int = 20) -> DataFrame:
    """Downstream error rows following an upstream error by ``min_lag``..``max_lag`` seconds.

    Smallest lag = d - (latest upstream error at or before d - min_lag), an as-of lookup done with
    a window over (upstream, downstream) rows of one time bucket plus the previous bucket's latest
    upstream time, so no pair of rows is ever materialized. Shared traces use an equi join on the
    trace id and a range filter. Repeated rows are handled by multiplicity.
    """
    ev = log_events(spark, root).select("app", "timestamp", "span_id", "trace_id", "level").filter(is_error())
    up = ev.filter(F.col("app") == upstream).select(F.unix_micros("timestamp").alias("t"),
                                                    F.col("trace_id").alias("u_trace"))
    down = ev.filter(F.col("app") != upstream).groupBy("app", "timestamp", "span_id", "trace_id") \
             .agg(F.count("*").alias("mult"))
    lo, hi = min_lag * 1_000_000, max_lag * 1_000_000
    width = hi - lo
    # as-of: for d, the largest upstream t with t <= d - lo; valid when t >= d - hi
    probe = down.select("app", "timestamp", "span_id", "trace_id", "mult",
                        (F.unix_micros("timestamp") - lo).alias("t"))
    ups = up.select("t").distinct()
    events = probe.select("app", "timestamp", "span_id", "trace_id", "mult", "t", F.lit(1).alias("kind")) \
        .unionByName(ups.select(F.lit(None).cast("string").alias("app"), F.lit(None).cast("timestamp").alias("timestamp"),
                                F.lit(None).cast("string").alias("span_id"), F.lit(None).cast("string").alias("trace_id"),
                                F.lit(None).cast("long").alias("mult"), "t", F.lit(0).alias("kind")))
    events = events.withColumn("bucket", F.floor(F.col("t") / width))
    w = Window.partitionBy("bucket").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("latest_in_bucket", F.max(F.when(F.col("kind") == 0, F.col("t"))).over(w))
    bucket_max = ups.groupBy(F.floor(F.col("t") / width).alias("bucket")).agg(F.max("t").alias("bmax"))
    prev = bucket_max.select((F.col("bucket") + 1).alias("bucket"), F.col("bmax").alias("prev_max"))
    d = events.filter(F.col("kind") == 1).join(prev, "bucket", "left")
    best = F.coalesce(F.col("latest_in_bucket"), F.col("prev_max"))
    dus = F.col("t") + lo
    d = d.withColumn("best", best).filter(F.col("best").isNotNull() & (F.col("best") >= dus - hi))
    d = d.withColumn("lag_seconds", (dus - F.col("best")) / F.lit(1e6))
    # shared trace: upstream error with the same trace id inside the lag range
    ut = up.filter(F.col("u_trace").isNotNull() & (F.col("u_trace") != "")).distinct()
    st = down.filter(F.col("trace_id").isNotNull() & (F.col("trace_id") != "")).select(
        "app", "timestamp", "span_id", "trace_id") \
        .join(ut, F.col("trace_id") == F.col("u_trace")) \
        .filter((F.unix_micros("timestamp") - F.col("t") >= lo) & (F.unix_micros("timestamp") - F.col("t") <= hi)) \
        .select("app", "timestamp", "span_id", "trace_id").distinct().withColumn("same_trace", F.lit(True))
    out = d.join(st, ["app", "timestamp", "span_id", "trace_id"], "left") \
           .withColumn("same_trace", F.coalesce(F.col("same_trace"), F.lit(False)))
    out = out.withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col("mult").cast("int"))))
    return out.select("app", "timestamp", "span_id", "lag_seconds", "same_trace")


# ---- cascade, scoring, investigation (built by purpose) -------------------------------------

def detect_cascade(spark: SparkSession, root: str, factor: float = 50.0, min_errors: int = 10,
                   min_lag: int = 5, max_lag: int = 20) -> DataFrame:
    """Crash cascades: an app's burst of errors, and errors of other apps ``min_lag`` to ``max_lag`` seconds
    after its first one on the same trace. One row per root app and minute of its burst, with the downstream apps,
    their errors (each counted once) and the shared traces.

    An app whose own burst follows that of another app in the same way is downstream and names no cascade."""
    bursts = error_burst_baseline(spark, root, factor, min_errors).select("app", "minute")
    errors = log_events(spark, root).select("app", "timestamp", "trace_id", "span_id", "level") \
        .filter(is_error() & (F.col("trace_id") != "")).drop("level").withColumn("minute", minute()).distinct()
    first = errors.join(bursts, ["app", "minute"], "left_semi").groupBy("trace_id", F.col("app").alias("root_app"), "minute") \
        .agg(F.min("timestamp").alias("began"))
    later = errors.select("trace_id", F.col("app").alias("down_app"), "span_id", "timestamp", F.col("minute").alias("down_minute"))
    lag = F.unix_micros("timestamp") - F.unix_micros("began")
    follows = first.join(later, "trace_id").filter(
        (F.col("down_app") != F.col("root_app")) & lag.between(min_lag * 1_000_000, max_lag * 1_000_000))
    downstream = follows.select(F.col("down_app").alias("root_app"), F.col("down_minute").alias("minute")).distinct()
    return follows.join(downstream, ["root_app", "minute"], "left_anti").groupBy("root_app", "minute").agg(
        F.array_sort(F.collect_set("down_app")).alias("downstream_apps"),
        F.countDistinct("down_app", "span_id", "timestamp").alias("downstream_errors"),
        F.countDistinct("trace_id").alias("shared_traces")).orderBy(F.col("shared_traces").desc(), "minute")


def detections(spark: SparkSession, root: str) -> DataFrame:
    """What the detector for each kind of incident finds: ``kind``, ``app`` (null if it doesn't tell), the time it looks
    at (``since``) and the time at which it is known (``at``)."""
    def seen(found: DataFrame, kind: str, since: str, seconds, app=F.col("app")) -> DataFrame:
        known = F.timestamp_micros(F.unix_micros(since) + F.lit(seconds).cast("long") * 1_000_000)
        return found.select(F.lit(kind).alias("kind"), app.alias("app"), F.col(since).alias("since"), known.alias("at"))

    return (seen(error_burst_baseline(spark, root), "cascade", "minute", 60)
            .unionByName(seen(detect_pod_outlier(spark, root), "pod_outlier", "hour", 3600))
            .unionByName(seen(detect_silence(spark, root), "silence", "gap_start", 4 * 3600))
            .unionByName(seen(detect_novel_shapes(spark, root), "novel_shape", "first_seen", 0, F.lit(None).cast("string")))
            .unionByName(seen(detect_latency_shift(spark, root), "latency", "hour", 3600))
            .unionByName(seen(rule_firings(spark, root).filter(F.col("kind") == "ratio"), "ratio_drift", "window_start",
                              F.col("window_seconds"))))


def score_detections(found: DataFrame, incidents: DataFrame) -> DataFrame:
    """One row per incident: found or missed, the delay from onset until the first detection of its kind was known, and
    false positives: detections of its kind for its app, or for no app, at a time outside all incidents of that app.

    A detection is known when the time it looks at has passed: the minute, hour or window, or the least gap that counts
    as silence. It finds an incident if it is known after the onset and looks at a time before the end. Missed incidents
    have no delay and don't enter the median."""
    def during(d: str, i: str) -> Column:
        same_app = F.col(f"{d}.app").isNull() | (F.col(f"{d}.app") == F.col(f"{i}.app"))
        return same_app & (F.col(f"{d}.at") >= F.col(f"{i}.onset")) & (F.col(f"{d}.since") < F.col(f"{i}.ends"))

    same_kind = F.col("d.kind") == F.col("i.kind")
    hits = incidents.alias("i").join(found.alias("d"), same_kind & during("d", "i"), "left").groupBy(
        "i.incident_id", "i.kind", "i.app", "i.onset").agg(F.min("d.at").alias("first_detection"))
    outside = found.alias("d").join(F.broadcast(incidents.alias("i")), during("d", "i"), "left_anti") \
        .groupBy(F.col("kind").alias("of_kind"), F.col("app").alias("of_app")).agg(F.count("*").alias("n"))
    concerns = (F.col("kind") == F.col("of_kind")) & (F.col("of_app").isNull() | (F.col("of_app") == F.col("app")))
    delay = (F.unix_micros("first_detection") - F.unix_micros("onset")) / F.lit(1e6)
    scored = hits.join(outside, concerns, "left").groupBy("incident_id", "kind", "app", "onset", "first_detection").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("false_positives"))
    return (scored.select("incident_id", "kind", "app", F.col("first_detection").isNotNull().alias("found"),
                          delay.alias("delay_seconds"), "false_positives")
            .withColumn("median_delay_seconds", F.percentile("delay_seconds", 0.5).over(Window.partitionBy())))


def detection_score(spark: SparkSession, root: str) -> DataFrame:
    """Score all detectors against the labelled incidents."""
    return score_detections(detections(spark, root), read_table(spark, root, "incidents"))


def investigate_incident(spark: SparkSession, root: str, t0=None, t1=None, k_pods: int = 5,
                         k_lines: int = 20) -> DataFrame:
    """Walk from the worst error minute to its app, top pods, sample lines, a trace, the services that
    trace crosses and the first failing event of the trace. Every step is a DataFrame joined to the
    previous one (semi joins on ids, never collected). One row per step with a text detail."""
    ev = log_events(spark, root).select("timestamp", "app", "pod", "level", "span_id", "trace_id", "body") \
        .filter(in_window(F.col("timestamp"), t0, t1))
    err = ev.filter(is_error())
    worst = err.groupBy(minute().alias("minute"), "app").agg(F.count("*").alias("n")) \
        .orderBy(F.col("n").desc(), "minute", "app").limit(1)
    step1 = worst.select(F.lit(1).alias("step"), F.lit("anomalous minute").alias("what"),
                          F.concat_ws(" ", F.col("minute").cast("string"), "app", F.col("n").cast("string")).alias("detail"))
    pick = worst.select("minute", F.col("app").alias("m_app"))
    e_min = err.join(F.broadcast(pick), (minute() == F.col("minute")) & (F.col("app") == F.col("m_app")), "left_semi")
    pods = e_min.groupBy("pod").agg(F.count("*").alias("n")).orderBy(F.col("n").desc(), "pod").limit(k_pods)
    step2 = pods.select(F.lit(2).alias("step"), F.lit("pod").alias("what"),
                        F.concat_ws(" ", "pod", F.col("n").cast("string")).alias("detail"))
    lines = e_min.orderBy("timestamp", "span_id").limit(k_lines)
    step3 = lines.select(F.lit(3).alias("step"), F.lit("sample line").alias("what"),
                         F.substring("body", 1, 300).alias("detail"))
    trace = e_min.filter(F.col("trace_id").isNotNull() & (F.col("trace_id") != "")).groupBy("trace_id") \
        .agg(F.count("*").alias("n")).orderBy(F.col("n").desc(), "trace_id").limit(1)
    step4 = trace.select(F.lit(4).alias("step"), F.lit("trace").alias("what"), F.col("trace_id").alias("detail"))
    t_rows = ev.join(F.broadcast(trace.select("trace_id")), "trace_id", "left_semi")
    step5 = t_rows.groupBy("app").agg(F.min("timestamp").alias("f")).select(
        F.lit(5).alias("step"), F.lit("service on trace").alias("what"),
        F.concat_ws(" ", "app", F.col("f").cast("string")).alias("detail"))
    first_fail = t_rows.filter(is_error()).orderBy("timestamp", "span_id").limit(1)
    step6 = first_fail.select(F.lit(6).alias("step"), F.lit("first failing event").alias("what"),
                              F.concat_ws(" ", F.col("timestamp").cast("string"), "app", "span_id").alias("detail"))
    return step1.unionByName(step2).unionByName(step3).unionByName(step4).unionByName(step5).unionByName(step6)


RULE_SET_EVAL_SQL = """
with b as (select app, timestamp, lower(trim(level)) as lv, lower(trim(status)) = 'rejected' as rj from log_events),
r as (select rule_id, app as rule_app, kind, lower(trim(level)) as rl, window_seconds, min_count, max_ratio from alert_rules),
w as (select rule_id, b.app, to_timestamp(floor(epoch(timestamp) / window_seconds) * window_seconds) as window_start,
             any_value(kind) as kind, any_value(min_count) as min_count, any_value(max_ratio) as max_ratio,
             count(*) as rows, count(*) filter (where rj) as rejected, count(*) filter (where lv = rl) as lvl
      from b join r on r.rule_app is null or r.rule_app = b.app group by all)
select rule_id, app, window_start,
       case when kind = 'count' then lvl::double else rejected / rows end as value, rows
from w where case when kind = 'count' then lvl >= min_count else rejected / rows > max_ratio end
"""
DETECT_SILENCE_SQL = """
with t as (select distinct app, timestamp from log_events),
g as (select app, timestamp as gap_start, lead(timestamp) over (partition by app order by timestamp) as gap_end from t)
select app, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 as gap_seconds
from g where epoch_us(gap_end) - epoch_us(gap_start) > 14400000000
"""
DETECT_NOVEL_SHAPES_SQL = """
with t as (select timestamp, app, regexp_replace(body, '[0-9a-f]{8,}|[0-9]+', '?', 'g') as template
           from log_events where body is not null)
select template, count(*) as rows, count(distinct app) as apps, min(timestamp) as first_seen
from t where timestamp >= timestamptz '2026-09-07 00:00:00+00' and timestamp < timestamptz '2026-09-08 00:00:00+00'
  and template not in (select template from t where timestamp < timestamptz '2026-09-07 00:00:00+00')
group by template
"""
TRACE_PIVOT_SQL = """
with s as (select distinct trace_id from log_events where app = 'payment-gateway' and lower(trim(level)) = 'error'
           and trace_id is not null and trace_id <> ''
           and timestamp >= timestamptz '2026-09-03 14:00:00+00' and timestamp < timestamptz '2026-09-03 14:02:00+00')
select trace_id, timestamp, app, pod, level, span_id, body from log_events where trace_id in (select trace_id from s)
"""
CAUSAL_LAG_SQL = """
with e as (select * from log_events where lower(trim(level)) = 'error'),
u as (select timestamp as ut, trace_id as utr from e where app = 'payment-gateway'),
d as (select app, timestamp, span_id, trace_id from e where app <> 'payment-gateway'),
j as (select d.*, u.* from d join u on epoch_us(d.timestamp) - epoch_us(u.ut) between 5000000 and 20000000)
select app, timestamp, span_id, min(epoch_us(timestamp) - epoch_us(ut)) / 1e6 as lag_seconds,
       bool_or(coalesce(utr = trace_id and trace_id <> '', false)) as same_trace
from (select *, row_number() over () as rid from d) d2
join u on epoch_us(d2.timestamp) - epoch_us(u.ut) between 5000000 and 20000000
group by rid, app, timestamp, span_id
"""
ERROR_BURST_BASELINE_SQL = """
with per as (select app, date_trunc('minute', timestamp) as minute,
                    count(*) filter (where lower(trim(level)) = 'error') as errors from log_events group by all),
span as (select app, min(minute) as s, max(minute) as e from per group by app),
dense as (select app, unnest(range(s, e + interval 1 minute, interval 1 minute)) as minute from span),
d as (select dense.app, dense.minute, coalesce(per.errors, 0) as errors from dense left join per using (app, minute)),
b as (select *, avg(errors) over (partition by app order by minute rows between 60 preceding and 1 preceding) as baseline from d)
select app, minute, errors, baseline::double as baseline from b where errors >= 10 and errors >= 50 * baseline
"""
DETECT_POD_OUTLIER_SQL = """
with p as (select app, pod, date_trunc('hour', timestamp) as hour, count(*) as rows,
                  count(*) filter (where lower(trim(level)) = 'error') as errors from log_events group by all),
s as (select *, errors / rows as share from p),
m as (select a.app, a.pod, a.hour, a.rows, a.errors, a.share, median(b.share) as peer_median
      from s a join s b on a.app = b.app and a.hour = b.hour and a.pod <> b.pod group by all)
select app, pod, hour, rows, errors, share, peer_median from m
where rows >= 20 and share >= 0.25 and share >= 2 * peer_median
"""
INCIDENT_TRUTH_CHECK_SQL = """
with i as (select app, onset, ends from incidents where kind = 'ratio_drift'),
h as (select app, onset, unnest(range(onset, ends, interval 1 hour)) as hour from i),
c as (select date_trunc('hour', e.timestamp) as hour, count(*) as total,
             count(*) filter (where lower(trim(e.status)) = 'rejected') as rejected
      from log_events e join i on e.app = i.app and e.timestamp >= i.onset and e.timestamp < i.ends group by 1)
select cast((epoch_us(h.hour) - epoch_us(h.onset)) / 3600000000 as integer) as h, h.hour,
       coalesce(total, 0) as total, coalesce(rejected, 0) as rejected,
       cast(floor(coalesce(total, 0)::hugeint * (20000 * 47 + 40000 * ((epoch_us(h.hour) - epoch_us(h.onset)) // 3600000000))
                  / (47 * 1000000)) as bigint) as expected,
       coalesce(rejected, 0) = cast(floor(coalesce(total, 0)::hugeint * (20000 * 47 + 40000 * ((epoch_us(h.hour) - epoch_us(h.onset)) // 3600000000))
                  / (47 * 1000000)) as bigint) as matches
from h left join c using (hour)
"""
