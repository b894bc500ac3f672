"""Ingest-run accounting: row gate, loss and duplication, canary visibility latency, CPU per GB,
the ordered arm decision and the speed-on-CPU fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

CANARY_COMPONENT = "probe.Canary"
IDENTITY = ["timestamp", "pid", "level", "component", "body"]


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_rows")


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_runs")


def is_canary() -> Column:
    return F.col("component") == CANARY_COMPONENT


def data_rows(spark: SparkSession, root: str) -> DataFrame:
    return _rows(spark, root).filter(~is_canary())


def stored_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Data rows and distinct row identities per run (ingested_at ignored)."""
    per_id = data_rows(spark, root).groupBy("run_id", *IDENTITY).agg(F.count("*").alias("n"))
    return per_id.groupBy("run_id").agg(F.sum("n").cast("long").alias("stored"),
                                        F.count("*").alias("distinct_stored"))


def ingest_row_gate(spark: SparkSession, root: str) -> DataFrame:
    stored = data_rows(spark, root).groupBy("run_id").agg(F.count("*").alias("stored"))
    j = _runs(spark, root).join(stored, "run_id", "left")
    s = F.coalesce(F.col("stored"), F.lit(0)).cast("long")
    delta = s - F.col("lines_offered")
    return j.select("run_id", "arm", F.col("lines_offered").alias("expected"), s.alias("stored"),
                    delta.alias("delta"),
                    F.when(delta == 0, "ok").when(delta > 0, "dup").otherwise("loss").alias("verdict"))


def ingest_loss_dup(spark: SparkSession, root: str) -> DataFrame:
    j = _runs(spark, root).join(stored_per_run(spark, root), "run_id", "left")
    stored = F.coalesce(F.col("stored"), F.lit(0))
    distinct = F.coalesce(F.col("distinct_stored"), F.lit(0)).cast("long")
    return j.select("run_id", "arm", F.col("lines_acked").alias("acked"), distinct.alias("distinct_stored"),
                    (stored - distinct).cast("long").alias("duplicates"),
                    F.greatest(F.lit(0), F.col("lines_acked") - distinct).cast("long").alias("acked_but_lost"))


def canary_delays(rows: DataFrame) -> DataFrame:
    """Canary rows with ``latency_ms`` (null when the emit time word is missing or not an integer)."""
    word = F.split_part(F.col("body"), F.lit(" "), F.lit(2))
    emit = F.when(word.rlike("^[+-]?[0-9]+$"), word.try_cast("long"))
    lat = F.unix_millis("ingested_at") - emit
    return rows.filter(is_canary()).select("run_id", "arm", lat.alias("latency_ms"))


def canary_latency(spark: SparkSession, root: str) -> DataFrame:
    return canary_delays(_rows(spark, root))


def visible_latency(spark: SparkSession, root: str) -> DataFrame:
    c = canary_latency(spark, root)
    lat = F.col("latency_ms")
    return c.groupBy("arm").agg(
        F.count(lat).alias("canaries"), F.count_if(lat.isNull()).alias("dropped"),
        F.round(F.percentile(lat, 0.5)).cast("long").alias("p50_ms"),
        F.round(F.percentile(lat, 0.99)).cast("long").alias("p99_ms"))


def arm_cost_per_gb(spark: SparkSession, root: str) -> DataFrame:
    stored = data_rows(spark, root).groupBy("run_id").agg(F.count("*").alias("stored"))
    j = _runs(spark, root).join(stored, "run_id", "left")
    s = F.coalesce(F.col("stored"), F.lit(0))
    frac = F.least(F.lit(1.0), s / F.col("lines_offered"))
    gb = F.when(F.col("lines_offered") == 0, F.lit(0.0)).otherwise(F.col("raw_bytes") / 1e9 * frac)
    cpu = F.when(F.col("cpu_seconds").isNotNull() & (gb != 0), F.col("cpu_seconds") / gb)
    return j.select("run_id", "arm", gb.alias("ingested_gb"), cpu.alias("cpu_per_gb"),
                    F.try_divide(s.cast("double"), F.col("wall_seconds")).alias("lines_per_s"))


def arm_decision(spark: SparkSession, root: str, p99_limit_ms: float = 1000.0) -> DataFrame:
    """Arms ranked: no loss first, then p99 within the limit, then CPU per GB, parts, name."""
    runs = _runs(spark, root).join(stored_per_run(spark, root), "run_id", "left")
    lost_run = F.greatest(F.lit(0), F.col("lines_acked") - F.coalesce(F.col("distinct_stored"), F.lit(0)))
    has_cpu = F.col("cpu_seconds").isNotNull()
    per_arm = runs.groupBy("arm").agg(
        F.sum(lost_run).cast("long").alias("lost"),
        (F.sum(F.when(has_cpu, F.col("cpu_seconds"))) / F.sum(F.when(has_cpu, F.col("raw_bytes"))) * 1e9)
        .alias("cpu_per_gb"),
        F.sum("parts_created").cast("long").alias("parts"))
    p99 = canary_latency(spark, root).groupBy("arm").agg(
        F.percentile("latency_ms", 0.99).cast("double").alias("p99_ms"))
    j = per_arm.join(p99, "arm", "left")
    order = [F.when(F.col("lost") == 0, 0).otherwise(1),
             F.when(F.coalesce(F.col("p99_ms") <= p99_limit_ms, F.lit(False)), 0).otherwise(1),
             F.col("cpu_per_gb").asc_nulls_last(), F.col("parts").asc(), F.col("arm").asc()]
    ranked = j.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("arm", "rank", "lost", "p99_ms", "cpu_per_gb", "parts")


def speed_vs_resource(spark: SparkSession, root: str) -> DataFrame:
    runs = _runs(spark, root).filter(F.col("cpu_seconds").isNotNull() & (F.col("wall_seconds") > 0))
    speed = F.col("lines_offered") / F.col("wall_seconds")
    d = runs.select("arm", "cpu_seconds", speed.alias("speed"))
    g = d.groupBy("arm").agg(
        F.count("*").alias("runs"),
        F.regr_slope("speed", "cpu_seconds").alias("slope"),
        F.regr_intercept("speed", "cpu_seconds").alias("intercept"),
        F.regr_r2("speed", "cpu_seconds").alias("r2"),
        F.var_pop("cpu_seconds").alias("_vx"))
    ok = (F.col("runs") >= 2) & (F.col("_vx") > 0)
    return g.select("arm", "runs", F.when(ok, F.col("slope")).alias("slope"),
                    F.when(ok, F.col("intercept")).alias("intercept"), F.when(ok, F.col("r2")).alias("r2"))


INGEST_ROW_GATE_SQL = """
with s as (select run_id, count(*) as stored from ingest_rows where component <> 'probe.Canary' group by 1)
select r.run_id, r.arm, r.lines_offered as expected, coalesce(s.stored, 0) as stored,
       coalesce(s.stored, 0) - r.lines_offered as delta,
       case when coalesce(s.stored, 0) = r.lines_offered then 'ok'
            when coalesce(s.stored, 0) > r.lines_offered then 'dup' else 'loss' end as verdict
from ingest_runs r left join s using (run_id)
"""
INGEST_LOSS_DUP_SQL = """
with d as (select run_id, count(*) as rows, count(distinct (timestamp, pid, level, component, body)) as dist
           from ingest_rows where component <> 'probe.Canary' group by 1)
select r.run_id, r.arm, r.lines_acked as acked, coalesce(dist, 0) as distinct_stored,
       coalesce(rows, 0) - coalesce(dist, 0) as duplicates,
       greatest(0, r.lines_acked - coalesce(dist, 0)) as acked_but_lost
from ingest_runs r left join d using (run_id)
"""
VISIBLE_LATENCY_SQL = """
with c as (select arm, case when regexp_full_match(split_part(body, ' ', 2), '[+-]?[0-9]+')
                            then epoch_ms(ingested_at) - cast(split_part(body, ' ', 2) as bigint) end as lat
           from ingest_rows where component = 'probe.Canary')
select arm, count(lat) as canaries, count(*) - count(lat) as dropped,
       cast(round(quantile_cont(lat, 0.5)) as bigint) as p50_ms, cast(round(quantile_cont(lat, 0.99)) as bigint) as p99_ms
from c group by arm
"""
ARM_COST_PER_GB_SQL = """
with s as (select run_id, count(*) as stored from ingest_rows where component <> 'probe.Canary' group by 1),
g as (select r.*, coalesce(s.stored, 0) as st,
             case when lines_offered = 0 then 0.0
                  else raw_bytes / 1e9 * least(1.0, coalesce(s.stored, 0) / lines_offered) end as gb
      from ingest_runs r left join s using (run_id))
select run_id, arm, gb as ingested_gb,
       case when cpu_seconds is null or gb = 0 then null else cpu_seconds / gb end as cpu_per_gb,
       st / wall_seconds as lines_per_s
from g
"""
SPEED_VS_RESOURCE_SQL = """
with d as (select arm, cpu_seconds as x, lines_offered / wall_seconds as y from ingest_runs
           where cpu_seconds is not null and wall_seconds > 0)
select arm, count(*) as runs,
       case when count(*) >= 2 and var_pop(x) > 0 then regr_slope(y, x) end as slope,
       case when count(*) >= 2 and var_pop(x) > 0 then regr_intercept(y, x) end as intercept,
       case when count(*) >= 2 and var_pop(x) > 0 then regr_r2(y, x) end as r2
from d group by arm
"""
