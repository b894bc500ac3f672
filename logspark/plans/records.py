"""Timed-repetition analytics: cold and warm times, spread, engine ratios, closest and widest arms,
index crossover, hit floor and linear size projection.

Every job first reduces the repetitions to one row per measurement (run, query, arm, engine, size)
with one grouped aggregation, then works on those rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

MEASUREMENT = ["run_id", "query_id", "arm", "engine", "size_gb"]
COLSTORE, SEARCHSTORE = "colstore", "searchstore"


def _reps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bench_reps")


def measurements(reps: DataFrame) -> DataFrame:
    """One row per measurement with cold time, warm mean of reps 2-3 (all of 1-3 present), spread."""
    ms = F.col("engine_wall_ms")
    has = [F.max(F.when(F.col("rep") == r, 1).otherwise(0)) for r in (1, 2, 3)]
    g = reps.groupBy(*MEASUREMENT).agg(
        F.count("*").alias("reps"),
        F.max(F.when(F.col("rep") == 1, ms)).alias("cold_ms"),
        F.avg(F.when(F.col("rep").isin(2, 3), ms)).alias("_warm"),
        (has[0] * has[1] * has[2]).alias("_complete"),
        F.max(ms).alias("_max"), F.min(ms).alias("_min"),
        F.percentile(ms, 0.5).alias("_median"),
        F.countDistinct("hits").alias("_hits_n"),
        F.min("hits").alias("hits"))
    warm = F.when(F.col("_complete") == 1, F.col("_warm"))
    spread = F.when(F.col("_median") != 0, (F.col("_max") - F.col("_min")) / F.col("_median"))
    return g.select(*MEASUREMENT, "reps", "cold_ms", warm.alias("warm_ms"), spread.alias("spread"),
                    (F.col("_hits_n") == 1).alias("hits_stable"), "hits")


def warm_median_reps(spark: SparkSession, root: str, unstable_spread: float = 0.2) -> DataFrame:
    m = measurements(_reps(spark, root))
    return m.select(*MEASUREMENT, "reps", "cold_ms", "warm_ms", "spread",
                    F.coalesce(F.col("spread") > unstable_spread, F.lit(False)).alias("unstable"), "hits_stable")


def engine_pairs(m: DataFrame) -> DataFrame:
    """Warm times of both engines side by side per (run, query, arm, size)."""
    return m.groupBy("run_id", "query_id", "arm", "size_gb").agg(
        F.max(F.when(F.col("engine") == COLSTORE, F.col("warm_ms"))).alias("colstore_ms"),
        F.max(F.when(F.col("engine") == SEARCHSTORE, F.col("warm_ms"))).alias("searchstore_ms"))


def arm_ratio(spark: SparkSession, root: str) -> DataFrame:
    p = engine_pairs(measurements(_reps(spark, root)))
    ratio = F.when(F.col("colstore_ms") != 0, F.col("searchstore_ms") / F.col("colstore_ms"))
    return p.select("run_id", "query_id", "arm", "size_gb", "colstore_ms", "searchstore_ms", ratio.alias("ratio"))


def closest_widest_arm(spark: SparkSession, root: str) -> DataFrame:
    p = engine_pairs(measurements(_reps(spark, root)))
    p = p.filter(F.col("colstore_ms").isNotNull() & F.col("searchstore_ms").isNotNull() & (F.col("colstore_ms") > 0))
    p = p.withColumn("ratio", F.col("searchstore_ms") / F.col("colstore_ms"))
    dist = F.abs(F.log(F.col("ratio")))
    dist = F.coalesce(dist, F.lit(float("inf")))
    name = F.concat_ws("/", "query_id", "arm")
    g = p.groupBy("run_id", "size_gb").agg(
        F.min(F.struct(dist.alias("d"), "query_id", "arm", name.alias("n"), "ratio")).alias("c"),
        F.min(F.struct((-dist).alias("d"), "query_id", "arm", name.alias("n"), "ratio")).alias("w"))
    return g.select("run_id", "size_gb", F.col("c.n").alias("closest"), F.col("c.ratio").alias("closest_ratio"),
                    F.col("w.n").alias("widest"), F.col("w.ratio").alias("widest_ratio"))


def index_crossover(spark: SparkSession, root: str) -> DataFrame:
    m = measurements(_reps(spark, root))
    by_size = m.groupBy("run_id", "query_id", "engine", "size_gb").agg(
        F.max(F.when(F.col("arm") == "scan", F.col("warm_ms"))).alias("scan_ms"),
        F.max(F.when(F.col("arm") == "index", F.col("warm_ms"))).alias("index_ms"),
        F.max(F.when(F.col("arm") == "scan", 1).otherwise(0)).alias("has_scan"),
        F.max(F.when(F.col("arm") == "index", 1).otherwise(0)).alias("has_index"))
    cross = F.col("scan_ms").isNotNull() & F.col("index_ms").isNotNull() & (F.col("index_ms") > F.col("scan_ms"))
    g = by_size.groupBy("run_id", "query_id", "engine").agg(
        F.max("has_scan").alias("_s"), F.max("has_index").alias("_i"),
        F.min(F.when(cross, F.col("size_gb"))).alias("crossover_gb"))
    g = g.filter((F.col("_s") == 1) & (F.col("_i") == 1))
    return g.select("run_id", "query_id", "engine", F.col("crossover_gb").cast("int").alias("crossover_gb"),
                    F.when(F.col("crossover_gb").isNotNull(), "reached").otherwise("not reached").alias("verdict"))


def hit_floor_flag(spark: SparkSession, root: str, floor: int = 20) -> DataFrame:
    m = measurements(_reps(spark, root))
    measured = F.col("hits") >= floor
    return m.select(*MEASUREMENT, "hits",
                    F.when(measured, "measured").otherwise("unmeasured").alias("status"),
                    F.when(measured, F.col("warm_ms")).alias("warm_ms"))


def scale_linear_estimate(spark: SparkSession, root: str, target_gb: int = 100) -> DataFrame:
    m = measurements(_reps(spark, root)).filter(F.col("warm_ms").isNotNull())
    g = m.groupBy("run_id", "query_id", "arm", "engine").agg(
        F.max(F.struct("size_gb", "warm_ms")).alias("_l"))
    size, warm = F.col("_l.size_gb"), F.col("_l.warm_ms")
    return g.select("run_id", "query_id", "arm", "engine", size.alias("from_gb"),
                    (warm * F.lit(float(target_gb)) / size).alias("estimated_ms"),
                    (size != target_gb).alias("is_estimate"))


_M = """
with m as (
  select run_id, query_id, arm, engine, size_gb, count(*) as reps,
         max(engine_wall_ms) filter (where rep = 1) as cold_ms,
         case when count(*) filter (where rep = 1) > 0 and count(*) filter (where rep = 2) > 0
                   and count(*) filter (where rep = 3) > 0
              then avg(engine_wall_ms) filter (where rep in (2, 3)) end as warm_ms,
         case when quantile_cont(engine_wall_ms, 0.5) <> 0
              then (max(engine_wall_ms) - min(engine_wall_ms)) / quantile_cont(engine_wall_ms, 0.5) end as spread,
         count(distinct hits) = 1 as hits_stable, min(hits) as hits
  from bench_reps group by all)
"""
WARM_MEDIAN_REPS_SQL = _M + """
select run_id, query_id, arm, engine, size_gb, reps, cold_ms, warm_ms, spread,
       coalesce(spread > 0.2, false) as unstable, hits_stable from m
"""
ARM_RATIO_SQL = _M + """
select run_id, query_id, arm, size_gb,
       max(warm_ms) filter (where engine = 'colstore') as colstore_ms,
       max(warm_ms) filter (where engine = 'searchstore') as searchstore_ms,
       case when max(warm_ms) filter (where engine = 'colstore') <> 0 then
         max(warm_ms) filter (where engine = 'searchstore') / max(warm_ms) filter (where engine = 'colstore') end as ratio
from m group by all
"""
HIT_FLOOR_FLAG_SQL = _M + """
select run_id, query_id, arm, engine, size_gb, hits,
       case when hits < 20 then 'unmeasured' else 'measured' end as status,
       case when hits >= 20 then warm_ms end as warm_ms from m
"""
INDEX_CROSSOVER_SQL = _M + """
, s as (select run_id, query_id, engine, size_gb,
               max(warm_ms) filter (where arm = 'scan') as sc, max(warm_ms) filter (where arm = 'index') as ix,
               count(*) filter (where arm = 'scan') as hs, count(*) filter (where arm = 'index') as hi
        from m group by all)
select run_id, query_id, engine, cast(min(size_gb) filter (where ix > sc) as integer) as crossover_gb,
       case when min(size_gb) filter (where ix > sc) is null then 'not reached' else 'reached' end as verdict
from s group by all having sum(hs) > 0 and sum(hi) > 0
"""
SCALE_LINEAR_ESTIMATE_SQL = _M + """
select run_id, query_id, arm, engine, max(size_gb) as from_gb,
       arg_max(warm_ms, size_gb) * 100.0 / max(size_gb) as estimated_ms, max(size_gb) <> 100 as is_estimate
from m where warm_ms is not null group by all
"""
CLOSEST_WIDEST_ARM_SQL = _M + """
, p as (select run_id, query_id, arm, size_gb,
               max(warm_ms) filter (where engine = 'searchstore') / max(warm_ms) filter (where engine = 'colstore') as ratio
        from m group by all
        having max(warm_ms) filter (where engine = 'colstore') > 0
           and max(warm_ms) filter (where engine = 'searchstore') is not null),
r as (select *, abs(ln(ratio)) as d from p)
select run_id, size_gb,
       arg_min(query_id || '/' || arm, (d, query_id, arm)) as closest, arg_min(ratio, (d, query_id, arm)) as closest_ratio,
       arg_min(query_id || '/' || arm, (-d, query_id, arm)) as widest, arg_min(ratio, (-d, query_id, arm)) as widest_ratio
from r group by all
"""


def warm_pairs(reps: DataFrame, measure: str) -> DataFrame:
    """Warm ``measure`` (mean of repetitions 2 and 3, both present) of both engines per
    (run, query, arm, size)."""
    has = [F.max(F.when(F.col("rep") == r, 1).otherwise(0)) for r in (2, 3)]
    m = reps.groupBy(*MEASUREMENT).agg(
        F.avg(F.when(F.col("rep").isin(2, 3), F.col(measure))).alias("_mean"),
        (has[0] * has[1]).alias("_ok"))
    m = m.withColumn("warm", F.when(F.col("_ok") == 1, F.col("_mean")))
    return m.groupBy("run_id", "query_id", "arm", "size_gb").agg(
        F.max(F.when(F.col("engine") == COLSTORE, F.col("warm"))).alias("colstore"),
        F.max(F.when(F.col("engine") == SEARCHSTORE, F.col("warm"))).alias("searchstore"))


# Decision thresholds on the engine ratios (search store over column store), per size.
LOW_RATIO, HIGH_RATIO = 2.0, 3.0


def outcome_class(spark: SparkSession, root: str, ft_query: str = "q01", ft_arm: str = "index",
                  col_query: str = "q08", col_arm: str = "plain", measure: str = "engine_wall_ms") -> DataFrame:
    """Classify, per run and size, the full-text ratio (FT) and column ratio (COL) into outcomes.

    FT and COL are the warm ``measure`` (a time or ``cpu_seconds``, where both engines report it) of the
    search store over the column store for the chosen full-text cell and column cell. Outcomes, in this order:
    ``columnar_covers_both`` (FT <= 2 and COL >= 3), ``index_wins_search`` (FT >= 3 and COL <= 2),
    ``inside_2x`` (both ratios within a factor of two either way), else ``unclassified``; null
    ratios give ``unmeasured``. Sizes are never averaged together: one row per size.
    """
    p = warm_pairs(_reps(spark, root), measure)
    ratio = F.when(F.col("colstore") > 0, F.col("searchstore") / F.col("colstore"))
    cells = p.select("run_id", "size_gb", "query_id", "arm", ratio.alias("ratio"))
    is_ft = (F.col("query_id") == ft_query) & (F.col("arm") == ft_arm)
    is_col = (F.col("query_id") == col_query) & (F.col("arm") == col_arm)
    g = cells.filter(is_ft | is_col).groupBy("run_id", "size_gb").agg(
        F.max(F.when(is_ft, F.col("ratio"))).alias("ft_ratio"),
        F.max(F.when(is_col, F.col("ratio"))).alias("col_ratio"))
    ft, col = F.col("ft_ratio"), F.col("col_ratio")

    def inside(c):
        return (c <= LOW_RATIO) & (c >= 1.0 / LOW_RATIO)

    outcome = (F.when(ft.isNull() | col.isNull(), "unmeasured")
               .when((ft <= LOW_RATIO) & (col >= HIGH_RATIO), "columnar_covers_both")
               .when((ft >= HIGH_RATIO) & (col <= LOW_RATIO), "index_wins_search")
               .when(inside(ft) & inside(col), "inside_2x")
               .otherwise("unclassified"))
    return g.select("run_id", "size_gb", "ft_ratio", "col_ratio", outcome.alias("outcome"))
