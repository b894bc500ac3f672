"""Event-time streaming jobs over the application log event stream: incremental error rollup,
sliding error rates, standing alert rules, deduplication and late-row accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from .. import storage
from ..functions.rows import row_hash
from ..sources.events import is_error, is_rejected, level_norm
from .common import (DEFAULT_DELAY, RunReport, after_watermark, await_run, counted, file_stream,
                     is_heartbeat, read_batches, start_available_now, write_batch)
from .upserts import KeyedTable

ROLLUP_KEY = ["minute", "cluster", "namespace", "app"]


def error_rollup_updates(events: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Streaming per-minute error counts per (cluster, namespace, app), bounded by the watermark."""
    w = events.withWatermark("timestamp", delay).filter(after_watermark(~is_heartbeat() & is_error()))
    return w.groupBy(F.window("timestamp", "1 minute"), "cluster", "namespace", "app") \
            .agg(F.count("*").alias("errors")) \
            .select(F.col("window.start").alias("minute"), "cluster", "namespace", "app", "errors")


def rollup_table(spark: SparkSession, sink: str) -> KeyedTable:
    schema = StructType([StructField("minute", TimestampType()), *[StructField(c, StringType()) for c in ROLLUP_KEY[1:]],
                         StructField("errors", LongType())])
    return KeyedTable(spark, f"{sink}/rollup", schema, ROLLUP_KEY)


def run_error_rollup(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, delay: str = DEFAULT_DELAY) -> RunReport:
    """Update-mode rollup: each micro-batch upserts the minutes it changed into the rollup table. Each run adds
    its counts to ``sink``/runs, with the rows dropped as too late."""
    updates = error_rollup_updates(file_stream(spark, source, schema, max_files_per_trigger), delay)
    table = rollup_table(spark, sink)
    q = start_available_now(updates.writeStream.outputMode("update").foreachBatch(table.upsert), checkpoint)
    report = await_run(q)
    counts = [(report.batches, report.input_rows, report.dropped_by_watermark)]
    spark.createDataFrame(counts, "batches long, input_rows long, dropped_as_late long").coalesce(1).write.mode("append").parquet(f"{sink}/runs")
    return report


def current_rollup(spark: SparkSession, sink: str) -> DataFrame:
    """The rollup as of the last published batch."""
    return rollup_table(spark, sink).read()


def sliding_error_rates(events: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    w = events.withWatermark("timestamp", delay).filter(after_watermark(~is_heartbeat() & is_error()))
    return w.groupBy(F.window("timestamp", "1 minute", "5 seconds"), "app").agg(F.count("*").alias("errors")) \
            .select(F.col("window.start").alias("window_start"), "app", "errors",
                    (F.col("errors") / 60.0).alias("per_second"))


def run_append(spark: SparkSession, frame: DataFrame, sink: str, checkpoint: str) -> RunReport:
    q = start_available_now(frame.writeStream.outputMode("append").format("parquet").option("path", sink),
                            checkpoint)
    return await_run(q)


def rule_stream(events: DataFrame, rules: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Firings of every standing rule, emitted once when the rule's window closes.

    One windowed aggregation per distinct window length (a handful) counts rows, rejected rows and
    rows per rule level for every app; the small static rule table is then joined to the closed
    windows. Heartbeats advance event time but count nowhere.
    """
    sizes = sorted({int(r[0]) for r in rules.select("window_seconds").distinct().collect()})
    levels = sorted({r[0] for r in rules.select(F.lower(F.trim("level"))).distinct().collect() if r[0]})
    w = events.withWatermark("timestamp", delay).filter(counted())
    parts = []
    for s in sizes:
        aggs = [F.count("*").alias("rows"), F.count_if(is_rejected()).alias("rejected")]
        aggs += [F.count_if(F.coalesce(level_norm() == lv, F.lit(False))).alias(f"lv_{lv}") for lv in levels]
        g = w.groupBy(F.window("timestamp", f"{s} seconds"), "app").agg(*aggs) \
             .select(F.lit(s).alias("window_seconds"), F.col("window.start").alias("window_start"), "app", "rows",
                     "rejected", F.map_from_arrays(F.array(*[F.lit(lv) for lv in levels]),
                                                   F.array(*[F.col(f"lv_{lv}") for lv in levels])).alias("lv"))
        parts.append(g)
    allw = parts[0]
    for p in parts[1:]:
        allw = allw.unionByName(p)
    r = F.broadcast(rules.select("rule_id", F.col("app").alias("rule_app"), "kind",
                                 F.lower(F.trim("level")).alias("rule_level"),
                                 F.col("window_seconds").alias("rule_ws"), "min_count", "max_ratio"))
    j = allw.join(r, (F.col("rule_ws") == F.col("window_seconds"))
                  & (F.col("rule_app").isNull() | (F.col("rule_app") == F.col("app"))))
    level_rows = F.coalesce(F.try_element_at("lv", F.col("rule_level")), F.lit(0))
    value = F.when(F.col("kind") == "count", level_rows.cast("double")).otherwise(F.col("rejected") / F.col("rows"))
    fires = F.when(F.col("kind") == "count", level_rows >= F.col("min_count")) \
             .otherwise(F.col("rejected") / F.col("rows") > F.col("max_ratio"))
    return j.filter(F.coalesce(fires, F.lit(False))).select("rule_id", "app", "window_start", value.alias("value"))


DEDUP_COLUMNS = ["timestamp", "cluster", "namespace", "app", "pod", "container", "host_name", "level", "trace_id",
                 "span_id", "http_method", "http_path", "http_status", "duration_ms", "status", "body", "attributes"]


def dedup_events(events: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Keep the first of every exact repeat. The state holds two 64-bit hashes of each row, whatever its length, until
    the watermark passes it."""
    w = events.withWatermark("timestamp", delay).filter(counted())
    flat = w.select("timestamp", "cluster", "namespace", "app", "pod", "container",
                    F.col("host.name").alias("host_name"), "level", "trace_id", "span_id",
                    F.col("http.method").alias("http_method"), F.col("http.path").alias("http_path"),
                    F.col("http.status").alias("http_status"), "duration_ms", "status", "body", "attributes")
    hashed = flat.select("*", row_hash(flat).alias("row_hash"), row_hash(flat, 1).alias("second_hash"))
    return hashed.dropDuplicatesWithinWatermark(["row_hash", "second_hash"]).select(*DEDUP_COLUMNS)


def run_late_rows(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                  delay_seconds: int = 600, max_files_per_trigger: int | None = None) -> RunReport:
    """Per micro-batch and app, rows whose event time is behind the watermark of that batch.

    The watermark of batch N is the largest event time of batches before N minus the delay (the
    rule Spark's own watermark follows). The running maximum is kept in the sink beside the counts,
    so a restart continues from the committed value.
    """
    stream = file_stream(spark, source, schema, max_files_per_trigger).filter(counted())

    def report(batch: DataFrame, batch_id: int) -> None:
        prev = None
        if storage.exists(spark, f"{sink}/max"):
            prev = read_batches(spark, f"{sink}/max").filter(F.col("batch_id_") < batch_id) \
                .agg(F.max("max_ts")).first()[0]
        if prev is None:
            late = batch.limit(0).groupBy("app").agg(F.count("*").alias("late_rows"))
        else:
            wm = F.lit(prev) - F.make_dt_interval(secs=F.lit(delay_seconds))
            late = batch.filter(F.col("timestamp") < wm).groupBy("app").agg(F.count("*").alias("late_rows"))
        write_batch(late.withColumn("batch_id_", F.lit(int(batch_id))), f"{sink}/late", batch_id)
        mx = batch.agg(F.max("timestamp").alias("max_ts"))
        if prev is not None:
            mx = mx.select(F.greatest(F.col("max_ts"), F.lit(prev)).alias("max_ts"))
        write_batch(mx.withColumn("batch_id_", F.lit(int(batch_id))), f"{sink}/max", batch_id)

    q = start_available_now(stream.writeStream.foreachBatch(report), checkpoint)
    return await_run(q)


def late_rows_by_app(spark: SparkSession, sink: str) -> DataFrame:
    late = read_batches(spark, f"{sink}/late")
    return late.groupBy("app").agg(F.sum("late_rows").cast("long").alias("late_rows"),
                                   F.min("batch_id_").alias("first_batch"))
