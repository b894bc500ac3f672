"""Stream sources, run helpers and per-batch idempotent sinks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

DEFAULT_DELAY = "3 hours"


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Stream the files of ``path`` in arrival order with a declared schema."""
    r = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.load(path)


def is_heartbeat() -> Column:
    return F.col("app").isNull()


def after_watermark(cond: Column) -> Column:
    """A filter that stays above the watermark node.

    Catalyst pushes each part of a filter below ``withWatermark`` that does not reference the event-time
    column; a pushed filter would hide heartbeats from the watermark. Asking for the time of rows that
    meet the condition is one expression over ``timestamp`` that has no parts to push.
    """
    return F.when(cond, F.col("timestamp")).isNotNull()


def counted() -> Column:
    """Rows that count: everything except heartbeats, evaluated above the watermark."""
    return after_watermark(~is_heartbeat())


@dataclass
class RunReport:
    """What a finished run did: batches, input rows and rows dropped behind the watermark."""
    batches: int = 0
    input_rows: int = 0
    dropped_by_watermark: int = 0
    last_seen: str = ""

    def add(self, query: StreamingQuery) -> None:
        """Count the batches since the last call. A query keeps its latest hundred only, so call this often."""
        for p in query.recentProgress:
            if p["timestamp"] > self.last_seen:
                self.last_seen = p["timestamp"]
                self.batches += 1
                self.input_rows += p["numInputRows"]
                self.dropped_by_watermark += sum(op["numRowsDroppedByWatermark"] for op in p["stateOperators"])


def await_run(query: StreamingQuery) -> RunReport:
    rep = RunReport()
    while not query.awaitTermination(1):
        rep.add(query)
    rep.add(query)
    return rep


def start_available_now(writer, checkpoint: str, name: str | None = None) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    return w.start()


def run_until_drained(writer, checkpoint: str, idle_ms: int, interval: str = "1 second",
                      quiet_batches: int = 2) -> RunReport:
    """Run a stream whose state closes on processing-time timers until its input is drained.

    An ``availableNow`` trigger never ends such a stream (every batch may fire a timer), so the
    query runs on a fixed interval: once all available input is committed, it keeps running until
    ``quiet_batches`` further batches, started after the idle period, have fired the last timers,
    and then stops. Output already committed is kept; state stays in the checkpoint for a restart.
    """
    import calendar
    import time

    q = writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
    rep = RunReport()
    try:
        # processAllAvailable() would never return: a processing-time timer makes every trigger
        # run another (empty) batch. The input is drained once a finished batch read no rows.
        while q.exception() is None:
            rep.add(q)
            p = q.lastProgress
            if p is not None and int(p.get("numInputRows", 0) or 0) == 0 and not q.status["isDataAvailable"]:
                break
            time.sleep(0.2)
        drained_at = time.time()
        last = q.lastProgress["batchId"] if q.lastProgress else -1
        seen = 0
        while seen < quiet_batches:
            time.sleep(0.2)
            if q.exception() is not None:
                break
            rep.add(q)
            p = q.lastProgress
            if p is None or p["batchId"] == last:
                continue
            last = p["batchId"]
            started = calendar.timegm(time.strptime(p["timestamp"][:19], "%Y-%m-%dT%H:%M:%S"))
            if started * 1000 >= drained_at * 1000 + idle_ms:
                seen += 1
    finally:
        q.stop()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    rep.add(q)
    return rep


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to its own folder; a retried batch overwrites only that folder."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)
