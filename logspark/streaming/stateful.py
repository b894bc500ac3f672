"""Stateful streaming with per-key state and timers (``applyInPandasWithState``).

silence: one state per app holding the event time of its last finalized event and the min/max
event time of each not-yet-final bucket of width G. A bucket is final once the watermark passes its
end; consecutive final buckets more than G apart raise an alert. Pending buckets are at most
(watermark delay / G) + 1 per app, so state stays a few numbers however busy the app is.

multiline: one state per file holding the record still open; a record closes when the next record
starts or after 500 ms without a new line (processing-time timer). A line that arrives after its
record was flushed for idleness is emitted as a continuation fragment with the same first line,
and fragments are joined when the sink is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ..sources.gateway import ISO_TS
from .common import DEFAULT_DELAY, RunReport, await_run, counted, file_stream, run_until_drained, start_available_now

SILENCE_OUT = "app string, last_seen timestamp, resumed timestamp"
SILENCE_STATE = "last_us long, buckets array<long>, lows array<long>, highs array<long>"


def _silence_fn(gap_us: int):
    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        app = key[0]
        if state.exists:
            last_us, bks, lows, highs = state.get
            pending = {int(b): [int(lo), int(hi)] for b, lo, hi in zip(bks or [], lows or [], highs or [])}
            last_us = int(last_us)
        else:
            last_us, pending = -1, {}
        if not state.hasTimedOut:
            for pdf in pdfs:
                us = pdf["us"].astype("int64")
                b = us // gap_us
                for bucket, grp in us.groupby(b):
                    lo, hi = int(grp.min()), int(grp.max())
                    cur = pending.get(int(bucket))
                    pending[int(bucket)] = [lo, hi] if cur is None else [min(cur[0], lo), max(cur[1], hi)]
        wm_us = int(state.getCurrentWatermarkMs()) * 1000
        alerts = []
        for bucket in sorted(pending):
            if (bucket + 1) * gap_us > wm_us:
                break
            lo, hi = pending.pop(bucket)
            if last_us >= 0 and lo - last_us > gap_us:
                alerts.append((app, last_us, lo))
            last_us = max(last_us, hi)
        if pending:
            first = min(pending)
            state.update((last_us, list(pending), [pending[k][0] for k in pending], [pending[k][1] for k in pending]))
            state.setTimeoutTimestamp(((first + 1) * gap_us) // 1000 + 1)
        else:
            state.update((last_us, [], [], []))
        if alerts:
            out = pd.DataFrame(alerts, columns=["app", "last_us", "resumed_us"])
            yield pd.DataFrame({"app": out["app"],
                                "last_seen": pd.to_datetime(out["last_us"], unit="us", utc=True),
                                "resumed": pd.to_datetime(out["resumed_us"], unit="us", utc=True)})
    return fn


def silence_alerts(events: DataFrame, gap_seconds: int = 4 * 3600, delay: str = DEFAULT_DELAY) -> DataFrame:
    w = events.withWatermark("timestamp", delay).filter(counted())
    d = w.select("app", "timestamp", F.unix_micros("timestamp").alias("us"))
    return d.groupBy("app").applyInPandasWithState(
        _silence_fn(gap_seconds * 1_000_000), SILENCE_OUT, SILENCE_STATE, "append", GroupStateTimeout.EventTimeTimeout)


RECORD_OUT = "source_file string, first_line_no long, last_line_no long, n_lines long, text string"
RECORD_STATE = "first_line_no long, last_line_no long, n_lines long, text string"


def _multiline_fn(idle_ms: int):
    import re
    start = re.compile(ISO_TS + " ")

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        src = key[0]
        out = []
        # state: the open record; n_lines == 0 marks a record already flushed for idleness
        cur = list(state.get) if state.exists else None
        if state.hasTimedOut:
            if cur is not None and cur[2] > 0:
                out.append((src, *cur))
                state.update((cur[0], cur[1], 0, ""))
        else:
            rows = [p[["line_no", "line"]] for p in pdfs]
            lines = pd.concat(rows).sort_values("line_no") if rows else pd.DataFrame(columns=["line_no", "line"])
            for ln, text in zip(lines["line_no"].tolist(), lines["line"].tolist()):
                text = "" if text is None else text
                if start.match(text):
                    if cur is not None and cur[2] > 0:
                        out.append((src, *cur))
                    cur = [int(ln), int(ln), 1, text]
                elif cur is not None:
                    if cur[2] == 0:
                        cur = [cur[0], int(ln), 1, text]
                    else:
                        cur = [cur[0], int(ln), cur[2] + 1, cur[3] + "\n" + text]
            if cur is not None:
                state.update(tuple(cur))
                if cur[2] > 0:
                    state.setTimeoutDuration(idle_ms)
        if out:
            yield pd.DataFrame(out, columns=["source_file", "first_line_no", "last_line_no", "n_lines", "text"])
    return fn


def multiline_records(lines: DataFrame, idle_ms: int = 500) -> DataFrame:
    """Backend lines (source_file, line_no, line) -> closed records, one state per file."""
    d = lines.filter(F.col("source_file").endswith("-backend.log")).select("source_file", "line_no", "line")
    return d.groupBy("source_file").applyInPandasWithState(
        _multiline_fn(idle_ms), RECORD_OUT, RECORD_STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)


def joined_records(fragments: DataFrame) -> DataFrame:
    """Join record fragments written by the stream into whole records."""
    g = fragments.groupBy("source_file", "first_line_no").agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.array_sort(F.collect_list(F.struct("last_line_no", "text"))).alias("_f"))
    return g.select("source_file", "first_line_no", "n_lines",
                    F.array_join(F.transform("_f", lambda x: x["text"]), "\n").alias("text"))


def run_stateful(spark: SparkSession, frame: DataFrame, sink: str, checkpoint: str) -> RunReport:
    """Run an event-time stateful stream to the end of its available input."""
    q = start_available_now(frame.writeStream.outputMode("append").format("parquet").option("path", sink),
                            checkpoint)
    return await_run(q)


def run_multiline(spark: SparkSession, frame: DataFrame, sink: str, checkpoint: str,
                  idle_ms: int = 500) -> RunReport:
    """Run the record-joining stream until its input is drained and idle records are flushed."""
    writer = frame.writeStream.outputMode("append").format("parquet").option("path", sink)
    return run_until_drained(writer, checkpoint, idle_ms)
