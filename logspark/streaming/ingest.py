"""Storage-node log ingest as a stream: parse, stamp arrival time per micro-batch, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.hdfs import classify_lines, parse_fields
from .common import RunReport, await_run, file_stream, start_available_now, write_batch

STORED = ["file", "line_no", "timestamp", "ingested_at", "pid", "level", "component", "body"]


def run_hdfs_ingest(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> RunReport:
    """Append parsed rows to ``sink/events`` and unparsed non-blank lines to ``sink/quarantine``.

    Both writes of a micro-batch go to that batch's own folder, so a batch replayed after a crash
    overwrites its earlier partial output: no line is lost or stored twice across restarts.
    """
    lines = file_stream(spark, source, schema, max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        try:
            good = parse_fields(classified).select(
                "file", "line_no", "timestamp", F.current_timestamp().alias("ingested_at"), "pid", "level",
                "component", F.col("content").alias("body"))
            write_batch(good, f"{sink}/events", batch_id)
            bad = classified.filter(~F.col("blank") & ~F.col("parsed")).select("file", "line_no", "line")
            write_batch(bad, f"{sink}/quarantine", batch_id)
        finally:
            classified.unpersist()

    q = start_available_now(lines.writeStream.foreachBatch(store), checkpoint)
    return await_run(q)


def stored_rows(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/events").select(*STORED)
