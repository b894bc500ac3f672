"""Delay until stored rows are visible, followed while they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..plans.ingest import canary_delays
from .common import RunReport, await_run, file_stream, read_batches, start_available_now, write_batch

#: Size of the quantile sketches. At this size a percentile is off by less than 0.3 % of the rows in rank.
SKETCH_SIZE = 2000


def run_visible_latency(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> RunReport:
    """Store a quantile sketch of the canaries' delays per ingest arm for each micro-batch.

    A batch has a folder of its own, which a repeated batch writes again, so a restart counts nothing twice."""
    def store(batch: DataFrame, batch_id: int) -> None:
        delay = F.col("latency_ms")
        write_batch(canary_delays(batch).groupBy("arm").agg(
            F.count(delay).alias("canaries"), F.count_if(delay.isNull()).alias("dropped"),
            F.kll_sketch_agg_bigint(delay, SKETCH_SIZE).alias("delays")), sink, batch_id)

    rows = file_stream(spark, source, schema, max_files_per_trigger)
    return await_run(start_available_now(rows.writeStream.foreachBatch(store), checkpoint))


def latency_so_far(spark: SparkSession, sink: str) -> DataFrame:
    """Median and 99th percentile delay per arm over all batches stored until now; can be read at any time."""
    merged = read_batches(spark, sink).groupBy("arm").agg(
        F.sum("canaries").alias("canaries"), F.sum("dropped").alias("dropped"),
        F.kll_merge_agg_bigint(F.when(F.col("canaries") > 0, F.col("delays"))).alias("delays"))

    def percentile(share: float):
        return F.when(F.col("canaries") > 0, F.kll_sketch_get_quantile_bigint("delays", F.lit(share)))

    return merged.select("arm", "canaries", "dropped", percentile(0.5).alias("p50_ms"), percentile(0.99).alias("p99_ms"))
