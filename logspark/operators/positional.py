"""Running computations over lines in file order that never put a whole file into one task.

Lines are cut into fixed chunks of consecutive positions. Each chunk runs its own window; a tiny
per-chunk summary (one row per chunk) carries the state of all earlier chunks of the same file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_LINES = 1 << 16


def running_max_before(df: DataFrame, file_col: str, pos_col: str, value_col: str, out_col: str,
                       chunk: int = CHUNK_LINES) -> DataFrame:
    """``out_col`` = max of ``value_col`` over earlier positions of the same file (null if none)."""
    c = F.floor(F.col(pos_col) / chunk).alias("_chunk")
    d = df.withColumn("_chunk", c)
    w_in = (Window.partitionBy(file_col, "_chunk").orderBy(pos_col)
            .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_local", F.max(value_col).over(w_in))
    per_chunk = d.groupBy(file_col, "_chunk").agg(F.max(value_col).alias("_cmax"))
    w_prev = (Window.partitionBy(file_col).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_chunk.withColumn("_carry", F.max("_cmax").over(w_prev)).drop("_cmax")
    d = d.join(carry, [file_col, "_chunk"], "left")
    return d.withColumn(out_col, F.greatest(F.col("_local"), F.col("_carry"))) \
            .drop("_chunk", "_local", "_carry")


def last_marker_at_or_before(df: DataFrame, file_col: str, pos_col: str, is_marker: Column,
                             out_col: str, chunk: int = CHUNK_LINES) -> DataFrame:
    """``out_col`` = position of the latest marker line at or before each line in the same file."""
    d = df.withColumn("_mark", F.when(is_marker, F.col(pos_col)))
    d = d.withColumn("_chunk", F.floor(F.col(pos_col) / chunk))
    w_in = (Window.partitionBy(file_col, "_chunk").orderBy(pos_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_local", F.max("_mark").over(w_in))
    per_chunk = d.groupBy(file_col, "_chunk").agg(F.max("_mark").alias("_cmax"))
    w_prev = (Window.partitionBy(file_col).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_chunk.withColumn("_carry", F.max("_cmax").over(w_prev)).drop("_cmax")
    d = d.join(carry, [file_col, "_chunk"], "left")
    return d.withColumn(out_col, F.coalesce(F.col("_local"), F.col("_carry"))) \
            .drop("_mark", "_chunk", "_local", "_carry")
