"""Test corpora of several sizes, cut from the event table so that each is contained in the next larger one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rows import row_hash
from ..operators.ordering import number_in_order
from ..session import run_path
from ..sources.events import log_events

#: Sizes in parts of the whole table; the last one is the whole table.
CORPUS_SIZES = (1, 2, 5, 10, 20)


def smallest_corpus(events: DataFrame, sizes: tuple[int, ...] = CORPUS_SIZES) -> DataFrame:
    """Add ``corpus``, the smallest size that holds a row. Of each hour's rows, a corpus takes its share, rounded up.

    Rows are taken in the order of their hashes, so the choice depends on the rows alone, and corpora of tables that
    have rows in common have rows in common."""
    hashed = events.withColumns({"_hour": F.date_trunc("hour", "timestamp"), "_hash_1": row_hash(events), "_hash_2": row_hash(events, 1)})
    placed = number_in_order(hashed, ["_hour"], ["_hash_1", "_hash_2"], "_place")
    hours = events.groupBy(F.date_trunc("hour", "timestamp").alias("_of_hour")).agg(F.count("*").alias("_rows"))
    joined = placed.join(hours, F.col("_hour").eqNullSafe(F.col("_of_hour")))
    holds = [F.when(F.col("_place") <= F.ceil(F.col("_rows") * size / sizes[-1]), size) for size in sizes]
    return joined.withColumn("corpus", F.coalesce(*holds)).select(*events.columns, "corpus")


def read_corpus(spark: SparkSession, path: str, size: int) -> DataFrame:
    """The corpus of one size, with all event columns."""
    return spark.read.parquet(path).filter(F.col("corpus") <= size).drop("corpus")


def nested_corpora(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the corpora, each row once with the smallest corpus that holds it, and return which event went where."""
    path = out or run_path(spark, "nested_corpora")
    smallest_corpus(log_events(spark, root)).write.partitionBy("corpus").parquet(path)
    return spark.read.parquet(path).select("timestamp", "cluster", "app", "pod", "span_id", "corpus")
