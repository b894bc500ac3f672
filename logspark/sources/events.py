"""The application log event table and its flat, typed projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

EVENTS = "log_events"


def log_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EVENTS)


def level_norm(level: Column | None = None) -> Column:
    """``lower(trim(level))``; null stays null."""
    return F.lower(F.trim(F.col("level") if level is None else level))


def is_error(level: Column | None = None) -> Column:
    """Error rows; a null level is not an error."""
    return F.coalesce(level_norm(level) == "error", F.lit(False))


def is_rejected(status: Column | None = None) -> Column:
    return F.coalesce(F.lower(F.trim(F.col("status") if status is None else status)) == "rejected",
                      F.lit(False))


def empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def flatten_events(df: DataFrame) -> DataFrame:
    """Nested event -> 17 flat typed columns plus ``day``; missing strings become '', missing
    integers 0 and a missing attribute map an empty map. Text is not trimmed or re-cased."""
    def s(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))

    def i(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)).cast("int")

    return df.select(
        F.col("timestamp"),
        F.to_date(F.col("timestamp")).alias("day"),
        s(F.col("cluster")).alias("cluster"),
        s(F.col("namespace")).alias("namespace"),
        s(F.col("app")).alias("app"),
        s(F.col("pod")).alias("pod"),
        s(F.col("container")).alias("container"),
        s(F.col("host.name")).alias("host_name"),
        s(F.col("level")).alias("level"),
        s(F.col("trace_id")).alias("trace_id"),
        s(F.col("span_id")).alias("span_id"),
        s(F.col("http.method")).alias("http_method"),
        s(F.col("http.path")).alias("http_path"),
        i(F.col("http.status")).alias("http_status"),
        i(F.col("duration_ms")).alias("duration_ms"),
        F.coalesce(F.col("attributes"), empty_map()).alias("attributes"),
        s(F.col("status")).alias("status"),
        s(F.col("body")).alias("body"),
    )


FLAT_COLUMNS = ["timestamp", "day", "cluster", "namespace", "app", "pod", "container", "host_name",
                "level", "trace_id", "span_id", "http_method", "http_path", "http_status",
                "duration_ms", "attributes", "status", "body"]
