"""Gateway log sources: access JSON lines, multi-line backend records and proxy debug lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsonx as J
from ..operators.positional import last_marker_at_or_before
from .tables import read_table

LINES = "gateway_lines"
ISO_TS = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z"


def gateway_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LINES)


def of_kind(lines: DataFrame, suffix: str) -> DataFrame:
    return lines.filter(F.col("source_file").endswith(suffix))


def iso_or_slash_ts(text: Column) -> Column:
    """ISO UTC with optional fraction and Z, else ``yyyy/MM/dd HH:mm:ss`` UTC, else null."""
    iso = F.when(text.rlike(ISO_TS + "$"),
                 F.try_to_timestamp(F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")))
    slash = F.when(text.rlike("^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                   F.try_to_timestamp(text, F.lit("yyyy/MM/dd HH:mm:ss")))
    return F.coalesce(iso, slash)


def level_from_status(status: Column) -> Column:
    return F.when(status >= 500, "ERROR").when(status >= 400, "WARN").otherwise("INFO")


def access_records(lines: DataFrame) -> DataFrame:
    """Access lines with ``obj`` (the JSON object or null) and typed request fields."""
    d = of_kind(lines, "-access.log").withColumn("obj", J.strict_object(F.col("line")))
    o = F.col("obj")
    status = F.coalesce(J.get_int_lenient(o, "response_code", "int"), F.lit(0))
    return d.select(
        "source_file", "line_no", "line", o.isNotNull().alias("valid"), o.alias("obj"),
        iso_or_slash_ts(J.get_string(o, "timestamp")).alias("timestamp"),
        F.coalesce(J.get_string(o, "method"), F.lit("")).alias("method"),
        F.coalesce(J.get_string(o, "path"), F.lit("")).alias("path"),
        status.alias("status"),
        F.coalesce(J.get_int_lenient(o, "duration_us", "bigint"), F.lit(0)).cast("long").alias("duration_us"),
        F.coalesce(J.get_string(o, "request_id"), F.lit("")).alias("request_id"),
        level_from_status(status).alias("level"),
        J.get_string(o, "error").alias("error"),
        J.get_string(o, "response_body").alias("response_body"))


BACKEND_RECORD = "(?s)^(\\S+) ([^/\\s]+)/(\\S+) (\\S+) (\\S+) (.*)$"


def backend_records(lines: DataFrame) -> DataFrame:
    """Join physical backend lines into records; a record starts at each ISO-timestamped line.

    The owning start of every line is found with a chunked running max over line positions, so a
    long file never becomes one window partition. Records are then grouped by (file, start).
    """
    d = of_kind(lines, "-backend.log").select("source_file", "line_no", "line")
    is_start = F.col("line").rlike(ISO_TS + " ")
    d = last_marker_at_or_before(d, "source_file", "line_no", is_start, "first_line_no")
    d = d.filter(F.col("first_line_no").isNotNull())
    rec = d.groupBy("source_file", "first_line_no").agg(
        F.count("*").alias("n_lines"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_ls"))
    text = F.array_join(F.transform("_ls", lambda x: x["line"]), "\n")
    return rec.select("source_file", "first_line_no", "n_lines", text.alias("text"))


def lines_before_records(lines: DataFrame) -> DataFrame:
    """Backend lines that stand before the first record of their file and so belong to none."""
    d = of_kind(lines, "-backend.log").select("source_file", "line_no", "line")
    first = d.filter(F.col("line").rlike(ISO_TS + " ")).groupBy("source_file").agg(F.min("line_no").alias("first"))
    return d.join(first, "source_file", "left").filter(F.col("first").isNull() | (F.col("line_no") < F.col("first"))).drop("first")


def parse_backend(records: DataFrame) -> DataFrame:
    t = F.col("text")
    ok = t.rlike(BACKEND_RECORD)

    def g(i: int) -> Column:
        return F.when(ok, F.regexp_extract(t, BACKEND_RECORD, i))

    ts = F.when(ok & g(1).rlike(ISO_TS + "$"),
                F.try_to_timestamp(F.regexp_replace(F.regexp_replace(g(1), "T", " "), "Z$", "")))
    return records.select("source_file", "first_line_no", "n_lines", "text", ts.alias("timestamp"),
                          g(2).alias("host_name"), g(3).alias("host_ip"), g(4).alias("level"),
                          g(5).alias("component"), g(6).alias("message"))


PROXY_LINE = ("^\\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\\.[0-9]+)?)\\]"
              "\\[([0-9]+)\\]\\[([^\\]]*)\\]\\[([^\\]]*)\\] ?(.*)$")


def parse_proxy(lines: DataFrame) -> DataFrame:
    d = of_kind(lines, "-proxy.log")
    line = F.col("line")
    ok = F.coalesce(line.rlike(PROXY_LINE), F.lit(False))

    def g(i: int) -> Column:
        return F.regexp_extract(line, PROXY_LINE, i)

    return d.select(
        "source_file", "line_no",
        F.when(ok, F.try_to_timestamp(g(1))).alias("timestamp"),
        F.when(ok, g(2).try_cast("int")).alias("pid"),
        F.when(ok, g(3)).otherwise(F.lit("debug")).alias("level"),
        F.when(ok, g(4)).otherwise(F.lit("")).alias("component"),
        F.when(ok, g(5)).otherwise(line).alias("message"),
        ok.alias("matched"))
