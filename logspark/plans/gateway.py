"""Gateway jobs: access parsing with quarantine, validity, failure reasons, dashboards, records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..operators.ranking import top_k
from ..session import run_path
from ..sources.gateway import access_records, backend_records, gateway_lines, lines_before_records, parse_backend, parse_proxy

ACCESS_COLUMNS = ["source_file", "line_no", "timestamp", "method", "path", "status", "duration_us",
                  "request_id", "level", "body"]


def gateway_access_parse(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Parsed access lines; lines that are not one JSON object go to the quarantine folder."""
    recs = access_records(gateway_lines(spark, root))
    qpath = quarantine or run_path(spark, "gateway_access_quarantine")
    recs.filter(~F.col("valid")).select("source_file", "line_no", "line").write.json(qpath)
    return recs.filter(F.col("valid")).withColumn("body", F.col("line")).select(*ACCESS_COLUMNS)


def access_json_validity(spark: SparkSession, root: str) -> DataFrame:
    recs = access_records(gateway_lines(spark, root))
    bad = ~F.col("valid")
    return recs.groupBy("source_file").agg(
        F.count("*").alias("lines"), F.count_if(bad).alias("invalid"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_invalid_line"))


def _cut_bytes(s: Column, n: int) -> Column:
    """First ``n`` UTF-8 bytes of ``s``, fewer where the cut would lie inside a character."""
    cuts = [F.substring(F.encode(s, "UTF-8"), 1, n - k).cast("string") for k in range(4)]
    return F.when(F.octet_length(s) <= n, s).otherwise(F.coalesce(*map(F.try_validate_utf8, cuts)))


def _trimmed(s: Column) -> Column:
    return F.btrim(s, F.lit(" \t\n\x0b\x0c\r"))


def failure_reason(status: Column, response_body: Column) -> Column:
    """Tagged ``reason:`` first, then fixed status reasons, then the first body line, then defaults."""
    body = F.coalesce(response_body, F.lit(""))
    first_line = _trimmed(F.split_part(_trimmed(body), F.lit("\n"), F.lit(1)))
    first = _cut_bytes(first_line, 180)
    first = F.when(first.startswith("goroutine "), F.lit("")).otherwise(first)
    tagged = F.when(first.startswith("reason: "), _trimmed(F.substring(first, 9, 1 << 20)))
    chain = F.when(tagged.isNotNull(), tagged).when(status == 429, "rate limit exceeded") \
             .when(status == 503, F.when(first != "", first).otherwise(F.lit("upstream unavailable"))) \
             .when(status == 504, "upstream timeout").when(status == 404, "route not found") \
             .when(status == 405, "method not allowed").when(first != "", first) \
             .when(status >= 500, "backend processing failed").otherwise(F.lit("request rejected"))
    return chain


def failure_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    recs = access_records(gateway_lines(spark, root)).filter(F.col("valid"))
    s = F.col("status")
    failed = ((s >= 300) | (s < 200)) & (s != 0)
    return (recs.filter(failed)
            .groupBy(s.alias("status"), failure_reason(s, F.col("response_body")).alias("reason"))
            .agg(F.count("*").alias("requests")))


def transport_reason(error: Column) -> Column:
    return F.when(error.contains("connection refused") | error.contains("no such host"), "envoy unreachable") \
            .when(error.contains("deadline exceeded") | error.contains("timeout"), "request timeout") \
            .otherwise(F.lit("request failed"))


def transport_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    recs = access_records(gateway_lines(spark, root)).filter(F.col("valid"))
    d = recs.filter((F.col("status") == 0) & F.coalesce(F.col("error") != "", F.lit(False)))
    return d.groupBy(transport_reason(F.col("error")).alias("reason")).agg(F.count("*").alias("requests"))


def gateway_level_by_minute(spark: SparkSession, root: str) -> DataFrame:
    recs = access_records(gateway_lines(spark, root)).filter(F.col("valid") & F.col("timestamp").isNotNull())
    return recs.groupBy(F.date_trunc("minute", "timestamp").alias("minute"), "level") \
               .agg(F.count("*").alias("requests"))


def gateway_live_view(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    recs = access_records(gateway_lines(spark, root)).filter(F.col("valid") & F.col("timestamp").isNotNull())
    s = F.col("status")
    failed = recs.filter((s >= 400) | (s == 0))
    order = [F.col("timestamp").desc(), F.col("source_file").asc(), F.col("line_no").asc()]
    return top_k(failed, order, k).select("rank", "timestamp", "status", "source_file", "line_no",
                                          T.preview(F.col("line"), 300).alias("preview"))


def gateway_backend_records(spark: SparkSession, root: str) -> DataFrame:
    return parse_backend(backend_records(gateway_lines(spark, root)))


def gateway_proxy_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_proxy(gateway_lines(spark, root))


LIVE_ROW_COLUMNS = ["timestamp", "source", "host_name", "host_ip", "level", "component", "method", "path",
                    "status", "duration_us", "request_id", "body", "source_file", "first_line_no"]


def live_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One live-row table from the three sources (absent columns defaulted) and the quarantine.

    Quarantine holds access lines that are not one JSON object, backend records that do not parse and
    backend lines before the first record; proxy lines that match no format are kept as debug rows, as the proxy format allows.
    """
    acc = access_records(lines)
    good_acc = acc.filter(F.col("valid") & F.col("timestamp").isNotNull()).select(
        "timestamp", F.lit("access").alias("source"), F.lit("gateway").alias("host_name"),
        F.lit("").alias("host_ip"), "level", F.lit("access").alias("component"), "method", "path", "status",
        "duration_us", "request_id", F.col("line").alias("body"), "source_file",
        F.col("line_no").alias("first_line_no"))
    bad_acc = acc.filter(~F.col("valid") | F.col("timestamp").isNull()).select(
        "source_file", F.col("line_no").alias("first_line_no"), F.col("line").alias("text"),
        F.lit("access line is not one JSON object with a timestamp").alias("reason"))
    back = parse_backend(backend_records(lines))
    good_back = back.filter(F.col("timestamp").isNotNull()).select(
        "timestamp", F.lit("backend").alias("source"), "host_name", "host_ip", F.upper("level").alias("level"),
        "component", F.col("message").alias("body"), "source_file", "first_line_no")
    bad_back = back.filter(F.col("timestamp").isNull()).select(
        "source_file", "first_line_no", "text", F.lit("backend record does not parse").alias("reason"))
    stray = lines_before_records(lines).select(
        "source_file", F.col("line_no").alias("first_line_no"), F.col("line").alias("text"),
        F.lit("backend line before the first record").alias("reason"))
    prox = parse_proxy(lines)
    good_prox = prox.select(
        "timestamp", F.lit("proxy").alias("source"), F.lit("proxy").alias("host_name"), F.lit("").alias("host_ip"),
        F.upper("level").alias("level"), "component", F.col("message").alias("body"), "source_file",
        F.col("line_no").alias("first_line_no"))
    rows = good_acc.unionByName(good_back, allowMissingColumns=True) \
                   .unionByName(good_prox, allowMissingColumns=True) \
                   .fillna({"method": "", "path": "", "request_id": "", "component": "", "host_name": "",
                            "host_ip": ""}) \
                   .fillna(0, subset=["status", "duration_us"])
    return rows.select(*LIVE_ROW_COLUMNS), bad_acc.unionByName(bad_back).unionByName(stray)


def gateway_ingest(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Live-row table of all gateway sources, with unparsable lines written to quarantine."""
    rows, bad = live_rows(gateway_lines(spark, root))
    bad.write.json(quarantine or run_path(spark, "gateway_quarantine"))
    return rows


_ACCESS = """
with a as (select source_file, line_no, line, json(line) as j from gateway_lines
           where source_file like '%-access.log'
             and case when json_valid(line) then json_type(line) = 'OBJECT' else false end),
b as (select *, coalesce(try_cast(trim(j->>'response_code') as integer), 0) as status,
      coalesce(try_strptime(j->>'timestamp', '%Y-%m-%dT%H:%M:%S.%fZ'),
               try_strptime(j->>'timestamp', '%Y-%m-%dT%H:%M:%SZ'),
               try_strptime(j->>'timestamp', '%Y/%m/%d %H:%M:%S')) as ts from a)
"""
ACCESS_JSON_VALIDITY_SQL = """
select source_file, count(*) as lines,
       count(*) filter (where not case when json_valid(line) then json_type(line) = 'OBJECT' else false end) as invalid,
       min(line_no) filter (where not case when json_valid(line) then json_type(line) = 'OBJECT' else false end)
         as first_invalid_line
from gateway_lines where source_file like '%-access.log' group by source_file
"""
GATEWAY_LEVEL_BY_MINUTE_SQL = _ACCESS + """
select date_trunc('minute', ts)::timestamptz as minute,
       case when status >= 500 then 'ERROR' when status >= 400 then 'WARN' else 'INFO' end as level,
       count(*) as requests from b where ts is not null group by all
"""
TRANSPORT_REASON_COUNTS_SQL = _ACCESS + """
select case when strpos(j->>'error', 'connection refused') > 0 or strpos(j->>'error', 'no such host') > 0
            then 'envoy unreachable'
            when strpos(j->>'error', 'deadline exceeded') > 0 or strpos(j->>'error', 'timeout') > 0
            then 'request timeout' else 'request failed' end as reason, count(*) as requests
from b where status = 0 and coalesce(j->>'error', '') <> '' group by 1
"""
