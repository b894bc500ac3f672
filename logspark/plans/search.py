"""Search counts over the event body: tokens, phrases, substrings, regular expressions, globs.

Each job reads only ``timestamp`` and ``body`` (plus ``app`` where filtered), so the Parquet scan
prunes every other column and the time window is pushed to the scan as a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..operators.timebuckets import in_window
from ..sources.events import log_events


def _hits(df: DataFrame, pred) -> DataFrame:
    return df.agg(F.count_if(F.coalesce(pred, F.lit(False))).cast("long").alias("hits"))


def token_search_count(spark: SparkSession, root: str, query: str = "qvkpa qvkpb",
                       t0=None, t1=None) -> DataFrame:
    """Rows whose body holds every token of ``query`` (any order, any distance)."""
    pred = T.has_all_tokens(F.col("body"), query)
    df = log_events(spark, root).select("timestamp", "body").filter(in_window(F.col("timestamp"), t0, t1))
    return _hits(df, pred)


def token_search_prefiltered(spark: SparkSession, root: str, app: str = "checkout-api",
                             token: str = "qvkhot", t0=None, t1=None) -> DataFrame:
    """Typed equality on ``app`` first (pushed to the scan), then the token test."""
    pred = T.has_token(F.col("body"), token)
    df = (log_events(spark, root).select("timestamp", "app", "body")
          .filter((F.col("app") == app) & in_window(F.col("timestamp"), t0, t1)))
    return _hits(df, pred)


def token_negation_count(spark: SparkSession, root: str, query: str = "connection refused",
                         excluded: str = "retrying", t0=None, t1=None) -> DataFrame:
    pred = T.has_all_tokens(F.col("body"), query) & ~T.has_token(F.col("body"), excluded)
    df = log_events(spark, root).select("timestamp", "body").filter(in_window(F.col("timestamp"), t0, t1))
    return _hits(df, pred)


def phrase_substring_count(spark: SparkSession, root: str, phrase: str = "connection refused",
                           t0=None, t1=None) -> DataFrame:
    df = log_events(spark, root).select("timestamp", "body").filter(in_window(F.col("timestamp"), t0, t1))
    return _hits(df, T.has_substring(F.col("body"), phrase))


def phrase_token_count(spark: SparkSession, root: str, phrase: str = "connection refused",
                       t0=None, t1=None) -> DataFrame:
    df = log_events(spark, root).select("timestamp", "body").filter(in_window(F.col("timestamp"), t0, t1))
    return _hits(df, T.has_phrase_tokens(F.col("body"), phrase))


def substring_search_count(spark: SparkSession, root: str, needle: str = "ction refus",
                           t0=None, t1=None) -> DataFrame:
    df = log_events(spark, root).select("timestamp", "body").filter(in_window(F.col("timestamp"), t0, t1))
    return _hits(df, T.has_substring(F.col("body"), needle))


def regex_search_count(spark: SparkSession, root: str,
                       pattern: str = "timeout waiting for lock [0-9a-f]+ after [0-9]+ ms",
                       t0=None, t1=None) -> DataFrame:
    df = log_events(spark, root).select("timestamp", "body").filter(in_window(F.col("timestamp"), t0, t1))
    return _hits(df, T.matches_regex(F.col("body"), pattern))


def wildcard_search_count(spark: SparkSession, root: str, glob: str = "*Exception in *-api:*",
                          t0=None, t1=None) -> DataFrame:
    df = log_events(spark, root).select("timestamp", "body").filter(in_window(F.col("timestamp"), t0, t1))
    return _hits(df, T.matches_glob(F.col("body"), glob))


def token_count_by_app(spark: SparkSession, root: str, token: str = "qvkhot") -> DataFrame:
    pred = T.has_token(F.col("body"), token)
    return (log_events(spark, root).select("app", "body").filter(pred)
            .groupBy("app").agg(F.count("*").alias("hits")))


def token_duration_p95(spark: SparkSession, root: str, token: str = "qvkhot",
                       t0=None, t1=None) -> DataFrame:
    """Exact linear-interpolated p95; one row, null when nothing matches."""
    pred = T.has_token(F.col("body"), token)
    df = (log_events(spark, root).select("timestamp", "body", "duration_ms")
          .filter(in_window(F.col("timestamp"), t0, t1) & F.col("duration_ms").isNotNull())
          .filter(pred))
    return df.agg(F.count("*").alias("hits"),
                  F.percentile(F.col("duration_ms"), 0.95).cast("double").alias("p95_ms"))


# DuckDB statements stating the same answers over the stored tables.
TOKEN_SEARCH_COUNT_SQL = """
select count(*) as hits from log_events
where list_contains(regexp_extract_all(body, '[0-9A-Za-z]+'), 'qvkpa')
  and list_contains(regexp_extract_all(body, '[0-9A-Za-z]+'), 'qvkpb')
"""
TOKEN_SEARCH_PREFILTERED_SQL = """
select count(*) as hits from log_events
where app = 'checkout-api' and list_contains(regexp_extract_all(body, '[0-9A-Za-z]+'), 'qvkhot')
"""
TOKEN_NEGATION_COUNT_SQL = """
select count(*) as hits from log_events
where list_contains(regexp_extract_all(body, '[0-9A-Za-z]+'), 'connection')
  and list_contains(regexp_extract_all(body, '[0-9A-Za-z]+'), 'refused')
  and not list_contains(regexp_extract_all(body, '[0-9A-Za-z]+'), 'retrying')
"""
PHRASE_SUBSTRING_COUNT_SQL = """
select count(*) as hits from log_events where strpos(body, 'connection refused') > 0
"""
PHRASE_TOKEN_COUNT_SQL = """
select count(*) as hits from log_events
where regexp_matches(body, '(^|[^0-9A-Za-z])connection[^0-9A-Za-z]+refused([^0-9A-Za-z]|$)')
"""
SUBSTRING_SEARCH_COUNT_SQL = """
select count(*) as hits from log_events where strpos(body, 'ction refus') > 0
"""
REGEX_SEARCH_COUNT_SQL = """
select count(*) as hits from log_events
where regexp_matches(body, 'timeout waiting for lock [0-9a-f]+ after [0-9]+ ms')
"""
WILDCARD_SEARCH_COUNT_SQL = """
select count(*) as hits from log_events
where regexp_full_match(body, '(?s).*Exception in .*-api:.*')
"""
TOKEN_COUNT_BY_APP_SQL = """
select app, count(*) as hits from log_events
where list_contains(regexp_extract_all(body, '[0-9A-Za-z]+'), 'qvkhot') group by app
"""
TOKEN_DURATION_P95_SQL = """
select count(*) as hits, quantile_cont(duration_ms, 0.95) as p95_ms from log_events
where duration_ms is not null and list_contains(regexp_extract_all(body, '[0-9A-Za-z]+'), 'qvkhot')
"""
