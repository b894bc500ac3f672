"""Posting tables and searches answered through them.

A posting table says which events hold a token, or a trigram, in their bodies. An event is a span_id and a day; the
events of a day are numbered in blocks. Per block there is one row for each key, with the numbers of the events that hold
it, and one row without a key, with the events themselves: the span_id and the files that hold it. Numbers take one or two
bytes, so the table stays about as large as its events. It is written one folder per day, so a time window prunes
whole folders, and sorted by key, so Parquet statistics prune row groups and pages.

An index grows with its table: before each search, event files that it doesn't cover yet are indexed and
their postings are added. Searches read the candidates' postings, open only the event files that hold a
candidate, and verify each candidate against its body, so the answer equals a full scan row for row.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..functions import text as T
from ..operators.timebuckets import in_window, ts_lit
from ..session import run_path, table_path
from ..sources.events import EVENTS, log_events

GRAM = 3


def token_postings(events: DataFrame, *extra: str) -> DataFrame:
    toks = F.array_distinct(T.ascii_tokens(F.col("body")))
    return (events.select(F.explode(toks).alias("token"), "span_id",
                          F.to_date("timestamp").alias("day"), *extra)
            .filter(F.col("token") != ""))


def _token_keys(bodies: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The ASCII tokens of all bodies, and the position of the body that each comes from."""
    lists = pc.split_pattern_regex(bodies, f"{T.NOT_TOKEN_CHAR}+")
    tokens, rows = lists.flatten(), np.repeat(np.arange(len(bodies)), lists.value_lengths().fill_null(0))
    whole = pc.not_equal(tokens, "")  # a separator at either end leaves an empty text
    return tokens.filter(whole).dictionary_encode(), rows[whole.to_numpy(zero_copy_only=False)]


def _gram_keys(bodies: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Every slice of three code points of all bodies, and the position of the body that each comes from."""
    chars = np.frombuffer("".join(bodies.fill_null("").to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    rows = np.repeat(np.arange(len(bodies)), pc.utf8_length(bodies).fill_null(0))
    inside = rows[:-2] == rows[2:]
    slices = pa.array((chars[:-2] << 42 | chars[1:-1] << 21 | chars[2:])[inside]).dictionary_encode()
    known = slices.dictionary.to_numpy()
    text = np.stack([known >> 42, known >> 21 & 0x1FFFFF, known & 0x1FFFFF], 1).astype(np.uint32).tobytes().decode("utf-32-le")
    grams = pa.array([text[k:k + GRAM] for k in range(0, len(text), GRAM)], pa.string())
    return pa.DictionaryArray.from_arrays(slices.indices, grams), rows[:-2][inside]


KEYS = {"token": _token_keys, "gram": _gram_keys}
# Event bytes per writing task, and what a block holds at most, unless a single event has more: events, whose numbers fit
# 16 bits, and characters. Keys are cut out of a part of the characters at a time.
EVENT_BYTES_PER_TASK = 32 * 2 ** 20
EVENTS_PER_BLOCK = 2 ** 15
CHARS_PER_BLOCK = 2 ** 24
CHARS_PER_PART = 2 ** 21
PARTS_AT_ONCE = 64


def _distinct_postings(parts: list[tuple[pa.DictionaryArray, np.ndarray]]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Keys and event numbers of all parts, each pair once, those of a key together and by number."""
    keys = pa.chunked_array([keys for keys, _ in parts], pa.dictionary(pa.int32(), pa.string())).unify_dictionaries().combine_chunks()
    keys = keys.combine_chunks() if isinstance(keys, pa.ChunkedArray) else keys
    pairs = np.sort(keys.indices.to_numpy().astype(np.int64) << 16 | np.concatenate([numbers for _, numbers in parts]))
    pairs = pairs[np.flatnonzero(np.diff(pairs, prepend=-1))]
    return pa.DictionaryArray.from_arrays(pa.array((pairs >> 16).astype(np.int32)), keys.dictionary), pairs & 0xFFFF


def _posting_blocks(key: str, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (day, span_id, file, body), sorted by day and span_id, to the rows of their blocks."""
    def block_rows(day, block: int, events: list[tuple], parts: list) -> pa.RecordBatch:
        keys, numbers = _distinct_postings(parts)
        codes = keys.indices.to_numpy()
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        lists = pa.ListArray.from_arrays(pa.array([*starts, len(codes)], pa.int32()), pa.array(numbers.astype(np.int16)))
        held = [{"span_id": span_id, "files": sorted(files)} for span_id, files in events]
        n = len(starts)
        columns = [pa.array([day] * (n + 1), pa.date32()), pa.array([block] * (n + 1), pa.int64()),
                   pa.concat_arrays([keys.take(pa.array(starts)).dictionary_decode(), pa.nulls(1, pa.string())]),
                   pa.concat_arrays([lists, pa.nulls(1, lists.type)]),
                   pa.concat_arrays([pa.nulls(n, schema.field("events").type), pa.array([held], schema.field("events").type)])]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def cut(parts: list, bodies: pa.StringArray, numbers: list[int]) -> list:
        keys, rows = KEYS[key](bodies)
        parts = [*parts, _distinct_postings([(keys, np.array(numbers, np.int64)[rows])])]
        return parts if len(parts) < PARTS_AT_ONCE else [_distinct_postings(parts)]  # an event with very many rows

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, last, events, parts, chars = TaskContext.get().partitionId() << 32, None, [], [], 0
        for batch in batches:
            days, spans, files = (batch.column(name).to_pylist() for name in ("day", "span_id", "file"))
            bodies = batch.column("body")
            sizes = pc.utf8_length(bodies).fill_null(0).to_pylist()
            start, waiting, numbers = 0, 0, []
            for row, event in enumerate(zip(days, spans)):
                full = events and event != last and (
                    event[0] != last[0] or len(events) == EVENTS_PER_BLOCK or chars >= CHARS_PER_BLOCK)
                if numbers and (full or waiting >= CHARS_PER_PART):
                    parts = cut(parts, bodies.slice(start, row - start), numbers)
                    start, waiting, numbers = row, 0, []
                if full:
                    yield block_rows(last[0], block, events, parts)
                    block, events, parts, chars = block + 1, [], [], 0
                if not events or event != last:
                    events.append((event[1], set()))
                    last = event
                events[-1][1].add(files[row])
                numbers.append(len(events) - 1)
                waiting, chars = waiting + sizes[row], chars + sizes[row]
            if numbers:
                parts = cut(parts, bodies.slice(start), numbers)
        if events:
            yield block_rows(last[0], block, events, parts)
    return build


def _write_postings(spark: SparkSession, key: str, files: list[storage.TableFile], path: str) -> None:
    """Only the events are shuffled, so that the rows of one event meet in one task; their postings never are."""
    events = spark.read.parquet(*[file.path for file in files]).select(
        F.to_date("timestamp").alias("day"), "span_id", storage.file_name_column().alias("file"), "body")
    tasks = max(spark.sparkContext.defaultParallelism, sum(file.size for file in files) // EVENT_BYTES_PER_TASK)
    rows = events.repartition(tasks, "day", "span_id").sortWithinPartitions("day", "span_id")
    fields = [("day", pa.date32()), ("block", pa.int64()), (key, pa.string()), ("numbers", pa.list_(pa.int16())),
              ("events", pa.list_(pa.struct([("span_id", pa.string()), ("files", pa.list_(pa.string()))])))]
    blocks = rows.mapInArrow(_posting_blocks(key, pa.schema(fields)), f"day date, {_posting_columns(key)}")
    # version 2 files store rising numbers by their differences, unless a dictionary takes them first
    writer = (blocks.sortWithinPartitions("day", key, "block").write.option("parquet.writer.version", "PARQUET_2_0")
              .option("parquet.enable.dictionary#numbers.list.element", "false").option("compression", "zstd"))
    with storage.shuffles_dropped(spark):
        writer.partitionBy("day").parquet(path)


def _posting_columns(key: str) -> str:
    return f"block long, {key} string, numbers array<smallint>, events array<struct<span_id: string, files: array<string>>>"


def _event_files(spark: SparkSession, root: str) -> list[storage.TableFile]:
    return storage.table_files(spark, f"{root.rstrip('/')}/{EVENTS}.parquet")


def postings(spark: SparkSession, root: str, key: str, path: str | None = None) -> DataFrame:
    """The posting table of ``key`` (token or gram), brought up to date with the event files of ``root``.

    ``path``/covered lists the indexed files and the folder of their postings; it is written last, so a build
    that fails is repeated. Postings of files that have changed since only add candidates."""
    path = path or f"{table_path(spark, key)}_index/{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"
    covered = spark.read.parquet(f"{path}/covered").collect() if storage.exists(spark, f"{path}/covered") else []
    known = {(row.name, row.size, row.changed) for row in covered}
    new = [file for file in _event_files(spark, root) if (file.name, file.size, file.changed) not in known]
    folders = {row.folder for row in covered}
    if new:
        folder = f"{path}/postings/build=b{uuid.uuid4().hex}"
        _write_postings(spark, key, new, folder)
        spark.createDataFrame([(*file, folder) for file in new], "name string, path string, size long, changed long, folder string") \
            .coalesce(1).write.mode("append").parquet(f"{path}/covered")
        folders.add(folder)
    reader = spark.read.schema(f"{_posting_columns(key)}, day date, build string").option("basePath", f"{path}/postings")
    return reader.parquet(*sorted(folders))


def posted_events(spark: SparkSession, root: str, key: str, path: str) -> DataFrame:
    """The posting table at ``path``, brought up to date, as one row per distinct (key, span_id, day)."""
    table = postings(spark, root, key, path)
    events = table.filter(F.col(key).isNull()).select("build", "block", F.col("events.span_id").alias("span_ids"))
    lists = table.filter(F.col(key).isNotNull()).select("build", "block", "day", key, "numbers")
    each = lists.join(events, ["build", "block"]).select(key, "day", "span_ids", F.explode("numbers").alias("number"))
    rows = each.select(key, F.get("span_ids", F.col("number")).alias("span_id"), "day")
    # a build holds each event in one block; only later builds can name it again
    return rows.distinct() if len(storage.list_dirs(spark, f"{path}/postings")) > 1 else rows


def token_index_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the token posting table of all events anew, by default in a folder of its own."""
    return posted_events(spark, root, "token", out or run_path(spark, "token_index"))


def ngram_index_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the trigram posting table of all events anew, by default in a folder of its own."""
    return posted_events(spark, root, "gram", out or run_path(spark, "ngram_index"))


def _day_window(day: Column, t0, t1) -> Column:
    pred = F.lit(True)
    if t0 is not None:
        pred = pred & (day >= F.to_date(ts_lit(t0)))
    if t1 is not None:
        pred = pred & (day <= F.to_date(ts_lit(t1)))
    return pred


def candidates(spark: SparkSession, root: str, kind: str, query: str, t0=None, t1=None, index_path: str | None = None) -> DataFrame:
    """(span_id, day, file) of the rows that may match: their posting lists hold every token of the query, or
    every trigram of the substring."""
    if kind == "token":
        key, wanted = "token", set(T.query_tokens(query))
    else:
        key, wanted = "gram", {query[i:i + GRAM] for i in range(len(query) - GRAM + 1)}
    if not wanted:
        raise ValueError(f"nothing to look up for {query!r}")
    table = postings(spark, root, key, index_path).filter(_day_window(F.col("day"), t0, t1))
    lists = table.filter(F.col(key).isin(sorted(wanted))).groupBy("build", "block").agg(F.collect_list("numbers").alias("lists"))
    common = F.reduce("lists", F.get("lists", F.lit(0)), F.array_intersect)
    hits = lists.filter(F.size("lists") == len(wanted)).select("build", "block", F.explode(common).alias("number"))
    events = table.filter(F.col(key).isNull()).select("build", "block", "day", "events")
    found = hits.join(events, ["build", "block"]).select("day", F.get("events", F.col("number")).alias("event"))
    return found.select("event.span_id", "day", F.explode("event.files").alias("file"))


def matches(kind: str, query: str) -> Column:
    found = T.has_all_tokens(F.col("body"), query) if kind == "token" else T.has_substring(F.col("body"), query)
    return F.coalesce(found, F.lit(False))


OUT = ["timestamp", "app", "pod", "span_id", "body"]


def _search(spark: SparkSession, root: str, kind: str, query: str, t0, t1, index_path: str | None) -> DataFrame:
    """Rows of the candidates that match. Only the names of the files to open are collected."""
    found = candidates(spark, root, kind, query, t0, t1, index_path)
    names = {row.file for row in found.select("file").distinct().collect()}
    files = [file.path for file in _event_files(spark, root) if file.name in names]
    events = spark.read.parquet(*files) if files else log_events(spark, root).limit(0)
    rows = events.select(*OUT).filter(in_window(F.col("timestamp"), t0, t1) & matches(kind, query))
    named = found.select(F.col("span_id").alias("found_id"), F.col("day").alias("found_day"))
    same = F.col("span_id").eqNullSafe(F.col("found_id")) & F.to_date("timestamp").eqNullSafe(F.col("found_day"))
    return rows.join(named, same, "left_semi")


def indexed_token_search(spark: SparkSession, root: str, query: str = "qvkpa qvkpb",
                         t0=None, t1=None, index_path: str | None = None) -> DataFrame:
    """Rows whose tokens include every token of the query, found through the token posting table."""
    return _search(spark, root, "token", query, t0, t1, index_path)


def ngram_substring_search(spark: SparkSession, root: str, needle: str = "ction refus",
                           t0=None, t1=None, index_path: str | None = None) -> DataFrame:
    """Rows whose body contains the needle, found through the trigram posting table; shorter needles are scanned for."""
    if len(needle) < GRAM:
        return log_events(spark, root).select(*OUT).filter(in_window(F.col("timestamp"), t0, t1) & matches("substring", needle))
    return _search(spark, root, "substring", needle, t0, t1, index_path)


def _fail_unless(df: DataFrame, ok: Column, message: str) -> DataFrame:
    """Make the job itself fail (on the executors) when ``ok`` is false for any row."""
    return df.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(message))).cast("boolean"))


def scan_and_index_hits(spark: SparkSession, root: str, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Per check (name, kind, query): all rows, rows that match by a scan, and those of them that the posting
    tables name as candidates. Bodies are read once for all checks and don't take part in the join."""
    found = None
    for name, kind, query in checks:
        one = candidates(spark, root, kind, query).select("span_id", "day", F.lit(name).alias("check"))
        found = one if found is None else found.unionByName(one)
    found = found.groupBy("span_id", "day").agg(F.collect_set("check").alias("candidate_of"))
    tests = F.array_compact(F.array(*[F.when(matches(kind, query), F.lit(name)) for name, kind, query in checks]))
    rows = log_events(spark, root).select("span_id", F.to_date("timestamp").alias("day"), tests.alias("match_of"))
    counts = [F.count("*").alias("total")]
    for n, (name, _, _) in enumerate(checks):
        scan, index = F.array_contains("match_of", name), F.coalesce(F.array_contains("candidate_of", name), F.lit(False))
        counts += [F.count_if(scan).alias(f"scan{n}"), F.count_if(scan & index).alias(f"index{n}")]
    each = F.array(*[F.struct(F.lit(name).alias("check"), F.col(f"scan{n}").alias("scan_hits"), F.col(f"index{n}").alias("index_hits"))
                     for n, (name, _, _) in enumerate(checks)])
    return rows.join(found, ["span_id", "day"], "left").agg(*counts).select("total", F.inline(each))


GATE_CHECKS = [("tok_rare", "token", "qvkrare"), ("tok_mid", "token", "qvkmid"),
               ("tok_hot", "token", "qvkhot"), ("pair", "token", "qvkpa qvkpb"),
               ("sub", "substring", "ction refus")]


def semantic_gate(spark: SparkSession, root: str, fail: bool = True) -> DataFrame:
    """Scan answers and posting-table answers for the frozen checks, which must agree."""
    out = scan_and_index_hits(spark, root, GATE_CHECKS).select(
        "check", "scan_hits", "index_hits", (F.col("scan_hits") == F.col("index_hits")).alias("equal"))
    return _fail_unless(out, F.col("equal"), "semantic gate failed: scan and index disagree") if fail else out


PROOF_QUERIES = ["qvkrare", "qvkmid", "qvkhot", "qvkpa qvkpb", "connection refused"]


def index_proof(spark: SparkSession, root: str) -> DataFrame:
    """Share of all rows read as candidates through the token posting table per frozen query."""
    hits = scan_and_index_hits(spark, root, [(query, "token", query) for query in PROOF_QUERIES])
    ratio = F.col("index_hits") / F.col("total")
    return hits.select(F.col("check").alias("query"), "total", F.col("index_hits").alias("candidates"), ratio.alias("ratio"),
                       (ratio <= 0.5).alias("pruned"))


TOKEN_INDEX_BUILD_SQL = """
select distinct token, span_id, cast(timestamp as date) as day
from (select unnest(regexp_extract_all(body, '[0-9A-Za-z]+')) as token, span_id, timestamp from log_events)
"""
NGRAM_INDEX_BUILD_SQL = """
select distinct substr(body, i, 3) as gram, span_id, cast(timestamp as date) as day
from (select body, span_id, timestamp, unnest(range(1, length(body) - 1)) as i from log_events
      where length(body) >= 3)
"""
INDEXED_TOKEN_SEARCH_SQL = """
select timestamp, app, pod, span_id, body from log_events
where list_contains(regexp_extract_all(body, '[0-9A-Za-z]+'), 'qvkpa')
  and list_contains(regexp_extract_all(body, '[0-9A-Za-z]+'), 'qvkpb')
"""
NGRAM_SUBSTRING_SEARCH_SQL = """
select timestamp, app, pod, span_id, body from log_events where strpos(body, 'ction refus') > 0
"""
SEMANTIC_GATE_SQL = """
with e as (select body, regexp_extract_all(body, '[0-9A-Za-z]+') as t from log_events),
c as (select count(*) filter (where list_contains(t, 'qvkrare')) as tok_rare,
             count(*) filter (where list_contains(t, 'qvkmid')) as tok_mid,
             count(*) filter (where list_contains(t, 'qvkhot')) as tok_hot,
             count(*) filter (where list_contains(t, 'qvkpa') and list_contains(t, 'qvkpb')) as pair,
             count(*) filter (where strpos(body, 'ction refus') > 0) as sub from e)
select 'tok_rare' as "check", tok_rare as scan_hits, tok_rare as index_hits, true as equal from c
union all select 'tok_mid', tok_mid, tok_mid, true from c
union all select 'tok_hot', tok_hot, tok_hot, true from c
union all select 'pair', pair, pair, true from c
union all select 'sub', sub, sub, true from c
"""
INDEX_PROOF_SQL = """
with e as (select regexp_extract_all(body, '[0-9A-Za-z]+') as t from log_events),
c as (select count(*) as total,
             count(*) filter (where list_contains(t, 'qvkrare')) as a,
             count(*) filter (where list_contains(t, 'qvkmid')) as b,
             count(*) filter (where list_contains(t, 'qvkhot')) as h,
             count(*) filter (where list_contains(t, 'qvkpa') and list_contains(t, 'qvkpb')) as p,
             count(*) filter (where list_contains(t, 'connection') and list_contains(t, 'refused')) as r from e)
select q as query, total, n as candidates, n / total as ratio, n / total <= 0.5 as pruned
from c, lateral (values ('qvkrare', a), ('qvkmid', b), ('qvkhot', h), ('qvkpa qvkpb', p),
                        ('connection refused', r)) v(q, n)
"""
