"""Loads that keep every row: raw event files, topic events that are created once, and a day-by-day
event store whose incomplete days are loaded again."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import storage
from ..functions import jsonx as J
from ..functions.once import with_computed
from ..session import run_path
from ..sources.contract import CONTRACT_KEYS, INT_KEYS, col_name, contract_stream, parse_time, with_checks
from ..sources.events import FLAT_COLUMNS, log_events
from .tables import write_event_table

EVENT_JSON = """timestamp timestamp, cluster string, namespace string, app string, pod string, container string,
    host struct<name: string>, level string, trace_id string, span_id string,
    http struct<method: string, path: string, status: int>, duration_ms int, attributes map<string, string>,
    status string, body string"""


# ---- raw event files ------------------------------------------------------------------------

def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of event files with their ``file`` and the ``event`` they hold, null unless the line is exactly
    one JSON object whose fields have the types of ``EVENT_JSON``."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    parsed = F.from_json("line", f"{EVENT_JSON}, unparsed string", {"columnNameOfCorruptRecord": "unparsed"})
    whole = F.col("strict") & F.col("parsed.unparsed").isNull()
    return with_computed(lines, parsed=parsed, strict=J.is_strict_object(F.col("line"))).select(
        "file", "line", F.when(whole, F.col("parsed").dropFields("unparsed")).alias("event"))


def load_event_files(spark: SparkSession, source: str, table: str, kept: str) -> DataFrame:
    """Load event files into the flat event table at ``table``; lines that hold no event go unchanged, with
    the name of their file, to ``kept``. Rows of both together are the lines read.

    Parsed lines are stored first, as writing in order reads its input twice."""
    work = run_path(spark, "event_lines")
    whole = F.col("event").isNotNull()
    read_event_lines(spark, source).select("event", *[F.when(~whole, F.col(c)).alias(c) for c in ("file", "line")]).write.parquet(work)
    lines = spark.read.parquet(work)
    lines.filter(F.col("event").isNull()).select("file", "line").write.parquet(kept)
    write_event_table(lines.filter(F.col("event").isNotNull()).select("event.*"), table)
    return spark.read.parquet(table).select(*[c for c in FLAT_COLUMNS if c != "day"])


# ---- topic events, created once -------------------------------------------------------------

def contract_fields() -> list[Column]:
    """The payload's fields as columns: time as a timestamp, the status as a number, all else as written."""
    def field(key: str) -> Column:
        text = J.get_string(F.col("obj"), key)
        if key == "time":
            return parse_time(text)
        return text.try_cast("bigint") if key in INT_KEYS else text
    return [field(key).alias(col_name(key)) for key in CONTRACT_KEYS]


def add_new_events(events: DataFrame, store: str) -> None:
    """Append the first delivery of every uuid that ``store`` doesn't hold yet; stored events never change.

    Loading the same records again adds nothing, so a load that failed can simply be repeated."""
    spark = events.sparkSession
    if storage.exists(spark, store):
        events = events.join(spark.read.parquet(store).select("uuid"), "uuid", "left_anti")
    fields = [col_name(key) for key in CONTRACT_KEYS]
    delivery = F.struct("delivered_at", "topic_partition", "record_offset", F.struct(*fields).alias("event"))
    events.groupBy("uuid").agg(F.min(delivery).alias("first")).select("first.event.*").write.mode("append").parquet(store)


def load_contract_events(records: DataFrame, store: str, work: str) -> DataFrame:
    """Load topic records into the event store and return the store.

    Records are checked once and written to ``work``/checked; those that break the contract, re-reads
    included, go to ``work``/quarantine with partition, offset, payload and reason."""
    spark = records.sparkSession
    place = ["delivered_at", "topic_partition", "record_offset"]
    reason = F.when(F.col("valid_payload") & (F.col("uuid") == ""), "empty_uuid").otherwise(F.col("reason"))
    checked = with_checks(records).select(*place, "payload", reason.alias("reason"), F.struct(*contract_fields()).alias("event"))
    checked.write.parquet(f"{work}/checked")
    checked = spark.read.parquet(f"{work}/checked")
    checked.filter(F.col("reason") != "ok").select(*place, "payload", "reason").write.parquet(f"{work}/quarantine")
    add_new_events(checked.filter(F.col("reason") == "ok").select(*place, "event.*"), store)
    return spark.read.parquet(store)


def contract_event_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The event store after loading the whole topic, by default into an empty store."""
    work = run_path(spark, "contract_event_load")
    return load_contract_events(contract_stream(spark, root), store or f"{work}/store", work)


# ---- a store of whole days ------------------------------------------------------------------

def day_versions(spark: SparkSession, store: str) -> DataFrame:
    """The latest load of each stored day, its number of rows and the folder that holds it."""
    latest = F.max(F.struct("load", "folder", "rows")).alias("v")
    return (spark.read.parquet(f"{store}/days").groupBy("day").agg(latest).select("day", "v.load", "v.folder", "v.rows")
            .filter(F.col("folder").isNotNull()))


def write_days(events: DataFrame, store: str, drop_before: datetime.date | None = None) -> None:
    """Write every day of ``events`` as a new version of that day, and drop the stored days before ``drop_before``.

    Each load has a folder of its own. The list of days is written last, so a load that fails part-way is
    never seen, and files of other days and older versions stay untouched. A dropped day leaves the list alone:
    whoever read the list before still finds all files."""
    spark = events.sparkSession
    stored = day_versions(spark, store) if storage.exists(spark, f"{store}/days") else None
    last = spark.read.parquet(f"{store}/days").agg(F.max("load")).first()[0] if stored else None
    load = (last or 0) + 1
    folder = f"load={load}-{uuid.uuid4().hex}"
    dated = events.withColumn("day", F.to_date("timestamp"))
    storage.write_partitioned(dated, f"{store}/events/{folder}", "day", ["timestamp", "span_id"])
    days = spark.read.schema(dated.schema).parquet(f"{store}/events/{folder}").groupBy("day").agg(F.count("*").alias("rows"))
    listed = days.select("day", F.lit(load).alias("load"), F.lit(folder).alias("folder"), "rows")
    if stored and drop_before:
        listed = listed.unionByName(_dropped(stored.join(days, "day", "left_anti"), drop_before, load))
    listed.coalesce(1).write.mode("append").parquet(f"{store}/days")


def _dropped(stored: DataFrame, before: datetime.date, load: int) -> DataFrame:
    """Entries without a folder for the stored days before a date."""
    return stored.filter(F.col("day") < F.lit(before)).select(
        "day", F.lit(load).alias("load"), F.lit(None).cast("string").alias("folder"), "rows")


def drop_days(spark: SparkSession, store: str, before: datetime.date) -> None:
    """Take the days before a date out of the store. Only the list of days is written."""
    stored = day_versions(spark, store)
    load = (spark.read.parquet(f"{store}/days").agg(F.max("load")).first()[0] or 0) + 1
    _dropped(stored, before, load).coalesce(1).write.mode("append").parquet(f"{store}/days")


def retention_drop_days(spark: SparkSession, root: str, cutoff: str = "2026-09-04", store: str | None = None) -> DataFrame:
    """Drop all days before ``cutoff`` from the day store at ``store`` and count what remains per day. Without a store
    one is written from the event table first."""
    if store is None:
        store = run_path(spark, "retention")
        write_days(log_events(spark, root), store)
    drop_days(spark, store, datetime.date.fromisoformat(cutoff))
    return day_versions(spark, store).select("day", "rows")


def unlisted_folders(spark: SparkSession, store: str, older_than: datetime.timedelta) -> list[str]:
    """Folders of days that the list no longer names and whose files are older than ``older_than``. Remove them once no
    reader can still be using them; this library leaves that to you."""
    named = {f"{v.folder}/day={v.day}" for v in day_versions(spark, store).collect()}
    before = (datetime.datetime.now() - older_than).timestamp() * 1000
    newest: dict[str, int] = {}
    for file in storage.table_files(spark, f"{store}/events"):
        folder = file.path.rpartition("/")[0]
        newest[folder] = max(newest.get(folder, 0), file.changed)
    return sorted(f for f, changed in newest.items() if changed < before and "/".join(f.split("/")[-2:]) not in named)


def read_days(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """All events of the store, each day from its latest load. Only the list of days is collected."""
    folders = [f"{store}/events/{v.folder}/day={v.day}" for v in day_versions(spark, store).collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def finish_load(events: DataFrame, store: str) -> DataFrame:
    """Load again the days whose stored row count differs from that of ``events``; report every day.

    Days that agree are kept as they are, so a second run keeps them all."""
    spark = events.sparkSession

    def per_day(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.to_date("timestamp").alias("day")).agg(F.count("*").alias(name))

    report = run_path(spark, "finish_load")
    found = F.coalesce("found", F.lit(0).cast("bigint"))
    action = F.when(F.col("found") == F.col("expected"), "kept").otherwise("reloaded")
    before = per_day(events, "expected").join(per_day(read_days(spark, store, events.schema), "found"), "day", "left") \
        .select("day", "expected", found.alias("found")).withColumn("action", action)
    before.write.parquet(report)
    before = spark.read.parquet(report)
    stale = [row.day for row in before.filter("action = 'reloaded'").select("day").collect()]
    if stale:
        write_days(events.filter(F.to_date("timestamp").isin(stale)), store)
    return before.join(per_day(read_days(spark, store, events.schema), "stored"), "day", "left")


def load_history(spark: SparkSession, store: str) -> DataFrame:
    """What each load of a store of single days did: its day, the rows it ``added`` and ``dropped``, and the rows and the
    oldest day ``stored`` after it."""
    changes = spark.read.parquet(f"{store}/days")
    stored = changes.filter(F.col("folder").isNotNull())
    ended = changes.groupBy("day", F.col("load").alias("until")).agg(F.first("day").alias("ended_day"))
    lives = (stored.join(ended, (ended["day"] == stored["day"]) & (F.col("until") > F.col("load")), "left")
             .groupBy(stored["day"], "load", "rows").agg(F.min("until").alias("until")))
    loads = stored.select(F.col("day").alias("loaded"), F.col("load").alias("number"), F.col("rows").alias("added"))
    alive = (F.col("load") <= F.col("number")) & F.coalesce(F.col("until") > F.col("number"), F.lit(True))
    dropped = changes.filter(F.col("folder").isNull()).groupBy(F.col("load").alias("number")).agg(F.sum("rows").alias("dropped"))
    return (loads.join(lives, alive).groupBy("loaded", "number", "added").agg(F.sum("rows").alias("stored"), F.min("day").alias("oldest"))
            .join(dropped, "number", "left").select(F.col("loaded").alias("day"), "added", F.coalesce("dropped", F.lit(0)).alias("dropped"), "stored", "oldest"))


def load_day(events: DataFrame, day: datetime.date, store: str, keep_days: int) -> None:
    """Add one day to a store and drop the days that are ``keep_days`` or more days older. Nothing happens if the store
    already holds that day with as many rows."""
    spark = events.sparkSession
    start = F.lit(day).cast("timestamp")
    rows = events.filter((F.col("timestamp") >= start) & (F.col("timestamp") < start + F.expr("INTERVAL 1 DAY")))
    if storage.exists(spark, f"{store}/days"):
        stored = day_versions(spark, store).filter(F.col("day") == F.lit(day)).first()
        if stored and stored["rows"] == rows.count():
            return
    write_days(rows, store, day - datetime.timedelta(days=keep_days - 1))


def rolling_retention(spark: SparkSession, root: str, keep_days: int = 3, store: str | None = None) -> DataFrame:
    """Load the event table day by day into a store that keeps ``keep_days`` days, and report each load."""
    events = log_events(spark, root)
    store = store or run_path(spark, "rolling_retention")
    days = events.select(F.to_date("timestamp").alias("day")).distinct().orderBy("day").collect()
    for row in days:
        load_day(events, row.day, store, keep_days)
    return load_history(spark, store)


RETENTION_DROP_DAYS_SQL = """
select cast(timestamp as date) as day, count(*) as rows from log_events
where cast(timestamp as date) >= date '2026-09-04' group by 1
"""
