"""What a log store needs: offered load against what arrived, bytes per layout, and nodes, disk and cost
per engine from measured cluster trials and query times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..session import run_path
from ..sources.contract import accepted_events
from ..sources.events import log_events
from ..sources.tables import read_table
from .index import token_postings

CORES_PER_NODE = 16


def reconcile_segments(events: DataFrame, segments: DataFrame) -> DataFrame:
    """Events (topic_partition, time) counted per schedule segment, beside the scheduled number.

    The scheduled number is the integral of the offered rate: a linear segment goes evenly from
    ``rps_min`` to ``rps_max``, a spike holds ``rps_max``. Segments without events count 0; events
    outside every segment count nowhere. Both sides meet by partition and hour, so the join has an
    equality and a long segment is not one group.
    """
    hour = F.date_trunc("hour", "time")
    hours = F.sequence(F.date_trunc("hour", "starts_at"), F.date_trunc("hour", "ends_at"), F.expr("INTERVAL 1 HOUR"))
    spans = segments.select("segment_id", "topic_partition", "starts_at", "ends_at", F.explode(hours).alias("hour"))
    inside = (F.col("time") >= F.col("starts_at")) & (F.col("time") < F.col("ends_at"))
    counts = (events.select("topic_partition", "time", hour.alias("hour")).join(spans, ["topic_partition", "hour"])
              .filter(inside).groupBy("segment_id").agg(F.count("*").alias("accepted")))
    seconds = (F.unix_micros("ends_at") - F.unix_micros("starts_at")) / F.lit(1e6)
    rate = F.when(F.col("kind") == "spike", F.col("rps_max")).otherwise((F.col("rps_min") + F.col("rps_max")) / 2)
    accepted = F.coalesce("accepted", F.lit(0).cast("bigint"))
    return (segments.join(counts, "segment_id", "left")
            .select("segment_id", "topic_partition", "name", "kind", "starts_at", "ends_at",
                    (rate * seconds).alias("scheduled_events"), accepted.alias("accepted_events"))
            .withColumn("accepted_share", F.try_divide("accepted_events", "scheduled_events")))


def segment_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Accepted events of the message topic per load segment against the load schedule."""
    return reconcile_segments(accepted_events(spark, root), read_table(spark, root, "load_segments"))


def cluster_needs(trials: DataFrame) -> DataFrame:
    """Per engine and tier: MB/s that one node takes in, CPU seconds and disk bytes per raw byte measured.

    Trials that lost acknowledged lines don't show what a cluster can hold and are left out."""
    sound = trials.filter(F.col("lines_lost") == 0)

    def per_gb(measured: str) -> Column:
        return F.try_divide(F.sum(measured), F.sum(F.when(F.col(measured).isNotNull(), F.col("raw_bytes"))))

    return sound.groupBy("engine", "tier").agg(
        F.percentile(F.col("knee_mb_s") / F.col("nodes"), 0.5).alias("node_mb_s"),
        (per_gb("cpu_seconds") * 1e9).alias("cpu_s_per_gb"), per_gb("disk_bytes").alias("disk_per_raw"))


def ha_multiplier(spark: SparkSession, root: str) -> DataFrame:
    """Nodes for the same ingest rate with a copy that survives the loss of a node, against a single copy."""
    needs = cluster_needs(read_table(spark, root, "cluster_trials"))

    def rate(tier: str) -> Column:
        return F.max(F.when(F.col("tier") == tier, F.col("node_mb_s")))

    return (needs.groupBy("engine").agg(rate("T1").alias("single_node_mb_s"), rate("T2").alias("replicated_node_mb_s"))
            .withColumn("node_ratio", F.try_divide("single_node_mb_s", "replicated_node_mb_s")))


def capacity_sizing(spark: SparkSession, root: str, daily_gb: float = 1000.0, retention_days: int = 30,
                    queries_per_second: float = 5.0, busy_share: float = 0.7) -> DataFrame:
    """Cores, nodes and disk per engine and tier for a daily volume, its retention and a query load.

    Cores cover ingest and queries at ``busy_share`` of their time; nodes cover both the cores and the
    ingest rate."""
    query = read_table(spark, root, "query_probes").groupBy("engine").agg(F.avg("cpu_seconds").alias("cpu_s_per_query"))
    cores = (F.col("cpu_s_per_gb") * daily_gb / 86_400 + F.col("cpu_s_per_query") * queries_per_second) / busy_share
    nodes = F.greatest(F.ceil(F.col("cores") / CORES_PER_NODE), F.ceil(F.lit(daily_gb * 1000 / 86_400) / F.col("node_mb_s")))
    return (cluster_needs(read_table(spark, root, "cluster_trials")).join(query, "engine", "left")
            .withColumn("cores", cores)
            .select("engine", "tier", "cores", nodes.alias("nodes"),
                    (F.col("disk_per_raw") * daily_gb * retention_days).alias("disk_gb")))


def tier_crossover(spark: SparkSession, root: str, targets_ms: tuple = (200, 1000, 5000, 20_000),
                   bands_days: tuple = (0, 1, 7, 30), within: float = 0.95) -> DataFrame:
    """The cheapest engine per band of data age and latency target, with its price per raw GB and day.

    An engine meets a target if a share ``within`` of its queries of that band finished in time; a query
    that never finished did not. A band that no engine can serve has a null engine."""
    age = F.lit(bands_days[0])
    for start in bands_days[1:]:
        age = F.when(F.col("data_age_days") >= start, F.lit(start)).otherwise(age)
    in_time = [F.count_if(F.col("latency_ms") <= t).alias(str(t)) for t in targets_ms]
    shares = (read_table(spark, root, "query_probes").groupBy("engine", age.alias("from_days"))
              .agg(F.count("*").alias("queries"), *in_time)
              .unpivot(["engine", "from_days", "queries"], [str(t) for t in targets_ms], "target_ms", "in_time"))
    disk = cluster_needs(read_table(spark, root, "cluster_trials")).filter(F.col("tier") == "T1").select("engine", "disk_per_raw")
    cost = shares.join(disk, "engine").join(read_table(spark, root, "store_prices"), "engine").withColumn(
        "gb_day_cost", F.col("disk_per_raw") * F.col("gb_day_price"))
    able = F.when(F.col("in_time") >= within * F.col("queries"), F.struct("gb_day_cost", "engine"))
    return (cost.groupBy("from_days", F.col("target_ms").cast("int").alias("target_ms")).agg(F.min(able).alias("best"))
            .select("from_days", "target_ms", "best.engine", "best.gb_day_cost"))


def storage_bytes_per_gb(spark: SparkSession, root: str) -> DataFrame:
    """Stored bytes per GB of raw JSON events: the body and the other columns of the event table, the rest of its
    files (their footers and filters), and the token posting table."""
    events = log_events(spark, root)
    table, index = run_path(spark, "layout_table"), run_path(spark, "layout_index")
    events.write.parquet(table)
    token_postings(events.select("timestamp", "span_id", "body")).write.parquet(index)
    columns = {row["column"]: row["bytes"] for row in storage.column_sizes(spark, table).collect()}
    total, indexed = (sum(file.size for file in storage.table_files(spark, path)) for path in (table, index))
    body = columns.pop("body", 0)
    sizes = {"body": body, "columns": sum(columns.values()), "remainder": total - body - sum(columns.values()), "index": indexed}
    raw = events.agg(F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("raw_bytes"))
    parts = F.explode(F.array(*[F.struct(F.lit(k).alias("part"), F.lit(v).cast("bigint").alias("stored_bytes")) for k, v in sizes.items()]))
    return raw.select("raw_bytes", parts.alias("p")).select(
        "p.part", "p.stored_bytes", (F.col("p.stored_bytes") * 1e9 / F.col("raw_bytes")).alias("bytes_per_raw_gb"))
