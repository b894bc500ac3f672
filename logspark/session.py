"""Session helpers: a session configured for log analytics and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "logspark",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with UTC time, AQE and Arrow enabled."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables that cut lineage, posting tables and streaming checkpoints live under it so that every
    executor sees them and they survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return conf.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Stable location of a named output table (re-running a job replaces it)."""
    return f"{shared_root(spark)}/logspark/tables/{name}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh location for one run of a job (streaming checkpoints, sinks, quarantine)."""
    return f"{shared_root(spark)}/logspark/runs/{name}/{uuid.uuid4().hex}"
