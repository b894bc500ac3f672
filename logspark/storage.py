"""Table writers and the few file-system calls the jobs need (through Hadoop's FileSystem API,
so they work the same on local disk, HDFS or an object store)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (partition folders of a table)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


class TableFile(NamedTuple):
    """A data file of a table. ``name`` is what ``file_name_column`` gives for its rows."""
    name: str
    path: str
    size: int
    changed: int


SCHEME = "^[^:/]+:/+"
#: Compressed input of a task that sorts and writes a part of a table.
BYTES_PER_TASK = 128 * 2 ** 20
FOOTERS_PER_TASK = 200


def table_files(spark: SparkSession, path: str) -> list[TableFile]:
    """Data files below ``path`` with their size and time of change."""
    fs, p = _fs_and_path(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        if not st.getPath().getName().startswith(("_", ".")):
            name = re.sub(SCHEME, "", st.getPath().toUri().toString())
            found.append(TableFile(name, st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return sorted(found)


def file_name_column() -> Column:
    """The ``TableFile.name`` of the file that a row was read from."""
    return F.regexp_replace("_metadata.file_path", SCHEME, "")


def delete_own(spark: SparkSession, path: str) -> bool:
    """Remove a folder this job itself wrote in the same run (partition drop)."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.delete(p, True))


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Writes in this block give up their shuffle files as they end, instead of when the driver collects its garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def new_version(path: str) -> str:
    """A folder for the next version of the table at ``path``; readers see it once it is published."""
    return f"{path}/versions/{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, path: str, version: str) -> None:
    """Make ``version`` the table at ``path``. Earlier versions stay for whoever still reads them."""
    latest = spark.read.parquet(f"{path}/published").agg(F.max("number")).first()[0] if exists(spark, f"{path}/published") else 0
    (spark.createDataFrame([(latest + 1, version.rpartition("/")[2])], "number long, folder string")
     .coalesce(1).write.mode("append").parquet(f"{path}/published"))


def published_version(spark: SparkSession, path: str) -> str:
    """The folder of the version that counts."""
    latest = spark.read.parquet(f"{path}/published").agg(F.max_by("folder", "number")).first()[0]
    return f"{path}/versions/{latest}"


def column_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Stored bytes of each top-level column of a Parquet table, added up from the footers of its files."""
    import pyarrow as pa
    from pyarrow import fs
    from pyarrow import parquet as pq

    files = [(re.sub("^file:/+", "/", file.path),) for file in table_files(spark, path)]

    def read_footers(batches):
        for batch in batches:
            for location in batch.column(0).to_pylist():
                system, name = fs.FileSystem.from_uri(location)
                footer = pq.read_metadata(name, filesystem=system)
                chunks = [footer.row_group(g).column(c) for g in range(footer.num_row_groups) for c in range(footer.num_columns)]
                yield pa.RecordBatch.from_pydict({"column": [c.path_in_schema.partition(".")[0] for c in chunks],
                                                  "bytes": [c.total_compressed_size for c in chunks]})

    listed = spark.createDataFrame(files, "path string").repartition(max(1, len(files) // FOOTERS_PER_TASK))
    return listed.mapInArrow(read_footers, "column string, bytes bigint").groupBy("column").agg(F.sum("bytes").alias("bytes"))


def task_count(df: DataFrame, bytes_per_task: int = BYTES_PER_TASK) -> int:
    """Tasks for writing ``df``, by the size of the files that it comes from."""
    spark, read = df.sparkSession, df.inputFiles()
    names, folders = {re.sub(SCHEME, "", file) for file in read}, {file.rpartition("/")[0] for file in read}
    size = sum(file.size for folder in folders for file in table_files(spark, folder) if file.name in names)
    return max(spark.sparkContext.defaultParallelism, size // bytes_per_task)


def write_partitioned(df: DataFrame, path: str, partition_col: str, sort_cols: list[str],
                      max_records_per_file: int = 5_000_000, n_partitions: int | None = None,
                      options: dict | None = None) -> None:
    """Range-partition on (partition_col, *sort_cols), sort inside each task and write one folder
    per partition value. Files inside a folder are ordered ranges, so min/max statistics of the
    sort columns prune row groups; a hot key is split across tasks by the later sort columns."""
    keys = [partition_col, *sort_cols]
    n = n_partitions or task_count(df)
    out = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    w = out.write.option("maxRecordsPerFile", max_records_per_file)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.partitionBy(partition_col).parquet(path)
