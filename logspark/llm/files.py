"""Files that tasks write and read themselves, in a folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local or mounted folders, hdfs, s3, gs) and the path in it."""
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> str:
    """A name for the running task's file. Each attempt gets its own name, so an attempt that failed or
    was repeated never mixes with the one that counts: only that one's rows name its file."""
    system, inner = file_system(folder)
    system.create_dir(inner, recursive=True)
    return f"{folder.rstrip('/')}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"


def one_task_per_row(manifest: DataFrame, order: str) -> DataFrame:
    """Spread the rows of a small list of files over as many tasks."""
    return manifest.repartitionByRange(max(1, manifest.count()), order)
