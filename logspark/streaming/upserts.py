"""A table with one row per key that a stream keeps up to date.

Rows lie in buckets by their key. A micro-batch writes a new version of the buckets it touches and then publishes which
version of each bucket counts, so readers see whole batches only and a repeated batch leaves the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import storage
from .common import write_batch

BUCKETS = 32
VERSIONS = "bucket int, version bigint"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], n_buckets: int = BUCKETS):
        """A table at ``path``; ``n_buckets`` must stay the same for all of its life."""
        self.spark, self.path, self.schema, self.keys, self.n_buckets = spark, path, schema, keys, n_buckets
        self.written: dict[int, set[int]] = {}

    def _versions(self, before: int | None = None) -> dict[int, int]:
        """The version of each bucket as of the last published batch, or the last one ``before`` another."""
        batches = [int(name.partition("=")[2]) for name in storage.list_dirs(self.spark, f"{self.path}/published")]
        batches = [b for b in batches if before is None or b < before]
        if not batches:
            return {}
        published = self.spark.read.schema(VERSIONS).parquet(f"{self.path}/published/batch_id={max(batches)}")
        return {row.bucket: row.version for row in published.collect()}

    def _read(self, versions: dict[int, int]) -> DataFrame:
        folders = [f"{self.path}/buckets/batch_id={version}/bucket={bucket}" for bucket, version in versions.items()]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The table as of the last published batch."""
        return self._read(self._versions())

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Replace the rows whose keys are in ``batch`` (once each) and add the others. Only touched buckets are written."""
        bucket, key = F.pmod(F.xxhash64(*self.keys), F.lit(self.n_buckets)).cast("int"), F.struct(*self.keys)
        batch = batch.select(self.schema.names).persist()
        try:
            touched = [row[0] for row in batch.select(bucket).distinct().collect()]
            versions = self._versions(before=batch_id)
            old = self._read({b: v for b, v in versions.items() if b in touched})
            kept = old.withColumn("_key", key).join(batch.select(key.alias("_key")), "_key", "left_anti").drop("_key")
            if touched:
                rows = kept.unionByName(batch).withColumn("bucket", bucket).repartition("bucket")
                rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/buckets/batch_id={batch_id}")
            current = versions | dict.fromkeys(touched, batch_id)
            write_batch(self.spark.createDataFrame(list(current.items()), VERSIONS).coalesce(1), f"{self.path}/published", batch_id)
        finally:
            batch.unpersist()
        self.written[batch_id] = set(touched)
        self._remove_replaced({*versions.items(), *current.items()})

    def _remove_replaced(self, in_use: set[tuple[int, int]]) -> None:
        """Remove bucket versions that this run wrote and that neither of the last two published batches names."""
        for version, buckets in self.written.items():
            for bucket in [b for b in buckets if (b, version) not in in_use]:
                storage.delete_own(self.spark, f"{self.path}/buckets/batch_id={version}/bucket={bucket}")
                buckets.remove(bucket)
