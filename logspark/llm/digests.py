"""SHA-256 of the ordered values of a group, without holding the group in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def digest_in_order(rows: DataFrame, keys: list[str], order: list[str], value_col: str, separator: str) -> DataFrame:
    """One row per group with its ``keys`` and ``sha256``, the lower-case hex digest of the values as text,
    in ascending ``order`` with ``separator`` between them; null counts as empty.

    A hash runs over its input from front to back, so one task reads a group's sorted values, but never
    more than a batch of them at a time.
    """
    aliases = [f"key_{i}" for i in range(len(keys))]
    kinds = StructType([rows.schema[k] for k in keys])
    schema = StructType().add("sha256", StringType())
    for alias, kind in zip(aliases, kinds):
        schema.add(alias, kind.dataType)
    places = [f"place_{i}" for i in range(len(order))]
    named = rows.select(*[F.col(k).alias(a) for k, a in zip(keys, aliases)], *[F.col(o).alias(p) for o, p in zip(order, places)],
                        F.coalesce(F.col(value_col).cast("string"), F.lit("")).cast("binary").alias("value"))
    ordered = named.repartition(*aliases).sortWithinPartitions(*aliases, *places).select(*aliases, "value")
    joint = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def finished() -> pa.RecordBatch:
            columns = [pa.array([d[0] for d in done]), *([d[1][i] for d in done] for i in range(len(keys)))]
            types = [pa.string(), *key_types]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)
            done.clear()
            return batch

        for batch in batches:
            key_types = [c.type for c in batch.columns[:-1]]
            for *key, value in zip(*(c.to_pylist() for c in batch.columns)):
                if key == current:
                    state.update(joint)
                else:
                    if current is not None:
                        done.append((state.hexdigest(), current))
                    current, state = key, hashlib.sha256()
                state.update(value)
            if done:
                yield finished()
        if current is not None:
            done.append((state.hexdigest(), current))
            yield finished()

    return ordered.mapInArrow(digest, schema).select(*[F.col(a).alias(k) for k, a in zip(keys, aliases)], "sha256")
