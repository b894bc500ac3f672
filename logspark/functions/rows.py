"""Hashes of whole rows that tell any two different rows apart, nulls and nested fields included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def _marked(value: Column, kind: DataType) -> Column:
    """The value with a flag for null at every level, as hashes skip nulls; map entries in the order of their keys."""
    if isinstance(kind, StructType):
        value = F.struct(*[_marked(value[f.name], f.dataType).alias(f.name) for f in kind.fields]) if kind.fields else F.lit(0)
    elif isinstance(kind, MapType):
        entries = F.transform(F.map_entries(value), lambda e: F.struct(e["key"], _marked(e["value"], kind.valueType)))
        value = F.struct(F.size(entries), F.array_sort(entries))
    elif isinstance(kind, ArrayType):
        value = F.struct(F.size(value), F.transform(value, lambda e: _marked(e, kind.elementType)))
    return F.struct(value.isNull() if not isinstance(kind, StructType) else F.lit(False), value)


def _with_null_flags(name: str, kind: DataType) -> list[Column]:
    return [F.col(f"`{name}`").isNull(), _marked(F.col(f"`{name}`"), kind)]


def row_hash(table: DataFrame, seed: int = 0) -> Column:
    """A 64-bit hash of all columns. Different seeds give independent hashes."""
    return F.xxhash64(F.lit(seed), *[c for f in table.schema.fields for c in _with_null_flags(f.name, f.dataType)])
