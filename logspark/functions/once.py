"""Values that are costly to work out and used in several places, such as parsed text.

Spark copies an expression to wherever its value is used, into filters above all, and then works out each copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once for each row: a filter on what a generator gives stays above it."""
    return rows.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))
