"""Epoch-aligned time buckets and dense bucket series in exact integer arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ts_lit(value) -> Column:
    """A timestamp literal from a datetime, date or ISO text (read as UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value)
    if isinstance(value, dt.date):
        return F.lit(dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc))
    return F.to_timestamp(F.lit(str(value)))


def floor_time(ts: Column, seconds: int | Column) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    us = F.unix_micros(ts)
    width = (seconds.cast("long") * F.lit(1_000_000)) if isinstance(seconds, Column) \
        else F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, width))


def in_window(ts: Column, t0=None, t1=None) -> Column:
    """Half-open ``t0 <= ts < t1``; either bound may be omitted. Pushed to the Parquet scan."""
    pred = F.lit(True)
    if t0 is not None:
        pred = pred & (ts >= ts_lit(t0))
    if t1 is not None:
        pred = pred & (ts < ts_lit(t1))
    return pred


def dense_buckets(keys: DataFrame, start_col: str, end_col: str, step_seconds: int,
                  out_col: str) -> DataFrame:
    """Explode one row per bucket from ``start_col`` to ``end_col`` (inclusive) for each key row.

    The number of generated rows depends on the time span, not on the number of events.
    """
    step = F.expr(f"make_dt_interval(0, 0, 0, {int(step_seconds)})")
    return keys.withColumn(out_col, F.explode(F.sequence(F.col(start_col), F.col(end_col), step))) \
               .drop(start_col, end_col)
