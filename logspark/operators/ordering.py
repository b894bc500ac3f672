"""Places and exact percentiles in very large groups, worked out in parts so that no group needs one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 16


def number_in_order(rows: DataFrame, keys: list[str], order: list[str], position_col: str = "position",
                    previous: dict[str, str] | None = None) -> DataFrame:
    """Number the rows of each group of ``keys`` from 1 in ascending ``order``.

    ``previous`` names columns to add with a column's value in the row before, null in the first row. Groups
    are cut into ranges of the order: each range is numbered on its own, and only its number of rows and last
    values are carried on to the next. Rows that agree in all of ``order`` are numbered arbitrarily.
    """
    previous = previous or {}
    ranged = (rows.repartitionByRange(*keys, *order)
              .withColumns({"_range": F.spark_partition_id(), "_group": F.struct(*keys)}).checkpoint())
    in_range = Window.partitionBy("_group", "_range").orderBy(*order)
    numbered = ranged.withColumns({position_col: F.row_number().over(in_range).cast("bigint"),
                                   **{new: F.lag(old).over(in_range) for old, new in previous.items()}})
    last = F.max_by(F.struct(F.lit(1), *previous), F.struct(*order))
    ranges = ranged.groupBy("_group", "_range").agg(F.count("*").alias("_rows"), last.alias("_last"))
    earlier = Window.partitionBy("_group").orderBy("_range")
    carried = ranges.select("_group", "_range", (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_before"),
                            F.lag("_last").over(earlier).alias("_last"))
    first = F.col(position_col) == 1
    return (numbered.join(carried, ["_group", "_range"])
            .withColumns({new: F.when(first, F.col(f"_last.{old}")).otherwise(F.col(new)) for old, new in previous.items()})
            .withColumn(position_col, F.col(position_col) + F.col("_before"))
            .drop("_group", "_range", "_before", "_last"))


def exact_percentiles(counts: DataFrame, keys: list[str], value_col: str, count_col: str,
                      shares: list[float]) -> DataFrame:
    """Percentiles of whole numbers, given how often each value occurs: ``keys``, ``share``, ``n`` and
    ``percentile``, interpolated at ``share * (n - 1)`` of the ascending list.

    Values are counted in 65,536 ranges at most. The range that holds the wanted place is kept and cut again
    until it is a single value, so a group of any size costs a few small sums. The values' spread must fit a bigint.
    """
    low, high = counts.agg(F.min(value_col), F.max(value_col)).first()
    cuts = max(1, -(-((high or 0) - (low or 0)).bit_length() // RANGE_BITS))
    rows = counts.select(F.struct(*keys).alias("group"), (F.col(value_col).cast("bigint") - F.lit(low or 0)).alias("value"),
                         F.col(count_col).alias("n"))
    place = F.col("share") * (F.col("total") - 1)
    wanted = (rows.groupBy("group").agg(F.sum("n").alias("total"))
              .select("group", "total", F.explode(F.array(*map(F.lit, shares))).alias("share"))
              .select("group", "total", "share", (place - F.floor(place)).alias("part"),
                      F.posexplode(F.array(F.floor(place), F.ceil(place))).alias("side", "rank"),
                      F.lit(0).cast("bigint").alias("range")))
    in_order = Window.partitionBy("group", "share", "side").orderBy("next")
    for cut in reversed(range(cuts)):
        next_range = F.shiftright("value", RANGE_BITS * cut)
        ranges = (rows.groupBy("group", next_range.alias("next")).agg(F.sum("n").alias("n"))
                  .withColumn("range", F.shiftright("next", RANGE_BITS) if cut < cuts - 1 else F.lit(0).cast("bigint")))
        wanted = (wanted.join(ranges, ["group", "range"]).withColumn("before", F.sum("n").over(in_order) - F.col("n"))
                  .filter((F.col("before") <= F.col("rank")) & (F.col("rank") < F.col("before") + F.col("n")))
                  .select("group", "total", "share", "part", "side", (F.col("rank") - F.col("before")).alias("rank"),
                          F.col("next").alias("range")))
    lower, upper = (F.max(F.when(F.col("side") == side, F.col("range"))) for side in (0, 1))
    return (wanted.groupBy("group", "share", "part", "total").agg(lower.alias("lower"), upper.alias("upper"))
            .select(*[F.col(f"group.{k}").alias(k) for k in keys], "share", F.col("total").alias("n"),
                    (F.col("lower") + F.lit(low or 0) + F.col("part") * (F.col("upper") - F.col("lower"))).alias("percentile")))
