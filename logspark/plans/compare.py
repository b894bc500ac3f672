"""Differences between two tables that should hold the same rows, found through trees of row hashes.

The tree of a table has its row hashes as leaves, in ascending order, and a sum for each of 65,536 ranges of
them. Two tables are compared by these sums, and only leaves in ranges that differ are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rows import row_hash

HASHES = ["hash_1", "hash_2"]
BRANCH_BITS, TWIG_BITS = 6, 16


def write_hash_tree(table: DataFrame, path: str) -> None:
    """Write the tree of a table: ``leaves``, one for each distinct row, and the sums of their ranges, ``twigs``."""
    spark = table.sparkSession
    first = F.col(HASHES[0])
    leaves = (table.select(*[row_hash(table, seed).alias(name) for seed, name in enumerate(HASHES)])
              .groupBy(*HASHES).agg(F.count("*").alias("n")).withColumn("branch", F.shiftrightunsigned(first, 64 - BRANCH_BITS)))
    leaves.repartitionByRange("branch", *HASHES).sortWithinPartitions("branch", *HASHES).write.partitionBy("branch").parquet(f"{path}/leaves")
    (spark.read.schema(leaves.schema).parquet(f"{path}/leaves")
     .groupBy("branch", F.shiftrightunsigned(first, 64 - TWIG_BITS).alias("twig"))
     .agg(F.sum(F.xxhash64(*HASHES, "n").cast("decimal(38,0)")).alias("digest")).write.parquet(f"{path}/twigs"))


def differing_hashes(spark: SparkSession, source_tree: str, copy_tree: str) -> DataFrame:
    """Hashes of rows that the two tables hold a different number of times, with both numbers."""
    def twigs(tree: str) -> DataFrame:
        return spark.read.parquet(f"{tree}/twigs")

    differing = (twigs(source_tree).alias("s").join(twigs(copy_tree).alias("c"), ["branch", "twig"], "full")
                 .filter(~F.col("s.digest").eqNullSafe(F.col("c.digest"))).select("branch", "twig"))
    branches = [row.branch for row in differing.select("branch").distinct().collect()]

    def leaves(tree: str, name: str) -> DataFrame:
        schema = "hash_1 bigint, hash_2 bigint, n bigint, branch bigint"
        opened = spark.read.schema(schema).parquet(f"{tree}/leaves").filter(F.col("branch").isin(branches))
        twig = F.shiftrightunsigned(HASHES[0], 64 - TWIG_BITS)
        return opened.withColumn("twig", twig).join(F.broadcast(differing), ["branch", "twig"], "left_semi").select(*HASHES, F.col("n").alias(name))

    both = leaves(source_tree, "source_rows").join(leaves(copy_tree, "copy_rows"), HASHES, "full").fillna(0, ["source_rows", "copy_rows"])
    return both.filter(F.col("source_rows") != F.col("copy_rows"))


def compare_tables(source: DataFrame, copy: DataFrame, work: str) -> DataFrame:
    """Every distinct row that ``source`` and ``copy`` hold a different number of times, with ``source_rows`` and
    ``copy_rows``. A row that was changed shows up as two rows. Both tables need the same columns.

    Trees and differing hashes are written below ``work``; another comparison can use the trees again."""
    spark = source.sparkSession
    copy = copy.select(source.columns)
    write_hash_tree(source, f"{work}/source")
    write_hash_tree(copy, f"{work}/copy")
    differing_hashes(spark, f"{work}/source", f"{work}/copy").write.parquet(f"{work}/differing")
    differing = spark.read.parquet(f"{work}/differing")

    def rows(table: DataFrame, hashes: DataFrame) -> DataFrame:
        hashed = table.withColumns({name: row_hash(table, seed) for seed, name in enumerate(HASHES)})
        return hashed.join(hashes, HASHES).dropDuplicates(HASHES).drop(*HASHES)

    return rows(source, differing.filter("source_rows > 0")).unionByName(rows(copy, differing.filter("source_rows = 0")))


def containment(differing: DataFrame) -> DataFrame:
    """One row for the result of a comparison: whether each table holds all rows of the other, repeats included."""
    return differing.agg((F.count_if(F.col("source_rows") > F.col("copy_rows")) == 0).alias("source_in_copy"),
                         (F.count_if(F.col("source_rows") < F.col("copy_rows")) == 0).alias("copy_in_source"))
