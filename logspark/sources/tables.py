"""Access to the stored Parquet tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``. Column pruning and filters reach the scan through Catalyst."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_schema(spark: SparkSession, root: str, name: str):
    return read_table(spark, root, name).schema


def load_checked_csv(spark: SparkSession, source: str, schema: StructType, n_rows: int, table: str) -> DataFrame:
    """Load CSV files whose header and number of rows are known into a new table.

    Another header, a row that doesn't fit the schema, or a row too few or too many fail the load. Rows are counted
    while they are written; the table counts as loaded once this function returns it."""
    header = spark.read.csv(source, header=True).columns
    if header != schema.names:
        raise ValueError(f"{source} has the columns {header} instead of {schema.names}")
    written = Observation("rows_written")
    rows = spark.read.schema(schema).csv(source, header=True, enforceSchema=False, mode="FAILFAST")
    rows.observe(written, F.count(F.lit(1)).alias("n")).write.parquet(table)
    if written.get["n"] != n_rows:
        raise ValueError(f"{source} has {written.get['n']} rows instead of {n_rows}")
    return spark.read.parquet(table)
