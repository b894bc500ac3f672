"""Message templates learned from log lines alone.

Words with digits always change. Of the others, a word changes if many lines are the same but for this word. Only the
different shapes of lines are compared, so the work hardly grows with the number of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.hdfs import parsed_lines

HOLE = "[*]"
WORD_WITH_DIGIT = r"(?<!\S)\S*[0-9]\S*"
HOLES_IN_A_ROW = r"\[\*\](?: \[\*\])+"


def _joined(text: Column) -> Column:
    return F.regexp_replace(text, HOLES_IN_A_ROW, HOLE)


def line_shape(content: Column) -> Column:
    """The text with ``[*]`` for words that have a digit, once for several in a row."""
    return _joined(F.regexp_replace(content, WORD_WITH_DIGIT, HOLE))


def learn_templates(shapes: DataFrame, least_words: int = 10) -> DataFrame:
    """Give each distinct ``shape`` its ``template``. A word becomes ``[*]`` where ``least_words`` or more templates are
    alike but for the word at that place; this is repeated until nothing changes.

    Templates meet by two hashes of all words but one, so a very long line costs no more than its words."""
    learned = shapes.select("shape", F.col("shape").alias("template")).checkpoint()
    while True:
        words = learned.select("template").distinct().select("template", F.posexplode(F.split("template", " ")).alias("place", "word"))
        marks = [F.xxhash64(F.lit(seed), "place", "word") for seed in (1, 2)]
        whole = words.groupBy("template").agg(F.count("*").alias("n_words"), *[F.bit_xor(m).alias(f"all_{i}") for i, m in enumerate(marks)])
        rest = words.filter(F.col("word") != HOLE).join(whole, "template").select(
            "template", "place", "n_words", *[F.col(f"all_{i}").bitwiseXOR(m).alias(f"rest_{i}") for i, m in enumerate(marks)])
        alike = rest.groupBy("place", "n_words", "rest_0", "rest_1").agg(F.count("*").alias("n")).filter(F.col("n") >= least_words)
        holes = rest.join(alike, ["place", "n_words", "rest_0", "rest_1"]).groupBy("template").agg(F.max_by("place", F.struct("n", "place")).alias("hole")).checkpoint()
        if holes.isEmpty():
            return learned
        opened = F.array_join(F.transform(F.split("template", " "), lambda w, i: F.when(i == F.col("hole"), HOLE).otherwise(w)), " ")
        learned = learned.join(holes, "template", "left").select(
            "shape", F.when(F.col("hole").isNull(), F.col("template")).otherwise(_joined(opened)).alias("template")).checkpoint()


def mined_templates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The learned template of each parsed storage-node line. ``out``/templates has each template's lines and the time at
    which it was first seen."""
    base = out or run_path(spark, "mined_templates")
    parsed_lines(spark, root).select("file", "line_no", "timestamp", line_shape(F.col("content")).alias("shape")).write.parquet(f"{base}/lines")
    lines = spark.read.parquet(f"{base}/lines")
    shapes = lines.groupBy("shape").agg(F.count("*").alias("lines"), F.min("timestamp").alias("first_seen")).checkpoint()
    learned = learn_templates(shapes)
    (shapes.join(learned, "shape").groupBy("template").agg(F.sum("lines").alias("lines"), F.min("first_seen").alias("first_seen"))
     .write.parquet(f"{base}/templates"))
    return lines.join(learned, "shape").select("file", "line_no", "template")
