"""Remove lines that many documents share.

Normalised lines are exploded and hashed, documents are counted per hash, and lines over the
threshold are left out when a text is put together again by position. Only DataFrame functions are
used; what is shuffled by line are hashes, so texts move once, on their way to their dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspark.llm.columns import free_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines whose key has ``min_chars`` characters or more and occurs in ``min_docs`` documents
    or more, except in the document with the largest id that holds it.

    Returns all columns of ``docs`` with the new text, and ``n_lines`` (before dropping) and
    ``n_dropped``, which replace columns of these names. A null or empty text is one empty line and
    becomes an empty text. Rows with the same id count as one document; rows without an id keep all
    their lines and count for no line.
    """
    id_, text, key = F.col(id_col), F.col(text_col), line_key(F.col("line"))
    doc, version, key_name, line_list, gone_name = (
        free_name(docs, name) for name in ("doc", "version", "text_hash", "lines", "gone"))
    lines = (docs.filter(id_.isNotNull() & (F.length(text) >= min_chars))
             .select(id_.alias("doc"), F.xxhash64(text).alias("version"),
                     F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
             .filter(F.length(key) >= min_chars)
             .select("doc", "version", "pos", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))
    shared = (lines.select("h1", "h2", "doc").distinct()
              .groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("doc").alias("keeper"))
              .filter(F.col("n_docs") >= min_docs))
    dropped = (lines.join(shared, ["h1", "h2"]).filter(F.col("doc") < F.col("keeper"))
               .groupBy(F.col("doc").alias(doc), F.col("version").alias(version))
               .agg(F.collect_set("pos").alias(gone_name)))

    split = docs.select("*", F.xxhash64(text).alias(key_name),
                        F.split(F.coalesce(text, F.lit("")), "\n", -1).alias(line_list)).drop(text_col)
    joined = split.join(dropped, (id_ == F.col(doc)) & (F.col(key_name) == F.col(version)), "left")
    lines_in, gone = F.col(line_list), F.col(gone_name)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines_in) - 1), gone)
    new_text = F.array_join(F.when(gone.isNull(), lines_in).otherwise(
        F.transform(kept, lambda pos: F.get(lines_in, pos))), "\n")
    return joined.select(
        *[new_text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size(lines_in).cast("bigint").alias("n_lines"),
        F.when(gone.isNull(), 0).otherwise(F.size(gone)).cast("bigint").alias("n_dropped"))
