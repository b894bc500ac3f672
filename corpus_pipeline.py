"""From raw documents to packed training sequences in five stages.

Each stage is a function of (spark, docs, root). Its result is written as Parquet in the shared folder
and read again as the next stage's documents, so a lost executor or a failed stage costs that stage at
most. All but the last stage return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.llm import decontaminate, language, lines, packing, simhash
from logspark.llm.columns import free_name
from logspark.llm.jobs import tokenizer_file
from logspark.session import run_path
from logspark.sources.tables import read_table


#: A language must be likelier than all others together.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told from those of labelled documents, with this language where the label is
    missing. Texts without letters go, and so do texts that fit several languages alike, such as those in a script that
    no labelled document has. Without any label all texts with letters stay."""
    written = docs.filter(F.col("text").rlike(r"\p{L}"))
    if docs.filter(F.col("lang").isNotNull()).isEmpty():
        return written
    found, score = free_name(docs, "found_language"), free_name(docs, "found_score")
    marked = language.predict_language(written, language.train(docs), language_col=found, score_col=score)
    told = marked.filter(F.col(score) > LEAST_LANGUAGE_SCORE)
    return told.withColumn("lang", F.coalesce("lang", found)).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the long lines that five or more of them share; one of them keeps each line."""
    return with_text_length(lines.drop_shared_lines(docs)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id if there are ids. Documents
    count as the same only if both id and text agree."""
    name = free_name(docs, "document")
    named = docs.withColumn(name, F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text")))
    groups = simhash.near_duplicate_groups(named, id_col=name, shingle_words=3, max_bits=3)
    first = groups.filter(F.col(name) == F.col("component_id")).select(name)
    return named.join(first, name, "left_semi").dropDuplicates([name]).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which benchmark passages make up less than one word in twenty."""
    found = free_name(docs, "found")
    searched = decontaminate.find_benchmark_passages(docs, read_table(spark, root, "benchmark"), found_col=found)
    return searched.filter(~decontaminate.is_contaminated(found)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of tokenised documents with their places in training sequences, ids included."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("shared_lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def with_text_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text, where the table has it."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = run_path(spark, f"corpus_{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
