"""Corpus jobs: each applies one operator with production settings to a whole stored table and returns
a digest of its result, small enough to compare two runs or two versions row by row.

Every job takes (spark, root) and reads ``{root}/{table}.parquet``. Token jobs use the tokenizer files
``word_bpe_49k.json`` and ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names. Pseudonyms use the
key in PSEUDONYM_KEY, so that they agree from run to run; without it each run has a key of its own.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.llm import decontaminate, inner_product, language, lines, packing, passages, pseudonyms, simhash
from logspark.llm import token_counts, token_files, warc
from logspark.session import run_path
from logspark.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Tokens that a model reads at once.
CONTEXT_TOKENS = 512


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, benchmark items found, and the verdict."""
    found = decontaminate.find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", decontaminate.hit_words().alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed because an earlier document has the passage, digest of the rest."""
    kept = passages.remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines, lines dropped because many documents share them, digest of the rest."""
    kept = lines.drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and report each record as read back."""
    prefix = "urn:page:"
    pages = read_table(spark, root, "pages").select(
        F.col("page_id").alias("sort_key"), F.concat(F.lit(prefix), "page_id").alias("record_id"), "url",
        F.col("html").cast("binary").alias("payload"))
    files = warc.write_archives(warc.resolve_revisits(pages), run_path(spark, "page_archives"))
    records = warc.read_archives(spark, files)
    revisit = F.col("record_type") == "revisit"

    def page(record):
        return F.substring(record, len(prefix) + 1, 20).cast("bigint")

    return records.select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes",
        F.when(revisit, F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", page(F.col("refers_to")).alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: SimHash fingerprint and the smallest document of its near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document: where it lies in the document and in its training sequence."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector among all others."""
    return inner_product.best_inner_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to binary shards and report each document as read back."""
    docs = read_table(spark, root, "documents")
    shards = token_files.write_token_files(docs, run_path(spark, "token_files"), tokenizer_file())
    return token_files.read_token_files(spark, shards).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with pseudonyms for personal numbers, dates and addresses, and the list of them."""
    key = os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pseudonyms.replace_personal_data(docs, key).withColumn("n_found", F.size("found").cast("bigint"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; one document in five is held out from training."""
    docs = read_table(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language.train(docs.filter(~F.col("held_out")))
    return language.predict_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long to be read at once."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts.count_prefix_tokens(docs, tokenizer_file(BYTE_TOKENIZER))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
