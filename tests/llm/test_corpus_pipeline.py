"""The corpus pipeline: what each stage keeps, and its stages one after another."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, found string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "f") for i, t in rows], SCHEMA)


@pytest.fixture
def root(spark, tmp_path) -> str:
    benchmark = [("i1", "which of these twelve words or more belongs to the test that must stay unseen by all")]
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def ids(table) -> list:
    return sorted((r.doc_id for r in table.collect()), key=str)


def test_documents_without_letters_go(spark, root):
    docs = documents(spark, [(1, "the words"), (2, "12 !"), (3, None), (4, ""), (None, "the words"), (1, "the words")])
    kept = pipeline.keep_known_languages(spark, docs, root)
    assert ids(kept) == [1, 1, None] and kept.columns == docs.columns


def test_documents_in_no_known_language_go(spark, root):
    rows = [(1, "the words of the text", "en"), (2, "die Wörter von dem Text", "de"), (3, "日本語のテキスト", None), (4, "the text", None),
            (5, "dem Wörter", None)]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t), "f") for i, t, lang in rows], SCHEMA)
    kept = pipeline.keep_known_languages(spark, docs, root)
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "en", 2: "de", 4: "en", 5: "de"}


def test_documents_stay_without_any_language_label(spark, root):
    rows = [(1, "the words", None, None, None, None), (2, "日本語", None, "s", 3, "f"), (None, "é", None, None, None, None),
            (4, "12 !", None, "s", 4, "f"), (5, None, None, None, None, None), (6, "", None, "s", 0, "f")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert ids(pipeline.keep_known_languages(spark, docs, root)) == [1, 2, None]


def test_text_length_follows_dropped_lines(spark, root):
    docs = documents(spark, [(n, f"own {n}\n{'shared ' * 8}") for n in range(6)])
    kept = pipeline.drop_shared_lines(spark, docs, root)
    assert sorted((r.text, r.n_chars) for r in kept.collect())[0] == ("own 0", 5) and kept.columns == docs.columns


def test_one_document_of_each_group_stays(spark, root):
    rows = [(5, "a b c d"), (2, "a b c d"), (2, "a b c d"), (2, "other text with this id"), (None, "no id but words"),
            (None, "no id but words"), (None, "a b c d"), (7, None), (8, "")]
    docs = documents(spark, rows)
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, root)
    assert sorted((str(r.doc_id), r.text) for r in kept.collect() if r.text) == [
        ("2", "a b c d"), ("2", "other text with this id"), ("None", "no id but words")]
    assert kept.count() == 4 and kept.columns == docs.columns


def test_contaminated_documents_go(spark, root):
    passage = "Of these twelve words or more belongs to the test that must stay"
    docs = documents(spark, [(1, passage), (2, passage + " and" * 400), (3, "clean"), (4, None)])
    assert ids(pipeline.keep_uncontaminated(spark, docs, root)) == [2, 3, 4]


def test_all_stages(spark, root):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder with word_bpe_49k.json")
    rows = [(1, "the first document has some words"), (2, "the first document has some words"), (3, "77"), (4, "another one")]
    documents(spark, rows).write.parquet(f"{root}/documents.parquet")
    packed = pipeline.run(spark, root).collect()
    assert {r.doc_id for r in packed} == {1, 4}
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.length for r in packed)
