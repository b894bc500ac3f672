"""Token counts of all prefixes against the tokenizers library, which encodes each prefix anew."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from logspark.llm.token_counts import STEP, PrefixCounter, count_prefix_tokens, fit_budget
from logspark.llm.tokens import TokenEncoder

PIECES = ["a", "e", "th", "ing", "'", "re", "ll", "ve", "s", " ", "  ", "\n", "\t", "\r\n", "!", "?", "--", "1", "23", "é", "漢", "😀",
          "́", "　", "\x1c", "<|endoftext|>", "<|end", "|>", "the ", "_", "=====", "नि", "."]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder with byte_bpe_50k.json")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def count(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix_has_the_count_of_the_library(tokenizer_file, count):
    counter, rng = PrefixCounter(tokenizer_file), random.Random(1)
    for _ in range(600):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 20)))
        assert counter.steps(text).cumsum().tolist() == [count(text[:i]) for i in range(1, len(text) + 1)], text


def test_counts_and_budgets_of_a_table(spark, tokenizer_file, count):
    long_text = "Ein sehr langer Text, " * 20_000 + "x" * 30_000
    texts = [None, "", " ", "a", "a b c d e f g h", "same", "same", long_text]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id int, text string, found string")
    counted = count_prefix_tokens(docs, tokenizer_file)
    assert counted.columns == ["doc_id", "text", "found", "token_steps", "n_tokens"]
    rows = {r.doc_id: r for r in fit_budget(counted, 5).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        assert rows[i].n_tokens == count(text) and len(rows[i].token_steps) == 2 * len(text)
        fits = rows[i].fitting_chars
        assert count(text[:fits]) <= 5
        later = np.frombuffer(rows[i].token_steps, STEP).cumsum(dtype=np.int64)[fits:]
        assert not len(later) or later.min() > 5
    assert count_prefix_tokens(docs.limit(0), tokenizer_file).count() == 0


def test_other_kinds_of_tokenizers_are_refused(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json"))


def test_ids_of_a_tokenizer_that_tells_upper_from_lower_case(tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZÉé."
    vocabulary = {token: i for i, token in enumerate([*letters, *(c + "</w>" for c in letters)])}
    tokenizer = Tokenizer(models.BPE(vocabulary, [], end_of_word_suffix="</w>"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    path = str(tmp_path / "cased.json")
    tokenizer.save(path)
    texts = ["The cat of THE Cat", "the.", "É é", ""]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in TokenEncoder(path).encode(texts)]
    assert found == [tokenizer.encode(text).ids for text in texts]
