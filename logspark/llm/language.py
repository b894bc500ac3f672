"""Language identification: known words first, then ever shorter character n-grams.

Training counts the words of all labelled texts per language. The model keeps the most frequent words
and character n-grams of each language with their smoothed log frequencies. A word that the model does
not know is scored by its longest n-grams that the model knows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspark.llm.columns import free_name

LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
WORDS_COUNTED_AT_ONCE = 400_000
WORDS_CACHED = 600_000
#: Parts in which the keys of one language and kind are ranked before the best of all parts are.
RANKED_PARTS = 32


def words_of(text: str | None) -> list[str]:
    return LETTERS.findall(text.lower()) if text else []


def grams_of(word: str, n: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)] if n > 1 else list(word)


class LanguageModel:
    """Scores texts by the log frequencies of words and n-grams in each language."""

    def __init__(self, languages: list[str], entries: dict[tuple[int, str], dict[int, int]], longest: int):
        """``entries``: counts by language for words (0, word) and n-grams (n, gram)."""
        self.languages, self.longest = languages, longest
        self.keys = {key: i for i, key in enumerate(entries)}
        counts = np.zeros((len(entries), len(languages)))
        for i, by_language in enumerate(entries.values()):
            counts[i, list(by_language)] = list(by_language.values())
        kinds = np.array([kind for kind, _ in entries], int)
        self.scores = np.zeros(counts.shape, np.float32)
        for kind in np.unique(kinds):
            of_kind = counts[kinds == kind] + 0.5
            self.scores[kinds == kind] = np.log(of_kind / of_kind.sum(0))
        self.scores -= self.scores.mean(1, keepdims=True) if len(languages) else 0
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {word: i for (kind, word), i in self.keys.items() if not kind}
        self.table, self.used = np.concatenate([self.scores, np.zeros_like(self.scores)]), len(self.scores)

    def _learn(self, word: str) -> None:
        """Score a word that is not in the model by its n-grams, the longest known ones alone."""
        score = np.zeros(len(self.languages), np.float32)
        for n in range(self.longest, 0, -1):
            known = [i for g in grams_of(word, n) if (i := self.keys.get((n, g))) is not None]
            if known:
                score = self.scores[known].mean(0)
                break
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros((max(1024, self.used), len(self.languages)), np.float32)])
        self.table[self.used] = score
        self.rows[word] = self.used
        self.used += 1

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ties go to the first name."""
        words = words_of(text)
        if not self.languages or not any(w[0].isalpha() or any(map(str.isalpha, w)) for w in words):
            return UNDETERMINED, 0.0
        if self.used > len(self.scores) + WORDS_CACHED:
            self.forget()
        for word in {w for w in words if w not in self.rows}:
            self._learn(word)
        total = self.table[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(0, dtype=float)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts by language and word, passed on whenever many words have gathered."""
    counts: dict[str, Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for language, words in counts.items():
            yield pa.RecordBatch.from_pydict({"language": [language] * len(words), "word": list(words),
                                              "n": pa.array(words.values(), pa.int64())})
        counts.clear()

    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts.setdefault(language, Counter()).update(words_of(text.as_py()))
            if sum(map(len, counts.values())) > WORDS_COUNTED_AT_ONCE:
                yield from rows()
    yield from rows()


def most_frequent(counted: DataFrame, share: int) -> DataFrame:
    """The ``share`` most frequent keys of each language and kind, ties in the order of the keys.

    No task sorts all keys of a language: each part of them gives its best ``share`` at most.
    """
    part, rank = free_name(counted, "part"), free_name(counted, "rank")
    best = counted.withColumn(part, F.pmod(F.xxhash64("key"), F.lit(RANKED_PARTS)))
    for group in (["language", "kind", part], ["language", "kind"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("n"), "key"))
        best = best.withColumn(rank, place).filter(F.col(rank) <= share).drop(rank)
    return best.drop(part)


def train(labelled: DataFrame, text_col: str = "text", language_col: str = "lang", longest: int = 4,
          most_entries: int = 400_000) -> LanguageModel:
    """Learn from all rows with a language; null and empty texts teach nothing.

    The model holds ``most_entries`` words and n-grams at most, shared out evenly among the languages
    and among words and each length of n-gram, the most frequent first. Each has its count in every language.
    """
    words = (labelled.filter(F.col(language_col).isNotNull()).select(language_col, text_col)
             .mapInArrow(_count_words, "language string, word string, n bigint")
             .groupBy("language", "word").agg(F.sum("n").alias("n")).checkpoint())
    languages = [r["language"] for r in words.select("language").distinct().orderBy("language").collect()]
    share = max(1, most_entries // (max(1, len(languages)) * (longest + 1)))
    marked = F.concat(F.lit("<"), "word", F.lit(">"))

    def grams(n: int) -> DataFrame:
        text = marked if n > 1 else F.col("word")
        starts = F.sequence(F.lit(1), F.length(text) - (n - 1))
        return (words.filter(F.length(text) >= n)
                .select("language", "n", F.explode(F.transform(starts, lambda i: text.substr(i, F.lit(n)))).alias("key"))
                .groupBy("language", "key").agg(F.sum("n").alias("n")).withColumn("kind", F.lit(n)))

    counted = words.select("language", F.col("word").alias("key"), "n", F.lit(0).alias("kind"))
    if longest:
        counted = counted.unionByName(reduce(DataFrame.unionByName, map(grams, range(1, longest + 1))).checkpoint())
    kept = most_frequent(counted, share).select("kind", "key").distinct()
    found = counted.join(F.broadcast(kept), ["kind", "key"], "left_semi").select("kind", "key", "language", "n").toArrow()
    entries: dict[tuple[int, str], dict[int, int]] = {}
    place = {name: i for i, name in enumerate(languages)}
    for kind, key, name, n in zip(*(column.to_pylist() for column in found.columns)):
        entries.setdefault((kind, key), {})[place[name]] = n
    return LanguageModel(languages, entries, longest)


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                     language_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the predicted language of each text and its probability.

    A text that is null or has no letter gets ``und`` and 0. Only the text is read; other columns pass
    through, and columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("language", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<language: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.predict(t.as_py()) for t in texts]
            yield pa.array([{"language": a, "score": b} for a, b in found], kind)

    found = free_name(docs, "found")
    once = predict.asNondeterministic()  # or a filter on the result would predict each text a second time
    return (docs.withColumn(found, once(text_col))
            .withColumns({language_col: F.col(f"{found}.language"), score_col: F.col(f"{found}.score")}).drop(found))
