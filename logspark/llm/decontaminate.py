"""Find passages of benchmark items in documents with Wu-Manber multi-pattern search over words.

Test strings are windows of consecutive benchmark words. For each window length there is a shift
table over blocks of two words: it says how far the search may jump because no window can end
sooner. A jump of zero leads to the bucket of windows that end in this block; the first words of
the window narrow the bucket and a comparison of all words confirms the occurrence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: On UTF-8 text with A-Z in lower case: runs of digits, a-z and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

FOUND = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"
ARROW_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])

#: Words of benchmark text held in memory at a time; a larger benchmark is searched in several passes.
PASS_WORDS = 2_000_000


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []


class WindowSearch:
    """Shift tables and suffix buckets for windows that all have the same number of words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict] = defaultdict(lambda: defaultdict(list))
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.far), length - end)
            self.buckets[window[-self.block:]][window[:self.block]].append((window, items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Starts of all occurrences in ascending order, with the items that hold the window."""
        shift, far, block, length = self.shift.get, self.far, self.block, self.length
        end, n = length, len(words)
        while end <= n:
            suffix = tuple(words[end - block:end])
            jump = shift(suffix, far)
            if jump:
                end += jump
                continue
            start = end - length
            for window, items in self.buckets[suffix].get(tuple(words[start:start + block]), ()):
                if tuple(words[start:end]) == window:
                    yield start, items
            end += 1


def build_searches(items: list[tuple[str | None, list[bytes]]], window_words: int) -> list[WindowSearch]:
    """One search per window length; an item shorter than a window is one window of its own length."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, words in items:
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[start:start + length])] |= {item_id} - {None}
    return [WindowSearch(length, windows) for length, windows in sorted(by_length.items())]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _passes(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list]:
    """Benchmark items in lists of bounded size."""
    held, size = [], 0
    for item_id, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = words_of(text)
        if held and size + len(words) > PASS_WORDS:
            yield held
            held, size = [], 0
        held.append((item_id, words))
        size += len(words)
    yield held


def _search_column(items: list[tuple[str | None, list[bytes]]], window_words: int):
    """Column function of (text, what earlier passes found): adds what ``items`` have in the text."""

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        searches = build_searches(items, window_words)
        for texts, before in batches:
            rows = []
            for text, known in zip(texts, before):
                words, known = words_of(text.as_py()), known.as_py()
                spans = [(s["start"], s["end"]) for s in known["spans"]] if known else []
                ids = set(known["items"]) if known else set()
                for one in searches:
                    for start, items_here in one.find(words):
                        spans.append((start, start + one.length))
                        ids |= items_here
                rows.append({"n_words": len(words), "items": sorted(ids),
                             "spans": [{"start": s, "end": e} for s, e in merge_spans(spans)]})
            yield pa.array(rows, ARROW_FOUND)

    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text",
                            window_words: int = 13, found_col: str = "found") -> DataFrame:
    """Add ``found_col``: the number of words of each text, the disjoint word spans [start, end) that
    occurrences of benchmark windows cover, and the ids of the items found, sorted as text.

    Null and empty texts have no words and no spans. Repeated rows are searched like any other. An
    item without an id marks words but is not listed; an empty benchmark finds nothing. All other
    columns pass through; an existing ``found_col`` is replaced.
    """
    out = docs.withColumn(found_col, F.lit(None).cast(FOUND))
    for n, items in enumerate(_passes(benchmark, item_id_col, item_text_col)):
        if n:
            out = out.checkpoint()  # so that a task holds the tables of one pass only
        out = out.withColumn(found_col, _search_column(items, window_words)(text_col, found_col))
    return out


def hit_words(found_col: str = "found") -> Column:
    """Number of words inside the spans found."""
    return F.aggregate(F.col(f"{found_col}.spans"), F.lit(0).cast("bigint"),
                       lambda n, s: n + s["end"] - s["start"])


def is_contaminated(found_col: str = "found", one_in: int = 20) -> Column:
    """Whether benchmark passages make up at least one word in ``one_in`` of a document."""
    hit = hit_words(found_col)
    return (hit > 0) & (hit * one_in >= F.col(f"{found_col}.n_words"))
