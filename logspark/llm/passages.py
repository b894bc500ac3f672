"""Remove passages that an earlier document already has, by level-wise doubling of word windows.

The search starts with short windows. Only where a short window occurs in several documents are windows
of twice its length looked at, and so on until the wanted length is reached or nothing is left. On the
first level a sample is enough: of the short windows inside each longer window, only the one with the
smallest hash is counted. Equal longer windows have the same smallest hash, so no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspark.llm.columns import free_name

SHORTEST = 7
WORDS_CACHED = 1_000_000
REMOVED = "struct<n_words: bigint, n_removed: bigint, kept: string>"


def doubling_lengths(window_words: int) -> list[int]:
    """Window lengths up to ``window_words``; each is at most twice the one before."""
    lengths = [window_words]
    while lengths[0] >= 2 * SHORTEST - 1:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


class WindowHasher:
    """64-bit hashes of word windows, put together from the hashes of their halves."""

    def __init__(self):
        self.words: dict[bytes, int] = {}

    def of_words(self, words: list[bytes]) -> np.ndarray:
        known = self.words
        if len(known) > WORDS_CACHED:
            known.clear()
        for word in {w for w in words if w not in known}:
            known[word] = xxhash.xxh64_intdigest(word)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

    @staticmethod
    def longer(hashes: np.ndarray, length: int, wanted: int) -> np.ndarray:
        """Hashes of windows of ``wanted`` words from those of ``length``, at most half as long."""
        while length < wanted:
            steps = [wanted]
            while steps[-1] > 2 * length:
                steps.append(-(-steps[-1] // 2))
            shift = steps[-1] - length
            if len(hashes) <= shift:
                return hashes[:0]
            a, b = hashes[:-shift], hashes[shift:]
            x = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
            hashes, length = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93), steps[-1]
        return hashes


def smallest_in_reach(hashes: np.ndarray, reach: int) -> np.ndarray:
    """The distinct minima over every ``reach`` hashes in a row."""
    least, span = hashes, 1
    while span < reach:
        step = min(span, reach - span)
        if len(least) <= step:
            return hashes[:0]
        least, span = np.minimum(least[:-step], least[step:]), span + step
    return np.unique(least)


def windows_to_try(words: np.ndarray, lengths: list[int], level: int, repeated: np.ndarray | None) -> np.ndarray:
    """Distinct hashes of a document's windows on ``level`` that may occur elsewhere.

    ``repeated``: those of the level before that do. On the first level, minima alone are tried.
    """
    short = WindowHasher.longer(words, 1, lengths[max(0, level - 1)])
    if level == 0:
        return smallest_in_reach(short, lengths[1] - lengths[0] + 1) if len(lengths) > 1 else np.unique(short)
    windows = WindowHasher.longer(short, lengths[level - 1], lengths[level])
    if not len(windows):
        return windows
    shift = lengths[level] - lengths[level - 1]
    known = np.isin(short, repeated)
    if level == 1:  # the smallest short window inside must be among the repeated ones
        held = np.concatenate([[0], np.cumsum(known)])
        able = held[shift + 1:] > held[:-shift - 1]
    else:
        able = known[:-shift] & known[shift:]
    return np.unique(windows[able])


def known_in_batch(hashes: np.ndarray, docs: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """What a batch of documents passes on of its windows: rows to send, and for each 0 or its document.

    ``docs`` numbers the documents from 1 in the order of their ids. Each hash is sent once with 0, to be
    compared with other batches, by its first document. Rows that need no comparison carry their document's
    number: on the ``last`` level those with an earlier document in the batch, before it all that share a hash.
    So a window that very many documents share is compared once for each batch and not for each document.
    """
    order = np.lexsort((docs, hashes))
    h, d = hashes[order], docs[order]
    first = np.ones(len(h), bool)
    first[1:] = h[1:] != h[:-1]
    settled = ~first
    settled[1:] &= d[1:] != d[:-1]  # rows with the same id are one document
    if not last:
        shared = np.zeros(int(first.sum()), bool)
        group = np.cumsum(first) - 1
        shared[group[settled]] = True
        settled |= first & shared[group]
    return np.concatenate([order[first], order[settled]]), np.concatenate([np.zeros(first.sum(), np.int32), d[settled]])


def _windows(docs: DataFrame, lengths: list[int], level: int) -> DataFrame:
    """(hash, doc, settled) for the windows to try on ``level``. ``docs``: doc, text, repeated."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher()
        for batch in batches:
            out = [np.zeros(0, np.uint64)] * batch.num_rows
            for n, (doc, text, repeated) in enumerate(zip(*batch.columns)):
                if doc.is_valid and text.is_valid and (repeated.is_valid or level == 0):
                    words = hasher.of_words(text.as_py().encode("utf-8", "surrogatepass").split())
                    known = repeated.values.to_numpy().view(np.uint64) if level else None
                    out[n] = windows_to_try(words, lengths, level, known)
            if not out:
                continue
            hashes, row = np.concatenate(out), np.repeat(np.arange(len(out)), [len(o) for o in out])
            number = pc.rank(batch.column(0), tiebreaker="dense").to_numpy().astype(np.int32)
            sent, settled = known_in_batch(hashes, number[row], level == len(lengths) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[sent].view(np.int64)), batch.column(0).take(pa.array(row[sent])), pa.array(settled)],
                ["hash", "doc", "settled"])

    return docs.select("doc", "text", "repeated").mapInArrow(
        run, f"hash bigint, doc {docs.schema['doc'].dataType.simpleString()}, settled int")


def _found_elsewhere(tried: DataFrame, last: bool) -> DataFrame:
    """(doc, repeated): hashes of each document that others have too; on the ``last`` level, earlier ones."""
    group = Window.partitionBy("hash", "settled")
    elsewhere = F.min("doc").over(group) < F.col("doc") if last else F.count("*").over(group) > 1
    return (tried.withColumn("elsewhere", elsewhere).filter((F.col("settled") > 0) | F.col("elsewhere"))
            .groupBy("doc").agg(F.collect_list("hash").alias("repeated")))


def _remove(text: Column, repeated: Column, window_words: int) -> Column:
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    @F.arrow_udf(REMOVED)
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = WindowHasher()
        for texts, hashes in batches:
            rows = []
            for text, known in zip(texts, hashes):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                gone = np.zeros(len(words) + 1, np.int64)
                if known.is_valid:
                    windows = hasher.longer(hasher.of_words(words), 1, window_words)
                    starts = np.flatnonzero(np.isin(windows, known.values.to_numpy().view(np.uint64)))
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + window_words, -1)
                stays = np.cumsum(gone)[:-1] == 0
                kept = words if stays.all() else [w for w, s in zip(words, stays.tolist()) if s]
                rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode("utf-8", "surrogatepass")})
            yield pa.array(rows, kind)

    return run(text, repeated)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window_words: int = 13) -> DataFrame:
    """Remove each word inside a window of ``window_words`` words that also starts in a document with a
    smaller id. Windows are judged on the texts as given, not on what is left of them.

    Returns all columns with the new text, its words joined by one space, and ``n_words`` (before) and
    ``n_removed``, which replace columns of these names. Words are split at ASCII white space. Null and
    empty texts have no words. Rows with the same id count as one document; a row without an id keeps
    all words and removes none elsewhere.
    """
    lengths = doubling_lengths(window_words)
    doc, repeated, found = (free_name(docs, name) for name in ("doc", "repeated", "found"))
    known = None
    for level in range(len(lengths)):
        # The same join as below, so that texts are shuffled once for both.
        texts = docs.withColumn(repeated, F.lit(None).cast("array<bigint>")) if known is None else docs.join(
            known, F.col(id_col) == F.col(doc), "left")
        texts = texts.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.col(repeated).alias("repeated"))
        known = _found_elsewhere(_windows(texts, lengths, level), level == len(lengths) - 1).select(
            F.col("doc").alias(doc), F.col("repeated").alias(repeated))
    out = docs.join(known, F.col(id_col) == F.col(doc), "left").withColumn(
        found, _remove(F.col(text_col), F.col(repeated), window_words))
    return out.select(*[F.col(f"{found}.kept").alias(c) if c == text_col else F.col(c)
                        for c in docs.columns if c not in ("n_words", "n_removed")],
                      f"{found}.n_words", f"{found}.n_removed")
