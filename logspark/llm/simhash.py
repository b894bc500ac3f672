"""Near-duplicate documents by SimHash fingerprints and the pigeonhole principle.

A fingerprint is cut into blocks. Fingerprints that differ in few bits agree in some blocks, so it is
enough to compare those that share a choice of blocks. Equal fingerprints are one node from the
start; only links between different fingerprints are searched and followed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.llm.components import connected_components

BITS = 64
#: A byte lane counts to 255, so set bits are added up in runs of so many hashes.
RUN = 255


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of the unsigned 64-bit ``hashes``."""
    n = len(hashes)
    padded = np.zeros(-(-n // RUN) * RUN, np.uint64)
    padded[:n] = hashes
    lanes = np.uint64(0x0101010101010101)
    out = 0
    for bit in range(8):
        runs = ((padded >> np.uint64(bit)) & lanes).reshape(-1, RUN).sum(1, dtype=np.uint64)
        counts = runs.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > n):
            out |= 1 << (8 * int(byte) + bit)
    return out


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash over word shingles; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hash_of = xxhash.xxh64_intdigest
    return majority_bits(np.fromiter((hash_of(s, 42) for s in shingles), np.uint64))


def fingerprint_column(text_col: str, shingle_words: int):
    @F.arrow_udf("bigint")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.array(values.view(np.int64))

    return compute(text_col)


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """One mask for each choice of ``blocks - max_bits`` blocks, as signed 64-bit numbers.

    ``max_bits`` differing bits lie in at most so many blocks: the others agree.
    """
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = (sum(chosen) for chosen in combinations(parts, blocks - max_bits))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """(id, fingerprint, component_id, n_links) for each row of ``docs``.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are linked; ``component_id`` is
    the smallest id that links lead to, the document's own included, and ``n_links`` counts the other
    fingerprints within ``max_bits``. Words are split at ASCII white space, A-Z in lower case; a text
    of fewer words than a shingle is one shingle, and texts without words (null, empty, blank) all
    have fingerprint 0. Repeated rows stay repeated; rows without an id are grouped like others
    but name no component unless the whole group lacks ids.

    More ``blocks`` give longer keys, so fewer chance meetings, for more keys per fingerprint.
    """
    marked = docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle_words).alias("fingerprint"))
    marked = marked.checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("id").alias("least_id"))

    masks = F.array(*[F.lit(m) for m in block_masks(max_bits, blocks)])
    keyed = (marked.select("fingerprint").distinct()
             .select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
             .select("fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")))
    other = keyed.withColumnRenamed("fingerprint", "other")
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    links = (keyed.join(other, ["choice", "key"])
             .filter((F.col("fingerprint") < F.col("other")) & (apart <= max_bits))
             .select("fingerprint", "other").distinct().checkpoint())

    groups = connected_components(links, "fingerprint", "other")
    degree = (links.select("fingerprint").union(links.select("other"))
              .groupBy("fingerprint").agg(F.count("*").alias("n_links")))
    linked = (nodes.join(groups, F.col("fingerprint") == F.col("node"))
              .groupBy("component").agg(F.min("least_id").alias("component_id")))
    named = (groups.join(linked, "component").join(degree, F.col("node") == F.col("fingerprint"))
             .select("node", "component_id", "n_links"))
    alone = nodes.join(named, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component_id", "least_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return marked.join(alone, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id", "n_links")
