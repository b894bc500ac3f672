"""Exact search for the highest inner products of integer vectors with MaxScore.

Dimensions are the terms of a query. In a shard of vectors each dimension has a list of values and
bounds on what it can add to a score. The scores of a few vectors give a first threshold. Terms whose bounds
together cannot lift a vector over it, if all others add their least, are non-essential: the lists of the essential
terms are added up for all vectors, and the other lists are probed only for vectors that can still get there. The
best k of all shards are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lists probed between two looks at which vectors can still reach the best k.
PROBES = 8
#: Vectors scored in full for the first threshold, as a multiple of k.
FIRST_SCORED = 20
#: Score of the query's own row, below all others.
OUT = -2**62


def kth_best(scores: np.ndarray, k: int) -> int:
    """The k-th highest score."""
    return np.partition(scores, len(scores) - k)[len(scores) - k]


class Shard:
    """Vectors by dimension, so that each term has a list of its values."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.lists = ids[order], np.ascontiguousarray(vectors[order].T)
        self.least, self.most = self.lists.min(1), self.lists.max(1)

    def best(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the k best vectors but the query's own, ties to the smaller id."""
        ends = np.sort(np.stack([query * self.least, query * self.most]), axis=0)
        terms = np.argsort(ends[0] - ends[1], kind="stable")  # the widest range first
        low, high = ends[0][terms], ends[1][terms]
        rest_low = np.r_[np.cumsum(low[::-1])[::-1], 0]
        rest_high = np.r_[np.cumsum(high[::-1])[::-1], 0]
        others = np.flatnonzero(self.ids != own_id)
        k = min(k, len(others))
        if not k:
            return others, others
        threshold = kth_best(query @ self.lists[:, others[:FIRST_SCORED * k]], k)
        # the least of the terms in front and the most of all others stay below the threshold
        essential = int(np.argmax(rest_low[0] - rest_low + rest_high < threshold)) or len(terms)
        rows, scores = slice(None), np.where(self.ids == own_id, OUT, 0)
        for term in terms[:essential]:
            scores += query[term] * self.lists[term]
        for at in range(essential, len(terms) + 1, PROBES):
            threshold = max(threshold, kth_best(scores, k) + rest_low[at])
            able = np.flatnonzero(scores + rest_high[at] >= threshold)
            if 4 * len(able) < len(scores) or at + PROBES > len(terms):  # else whole lists are read faster
                rows, scores = able if isinstance(rows, slice) else rows[able], scores[able]
            for term in terms[at:at + PROBES]:
                scores += query[term] * self.lists[term, rows]
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[order], scores[order]


def best_inner_products(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding",
                        scale: int = 1024, k: int = 10, shard_rows: int = 16_384, block_rows: int = 16_384) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` best vectors for each row where ``is_query`` holds.

    Components become floor(scale * x); the score is their integer inner product. Every other row is a
    candidate; ties go to the smaller id. Vectors that are null or hold null or non-finite components,
    and rows without an id, take no part. Queries only meet vectors of the same number of dimensions.
    Rows with the same id are each a candidate, and one query.

    Vectors are dealt to shards and queries to blocks of bounded size, and each block meets each shard
    in a task of its own. Blocks are as large as shards, which keeps the copies of both few.
    """
    x = F.col(vector_col)
    sound = x.isNotNull() & F.col(id_col).isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.filter(sound).select(
        F.col(id_col).cast("bigint").alias("id"), F.size(x).alias("width"), is_query.alias("asks"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("bigint")).alias("vector"))
    n, asked = whole.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-n // shard_rows) or 1, -(-asked // block_rows) or 1
    salt = F.xxhash64("id", "vector")
    dealt = whole.select("id", "width", "vector", F.pmod(salt, F.lit(shards)).alias("shard"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = (whole.filter("asks").dropDuplicates(["id"])
               .select("id", "width", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                       F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard")))

    def search(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if candidates.num_rows and asking.num_rows:
            ids, lists = _matrix(candidates)
            shard = Shard(ids, lists)
            for query_id, query in zip(*_matrix(asking)):
                rows, scores = shard.best(query_id, query, k)
                out["query_id"].append(np.full(len(rows), query_id))
                out["id"].append(shard.ids[rows])
                out["score"].append(scores)
        return pa.table({name: pa.array(np.concatenate(v) if v else [], pa.int64()) for name, v in out.items()})

    cell = ["shard", "block", "width"]
    found = dealt.groupBy(cell).cogroup(queries.groupBy(cell)).applyInArrow(
        search, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table["vector"].chunks])
    return table["id"].to_numpy(), flat.reshape(table.num_rows, -1)
