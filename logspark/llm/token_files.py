"""Token ids of a corpus in binary shards with keyed access.

A shard holds the raw ids of its documents one after another, then an index: a minimal perfect hash
maps each document key to a slot that stores the key's fingerprint and its first row, and the row
leads to the offset of its ids. A lookup touches a constant number of places.

Layout: ids | row bounds | slots | keys (Arrow stream) | description (JSON) | its length | MAGIC.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logspark.llm.files import file_system, new_file, one_task_per_row
from logspark.llm.tokens import encoder

MAGIC = b"TOKSHRD1"
SLOT = np.dtype([("fingerprint", "<u4"), ("row", "<u4"), ("rows", "<u4")])
IDS_AT_ONCE = 4_000_000


def mix(keys: np.ndarray, salt: int) -> np.ndarray:
    """Another well-spread 64-bit hash of 64-bit hashes for each salt."""
    x = keys + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash in levels: a key settles in the first level where no other key meets it."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # bits as bytes of 0 and 1
        self.before = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.ranks = [np.cumsum(level, dtype=np.int64) - 1 for level in levels]

    @classmethod
    def build(cls, keys: np.ndarray, room: float = 1.5) -> PerfectHash:
        """``keys``: different 64-bit hashes."""
        levels: list[np.ndarray] = []
        while len(keys):
            size = int(room * len(keys)) + 1
            at = (mix(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone.astype(np.uint8))
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key from 0 on; for a key that was not built in, any slot or -1."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for n, level in enumerate(self.levels):
            at = (mix(keys[open_], n) % np.uint64(len(level))).astype(np.int64)
            here = level[at] == 1
            out[open_[here]] = self.before[n] + self.ranks[n][at[here]]
            open_ = open_[~here]
        return out


def key_hashes(keys: list, seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(str(k), seed) for k in keys), np.uint64, len(keys))


def build_index(keys: list) -> tuple[int, PerfectHash, np.ndarray]:
    """Seed, hash and slots for sorted ``keys``; equal keys share a slot, null keys have none."""
    first = [i for i, k in enumerate(keys) if k is not None and (i == 0 or keys[i - 1] != k)]
    ends = [*first[1:], len(keys)]
    seed = 0
    while len(np.unique(hashes := key_hashes([keys[i] for i in first], seed))) < len(first):
        seed += 1
    table = PerfectHash.build(hashes)
    slots = np.zeros(len(first), SLOT)
    at = table.slots(hashes)
    slots["fingerprint"][at] = hashes >> np.uint64(32)
    slots["row"][at] = first
    slots["rows"][at] = np.subtract(ends, first)
    return seed, table, slots


class ShardWriter:
    """Writes ids as they come and the index at the end."""

    def __init__(self, path: str, id_dtype: str):
        system, inner = file_system(path)
        self.path, self.file, self.dtype = path, system.open_output_stream(inner), id_dtype
        self.keys: list = []
        self.bounds = [0]

    def add(self, key: object, ids: bytes) -> None:
        self.file.write(np.frombuffer(ids, "<u4").astype(self.dtype).tobytes())
        self.keys.append(key)
        self.bounds.append(self.bounds[-1] + len(ids) // 4)

    def close(self, key_type: pa.DataType) -> None:
        seed, table, slots = build_index(self.keys)
        sink = pa.BufferOutputStream()
        batch = pa.record_batch([pa.array(self.keys, key_type)], ["key"])
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write_batch(batch)
        parts = [np.array(self.bounds, "<u8").tobytes(), slots.tobytes(), sink.getvalue().to_pybytes(),
                 *(np.packbits(level).tobytes() for level in table.levels)]
        about = json.dumps({"dtype": self.dtype, "tokens": self.bounds[-1], "seed": seed,
                            "parts": [len(p) for p in parts], "levels": [len(v) for v in table.levels]}).encode()
        self.file.write(b"".join([*parts, about, len(about).to_bytes(4, "little"), MAGIC]))
        self.file.close()


class Shard:
    """Keyed and sequential access to a shard; only the index is held in memory."""

    def __init__(self, path: str):
        system, inner = file_system(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        tail = self.file.read_at(12, size - 12)
        if tail[4:] != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        length = int.from_bytes(tail[:4], "little")
        about = json.loads(self.file.read_at(length, size - 12 - length))
        self.dtype, at, parts = np.dtype(about["dtype"]), about["tokens"] * np.dtype(about["dtype"]).itemsize, []
        for n in about["parts"]:
            parts.append(self.file.read_at(n, at))
            at += n
        self.seed, self.bounds, self.slots = about["seed"], np.frombuffer(parts[0], "<u8"), np.frombuffer(parts[1], SLOT)
        self.keys = pa.ipc.open_stream(parts[2]).read_all().column(0)
        self.table = PerfectHash([np.unpackbits(np.frombuffer(p, np.uint8), count=n)
                                  for p, n in zip(parts[3:], about["levels"])])

    def rows_of(self, keys: list) -> tuple[np.ndarray, np.ndarray]:
        """First row and number of rows of each key; no rows for a key that the shard does not hold."""
        hashes = key_hashes(keys, self.seed)
        at = self.table.slots(hashes)
        if not len(self.slots):
            return at, np.zeros(len(keys), np.int64)
        found = (at >= 0) & (self.slots["fingerprint"][at] == hashes >> np.uint64(32))
        return self.slots["row"][at].astype(np.int64), np.where(found, self.slots["rows"][at], 0)

    def ids(self, row: int, rows: int = 1) -> np.ndarray:
        """Ids of ``rows`` documents from ``row`` on."""
        start, end = int(self.bounds[row]), int(self.bounds[row + rows])
        width = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((end - start) * width, start * width), self.dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 2) -> DataFrame:
    """Write the ids of all documents in ascending order of ``id_col``; return the list of shards:
    shard (its place in that order), path, docs, tokens, start (ids in all shards before it).

    Each document ends with ``end_id``; a null or empty text is that id alone. Documents without an id
    come first and are stored without a key. Rows with the same id are stored next to each other under
    one key. An empty table gives an empty list.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, key_type, tokens = None, None, encoder(tokenizer_file)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            key_type = batch.schema.field(0).type
            for key, text in zip(batch.column(0), batch.column(1)):
                if writer is None:
                    small = max(tokens.vocabulary_size, end_id + 1) <= 2**16
                    writer = ShardWriter(new_file(folder, ".tokens"), "<u2" if small else "<u4")
                writer.add(key.as_py(), tokens.encode([text.as_py()])[0] + end)
        if writer:
            writer.close(key_type)
            yield pa.RecordBatch.from_pydict({"shard": [TaskContext.get().partitionId()], "path": [writer.path],
                                              "docs": [len(writer.keys)], "tokens": [writer.bounds[-1]]})

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    shards = ordered.mapInArrow(run, "shard bigint, path string, docs bigint, tokens bigint").checkpoint()
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, shards: DataFrame, id_type: str = "bigint") -> DataFrame:
    """(key, start, n_tokens, ids) of every document in ``shards``; ids as little-endian unsigned 32-bit.

    Rows are found through the index of their shard; ``start`` counts the ids of all documents before.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["path"], r["start"]) for b in batches for r in b.to_pylist()):
            shard = Shard(path)
            keys = shard.keys.to_pylist()
            named = [i for i, k in enumerate(keys) if k is not None and (i == 0 or keys[i - 1] != k)]
            first, count = shard.rows_of([keys[i] for i in named])
            spans = [(0, sum(k is None for k in keys)), *zip(first.tolist(), count.tolist())]
            rows = np.array([r for a, n in spans for r in range(a, a + n)], np.int64)
            at = 0
            while at < len(rows):
                stop = max(at + 1, int(np.searchsorted(shard.bounds, shard.bounds[rows[at]] + IDS_AT_ONCE)) - 1)
                part = rows[at:stop]  # rows without gaps: keys lie in the order of their rows
                block = shard.ids(int(part[0]), len(part)).astype("<u4").tobytes()
                cuts = (4 * (shard.bounds[part[0]:part[-1] + 2] - shard.bounds[part[0]])).tolist()
                yield pa.RecordBatch.from_arrays([
                    shard.keys.take(pa.array(part)).combine_chunks(),
                    pa.array(shard.bounds[part].astype(np.int64) + start),
                    pa.array((shard.bounds[part + 1] - shard.bounds[part]).astype(np.int64)),
                    pa.array([block[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                ], ["key", "start", "n_tokens", "ids"])
                at += len(part)

    return one_task_per_row(shards, "shard").select("path", "start").mapInArrow(
        run, f"key {id_type}, start bigint, n_tokens bigint, ids binary")


def find_documents(shards: DataFrame, keys: list, id_type: str = "bigint") -> DataFrame:
    """(key, n_tokens, ids) of the documents with one of ``keys``, which are sent to every shard.

    ``shards`` is the list that ``write_token_files`` returns; written as a table, it serves later sessions too. A
    key that no shard holds gives no row, nor does null, and one that several documents share gives a row for each.
    """
    wanted = list({k for k in keys if k is not None})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for b in batches for path in b.column(0).to_pylist()):
            shard = Shard(path)
            first, count = shard.rows_of(wanted)
            for key, start, rows in zip(wanted, first.tolist(), count.tolist()):
                if rows and shard.keys[start].as_py() == key:  # other keys can have the same fingerprint
                    ids = [shard.ids(row).astype("<u4") for row in range(start, start + rows)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([key] * rows, shard.keys.type), pa.array([len(i) for i in ids], pa.int64()),
                        pa.array([i.tobytes() for i in ids], pa.binary())], ["key", "n_tokens", "ids"])

    return one_task_per_row(shards, "shard").select("path").mapInArrow(run, f"key {id_type}, n_tokens bigint, ids binary")
