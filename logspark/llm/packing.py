"""Pack tokenised documents into training sequences by harmonic classes.

Class k holds documents that fit k times into a sequence but not k + 1 times, and k of them make up one. The room
they leave goes to shorter documents that wait for others of their class, whole as long as one fits. Only then is
one cut, so that a sequence holds one cut at most. Every task fills the classes on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from logspark.llm.tokens import encoder

ID_BYTES = 4
ROWS_AT_ONCE = 20_000
#: A sequence counts as full if less than this part of it (one in so many tokens) is left.
PADDED_SHARE = 128


class Piece(NamedTuple):
    doc: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        at = tokens * ID_BYTES
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + tokens, ids=self.ids[at:])


class Bins:
    """Documents that wait for others of their class, or one sequence with room that none of them can fill."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.waiting: dict[int, list[Piece]] = {}
        self.open: list[Piece] = []
        self.room = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Sequences that are complete with ``piece``, which must fit into one."""
        if self.open:
            head, piece = piece.cut(min(self.room, piece.length))
            self.open.append(head)
            self.room -= head.length
            if self.room <= self.capacity // PADDED_SHARE:
                yield self.open
                self.open = []
            if not piece.length:
                return
        fitting = self.capacity // piece.length
        self.waiting.setdefault(fitting, []).append(piece)
        if len(self.waiting[fitting]) == fitting:
            yield from self.fill(self.waiting.pop(fitting))

    def fill(self, sequence: list[Piece]) -> Iterator[list[Piece]]:
        """``sequence`` with waiting documents in its room, the longest first, and a part of one where none fits."""
        room = self.capacity - sum(p.length for p in sequence)
        for fitting in sorted(self.waiting):
            while fitting in self.waiting and self.waiting[fitting][-1].length <= room:
                sequence.append(self.take(fitting))
                room -= sequence[-1].length
        if room <= self.capacity // PADDED_SHARE:
            yield sequence
        elif self.waiting:
            head, tail = self.take(min(self.waiting)).cut(room)
            yield [*sequence, head]
            yield from self.add(tail)
        else:
            self.open, self.room = sequence, room

    def take(self, fitting: int) -> Piece:
        piece = self.waiting[fitting].pop()
        if not self.waiting[fitting]:
            del self.waiting[fitting]
        return piece

    def finish(self) -> Iterator[list[Piece]]:
        """What is left: full sequences, then sequences whose lengths are powers of two."""
        while sum(p.length for held in self.waiting.values() for p in held) >= self.capacity:
            yield from self.fill([self.take(min(self.waiting))])
        rest = self.open + [p for fitting in sorted(self.waiting) for p in self.waiting[fitting]]
        while rest:
            room = 1 << (sum(p.length for p in rest).bit_length() - 1)
            sequence = []
            while room:
                head, tail = rest[0].cut(min(room, rest[0].length))
                sequence.append(head)
                room -= head.length
                rest[:1] = [tail] if tail.length else []
            yield sequence


def pack(docs: Iterator[tuple[object, bytes]], capacity: int) -> Iterator[list[Piece]]:
    """Sequences from (document, token ids). Holds less than one sequence per class in memory."""
    bins = Bins(capacity)
    for doc, ids in docs:
        rest = Piece(doc, 0, ids, len(ids) // ID_BYTES)
        while rest.length > capacity:
            full, rest = rest.cut(capacity)
            yield [full]
        yield from bins.add(rest)
    yield from bins.finish()


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece: id, start (tokens of its document before it), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence.

    Each document is its token ids followed by ``end_id``; a null or empty text is that id alone.
    Every token lies in exactly one piece. Sequences hold ``capacity`` tokens at most; those that hold
    fewer are to be padded, unless their length is a power of two. Documents longer than ``capacity`` are cut into
    full sequences and a rest, others only where they fill the room that whole documents leave. Repeated rows are packed each for
    itself. Sequence ids are unique but have gaps. No rows, no sequences.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        arrow_type = None

        def tokenised() -> Iterator[tuple[object, bytes]]:
            nonlocal arrow_type
            for batch in batches:
                arrow_type = batch.schema.field(0).type
                for doc, text in zip(batch.column(0), batch.column(1)):
                    yield doc.as_py(), encode([text.as_py()])[0] + end

        def as_batch() -> pa.RecordBatch:
            docs_, *others = zip(*rows)
            types = pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()
            return pa.RecordBatch.from_arrays(
                [pa.array(docs_, arrow_type), *(pa.array(v, t) for v, t in zip(others, types))],
                [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        sequence_id, rows = TaskContext.get().partitionId() << 33, []
        for sequence in pack(tokenised(), capacity):
            offset = 0
            for p in sequence:
                rows.append((p.doc, p.start, p.length, p.ids, p.doc_tokens, sequence_id, offset))
                offset += p.length
            sequence_id += 1
            if len(rows) >= ROWS_AT_ONCE:
                yield as_batch()
                rows = []
        if rows:
            yield as_batch()

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
             "sequence_id bigint, offset bigint")
