"""Exact token counts of every prefix of a text, by dynamic programming over its bytes.

The encoding of a prefix ends with one token, and before that token lies the encoding of a shorter prefix.
So the number of tokens of a prefix is one more than that of the shorter one, and one pass finds it for all
of them. Stored beside a text, the counts tell how much of it fits a budget without encoding it again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.llm.columns import free_name

#: White space as the split pattern of byte-level tokenizers has it.
BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
#: No token reaches from a character to white space behind it or from a letter to a mark behind it, so these
#: parts are encoded independently.
PARTS = re.compile(f"[{BLANK}]?[{LETTER}]+(?=[{BLANK}.,;:!?]|$)|[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
BLANKS = re.compile(f"[{BLANK}]*")
WORD = re.compile(f" ?[{LETTER}]+")
#: Endings that are split off whole, but in two while their last letter is missing.
LONG_ENDINGS = ("'re", "'ve", "'ll")
ENTRIES_CACHED = 600_000
STEP = np.dtype("<i2")


def printable_bytes() -> list[str]:
    """The character that stands for each byte in vocabularies of byte-level tokenizers: the byte's own in
    Latin-1 if that is visible, else the next of those from U+0100 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255 and b != 173)]
    return [chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)]


class Neighbours(dict):
    """Whether two tokens stay as they are when one follows the other, tried out once for each pair."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, pair: tuple[bytes, bytes]) -> bool:
        if len(self) > 4 * ENTRIES_CACHED:
            self.clear()
        self[pair] = self.encode(pair[0] + pair[1]) == [*pair]
        return self[pair]


class PrefixCounter:
    """Counts tokens for one file of the tokenizers library that holds a byte-level BPE."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            parts = json.load(f)
        splits, model = parts["pre_tokenizer"] or {}, parts["model"]
        if (splits.get("type"), splits.get("use_regex", True), splits.get("add_prefix_space")) != ("ByteLevel", True, False) \
                or parts["normalizer"] or model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError(f"{tokenizer_file} holds no plain byte-level BPE")
        added = parts["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{tokenizer_file} has added tokens that take in their surroundings")
        self.split = Tokenizer.from_file(tokenizer_file).pre_tokenizer.pre_tokenize_str
        self.special = re.compile("|".join(re.escape(t["content"]) for t in added) or "(?!)")
        alone = Tokenizer.from_str(json.dumps(parts | {"pre_tokenizer": None, "added_tokens": []}))
        shown = dict(enumerate(printable_bytes()))
        as_bytes = {ord(c): b for b, c in shown.items()}
        by_id = {i: token.translate(as_bytes).encode("latin-1") for token, i in model["vocab"].items()}

        def encode(raw: bytes) -> list[bytes]:
            return [by_id[i] for i in alone.encode(raw.decode("latin-1").translate(shown), add_special_tokens=False).ids]

        self.tokens = {t for t in by_id.values() if encode(t) == [t]}
        self.neighbours = Neighbours(encode)
        self.pieces: dict[bytes, list[int]] = {}
        self.parts: dict[str, bytes] = {}

    def _piece(self, raw: bytes) -> list[int]:
        """Tokens of the first 0, 1, 2 ... bytes of a piece that is encoded as a whole."""
        if raw in self.pieces:
            return self.pieces[raw]
        tokens, neighbours = self.tokens, self.neighbours
        counts, last, start = [0], [b""], 0
        for end in range(1, len(raw) + 1):
            # Exactly one token can end the prefix: often the last one and a byte more, else mostly a short one.
            token = raw[start:end]
            if token not in tokens or start and not neighbours[last[start], token]:
                for start in range(end - 1, -1, -1):
                    token = raw[start:end]
                    if token in tokens and (not start or neighbours[last[start], token]):
                        break
            counts.append(counts[start] + 1)
            last.append(token)
        if len(self.pieces) > ENTRIES_CACHED:
            self.pieces.clear()
        self.pieces[raw] = counts
        return counts

    def _part(self, part: str) -> bytes:
        """Change of the count with each character of a part."""
        if WORD.fullmatch(part):
            raw = part.encode()
            counts = self._piece(raw)
            if len(raw) > len(part):
                counts = [n for n, following in zip(counts, raw + b" ") if following & 0xC0 != 0x80]
            return array("h", map(sub, counts[1:], counts)).tobytes()
        counts, before = [0], 0
        for _, (start, end) in self.split(part):
            piece = part[start:end]
            found = self._piece(piece.encode("utf-8", "surrogatepass"))
            counts += [before + found[i] for i in accumulate(len(c.encode("utf-8", "surrogatepass")) for c in piece)]
            if piece in LONG_ENDINGS:
                counts[-2] = before + self._piece(b"'")[-1] + self._piece(piece[1].encode())[-1]
            before = counts[-1]
        blanks = BLANKS.match(part).end()
        if 1 < blanks < len(part):  # the last of them goes with what follows, unless nothing follows
            counts[blanks] = self._piece(part[:blanks].encode())[-1]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _plain(self, text: str) -> bytes:
        parts = PARTS.findall(text)
        try:
            return b"".join(map(self.parts.__getitem__, parts))
        except KeyError:
            if len(self.parts) > ENTRIES_CACHED:
                self.parts.clear()
            for part in parts:
                if part not in self.parts:
                    self.parts[part] = self._part(part)
            return b"".join(map(self.parts.__getitem__, parts))

    def steps(self, text: str | None) -> np.ndarray:
        """How the number of tokens changes with each character; the sum of the first n changes is the
        number of tokens of the first n characters. A null text has no characters."""
        found, at = [], 0
        for match in self.special.finditer(text or ""):
            start, end = match.start() - at, match.end() - at
            changes = np.frombuffer(self._plain(text[at:match.end() - 1]), STEP)  # plain text until it is complete
            found += [changes, np.array([1 - changes[start:].sum()], STEP)]
            at += end
        return np.concatenate([*found, np.frombuffer(self._plain((text or "")[at:]), STEP)])


_counters: dict[str, PrefixCounter] = {}


def prefix_counter(tokenizer_file: str) -> PrefixCounter:
    """The counter of this Python worker, kept from task to task with the words it knows."""
    if tokenizer_file not in _counters:
        _counters[tokenizer_file] = PrefixCounter(tokenizer_file)
    return _counters[tokenizer_file]


def count_prefix_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text",
                        steps_col: str = "token_steps", total_col: str = "n_tokens") -> DataFrame:
    """Add the tokens of each whole text, and for each of its characters the change that it brings, as
    little-endian signed 16-bit numbers.

    Counts are those of the tokenizers library without tokens for beginning and end; strings of added tokens
    inside a text count as these. Null and empty texts have no tokens. Other columns pass through, and columns
    named like the new ones are replaced.
    """
    kind = pa.struct([("steps", pa.binary()), ("total", pa.int64())])

    @F.arrow_udf("struct<steps: binary, total: bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = prefix_counter(tokenizer_file)
        for texts in batches:
            steps = [counter.steps(text.as_py()) for text in texts]
            yield pa.array([{"steps": s.tobytes(), "total": int(s.sum(dtype=np.int64))} for s in steps], kind)

    found = free_name(docs, "found")
    return (docs.withColumn(found, count(text_col))
            .withColumns({steps_col: F.col(f"{found}.steps"), total_col: F.col(f"{found}.total")}).drop(found))


def fit_budget(counted: DataFrame, budget: int, steps_col: str = "token_steps",
               chars_col: str = "fitting_chars") -> DataFrame:
    """Add the length of the longest prefix that has at most ``budget`` tokens, from the stored changes alone.
    Null where these are null."""

    @F.arrow_udf("bigint")
    def fitting(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for stored in batches:
            found = []
            for steps in stored:
                if steps.is_valid:
                    counts = np.cumsum(np.frombuffer(steps.as_buffer(), STEP), dtype=np.int64)
                    fits = np.flatnonzero(counts <= budget)
                    found.append(int(fits[-1]) + 1 if len(fits) else 0)
                else:
                    found.append(None)
            yield pa.array(found, pa.int64())

    return counted.withColumn(chars_col, fitting(steps_col))
