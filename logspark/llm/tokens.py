"""Token ids of whole texts from a tokenizer file, as little-endian unsigned 32-bit bytes.

A tokenizer that drops white space and case treats each word of a text alone. Its ids are then looked up in
a cache of words, so the cost follows the number of different words and not the length of the
corpus. Other tokenizers get whole texts. Both ways give the ids that the tokenizers library gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np

#: A run of Latin letters with marks behind it: two pieces that the tokenizer takes apart as well.
LETTERS_AND_MARKS = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|]*)")
WORDS_CACHED = 600_000
WORDS_AT_ONCE = 48


class TokenEncoder:
    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        plain = self._ids(["of", "the", "of the", "the.", ".", "The", "É", "é"])
        any_case = plain[5] == plain[1] and plain[6] == plain[7]
        self.by_word = any_case and plain[2] == plain[0] + plain[1] and plain[3] == plain[1] + plain[4]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.vocabulary_size, bool)
        if suffix:
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.words: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters in groups and cut the ids after each token that ends a word."""
        groups = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._ids([" ".join(g) for g in groups])):
            ends = np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 1
            if len(ends) == len(group):
                cuts = [0, *(4 * ends).tolist()]
                found = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
            else:
                found = self._ids(group)
            self.words.update(zip((w.encode() for w in group), found))

    def _learn(self, missing: set[bytes]) -> None:
        simple, other = [], []
        for word in missing:
            text = word.decode("utf-8", "surrogatepass")
            match = LETTERS_AND_MARKS.fullmatch(text)
            if match and match[2]:
                simple.append((word, match[1].lower().encode(), match[2].encode()))
            elif match:
                simple.append((word, match[1].lower().encode(), b""))
            else:
                other.append(word)
        letters = {s[1] for s in simple if s[1] not in self.words}
        self._learn_letters([w.decode() for w in letters])
        marks = list({s[2] for s in simple if s[2] and s[2] not in self.words})
        other += marks
        self.words.update(zip(other, self._ids([w.decode("utf-8", "surrogatepass") for w in other])))
        self.words[b""] = b""
        for word, stem, mark in simple:
            self.words[word] = self.words[stem] + self.words[mark]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; none for a null or empty text."""
        if not self.by_word:
            return self._ids([t or "" for t in texts])
        out = []
        for text in texts:
            words = text.encode("utf-8", "surrogatepass").split() if text else []
            try:
                out.append(b"".join(map(self.words.__getitem__, words)))
            except KeyError:
                if len(self.words) > WORDS_CACHED:
                    self.words = {}
                self._learn({w for w in words if w not in self.words})
                out.append(b"".join(map(self.words.__getitem__, words)))
        return out


_encoders: dict[str, TokenEncoder] = {}


def encoder(tokenizer_file: str) -> TokenEncoder:
    """The encoder of this Python worker, kept from task to task with the words it knows."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TokenEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
