"""Tokenizers and search predicates over a text column.

Three different notions of "word" are kept apart on purpose:
  * ASCII tokens: maximal runs of ``[0-9A-Za-z]`` with case kept (``zzq_s5`` is two tokens,
    ``café`` gives ``caf``). Used by token search, phrase-by-tokens and the token posting table.
  * Unicode tokens: maximal runs of letters and decimal digits of any script, at least four code
    points long, first 32 per text. Used by document-frequency sampling.
  * Substrings: raw contiguous characters, no word boundaries at all.
Predicates put a cheap ``contains`` test in front of the exact test so most rows are rejected
before any regular expression or array is built.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_TOKEN = "[0-9A-Za-z]+"
NOT_TOKEN_CHAR = "[^0-9A-Za-z]"
UNICODE_TOKEN_MIN4 = "[\\p{L}\\p{Nd}]{4,}"
UNICODE_TOKEN_LIMIT = 32

_ASCII_TOKEN_RE = re.compile(ASCII_TOKEN)


def query_tokens(text: str) -> list[str]:
    """Split a query string the same way bodies are split (ASCII tokens, case kept)."""
    return _ASCII_TOKEN_RE.findall(text or "")


def check_single_token(tok: str) -> str:
    """A token query must be one whole ASCII token; anything holding a separator is rejected."""
    if not tok or not re.fullmatch(ASCII_TOKEN, tok):
        raise ValueError(f"not a single token: {tok!r} (only ASCII letters and digits)")
    return tok


def ascii_tokens(text: Column) -> Column:
    """Array of ASCII tokens in order; null text gives null."""
    return F.regexp_extract_all(text, F.lit(ASCII_TOKEN), 0)


def unicode_tokens_min4(text: Column, limit: int = UNICODE_TOKEN_LIMIT) -> Column:
    """First ``limit`` Unicode letter/digit runs of at least four code points."""
    return F.slice(F.regexp_extract_all(text, F.lit(UNICODE_TOKEN_MIN4), 0), 1, limit)


def _bounded(pattern: str) -> str:
    return f"(^|{NOT_TOKEN_CHAR}){pattern}({NOT_TOKEN_CHAR}|$)"


def has_token(text: Column, tok: str) -> Column:
    """True when ``tok`` is one of the ASCII tokens of ``text`` (case-sensitive)."""
    check_single_token(tok)
    return text.contains(tok) & text.rlike(_bounded(tok))


def has_all_tokens(text: Column, query: str) -> Column:
    """Every token of ``query`` is a token of ``text``, any order, any distance."""
    toks = query_tokens(query)
    if not toks:
        raise ValueError(f"query has no token: {query!r}")
    distinct = list(dict.fromkeys(toks))
    pred = None
    for t in distinct:
        p = has_token(text, t)
        pred = p if pred is None else (pred & p)
    return pred


def has_phrase_tokens(text: Column, phrase: str) -> Column:
    """The tokens of ``phrase`` appear at consecutive token positions of ``text``, in order."""
    toks = query_tokens(phrase)
    if not toks:
        raise ValueError(f"phrase has no token: {phrase!r}")
    pattern = _bounded(f"{NOT_TOKEN_CHAR}+".join(toks))
    pre = None
    for t in dict.fromkeys(toks):
        p = text.contains(t)
        pre = p if pre is None else (pre & p)
    return pre & text.rlike(pattern)


def has_substring(text: Column, needle: str) -> Column:
    """Raw contiguous substring, case-sensitive; ``%``, ``_`` and ``*`` are plain characters."""
    return text.contains(F.lit(needle))


def has_all_substrings(text: Column, needles: list[str]) -> Column:
    pred = None
    for n in needles:
        p = has_substring(text, n)
        pred = p if pred is None else (pred & p)
    return pred


def matches_regex(text: Column, pattern: str) -> Column:
    """Unanchored Java regular expression match; ``.`` does not match a newline."""
    return text.rlike(pattern)


def glob_to_regex(glob: str) -> str:
    """Whole-text glob: ``*`` any run (newlines included), ``?`` one character, rest literal."""
    out = ["(?s)\\A"]
    lit = []
    for ch in glob:
        if ch in "*?":
            if lit:
                out.append(re.escape("".join(lit)))
                lit = []
            out.append(".*" if ch == "*" else ".")
        else:
            lit.append(ch)
    if lit:
        out.append(re.escape("".join(lit)))
    out.append("\\z")
    return "".join(out)


def matches_glob(text: Column, glob: str) -> Column:
    pieces = [p for p in re.split(r"[*?]", glob) if p]
    pred = None
    if pieces:
        longest = max(pieces, key=len)
        pred = text.contains(F.lit(longest))
    full = text.rlike(glob_to_regex(glob))
    return full if pred is None else (pred & full)


def octet_length(text: Column) -> Column:
    """UTF-8 byte length."""
    return F.octet_length(text)


def preview(text: Column, n: int = 300) -> Column:
    """First ``n`` characters (code points)."""
    return F.substring(text, 1, n)
