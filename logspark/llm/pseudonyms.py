"""Replace personal numbers, dates and addresses in texts by format-preserving pseudonyms.

A value that passes the checks of its kind (check digits, number ranges, calendar) is permuted by a keyed
Feistel network over all values of its format. The same value therefore gets the same pseudonym in every
document, however it is punctuated, different values never meet in one pseudonym, and only the key leads
back. A result that would not pass the checks is permuted again until one does.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.llm.columns import free_name

ROUNDS = 10
FOUND = "struct<text: string, found: array<struct<kind: string, pseudonym: string>>>"
ARROW_FOUND = pa.struct([
    ("text", pa.string()),
    ("found", pa.list_(pa.struct([("kind", pa.string()), ("pseudonym", pa.string())]))),
])
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
#: Country codes of one and two digits; all others have three.
COUNTRY_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
#: Digits of a telephone number after the country code, by country; where they vary, from the least to the most.
PHONE_DIGITS = {
    "7": "220|238|248|269|354|423|501|592|673|679|960",
    "8": "4[57]|65|216|22[23678]|232|235|350|35[67]|37[0134]|38[269]|50[2-6]|509|591|598|85[23]|96[58]|97[346]|993",
    "9": "27|3[134]|4[018]|56|61|9[34]|212|221|233|237|244|25[0156]|26[01]|351|375|380|42[01]|966|99[24-68]",
    "10": "7|30|58|9[018]",
    "7,9": "46|243|353|359|381|595",
    "8,9": "32|36|51|66|213|218|258|355|377|385|387|593|886|962|97[0-2]",
    "8,10": "20|57|6[034]|82|234|254|880|964|977",
    "9,10": "44|8[14]|92",
    "10,11": "5[245]|86",
    "6,11": "39|49",
}
NORTH_AMERICAN = re.compile(r"[2-9]\d\d[2-9]\d{6}")
#: Not in use, but meant as a telephone number if +1 stands before it.
NORTH_AMERICAN_FORMAT = re.compile(r"(?![2-9]\d\d[2-9])\d{10}")
#: A first 0 stays one: it is a trunk or area prefix, and no other number may come to begin like one.
ZERO_FIRST, OTHER_FIRST = re.compile(r"0\d*"), re.compile(r"[1-9]\d*")
SOCIAL_SECURITY = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}")


#: Countries by the length of their account numbers, country and check digits included.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}


class Feistel:
    """A keyed permutation of the numbers below any ``size``."""

    def __init__(self, key: bytes):
        self.key = blake2b(key, digest_size=32).digest()

    def _once(self, value: int, size: int, tweak: str, inverse: bool) -> int:
        """Permute the numbers below a * b, the smallest such rectangle that holds ``size``."""
        a = isqrt(size - 1) + 1
        b = -(-size // a)
        left, right = divmod(value, b)
        for n in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            seen = right if n % 2 == 0 else left
            digest = blake2b(f"{tweak}|{size}|{n}|{seen}".encode(), key=self.key, digest_size=64).digest()
            step = int.from_bytes(digest, "big") * (-1 if inverse else 1)
            if n % 2 == 0:
                left = (left + step) % a
            else:
                right = (right + step) % b
        return left * b + right

    def permute(self, value: int, size: int, tweak: str, allowed: Callable[[int], bool] = lambda _: True,
                inverse: bool = False) -> int:
        """The pseudonym of ``value`` among the ``allowed`` numbers below ``size``, or the way back."""
        while True:
            value = self._once(value, size, tweak, inverse)
            if value < size and allowed(value):
                return value


class Kind(NamedTuple):
    name: str
    pattern: str
    #: (permutation, text found, inverse) to its pseudonym; None if it fails the checks.
    replace: Callable[[Feistel, str, bool], str | None]


def digits_of(text: str) -> str:
    return re.sub(r"\D", "", text)


def refill(text: str, characters: str) -> str:
    """``text`` with its letters and digits replaced in turn, punctuation as it was."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in text)


def permute_digits(feistel: Feistel, digits: str, tweak: str, inverse: bool, valid: re.Pattern | None = None) -> str:
    width = len(digits)
    allowed = (lambda v: bool(valid.fullmatch(f"{v:0{width}d}"))) if valid else (lambda _: True)
    return f"{feistel.permute(int(digits), 10 ** width, tweak, allowed, inverse):0{width}d}"


def permute_characters(feistel: Feistel, text: str, tweak: str, inverse: bool) -> str:
    """Permute ASCII digits among digits and letters among letters of their case; the rest stays."""
    bases = [(10, "0") if "0" <= c <= "9" else (26, "a") if "a" <= c <= "z" else (26, "A") if "A" <= c <= "Z" else (1, c)
             for c in text]
    value, size = 0, 1
    for c, (base, zero) in zip(text, bases):
        value, size = value * base + ord(c) - ord(zero), size * base
    value, out = feistel.permute(value, size, tweak, inverse=inverse), []
    for base, zero in reversed(bases):
        value, c = divmod(value, base)
        out.append(chr(ord(zero) + c))
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a payment card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-1::-2])
    return str(-(sum(doubled) + sum(map(int, digits[-2::-2]))) % 10)


def card(feistel: Feistel, text: str, inverse: bool) -> str | None:
    """Payment card: the first digit (its network) stays and the check digit is made to fit."""
    digits = digits_of(text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    new = digits[0] + permute_digits(feistel, digits[1:-1], "card", inverse)
    return refill(text, new + luhn_digit(new))


def phone(feistel: Feistel, text: str, inverse: bool) -> str | None:
    """Telephone number: the country code stays, and so does a (0) behind it, which is not dialled with it."""
    digits = digits_of(text)
    country = COUNTRY_CODE.match(digits)[0] if text.startswith("+") else "1" if len(digits) == 11 else ""
    kept = country + "0" * bool(re.match(rf"\+{country}[ .-]?\(0\)", text))
    own = digits[len(kept):]
    american = country in ("", "1")
    if len(country + own) > 15 or len(own) < 6:
        return None
    kinds = (NORTH_AMERICAN, NORTH_AMERICAN_FORMAT)[:1 + text.startswith("+")] if american else (ZERO_FIRST, OTHER_FIRST)
    valid = next((k for k in kinds if k.fullmatch(own)), None)
    if not valid:
        return None
    return refill(text, kept + permute_digits(feistel, own, f"phone {country or 1}", inverse, valid))


def social_security(feistel: Feistel, text: str, inverse: bool) -> str | None:
    digits = digits_of(text)
    if not SOCIAL_SECURITY.fullmatch(digits):
        return None
    return refill(text, permute_digits(feistel, digits, "social security", inverse, SOCIAL_SECURITY))


def iban_check(country: str, account: str) -> str:
    number = "".join(str(int(c, 36)) for c in f"{account}{country}00")
    return f"{98 - int(number) % 97:02d}"


def iban(feistel: Feistel, text: str, inverse: bool) -> str | None:
    """Bank account: the country stays and the check digits are made to fit."""
    plain = text.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if not 11 <= len(account) <= 30 or iban_check(country, account) != check:
        return None
    new = permute_characters(feistel, account, f"iban {country}", inverse)
    return refill(text, country + iban_check(country, new) + new)


def ip_address(feistel: Feistel, text: str, inverse: bool) -> str | None:
    parts = text.split(".")
    if any(int(p) > 255 or str(int(p)) != p for p in parts):
        return None
    value = feistel.permute(int.from_bytes(map(int, parts), "big"), 2**32, "ip", inverse=inverse)
    return ".".join(map(str, value.to_bytes(4, "big")))


def calendar_date(feistel: Feistel, text: str, inverse: bool) -> str | None:
    """Date of 1900 to 2099: year first, or day first, or month first between slashes where both can be."""
    a, mark, b, _, c = re.split(r"([-/.])", text)
    year_first = len(a) == 4
    month_first = mark == "/" and not year_first and int(a) <= 12
    year, month, day = (a, b, c) if year_first else (c, a, b) if month_first else (c, b, a)
    try:
        value = date(int(year), int(month), int(day)).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= value <= LAST_DAY:
        return None
    # Between slashes, a day first is only told from a month by being over 12: so must the pseudonym's.
    late_days = mark == "/" and not year_first and not month_first
    new = date.fromordinal(FIRST_DAY + feistel.permute(
        value - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "late date" if late_days else "date",
        lambda v: not late_days or date.fromordinal(FIRST_DAY + v).day > 12, inverse))
    y, m, d = f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}"
    return mark.join((y, m, d) if year_first else (m, d, y) if month_first else (d, m, y))


def email(feistel: Feistel, text: str, inverse: bool) -> str | None:
    """Mail address in lower case: all but the top-level domain is permuted."""
    own, dot, top = text.lower().rpartition(".")
    return permute_characters(feistel, own, "email", inverse) + dot + top


def iban_pattern() -> str:
    """An account number as long as its country's are, so that a word behind it stays out; other countries' as
    long as it goes."""
    known = [rf"(?:{countries})\d\d(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
             for n, countries in IBAN_LENGTHS.items()]
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(known)}|[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,4}})?)"


def foreign_phone_pattern() -> str:
    """A telephone number that ends where its country's numbers can end, or else after 15 digits at most."""
    digit = r"(?:[ .-]?\(?\d\)?)"
    known = [rf"(?:{countries})(?:[ .-]?\(0\))?{digit}{{{n}}}" for n, countries in PHONE_DIGITS.items()]
    return rf"\+(?!1)(?:{'|'.join(known)}|\d{digit}{{6,14}})"


#: In this order; the first kind whose pattern and checks a place in the text passes takes it.
KINDS = [
    Kind("email", r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}", email),
    Kind("iban", iban_pattern(), iban),
    Kind("date", r"(?:\d{4}([-/.])\d\d\1\d\d|\d\d([-/.])\d\d\2\d{4})", calendar_date),
    Kind("ip", r"\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", ip_address),
    Kind("social_security", r"\d{3}-\d\d-\d{4}", social_security),
    Kind("card", r"[2-6](?:\d{12,18}|\d{3}(?:([ -])\d{4}\1\d{4}\1\d{4}|([ -])\d{6}\2\d{5}))", card),
    Kind("phone", rf"(?:{foreign_phone_pattern()}" r"|\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}"
                  r"|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})", phone),
]
#: Values stand alone: no letter, digit or sign that would make them part of something longer.
PATTERNS = [(k, re.compile(rf"(?<![A-Za-z0-9_+])(?<!\d[.-]){k.pattern}(?![A-Za-z0-9_])", re.ASCII)) for k in KINDS]
#: A stretch that can hold a number or date of any kind, but for up to four characters before its first digit.
STRETCH = re.compile(r"[0-9][0-9A-Z ()+./-]{6,}")


def pseudonymise(text: str, feistel: Feistel, inverse: bool = False) -> tuple[str, list[tuple[str, str]]]:
    """The text with pseudonyms, and the (kind, pseudonym) pairs in the order of the text."""
    stretches = [(max(0, m.start() - 4), m.end() + 1) for m in STRETCH.finditer(text)]
    taken: list[tuple[int, int, str, str]] = []
    covered = bytearray(len(text))
    for kind, pattern in PATTERNS:
        where = stretches if kind.name != "email" else [(0, len(text))] if "@" in text else []
        for match in (m for start, end in where for m in pattern.finditer(text, start, end)):
            start, end = match.span()
            if 1 not in covered[start:end] and (new := kind.replace(feistel, match[0], inverse)):
                taken.append((start, end, kind.name, new))
                covered[start:end] = b"\x01" * (end - start)
    taken.sort()
    parts, at = [], 0
    for start, end, _, new in taken:
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]]), [(kind, new) for _, _, kind, new in taken]


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text", found_col: str = "found",
                          inverse: bool = False) -> DataFrame:
    """All columns of ``docs`` with pseudonyms in the text, and ``found_col``: kind and pseudonym of each
    value replaced, in the order of the text.

    Mail and IP addresses, bank accounts, payment cards, social security and telephone numbers and dates are
    replaced if they pass the checks of their kind; everything else stays as it is. With ``inverse`` and
    the same key the values come back. A null text stays null and an empty one empty, both with nothing
    found. Rows may repeat; an existing ``found_col`` is replaced.
    """
    @F.arrow_udf(FOUND)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feistel = Feistel(key)
        for texts in batches:
            rows = []
            for text in texts.to_pylist():
                new, found = pseudonymise(text, feistel, inverse) if text else (text, [])
                rows.append({"text": new, "found": [{"kind": k, "pseudonym": p} for k, p in found]})
            yield pa.array(rows, ARROW_FOUND)

    result = free_name(docs, "result")
    kept = [c for c in docs.columns if c != found_col]
    return docs.withColumn(result, run(text_col)).select(
        *[F.col(f"{result}.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in kept],
        F.col(f"{result}.found").alias(found_col))
