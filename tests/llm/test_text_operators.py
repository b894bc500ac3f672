"""Operators that search, clean and mark texts, against plain Python on small rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import date
from math import log

import pytest

from logspark.llm import decontaminate, language, lines, passages, pseudonyms

DOCS = "doc_id bigint, text string, doc string, found string, n_words string"


def documents(spark, texts, ids=None):
    """Rows with further columns whose names the operators use themselves."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in zip(ids, texts)], DOCS)


def random_texts(words: int, n: int, seed: int = 1) -> list[str]:
    """Made-up texts over few words, so that passages repeat."""
    rng = random.Random(seed)
    passages_ = [" ".join(rng.choices("abcdefgh", k=rng.randint(10, 40))) for _ in range(6)]
    return [" ".join([*rng.choices("stuvw", k=rng.randint(0, words)), rng.choice(passages_),
                      *rng.choices("stuvw", k=rng.randint(0, words))]) for _ in range(n)]


# --- benchmark passages ---------------------------------------------------------------------------

def hits_by_comparison(text, items, size=13):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item_id, item in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        n = min(size, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for start in range(len(words) - n + 1):
            if n and tuple(words[start:start + n]) in windows:
                hit |= set(range(start, start + n))
                found.add(item_id)
    return len(words), len(hit), sorted(found - {None})


@pytest.mark.parametrize("pass_words", [2_000_000, 30])
def test_benchmark_passages_match_a_comparison_of_all_windows(spark, monkeypatch, pass_words):
    monkeypatch.setattr(decontaminate, "PASS_WORDS", pass_words)
    texts = random_texts(30, 30)
    items = [("i1", texts[0]), ("i2", texts[3].upper()), ("i10", "Short ITEM"), ("i3", None), ("i4", ""), (None, texts[5]),
             ("i5", "x"), ("i1", "short item")]
    texts += [None, "", "a short, item!", "X", "é x" * 3, " ".join(["long"] * 50_000) + " short item", texts[0]]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontaminate.find_benchmark_passages(documents(spark, texts), benchmark, found_col="marks")
    rows = got.select("doc_id", "doc", "marks.n_words", decontaminate.hit_words("marks"), "marks.items").collect()
    assert len(rows) == len(texts)
    for doc_id, extra, *rest in rows:
        assert (extra, *rest) == ("a", *hits_by_comparison(texts[doc_id], items)), texts[doc_id]


def test_no_benchmark_and_no_documents(spark):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    got = decontaminate.find_benchmark_passages(documents(spark, ["a b"]), benchmark)
    assert got.select(decontaminate.is_contaminated()).first()[0] is False
    assert decontaminate.find_benchmark_passages(documents(spark, []), benchmark).count() == 0


# --- repeated passages ----------------------------------------------------------------------------

def remove_by_comparison(rows, size):
    starts = defaultdict(set)
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for doc, words in split:
        for s in range(len(words) - size + 1):
            if doc is not None:
                starts[tuple(words[s:s + size])].add(doc)
    out = []
    for doc, words in split:
        gone = {p for s in range(len(words) - size + 1) for p in range(s, s + size)
                if doc is not None and min(starts[tuple(words[s:s + size])]) < doc}
        out.append((doc, " ".join(w for p, w in enumerate(words) if p not in gone), len(words), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", [5, 13, 30])
def test_repeated_passages_match_a_comparison_of_all_windows(spark, size):
    texts = random_texts(20, 40, seed=size) + [None, "", " \t ", "one", "b c " * 20, "b c " * 25]
    ids = [*range(len(texts) - 1, 1, -1), 2, None]
    rows = list(zip(ids, texts)) + [(7, texts[0]), (7, texts[0])]
    docs = documents(spark, [t for _, t in rows], [i for i, _ in rows])
    got = passages.remove_repeated_passages(docs, window_words=size)
    assert got.columns == ["doc_id", "text", "doc", "found", "n_words", "n_removed"]
    found = sorted(got.select("doc_id", "text", "n_words", "n_removed").collect(), key=lambda r: str(tuple(r)))
    assert [tuple(r) for r in found] == remove_by_comparison(rows, size)


def test_repeated_passages_of_an_empty_table(spark):
    assert passages.remove_repeated_passages(documents(spark, [])).count() == 0


# --- shared lines ---------------------------------------------------------------------------------

def drop_by_counting(rows, min_chars=40, min_docs=5):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        split = (text or "").split("\n")
        kept = [x for x in split if len(key(x)) < min_chars or doc is None or len(holders[key(x)]) < min_docs
                or doc == max(holders[key(x)])]
        out.append((doc, "\n".join(kept), len(split), len(split) - len(kept)))
    return sorted(out, key=str)


def test_shared_lines_match_plain_counting(spark):
    rng = random.Random(3)
    pool = [f"{c * 38} {c}" for c in "abcde"] + ["é" * 40, "Z" * 39, "short", "", "  ", "\U0001f600" * 40]
    texts = ["\n".join(rng.choice([x, x.upper(), f" \t{x}\r"]) for x in rng.choices(pool, k=rng.randint(1, 12))) for _ in range(40)]
    texts += [None, "", "\n", texts[0], "\n".join([pool[0]] * 30_000)]
    rows = list(zip([*range(len(texts) - 2), None, 500], texts)) + [(3, texts[3]), (3, "other\n" + pool[1])]
    got = lines.drop_shared_lines(documents(spark, [t for _, t in rows], [i for i, _ in rows]))
    found = sorted(got.select("doc_id", "text", "n_lines", "n_dropped").collect(), key=lambda r: str(tuple(r)))
    assert [tuple(r) for r in found] == drop_by_counting(rows)
    assert got.columns == ["doc_id", "text", "doc", "found", "n_words", "n_lines", "n_dropped"]
    assert lines.drop_shared_lines(documents(spark, [])).count() == 0


# --- pseudonyms (all personal data here is made up for the test) ----------------------------------

PERSONAL = {
    "card": ["4111 1111 1111 1111", "5500-0000-0000-0004", "378282246310005"],
    "phone": ["+1 (743) 555-3824", "743-555-3824", "+49 170 1234567", "+1 (017) 555-7713", "+1 743 155 3824"],
    "social_security": ["123-45-6789"],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "ip": ["152.143.123.131"],
    "date": ["2021-02-28", "31.12.1999", "12/31/1999", "31/12/1999"],
    "email": ["jo.doe+x@mail5.example.com"],
}
HARMLESS = ["4111 1111 1111 1112", "123-00-6789", "666-12-3456", "DE88 3704 0044 0532 0130 00", "256.1.1.1", "1.2.3.4.5",
            "2021-02-30", "13/13/2020", "143-555-3824", "x4111111111111111", "a@b", "3.14159265358979", "12345"]


@pytest.mark.parametrize("kind, value", [(k, v) for k, values in PERSONAL.items() for v in values])
def test_pseudonyms_keep_the_format_and_lead_back(kind, value):
    feistel = pseudonyms.Feistel(b"key")
    new, found = pseudonyms.pseudonymise(f"a {value}, b", feistel)
    assert [k for k, _ in found] == [kind] and value not in new
    if kind != "ip":
        assert re.sub("[0-9]", "9", re.sub("[a-z]", "a", found[0][1])) == re.sub("[0-9]", "9", re.sub("[a-z]", "a", value)) or kind == "iban"
    assert pseudonyms.pseudonymise(new, feistel, inverse=True) == (f"a {value}, b", [(kind, value)])
    assert pseudonyms.pseudonymise(f"a {value}, b", pseudonyms.Feistel(b"other"))[0] != new


@pytest.mark.parametrize("kind, value, behind", [
    ("iban", "ES91 2100 0418 4502 0005 1332", "BIC CAIXESBB"), ("iban", "BE68 5390 0754 7034", "EUR 500"),
    ("iban", "AT611904300234573201", "BIC"), ("phone", "+44 20 7946 0958", "2024"), ("phone", "+33 1 23 45 67 89", "10 rue"),
    ("phone", "+44 (0)20 7946 0958", "2024"), ("phone", "+33 1 23 45 67 89", "+33 1 23 45 67 89")])
def test_words_and_numbers_behind_a_value_stay_out_of_it(kind, value, behind):
    feistel = pseudonyms.Feistel(b"key")
    _, [alone] = pseudonyms.pseudonymise(value, feistel)
    new, found = pseudonyms.pseudonymise(f"{value} {behind}", feistel)
    assert found[0] == alone and alone[0] == kind and len(alone[1]) == len(value) and alone[1] != value
    assert new == f"{alone[1]} {alone[1] if behind == value else behind}"
    assert pseudonyms.pseudonymise(new, feistel, inverse=True)[0] == f"{value} {behind}"


def test_values_that_fail_their_checks_stay():
    text = " | ".join(HARMLESS)
    assert pseudonyms.pseudonymise(text, pseudonyms.Feistel(b"key")) == (text, [])


def test_equal_values_stay_linked_however_they_are_written():
    feistel = pseudonyms.Feistel(b"key")
    _, found = pseudonyms.pseudonymise("+1 (743) 555-3824 or 743.555.3824; 2021-02-28 or 28.02.2021", feistel)
    (_, a), (_, b), (_, c), (_, d) = found
    assert pseudonyms.digits_of(a)[1:] == pseudonyms.digits_of(b)
    assert c.split("-") == d.split(".")[::-1]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_one_to_one(size):
    feistel = pseudonyms.Feistel(b"key")
    image = [feistel.permute(v, size, "t") for v in range(size)]
    assert sorted(image) == list(range(size))
    assert [feistel.permute(v, size, "t", inverse=True) for v in image] == list(range(size))


def test_late_days_stay_late():
    feistel = pseudonyms.Feistel(b"key")
    values = [date(2020, 1, 1 + n).strftime("%d/%m/%Y") for n in range(12, 31)]
    new = [pseudonyms.calendar_date(feistel, v, False) for v in values]
    assert len(set(new)) == len(values) and all(int(v[:2]) > 12 for v in new)


def test_pseudonyms_over_a_table(spark):
    texts = [None, "", "call 743-555-3824", "x" * 200_000 + " 743-555-3824", "call 743-555-3824", "1.1.1.1 " * 20_000]
    rows = pseudonyms.replace_personal_data(documents(spark, texts), b"key").orderBy("doc_id").collect()
    assert rows[0].text is None and rows[0].found == [] and rows[1].text == ""
    assert rows[2].text == rows[4].text != texts[2] and rows[3].text.endswith(rows[2].text[5:])
    assert len(rows[5].found) == 20_000 and rows[2].doc == "a"
    assert pseudonyms.replace_personal_data(documents(spark, []), b"key").count() == 0


# --- language -------------------------------------------------------------------------------------

def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("lang is not null and length(text) > 60")
    model = language.train(docs.filter("crc32(cast(doc_id as string)) % 5 != 0"))
    held_out = docs.filter("crc32(cast(doc_id as string)) % 5 = 0").drop("source")
    right, total = language.predict_language(held_out, model).selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert total > 50 and right >= 0.9 * total


def test_language_of_odd_texts(spark):
    # Made-up sentences of two languages.
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("xyz", None)],
                                     "text string, lang string")
    model = language.train(labelled)
    texts = ["The dog", "die Katze", "undt", None, "", "123 !?", "日本語", "the " * 100_000, "the dog"]
    rows = language.predict_language(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:6]] == ["en", "de", "de", "und", "und", "und"]
    assert rows[6].lang_pred in ("en", "de") and rows[7].lang_pred == rows[8].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in rows) and rows[0].found == "b"
    nothing = language.train(labelled.filter("false"))
    assert language.predict_language(documents(spark, ["a"]), nothing).first().lang_pred == "und"


def test_most_frequent_words_are_ranked_in_parts(spark):
    rng = random.Random(5)
    rows = [(lang, kind, f"k{n}", rng.randint(1, 9)) for lang in ("en", "de") for kind in (0, 1) for n in range(500)]
    best = language.most_frequent(spark.createDataFrame(rows, "language string, kind int, key string, n bigint"), 40)
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (-r[3], r[2])):
        groups[row[:2]].append(row)
    assert sorted(map(tuple, best.collect())) == sorted(r for g in groups.values() for r in g[:40])
    plan = best._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Window \[row_number", plan)) == 2


def test_kept_words_have_their_counts_in_every_language(spark):
    rows = [("tea tea tea", "en"), ("tee tee tee tea tea", "de")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), most_entries=10)
    de, en = model.scores[model.keys[0, "tea"]]
    assert model.languages == ["de", "en"] and (0, "tee") in model.keys
    # Counts of tea and tee: 2 and 3 in de, 3 and 0 in en; each half a count more.
    assert en - de == pytest.approx(log(3.5 / 4) - log(2.5 / 6), abs=1e-5)
