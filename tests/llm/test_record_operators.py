"""Operators on pairs, files and sequences, against plain Python, exact round trips and brute force."""

from __future__ import annotations

import gzip
import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from logspark.llm import inner_product, packing, simhash, token_files, warc
from logspark.llm.components import connected_components
from logspark.session import run_path

DOCS = "doc_id bigint, text string, fingerprint string, component string"


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder with word_bpe_49k.json")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def join_groups(pairs, nodes) -> dict:
    """Smallest member of the group of each node."""
    group = {n: {n} for n in nodes}
    for a, b in pairs:
        if group[a] is not group[b]:
            both = group[a] | group[b]
            for n in both:
                group[n] = both
    return {n: min(g) for n, g in group.items()}


# --- near duplicates ------------------------------------------------------------------------------

def test_components_of_chains_stars_and_lone_pairs(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 160)]
    pairs += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(80)] + [(1, 0), (5, 5)]
    rows = connected_components(spark.createDataFrame([*pairs, (None, 3)], "a bigint, b bigint"), "a", "b").collect()
    linked = [p for p in pairs if p[0] != p[1]]
    assert {r.node: r.component for r in rows} == join_groups(linked, {n for p in linked for n in p})
    assert len(rows) == len({r.node for r in rows})


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=400)) for _ in range(5)]
    texts = [None, "", " \n", "one", "ONE", "one two", "É é"]
    for text in base:
        words = text.split()
        for _ in range(12):
            words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    rows = list(zip(range(len(texts), 0, -1), texts)) + [(3, texts[-3])]
    prints = [slow_fingerprint(t) for _, t in rows]
    near = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    group = join_groups(near, range(len(rows)))
    least = {g: min(rows[n][0] for n in group if group[n] == g) for g in set(group.values())}
    links = {p: sum(0 < (p ^ q).bit_count() <= 3 for q in set(prints)) for p in prints}
    got = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted(map(tuple, got)) == sorted(
        (doc, f"{prints[n]:016x}", least[group[n]], links[prints[n]]) for n, (doc, _) in enumerate(rows))
    assert len(near) > len(rows)


def test_near_duplicates_without_ids_or_rows(spark):
    got = simhash.near_duplicate_groups(documents(spark, [(None, "a b c d"), (4, "a b c d"), (None, "other words here")]))
    assert sorted((r.component_id or 0) for r in got.collect()) == [0, 4, 4]
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


# --- packing --------------------------------------------------------------------------------------

def test_packed_pieces_make_up_every_document(spark, encode, tokenizer_file):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["alpha", "Beta,", "gammaray", "élan", "x1"], k=rng.choice([0, 1, 30, 300, 3000])))
             for _ in range(60)] + [None, "", "same", "same"]
    docs = documents(spark, enumerate(texts)).repartition(3)
    rows = packing.pack_documents(docs, tokenizer_file, capacity=512).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc, text in enumerate(texts):
        pieces = sorted(by_doc[doc], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == encode(text) and {p.doc_tokens for p in pieces} == {len(ids)}
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
    padding = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        lengths = [p.length for p in pieces]
        assert [p.offset for p in pieces] == np.cumsum([0, *lengths])[:-1].tolist() and sum(lengths) <= 512
        padding += 0 if math.log2(sum(lengths)).is_integer() else 512 - sum(lengths)
    assert padding < 0.02 * sum(r.length for r in rows)


@pytest.mark.parametrize("longest", [40, 700, 4096, 9000])
def test_packing_cuts_once_a_sequence_at_most(longest):
    rng = random.Random(longest)
    lengths = [1 + int(longest * rng.random() ** 3) for _ in range(1500)]
    sequences = list(packing.pack(((n, bytes(4 * length)) for n, length in enumerate(lengths)), 4096))
    pieces = [p for sequence in sequences for p in sequence]
    assert sum(p.length for p in pieces) == sum(lengths) and len(pieces) - len(lengths) <= len(sequences)
    fitting = [p for p in pieces if p.doc_tokens <= 4096]
    assert len({p.doc for p in fitting if p.length < p.doc_tokens}) < 0.2 * len({p.doc for p in fitting})


def test_equal_lengths_that_leave_room_are_packed_without_it():
    sequences = list(packing.pack(((n, bytes(4 * 3000)) for n in range(41)), 4096))
    assert sum(len(s) - 1 for s in sequences) <= 2 * len(sequences)
    full = [s for s in sequences if sum(p.length for p in s) > 4096 - 4096 // packing.PADDED_SHARE]
    assert len(full) == 41 * 3000 // 4096


def test_nothing_to_pack(spark, tokenizer_file):
    assert packing.pack_documents(documents(spark, []), tokenizer_file).count() == 0


# --- token files ----------------------------------------------------------------------------------

def test_token_files_give_back_every_document(spark, encode, tokenizer_file):
    texts = ["Some words, and more", None, "", "don't stop--now", "ÀÉ ß ẞ İstanbul", "日本 語 text", "a" * 3000,
             "tab\tand\x0bmore\x1cthings here x​", "<|endoftext|> x", "10,000.5%", "word " * 40_000, "é \x00 ﻿a"]
    rows = [(n * 7 % 13, t) for n, t in enumerate(texts)] + [(3, "again"), (None, "no key")]
    shards = token_files.write_token_files(documents(spark, rows).repartition(4), run_path(spark, "tokens"), tokenizer_file)
    got = sorted(token_files.read_token_files(spark, shards).collect(), key=lambda r: r.start)
    assert [r.key for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    want = sorted((-1 if i is None else i, encode(t)) for i, t in rows)
    assert sorted((-1 if r.key is None else r.key, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want

    shard = token_files.Shard(shards.orderBy("shard").first().path)
    first, count = shard.rows_of(["no such key", shard.keys.to_pylist()[-1]])
    assert count.tolist()[0] == 0 and count[1] >= 1
    last = got[len(shard.keys) - 1]
    assert shard.ids(int(first[1] + count[1] - 1)).tolist() == np.frombuffer(last.ids, "<u4").tolist()


def test_documents_are_found_by_key_from_a_stored_list_of_shards(spark, encode, tokenizer_file):
    texts = {n: f"text number {n}" for n in range(60)}
    docs = documents(spark, [*texts.items(), (7, "again"), (None, "no key")]).repartition(4)
    stored = run_path(spark, "shard_list")
    token_files.write_token_files(docs, run_path(spark, "tokens"), tokenizer_file).write.parquet(stored)
    found = token_files.find_documents(spark.read.parquet(stored), [0, 7, 31, 59, 59, 1000, None]).collect()
    want = [(n, encode(texts[n])) for n in (0, 7, 31, 59)] + [(7, encode("again"))]
    assert sorted((r.key, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted(want)
    assert all(r.n_tokens == len(r.ids) // 4 for r in found)


def test_perfect_hash_gives_each_key_a_slot_of_its_own():
    keys = token_files.key_hashes(list(range(5000)), 0)
    assert sorted(token_files.PerfectHash.build(keys).slots(keys)) == list(range(5000))


def test_token_files_of_an_empty_table(spark, tokenizer_file):
    shards = token_files.write_token_files(documents(spark, []), run_path(spark, "tokens"), tokenizer_file)
    assert token_files.read_token_files(spark, shards).count() == 0


# --- highest inner products -----------------------------------------------------------------------

@pytest.mark.parametrize("shard_rows, block_rows", [(16_384, 1_024), (40, 3)])
def test_best_inner_products_match_brute_force(spark, shard_rows, block_rows):
    rng = random.Random(6)
    vectors = [[round(rng.uniform(-1, 1), 1) for _ in range(12)] for _ in range(150)]
    rows = list(enumerate(vectors)) + [(200, vectors[3]), (210, [0.0] * 12), (220, None), (230, [None] * 12),
                                       (240, [float("nan")] * 12), (250, [float("inf")] * 12), (None, vectors[0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<float>, score int")
    got = inner_product.best_inner_products(table, F.col("vec_id") % 10 == 0, shard_rows=shard_rows, block_rows=block_rows)
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows[:152]}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<float>")
    assert len(inner_product.best_inner_products(table, F.col("vec_id") == 0).collect()) == 1
    assert inner_product.best_inner_products(table.filter("false"), F.col("vec_id") == 0).count() == 0


# --- web archives ---------------------------------------------------------------------------------

def test_archives_give_back_every_page(spark):
    pages = [(5, "p" * 100), (2, "p" * 100), (9, "p" * 100), (1, "p" * 99), (3, "p" * 99), (4, None), (6, ""),
             (7, "é\r\n\r\nWARC/1.1\r\n" * 20), (8, "é\r\n\r\nWARC/1.1\r\n" * 20), (10, "long" * 300_000), (None, "p" * 100)]
    table = spark.createDataFrame([(i, f"r{i}" if i else None, "http://a/ b\n" if i != 3 else None, (t or "").encode() if t is not None else None)
                                   for i, t in pages], "sort_key bigint, record_id string, url string, payload binary").repartition(3)
    files = warc.write_archives(warc.resolve_revisits(table), run_path(spark, "archives"))
    got = {r.record_id: r for r in warc.read_archives(spark, files).collect()}
    assert len(got) == len(pages)
    refers = {"r5": "r2", "r9": "r2", "r8": "r7"}
    for i, text in pages[:-1]:
        record, payload = got[f"r{i}"], (text or "").encode()
        assert record.refers_to == refers.get(f"r{i}") and record.record_type == ("revisit" if record.refers_to else "response")
        assert record.payload_digest == hashlib.sha256(payload).hexdigest() and record.payload_bytes == len(payload)
        assert record.payload == (None if record.refers_to else payload)
    with open(files.first().path.removeprefix("file:"), "rb") as raw:
        packed = raw.read()
    first = zlib.decompressobj(31)
    assert first.decompress(packed).startswith(b"WARC/1.1\r\n") and gzip.decompress(packed).count(b"WARC-Record-ID") >= 1
    assert warc.read_archives(spark, warc.write_archives(warc.resolve_revisits(table.filter("false")), run_path(spark, "none"))).count() == 0
