"""Benchmark windows found by winnowing equal those found by trying every window."""

import hashlib
import random
import re

from aerotune.llm.decontaminate import contamination_digests, find_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(text, items):
    found, hit, ids = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(10, len(w))
        windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(found) - size + 1):
            if size and tuple(found[i:i + size]) in windows:
                hit.update(range(i, i + size))
                ids.add("" if item is None else str(item))
    return len(found), len(hit), sorted(ids)


def test_equals_brute_force_on_random_texts(spark):
    rng = random.Random(11)
    letters = ["a", "b", "É", "é", "x1", "k"]

    def text(n):
        return "".join(rng.choice(letters).upper() + rng.choice([" ", ", ", "--"]) if rng.random() < 0.2
                       else rng.choice(letters) + " " for _ in range(n))
    items = [(i, text(rng.choice([2, 4, 7, 9, 10, 12, 25]))) for i in range(25)] + [(None, text(11)), (3, ""), (4, None)]
    docs = [(i, text(rng.randint(0, 60)) + rng.choice(["", items[i % 25][1]]) + text(3)) for i in range(120)]
    docs += [(None, items[0][1]), (7, None), (8, ""), docs[0], docs[0], (0, "another text"), (9, "a b " * 4000)]
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, items int, mark int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((repr(r["doc_id"]), r["n_words"], r["n_hit"], r["items"], r["contaminated"])
                 for r in find_benchmark(frame, bench).collect())
    want = []
    for i, t in docs:
        n, hit, ids = brute_force(t, items)
        want.append((repr(i), n, hit, ids, hit > 0))
    assert got == sorted(want)


def test_real_tables_and_digests(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    bench = spark.read.parquet(f"{sf01}/benchmark.parquet")
    items = [(r["item_id"], r["text"]) for r in bench.collect()]
    got = {r["doc_id"]: r for r in contamination_digests(docs, bench).collect()}
    assert len(got) == docs.count()
    some = docs.filter("doc_id % 9 = 0").collect()
    for r in some:
        n, hit, ids = brute_force(r["text"], items)
        row = got[r["doc_id"]]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (n, hit, len(ids), hit > 0)
        assert row["items_sha256"] == hashlib.sha256(",".join(ids).encode()).hexdigest()


def test_capitals_whose_small_form_depends_on_the_next_character(spark):
    passage = "ΝΟΜΟΣ ΑΡΘΡΟΣ ΛΟΓΟΣ ΤΟΠΟΣ ΧΡΟΝΟΣ ΔΡΟΜΟΣ ΚΗΠΟΣ ΒΙΟΣ ΗΛΙΟΣ ΑΝΕΜΟΣ"
    docs = [(i, passage.replace(" ", mark)) for i, mark in enumerate([" ", ".", ":", "'", "-"])]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert [r["n_hit"] for r in find_benchmark(frame, bench).collect()] == [10] * len(docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "other words")], "item_id long, text string")
    assert contamination_digests(docs.limit(0), bench).count() == 0
    assert [r["contaminated"] for r in contamination_digests(docs, bench.limit(0)).collect()] == [False]
