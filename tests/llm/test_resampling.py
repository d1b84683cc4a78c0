"""Weights and places in the draw equal a plain computation over all features."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from aerotune.llm import resampling
from tests.conftest import scale_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets(text):
    words = WORD.findall((text or "").translate(LOWER))
    features = words + [" ".join(p) for p in zip(words, words[1:])]
    return len(words), [crc32(f.encode()) % 10000 for f in features]


def plain(docs, items):
    """Sorted rows ``(doc_id, n_features, weight, score, rank)`` by the definition."""
    found = [(i, *buckets(t)) for i, t in docs]
    source = Counter(b for _, _, f in found for b in f)
    target = Counter(b for t in items for b in buckets(t)[1])
    S, T = sum(source.values()), sum(target.values())
    rows = []
    for i, n, features in found:
        gains = [math.floor(1000 * math.log((target[b] + 1) * (S + 10000) / ((source[b] + 1) * (T + 10000))))
                 for b in features]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(features), weight, score, None, n])
    order = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0, r[1:3]))
    for rank, r in enumerate(order[:25 * len(order) // 100], 1):
        r[4] = rank
    return sorted(map(repr, (tuple(r) for r in rows)))


def ranks(documents, benchmark):
    return sorted(repr(tuple(r)) for r in resampling.importance_ranks(documents, benchmark).collect())


def test_equals_definition_on_tables(spark, sf001):
    for folder in (sf001, scale_dir("odd")):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        bench = spark.read.parquet(f"{folder}/benchmark.parquet")
        want = plain([(r["doc_id"], r["text"]) for r in docs.collect()], [r["text"] for r in bench.collect()])
        assert ranks(docs, bench) == want


def test_odd_rows_and_head_sizes(spark):
    # Made-up rows: no id, no text, repeated rows, one long text, letters beyond ASCII.
    long = "The CAT sat, on É é ß the-mat 12 " * 9
    docs = [(None, long), (None, None), (3, ""), (4, long + "dog"), (4, long + "dog"), (5, "Ω " * 30000),
            (6, "one"), *[(10 + i, f"{long} w{i} dog the cat") for i in range(30)]]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, rank int, weight int")
    items = spark.createDataFrame([(1, "the dog sat on the mat"), (2, None)], "item_id long, text string")
    want = plain(docs, ["the dog sat on the mat", None])
    assert ranks(frame, items) == want
    weights = [sorted((repr(r["doc_id"]), r["weight"]) for r in resampling.weigh_documents(
        frame, items, head_words=size).collect()) for size in (1, 5, 1000)]
    assert weights[0] == weights[1] == weights[2]


def test_target_like_documents_are_drawn_more_often(spark):
    docs = [(i, ("stone river " if i % 2 else "apple bread ") * 15) for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    target = spark.createDataFrame([(1, "stone river stone river")], "item_id long, text string")
    drawn = resampling.resample(frame, target).collect()
    assert len(drawn) == 100 and drawn[0]["text"]
    assert sum(r["doc_id"] % 2 for r in drawn) > 60


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert resampling.importance_ranks(docs.limit(0), docs).count() == 0
    assert [r["rank"] for r in resampling.importance_ranks(docs, docs.limit(0)).collect()] == [None]
