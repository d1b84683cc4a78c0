"""The similarity join equals comparing all pairs, and components equal a plain search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from aerotune.llm import near_duplicates as nd
from aerotune.llm.components import connected_components


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def similar(a, b):
    return a == b or len(a & b) >= 0.8 * len(a | b)


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    near = np.array([[similar(a, b) for b in sets] for a in sets])
    label = list(range(len(rows)))
    for _ in rows:
        new = [min(label[j] for j in np.flatnonzero(near[i])) for i in range(len(rows))]
        if new == label:
            break
        label = new
    names = {c: min(rows[i][0] for i in range(len(rows)) if label[i] == c) for c in set(label)}
    return {(rows[i][0], names[label[i]], int(near[i].sum()) - 1) for i in range(len(rows))}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: groups of edited copies, exact copies, short and odd ones."""
    rng = random.Random(4)
    out = []
    for _ in range(12):
        base = [str(rng.randint(0, 500)) for _ in range(rng.choice([3, 8, 60, 200]))]
        for _ in range(rng.randint(1, 14)):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                words[rng.randrange(len(words))] = str(rng.randint(0, 500))
            out.append(" ".join(words))
    out += ["", None, " \n", "one", "ONE", "one two three four", "x " * 9000, "x " * 9000]
    return list(enumerate(out))


@pytest.mark.parametrize("block", [nd.BLOCK_SHINGLES, 400])
def test_equals_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)  # small blocks cut groups into many tasks
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, key string, size int")
    got = {tuple(r) for r in nd.similarity_join(docs).collect()}
    assert got == brute_force(rows)


def test_one_of_each_class_stays(spark, rows):
    docs = spark.createDataFrame([(i, t, 3) for i, t in rows + rows[:5] + [(None, "no id")]],
                                 "doc_id long, text string, lang long")
    kept = nd.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(
        {c for _, c, _ in brute_force(rows)})
    assert kept.filter("doc_id IS NULL").count() == 1
    assert nd.keep_one(docs.limit(0)).count() == 0


def test_an_id_with_two_texts_keeps_both(spark):
    docs = spark.createDataFrame([(5, "a b c d e f g"), (5, "other words than those"), (2, "a b c d e f g"),
                                  (None, "lone"), (None, "sole")], "doc_id long, text string")
    assert sorted(map(str, nd.keep_one(docs).collect())) == sorted(map(str, docs.collect()[1:]))


def test_texts_without_an_id_are_compared_too(spark):
    words = [str(i) for i in range(80)]
    docs = spark.createDataFrame([(None, " ".join(words)), (None, " ".join(words[:79] + ["new"])),
                                  (None, "other words than those")], "doc_id long, text string")
    assert sorted(r["links"] for r in nd.similarity_join(docs).collect()) == [0, 1, 1]
    assert nd.keep_one(docs).count() == 2


def test_a_chain_of_loosely_similar_texts_is_not_compared_with_itself(spark, monkeypatch):
    """Made-up texts, each three quarters like the next: only those that share a bucket meet."""
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 2000)
    texts = [" ".join(str(i) for i in range(14 * k, 14 * k + 104)) for k in range(300)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(300)), "text": texts, "text_hash": list(range(300))})
    sets = spark.createDataFrame([tuple(r.values()) for b in nd._profile([batch]) for r in b.to_pylist()],
                                 "first_id long, first_hash long, key binary, size long, bands array<long>")
    units = [r["count"] for r in nd._comparisons(sets).groupBy("unit").count().collect()]
    assert max(units) <= 20
    assert sum(n * (n - 1) // 2 for n in units) < 300 * 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert nd.similarity_join(docs).filter("links > 0").count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(1)
    left, right = [], []
    for _ in range(150):
        common = rng.integers(0, 2 ** 63, 800, dtype=np.uint64)
        rest = rng.integers(0, 2 ** 63, 200, dtype=np.uint64)
        left.append(np.unique(np.concatenate([common, rest[:100]])))
        right.append(np.unique(np.concatenate([common, rest[100:]])))
    assert np.diag(nd.linked(left, right)).all()
    assert nd.linked(left, right).sum() == 150


def test_components(spark):
    rng = random.Random(8)
    edges = [(i, i + 1) for i in range(40)] + [(100 + rng.randint(0, 60), 100 + rng.randint(0, 60)) for _ in range(45)]
    edges += [(500, 500), (7, 3)]
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    frame = spark.createDataFrame(edges, "a long, b long")
    assert {tuple(r) for r in connected_components(frame).collect()} == set(label.items())
    assert connected_components(frame.limit(0)).count() == 0
