"""The smoothed n-gram model equals one counted with dictionaries, and its probabilities sum to one."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from aerotune.llm import ngram_model as nm

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), "</s>"]


class Plain:
    """The same formulas over Python dictionaries."""

    def __init__(self, texts, order):
        self.order, self.words, self.runs = order, Counter(), {order: Counter()}
        for t in map(tokens, texts):
            self.runs[order].update(self.split(t))
            self.words.update(t)
        for k in range(order - 1, 0, -1):
            self.runs[k] = Counter()
            for run, c in self.runs[k + 1].items():
                self.runs[k][run[1:]] += c if run[1] == "<s>" else 1
        self.d, self.after = {}, {}
        for k, runs in self.runs.items():
            self.d[k] = nm.discounts([sum(c == n for c in runs.values()) for n in (1, 2, 3, 4)])
            for run, c in runs.items():
                self.after.setdefault((k, run[:-1]), []).append(c)

    def split(self, t):
        padded = ["<s>"] * (self.order - 1) + t
        return zip(*[padded[i:] for i in range(self.order)])

    def p(self, *run):
        k = len(run)
        lower = self.p(*run[1:]) if k > 1 else 1 / (len(self.words) + 1)
        after = self.after.get((k, run[:-1]))
        if not after:
            return lower
        c, d = self.runs[k][run], self.d[k]
        return (c - d[min(c, 3)] + sum(d[min(n, 3)] for n in after) * lower) / sum(after)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_equals_dictionaries(spark, tmp_path, order):
    rng = random.Random(3)
    vocabulary = ["a", "B", "c", "É", "é", "x.", "y\x1cz", "\xa0"] + [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=rng.randint(0, 40)))
             for _ in range(80)]
    train, rest = texts[:60], texts[60:] + [None, "", "unseen words here", "a\tb\nc " * 2000]
    plain = Plain(train, order)
    before = ["a"] * (order - 1)
    assert abs(sum(plain.p(*before, b) for b in plain.words) + plain.p(*before, "never") - 1) < 1e-9
    frame = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(train)], "doc_id long, text string, score double")
    model = nm.fit(frame.repartition(3), str(tmp_path / "m"), order)
    asked = spark.createDataFrame(list(enumerate(train[:5] + rest)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in nm.score(asked, model).collect()}
    size, distinct = sum(plain.words.values()), len(plain.words)
    for i, text in enumerate(train[:5] + rest):
        t, r = tokens(text), got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(w in plain.words for w in t), size)
        base = sum(math.log10((plain.words[w] + 0.5) / (size + 0.5 * (distinct + 1))) for w in t)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        want = sum(c * math.log10(plain.p(*run)) for run, c in Counter(plain.split(t)).items())
        assert math.isclose(r["score"], want, rel_tol=1e-9)


def test_real_documents_beat_single_words(spark, sf01, tmp_path):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = nm.held_out_scores(docs, str(tmp_path / "m")).collect()
    assert len(rows) == docs.count()
    for apart in (True, False):
        some = [r for r in rows if r["held_out"] == apart]
        assert np.mean([r["score"] > r["base_score"] for r in some]) > 0.6


def test_nothing_to_learn_from(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    model = nm.fit(docs.limit(0), str(tmp_path / "m"))
    assert {r["score"] for r in nm.score(docs, model).collect()} == {0.0}
    assert nm.held_out_scores(docs.limit(0), str(tmp_path / "n")).count() == 0


def test_counts_beyond_32_bits_are_kept(tmp_path):
    for counts in ([], [1, 7], [3, (1 << 32) - 1], [5, 1 << 32, 1 << 40]):
        counts = np.array(counts, np.int64)
        saved = nm.save_arrays(tmp_path.as_uri(), {"odd": np.ones(1, "<u4"), "count": nm.compact(counts)})
        assert (nm.map_arrays(saved)["count"] == counts).all()


def test_frequent_words_and_small_counts_are_sent_in_few_bytes():
    usual = np.sort(nm.mix(np.arange(1, 1001, dtype=np.uint64)))
    words = np.stack([usual[::-1], nm.mix(np.arange(900, 1900, dtype=np.uint64))])
    places, rest = nm.pack_words(words, usual)
    assert (len(places), len(rest)) == (2 * 2000, 8 * 899)
    assert (nm.unpack_words(places, rest, usual).reshape(2, -1) == words).all()
    for most, size in ((255, 1), (256, 2), (1 << 32, 8)):
        packed = nm.pack_counts(np.array([1, most]))
        assert len(packed) == 2 * size and nm.unpack_counts(packed, 2).tolist() == [1, most]
