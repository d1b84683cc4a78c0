"""Quality and toxicity classifiers: held-out accuracy on made-up texts, and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerotune.llm import quality, toxicity
from aerotune.llm.subwords import Scorer, subword_buckets, train

SYLLABLES = ["ra", "no", "ti", "mel", "sor", "vin", "da", "ku", "pe", "lo"]


def _sentence(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n))


def _spoil(rng, text):
    return " ".join(w + rng.choice(["###", "$$$", "%%%"]) for w in text.split())


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents: every fourth is spoiled, every fifth holds a made-up insult."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        text = _sentence(rng, rng.randint(5, 120))
        bad, toxic = i % 4 == 0, i % 5 == 1
        if toxic:
            words = text.split()
            # Misspelt variants of one stem; some appear in few documents only.
            words.insert(rng.randrange(len(words)), "grobbel" + rng.choice(["", "s", "x", "er", "ing"]))
            text = " ".join(words)
        rows.append((i, _spoil(rng, text) if bad else text, "x"))
        labels.append((i, int(not bad), int(toxic)))
    return (spark.createDataFrame(rows, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("scores, label", [(quality.quality_scores, "quality"),
                                           (toxicity.toxicity_scores, "toxic")])
def test_held_out_accuracy(tables, scores, label):
    docs, labels = tables
    rows = scores(docs, labels).join(labels, "doc_id").filter("held_out").collect()
    assert len(rows) > 80
    assert np.mean([r["predicted"] == r[label] for r in rows]) > 0.9
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows_get_a_score(spark, tables):
    _, labels = tables
    docs = spark.createDataFrame(
        [(None, "lone words"), (1, None), (2, ""), (2, ""), (3, "ra " * 50_000), (4, "😀 \u0000 x")],
        "doc_id long, text string")
    for scores in (quality.quality_scores, toxicity.toxicity_scores):
        rows = scores(docs, labels).collect()
        assert len(rows) == 6 and all(r["score"] is not None for r in rows)
        empty = {r["score"] for r in rows if r["doc_id"] in (1, 2)}
        assert len(empty) == 1
        assert scores(docs.limit(0), labels.limit(0)).count() == 0


def test_labels_held_out_are_never_learned(spark, tables):
    docs, labels = tables
    flipped = labels.withColumn("quality", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2,
                                                  1 - F.col("quality")).otherwise(F.col("quality")))
    one = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, labels).collect()}
    two = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, flipped).collect()}
    assert one == two


def test_subwords_are_shared_and_scores_do_not_depend_on_grouping():
    found, sizes = subword_buckets(["grobbel", "grobbels", ""], (3, 4), 1 << 16)
    a, b, _ = np.split(found, np.cumsum(sizes)[:-1])
    assert len(set(a) & set(b)) >= 8 and sizes[2] == 1
    texts = ["ra no", "grobbel ti", "", "sor vin grobbel"] * 5
    model = train(texts, np.array([0, 1, 0, 1] * 5), str.split, window=2, sharpness=1.0, epochs=3)
    together = Scorer(model, str.split).scores(texts)
    alone = np.concatenate([Scorer(model, str.split).scores([t]) for t in texts])
    assert np.allclose(together, alone)
