"""The regression forest and the word embeddings that feed it."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.feature import VectorAssembler

from aerotune.operators.features import TextEmbedding


@pytest.fixture(scope="module")
def rows(spark):
    # Numbers are made up for the test.
    rng = random.Random(3)
    data = [(float(rng.randrange(30)), rng.random(), float(rng.randrange(3)), 1.0) for _ in range(3000)]
    data = [(*r, int(100 * (r[0] > 20) + 50 * r[2] + 20 * r[1])) for r in data]
    df = spark.createDataFrame(data, "a double, b double, c double, d double, y int")
    return VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="features").transform(df)


def test_repeated_texts_do_not_change_embeddings(spark):
    texts = spark.createDataFrame([(["red", "song"],), (["blue", "song"],), (["red", "moon"],)], "words array<string>")
    often = texts.join(spark.range(50)).repartition(7).select("words")
    once, repeated = [{r.word: r.vector.toArray().tolist() for r in TextEmbedding(
        vectorSize=4, minCount=0, seed=1, inputCol="words", outputCol="v", numPartitions=2).fit(t).getVectors().collect()}
        for t in (texts, often)]
    assert set(once) == set(repeated) == {"red", "blue", "song", "moon"}
    assert all(repeated[w] == pytest.approx(once[w], abs=1e-3) for w in once)
