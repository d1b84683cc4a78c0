"""Importance resampling of documents towards a target text collection.

A document's features are its words and its pairs of neighbouring words, hashed
by CRC-32 into a fixed number of buckets. How often a bucket occurs in the
target texts and in all documents gives its gain; a document weighs as much as
its features gain on average. Adding random numbers from a Gumbel distribution
and keeping the highest sums draws documents without replacement, with chances
that follow their weights.

Most features of a corpus are frequent words and pairs of them. The head of the
vocabulary, counted exactly, is sent to the workers once: the CRC state after
each frequent word, and the bucket of each pair of frequent words. A feature
with a rarer word takes its CRC directly, continued from the first word's state.
Both ways give the same numbers, so the size of the head changes the speed only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, digits
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotune.llm.sizes import broadcast_if_small
from aerotune.llm.words import (Column, WordTable, group_texts, prepare_batches, ranges, segment_sum,
                                split_all, tidy)
from aerotune.session import ensure_checkpoint_dir

BUCKETS = 10_000
HEAD_WORDS = 1_000
MIN_WORDS = 20
SHARE = 25
SEED = 7

_KEPT = (ascii_lowercase + digits).encode()
_TO_SPACE = bytes(i if i > 127 or i in _KEPT else 32 for i in range(256))


def split_words(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased, in UTF-8."""
    return text.encode().lower().translate(_TO_SPACE).split()  # bytes.lower changes A-Z only


@dataclass(frozen=True)
class Head:
    """Frequent words, the CRC state after each and a space, and the buckets of their pairs."""

    words: list[bytes]
    states: np.ndarray
    pairs: np.ndarray
    buckets: int


def vocabulary_head(documents: DataFrame, size: int = HEAD_WORDS, buckets: int = BUCKETS) -> Head:
    """The ``size`` most frequent words of all texts, ties to the smaller word."""
    prepare_batches(documents.sparkSession)

    def count(batches):
        table, totals = WordTable(), np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(table), pa.binary()), pa.array(totals)],
                                              names=["word", "n"])
        for batch in batches:
            for _, texts in group_texts(batch):
                if table.full():
                    yield rows()
                    table, totals = WordTable(), np.zeros(0, np.int64)
                numbers = table.numbers(split_all(texts, split_words)[0])
                found = np.bincount(numbers, minlength=len(table))
                found[:len(totals)] += totals
                totals = found
        yield rows()

    counted = documents.select("text").mapInArrow(tidy(count), "word binary, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    words = [bytes(r["word"]) for r in top.collect()]
    states = [crc32(w + b" ") for w in words]
    pairs = np.fromiter((crc32(w, s) % buckets for s in states for w in words), np.int32, len(words) ** 2)
    return Head(words, np.array(states, np.uint32), pairs, buckets)


class FeatureBuckets:
    """Buckets of all features of groups of texts."""

    def __init__(self, head: Head) -> None:
        self.head = head
        self._reset()

    def _reset(self) -> None:
        self.table = WordTable()
        self.states, self.single = Column(np.uint32), Column(np.int32)
        self.table.numbers(self.head.words)
        self._describe(self.table.take_fresh(), self.head.states)

    def _describe(self, words: list[bytes], states: np.ndarray) -> None:
        self.states.extend(states)
        self.single.extend(np.fromiter((crc32(w) % self.head.buckets for w in words), np.int32, len(words)))

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(word buckets, words per text, pair buckets, pairs per text)``."""
        if self.table.full():
            self._reset()
        words, counts = split_all(texts, split_words)
        numbers = self.table.numbers(words)
        fresh = self.table.take_fresh()
        if fresh:
            self._describe(fresh, np.fromiter((crc32(w + b" ") for w in fresh), np.uint32, len(fresh)))
        n_pairs = np.maximum(counts - 1, 0)
        second = ranges(np.cumsum(counts) - counts + 1, n_pairs)  # every word but a text's first
        left, right = numbers[second - 1], numbers[second]
        size = len(self.head.words)
        frequent = (left < size) & (right < size)
        pairs = np.zeros(len(second), np.int32)
        pairs[frequent] = self.head.pairs[left[frequent] * size + right[frequent]]
        rare = np.flatnonzero(~frequent)
        states = self.states.values[left[rare]].tolist()
        direct = (crc32(words[i], s) for i, s in zip(second[rare].tolist(), states))
        pairs[rare] = np.fromiter(direct, np.uint32, len(rare)) % np.uint32(self.head.buckets)
        return self.single.values[numbers], counts, pairs, n_pairs


def bucket_totals(texts: DataFrame, head: Head) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    prepare_batches(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(head)

    def count(batches):
        find = FeatureBuckets(shared.value).find
        totals = np.zeros(shared.value.buckets, np.int64)
        for batch in batches:
            for _, group in group_texts(batch):
                words, _, pairs, _ = find(group)
                totals += np.bincount(words, minlength=len(totals)) + np.bincount(pairs, minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(tidy(count), "bucket long, n long")
    found = np.zeros(head.buckets, np.int64)
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket at most
        found[r["bucket"]] = r["n"]
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and the source."""
    s, t = source.astype(np.float64), target.astype(np.float64)
    size = float(len(s))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def with_weights(documents: DataFrame, head: Head, gains: np.ndarray) -> DataFrame:
    """``documents`` with ``n_words``, ``n_features`` and ``weight``, the floored mean gain (no features: 0).

    Existing columns of these names are replaced.
    """
    prepare_batches(documents.sparkSession)
    added = ["n_words", "n_features", "weight"]
    documents = documents.drop(*added)
    schema = documents.withColumns({c: F.lit(0).cast("long") for c in added}).schema
    shared = documents.sparkSession.sparkContext.broadcast((head, gains))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gain = shared.value
        find = FeatureBuckets(known).find
        for batch in batches:
            for part, texts in group_texts(batch):
                words, n_words, pairs, n_pairs = find(texts)
                total = segment_sum(gain[words], n_words) + segment_sum(gain[pairs], n_pairs)
                features = n_words + n_pairs
                new = [n_words, features, total // np.maximum(features, 1)]
                yield pa.RecordBatch.from_arrays([*part.columns, *[pa.array(c, pa.int64()) for c in new]],
                                                 names=[*part.schema.names, *added])

    return documents.mapInArrow(tidy(weigh), schema)


def with_ranks(weighed: DataFrame, share: int = SHARE, min_words: int = MIN_WORDS,
               seed: int = SEED) -> DataFrame:
    """Adds ``score`` and ``rank``: the place of each drawn document, null for the others.

    Of the documents with at least ``min_words`` words, ``share`` percent with the
    highest scores are drawn, ties to the smaller ``doc_id``. A null id counts as
    empty text and comes first; repeated rows each take a place. Scores are whole
    numbers in a fixed range, so places come from the number of documents per
    score, and only documents of equal score are sorted.
    """
    ensure_checkpoint_dir(weighed.sparkSession)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", F.col("weight") + gumbel).drop("rank").checkpoint()
    eligible = F.col("n_words") >= min_words
    per_score = scored.filter(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = per_score.select(F.col("score").alias("_score"), F.coalesce(F.sum("_n").over(higher), F.lit(0))
                             .alias("_above"), F.floor(F.sum("_n").over(Window.partitionBy()) * share / 100)
                             .alias("_drawn")).filter("_above < _drawn").checkpoint()
    placed = scored.join(broadcast_if_small(above), eligible & (F.col("score") == F.col("_score")), "left")
    others = [c for c in ("n_features", "weight") if c in scored.columns]
    equal = Window.partitionBy("score", F.col("_above").isNull()).orderBy("doc_id", *others)
    drawn = placed.filter("_above IS NOT NULL").withColumn(
        "rank", F.col("_above") + F.row_number().over(equal))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= F.col("_drawn"), F.col("rank")))
    rest = placed.filter("_above IS NULL").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).drop("_score", "_above", "_drawn")


def weigh_documents(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS,
                    head_words: int = HEAD_WORDS) -> DataFrame:
    """``documents`` with the weight of each whole text towards the ``target`` texts (null: no words)."""
    head = vocabulary_head(documents, head_words, buckets)
    gains = bucket_gains(bucket_totals(documents, head), bucket_totals(target, head))
    return with_weights(documents, head, gains)


def importance_ranks(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Features, weight, score and place in the draw of every document, without its text."""
    weighed = weigh_documents(documents.select("doc_id", "text"), target)
    ranked = with_ranks(weighed.drop("text"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def resample(documents: DataFrame, target: DataFrame, share: int = SHARE, seed: int = SEED) -> DataFrame:
    """The drawn documents with all their columns, and ``weight`` and ``rank``."""
    ranked = with_ranks(weigh_documents(documents, target), share, seed=seed)
    return ranked.filter("rank IS NOT NULL").drop("n_words", "n_features", "score")
