"""A text classifier on learned subword vectors, trained in numpy.

Every word is a bag of features: the word itself and its character n-grams,
each hashed into a fixed number of buckets. A bucket has a learned vector. A
word's vector is the mean of its features' vectors, a passage's vector the mean
of its words' vectors, and a softmax layer turns that into class
probabilities. Vectors and softmax are trained jointly by stochastic gradient
descent on the labelled documents. Unseen words and misspellings share
n-grams with known ones, so they get useful vectors too.

With ``window = 0`` a document is one passage. With a window of some words, a
document is cut into passages of that length and its logit is a soft maximum
over them, so a few telling words are found in a text of any length.

The softmax is linear in the word vectors. For scoring, each bucket's vector
is therefore reduced once to its contribution to the logit; the model sent to
the workers is one number per bucket, a size fixed by ``buckets``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from aerotune.llm.words import Column, WordTable, ranges, segment_sum, split_all

_MIX = np.uint64(0x9E3779B97F4A7C15)


def subword_buckets(words: list[str], orders: tuple[int, ...],
                    buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all ``words`` in one array, and how many each word has."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    marked = "".join(f"\x02{w}\x03" for w in words)
    points = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    left = ends[owner] - np.arange(len(points))  # characters from here to the word's end
    mixed = (points + np.uint64(1)) * _MIX
    mixed ^= mixed >> np.uint64(29)
    owners, hashes = [np.arange(len(words))], []
    places = np.arange(len(points)) - (ends - sizes)[owner]
    weights = (2 * places.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes.append(np.add.reduceat(mixed * weights, ends - sizes))
    for n in orders:
        at = np.flatnonzero(left >= n)
        h = np.full(len(at), np.uint64(n))
        for i in range(n):
            h = (h ^ mixed[at + i]) * np.uint64(0x94D049BB133111EB)
            h ^= h >> np.uint64(31)
        owners.append(owner[at])
        hashes.append(h)
    owner, h = np.concatenate(owners), np.concatenate(hashes)
    h = (h ^ (h >> np.uint64(32))) * _MIX
    order = np.argsort(owner, kind="stable")
    found = ((h >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
    return found[order], np.bincount(owner, minlength=len(words))


@dataclass(frozen=True)
class SubwordModel:
    """What scoring needs: each bucket's share of the logit, the bias and the passage rule."""

    weights: np.ndarray
    bias: float
    orders: tuple[int, ...]
    window: int
    sharpness: float


def _passages(counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of all passages, and passages per document (one, empty, for a text without words)."""
    if not window:
        return counts, np.ones(len(counts), np.int64)
    number = np.maximum(1, -(-counts // window))
    sizes = np.full(int(number.sum()), window, np.int64)
    last = np.cumsum(number) - 1
    sizes[last] = counts - (number - 1) * window
    return sizes, number


def _pool(logits: np.ndarray, number: np.ndarray, sharpness: float) -> tuple[np.ndarray, np.ndarray]:
    """Soft maximum of each document's passage logits, and each passage's weight in it."""
    starts = np.cumsum(number) - number
    top = np.maximum.reduceat(logits, starts) if len(logits) else logits
    weight = np.exp(sharpness * (logits - np.repeat(top, number)))
    weight /= np.repeat(segment_sum(weight, number), number)
    return segment_sum(weight * logits, number), weight


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def train(texts: list[str], labels: np.ndarray, split: Callable[[str], list[str]], *,
          orders: tuple[int, ...] = (3, 4, 5), buckets: int = 1 << 17, dim: int = 8,
          window: int = 0, sharpness: float = 0.0, epochs: int = 12, batches: int = 50,
          rate: float = 0.5, prior: float = 1e-9, balance: float = 1.0,
          untaught: float = 0.0, seed: int = 7) -> SubwordModel:
    """Fit vectors and softmax on labelled texts (labels 0 or 1).

    Each pass over the documents takes ``batches`` steps, so a small training set
    is learned as thoroughly as a large one. ``balance`` above 1 gives documents of label 1 more weight. With no
    documents, the model gives every text the logit ``untaught``.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.3, (buckets, dim)).astype(np.float32)
    softmax = rng.normal(0, 0.3, (2, dim)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen_v = np.full(buckets, prior, np.float32)
    seen_s = 1e-3
    if not len(texts):
        return SubwordModel(np.zeros(buckets, np.float32), untaught, orders, window, sharpness)
    # Texts and words are taken in small groups: the driver holds numbers, not lists of strings.
    table = WordTable()
    numbers, counts, features, per_word = [], [], [], []
    for at in range(0, len(texts), 100):
        words, each = split_all(texts[at:at + 100], split)
        numbers.append(table.numbers(words).astype(np.int32))
        counts.append(each)
        found, sizes = subword_buckets(table.take_fresh(), orders, buckets)
        features.append(found.astype(np.int32))
        per_word.append(sizes)
    del table
    numbers, counts = np.concatenate(numbers), np.concatenate(counts)
    features, per_word = np.concatenate(features), np.concatenate(per_word)
    first = np.cumsum(per_word) - per_word
    doc_first = np.cumsum(counts) - counts
    labels = np.asarray(labels, np.int64)
    share = np.clip(labels.mean(), 0.01, 0.99)
    bias[1] = np.log(share / (1 - share))
    for epoch in range(epochs):
        sharp = sharpness * min(1.0, epoch / max(1, epochs // 2))
        order = rng.permutation(len(texts))
        load = np.cumsum(counts[order] + 50)
        cuts = np.flatnonzero(np.diff(load * batches // (load[-1] + 1))) + 1
        for docs in np.split(order, cuts):
            here = numbers[ranges(doc_first[docs], counts[docs])]
            distinct, inside = np.unique(here, return_inverse=True)
            used = features[ranges(first[distinct], per_word[distinct])]
            n_feat = per_word[distinct]
            word_vec = segment_sum(vectors[used], n_feat) / n_feat[:, None]
            sizes, number = _passages(counts[docs], window)
            mean = segment_sum(word_vec[inside], sizes) / np.maximum(sizes, 1)[:, None]
            logits = mean @ (softmax[1] - softmax[0]) + (bias[1] - bias[0])
            pooled, weight = _pool(logits, number, sharp)
            y = labels[docs]
            importance = np.where(y == 1, balance, 1.0)
            error = (_sigmoid(pooled) - y) * importance / len(docs)
            each = np.repeat(error, number) * weight
            # Gradients: softmax layer, then words, then the buckets of each word.
            g_soft = each @ mean
            per_passage = np.repeat(each / np.maximum(sizes, 1), sizes)
            g_word = np.bincount(inside, per_passage, len(distinct)) / n_feat
            g_feat = np.bincount(used, np.repeat(g_word, n_feat), buckets)
            touched = np.flatnonzero(g_feat)
            direction = softmax[1] - softmax[0]
            g = g_feat[touched]
            seen_v[touched] += (g * g).astype(np.float32) * float(direction @ direction)
            vectors[touched] -= (rate * g / np.sqrt(seen_v[touched]))[:, None] * direction
            seen_s += float(g_soft @ g_soft)
            step = 0.1 * rate * g_soft / np.sqrt(seen_s)
            softmax[1] -= step
            softmax[0] += step
            move = 0.1 * rate * error.sum()
            bias[1] -= move
            bias[0] += move
    direction = softmax[1] - softmax[0]
    return SubwordModel((vectors @ direction).astype(np.float32), float(bias[1] - bias[0]),
                        orders, window, sharpness)


class Scorer:
    """Applies a model to groups of texts; keeps each word's share of the logit."""

    def __init__(self, model: SubwordModel, split: Callable[[str], list[str]]) -> None:
        self.model, self.split = model, split
        self._reset()

    def _reset(self) -> None:
        self.table, self.shares = WordTable(200_000), Column(np.float32)  # words are quick to score anew

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text; a text without words gets the bias alone."""
        if not texts:
            return np.zeros(0)
        if self.table.full():
            self._reset()
        words, counts = split_all(texts, self.split)
        numbers = self.table.numbers(words)
        fresh = self.table.take_fresh()
        if fresh:
            found, per_word = subword_buckets(fresh, self.model.orders, len(self.model.weights))
            self.shares.extend(segment_sum(self.model.weights[found], per_word) / per_word)
        sizes, number = _passages(counts, self.model.window)
        shares = self.shares.values[numbers].astype(np.float64)
        logits = segment_sum(shares, sizes) / np.maximum(sizes, 1) + self.model.bias
        return _sigmoid(_pool(logits, number, self.model.sharpness)[0])
