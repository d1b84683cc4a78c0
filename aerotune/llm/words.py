"""Word-level helpers shared by the text operators.

The operators run inside ``mapInArrow`` tasks. Most words of a corpus repeat,
so each Python worker keeps what it has worked out about a word in a table
(:class:`WordTable`) and then handles whole batches of documents as arrays of
word numbers. The tables are bounded: a full one is emptied and filled again,
which costs time but never changes a result.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Texts are handled in groups of about this many characters, so the memory a
# task needs does not depend on how many rows Spark puts in a batch.
GROUP_CHARS = 2_000_000
MAX_WORDS = 600_000


class WordTable(dict):
    """Numbers words in order of first sight; ``fresh`` holds words not yet described."""

    def __init__(self, most: int = MAX_WORDS) -> None:
        super().__init__()
        self.most = most
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def take_fresh(self) -> list[str]:
        fresh, self.fresh = self.fresh, []
        return fresh

    def full(self) -> bool:
        return len(self) > self.most


class Column:
    """A growing numpy array with one entry (or row) per word of a table."""

    def __init__(self, dtype, width: int = 0) -> None:
        self._data = np.zeros((1024, width) if width else 1024, dtype)
        self._size = 0

    def extend(self, values: np.ndarray) -> None:
        need = self._size + len(values)
        if need > len(self._data):
            grown = np.zeros((max(need, 2 * len(self._data)), *self._data.shape[1:]), self._data.dtype)
            grown[:self._size] = self._data[:self._size]
            self._data = grown
        self._data[self._size:need] = values
        self._size = need

    @property
    def values(self) -> np.ndarray:
        return self._data[:self._size]


def prepare_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python 1,000 rows at a time, unless the session sets another number.

    Spark's default of 10,000 rows suits numbers. With whole texts, the buffers
    on both sides would take hundreds of megabytes and stay allocated.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, "1000")


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` for ``mapInArrow``, giving its memory back to the system when a task ends.

    Spark keeps Python workers for later tasks, and their allocators keep what
    was freed, which the next job may need elsewhere on the machine.
    """
    def wrapped(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # absent outside glibc
        if trim:
            trim(0)
    return wrapped


def group_texts(batch: pa.RecordBatch, column: str = "text",
                chars: int = GROUP_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into slices of at most about ``chars`` characters; null texts become empty."""
    if batch.num_rows == 0:
        return
    at = batch.schema.get_field_index(column)
    sizes = np.cumsum([0, *(n or 0 for n in pc.binary_length(batch.column(at)).to_pylist())])
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(sizes, sizes[start] + chars, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        part = batch.slice(start, end - start)
        yield part, [t or "" for t in part.column(at).to_pylist()]
        start = end


def split_all(texts: list[str], split: Callable[[str], list[str]]) -> tuple[list[str], np.ndarray]:
    """All words of ``texts`` in one list, and how many each text has."""
    words: list[str] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = split(text)
        counts[i] = len(found)
        words += found
    return words, counts


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that close inputs give unrelated outputs."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.zeros(0, np.uint64)
    marked = "\x02" + "\x02".join(words)
    points = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    starts = np.cumsum(sizes) - sizes
    places = (np.arange(len(points)) - np.repeat(starts, sizes)).astype(np.uint64)
    return mix(np.add.reduceat(mix(points + (places << np.uint64(21)) + np.uint64(1)), starts))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + counts[i] - 1`` for every i, one after another."""
    total = int(counts.sum())
    if total == 0:
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, counts)


def segment_sum(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` with the given lengths (0 for empty runs)."""
    out = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    full = counts > 0
    if full.any():
        starts = (np.cumsum(counts) - counts)[full]
        out[full] = np.add.reduceat(values, starts, axis=0)
    return out
