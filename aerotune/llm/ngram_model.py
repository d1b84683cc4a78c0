"""A word n-gram model with interpolated modified Kneser-Ney smoothing.

Runs of neighbouring words are counted in Spark: every task counts its own texts,
and counts are summed per shard of the words that come before the last one. From
each order follows the next lower one, where a run counts by how many different
words precede it; runs at the start of a text, which nothing precedes, keep their
own counts. The model is a set of files in the session's shared folder that hold
sorted arrays of hashes with their counts. Scoring is a pass over the documents;
the workers map the files into memory, so only the pages they look at are read,
and look up the distinct runs of many documents at once in sorted order.

A word's probability after some others is its discounted share of what follows
them plus the left-over mass times its probability after one word less. Without
any word before it, that is its share mixed with an even one for every word,
known or not.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotune.llm.classify import held_out
from aerotune.llm.words import Column, WordTable, group_texts, hash_words, mix, ranges, segment_sum, split_all

_START, _END = np.uint64(1), np.uint64(2)  # stand before the first word and after the last
_GROUP = 8_000_000  # characters whose runs of words are counted or looked up together
_SEEN_TEXTS, _SEEN_CHARS = 3000, 5000  # the words in these beginnings of texts are sent in short form


def split_tokens(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().split()


class _Tokens:
    """Word numbers of texts; number 0 is the start of a text and 1 its end."""

    def __init__(self) -> None:
        self.table, self.hashes = WordTable(), Column(np.uint64)
        self.hashes.extend(np.array([_START, _END]))

    def read(self, texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
        """A column per word, with the ``order - 1`` before it; and columns per text (one more than its words)."""
        words, counts = split_all(texts, split_tokens)
        numbers = self.table.numbers(words) + 2
        self.hashes.extend(hash_words([w.decode("latin-1") for w in self.table.take_fresh()]))
        last = np.insert(numbers, np.cumsum(counts), 1)
        place = ranges(np.zeros(len(texts), np.int64), counts + 1)
        columns = [np.where(place >= back, np.roll(last, back), 0) for back in range(order - 1, -1, -1)]
        return np.stack(columns), counts + 1


def _sequence(words: np.ndarray) -> np.ndarray:
    """One hash for each column of word hashes."""
    key = words[0]
    for word in words[1:]:
        key = mix(key * np.uint64(3) + word)
    return key


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each hash; ascending hashes have ascending shards."""
    return (((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def _sum_by(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct keys and the sums of ``values`` for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return [keys[starts], *[np.add.reduceat(v[order], starts) if len(keys) else v for v in values]]


# ---------------------------------------------------------------------------
# Short forms of word hashes and counts, for sending


def usual_words(documents: DataFrame) -> np.ndarray:
    """Ascending hashes of at most 65,535 words, the most frequent ones at the beginning of some texts.

    They decide only how short :func:`pack_words` gets, never what it holds.
    """
    some = documents.select(F.substring("text", 1, _SEEN_CHARS).alias("text")).limit(_SEEN_TEXTS).collect()
    tokens = _Tokens()
    numbers, _ = tokens.read([r["text"] or "" for r in some], 1)
    often = np.argsort(-np.bincount(numbers[0], minlength=2), kind="stable")[:65_534]
    return np.unique(np.append(tokens.hashes.values[often], _START))


def pack_words(words: np.ndarray, usual: np.ndarray) -> tuple[bytes, bytes]:
    """Two bytes per word hash, its place in ``usual`` from 1; and the hashes that are not in it, marked 0."""
    words = words.ravel()
    at = np.minimum(np.searchsorted(usual, words), len(usual) - 1)
    known = usual[at] == words
    return np.where(known, at + 1, 0).astype("<u2").tobytes(), words[~known].astype("<u8").tobytes()


def unpack_words(places: bytes, rest: bytes, usual: np.ndarray) -> np.ndarray:
    """The word hashes that :func:`pack_words` was given."""
    at = np.frombuffer(places, "<u2").astype(np.int64)
    words = usual[np.maximum(at - 1, 0)]
    words[at == 0] = np.frombuffer(rest, "<u8")
    return words


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest one needs."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def unpack_counts(packed: bytes, size: int) -> np.ndarray:
    """``size`` counts from :func:`pack_counts`."""
    return np.frombuffer(packed, f"<u{len(packed) // size}").astype(np.int64)


# ---------------------------------------------------------------------------
# Files of arrays


def save_arrays(folder: str, arrays: dict[str, np.ndarray]) -> dict:
    """Write arrays one after another to a new file; returns where each lies.

    Each call has a file of its own, so a repeated task never touches the file
    of an earlier attempt.
    """
    system, path = fs.FileSystem.from_uri(folder)
    name = f"{path}/{uuid.uuid4().hex}"
    system.create_dir(path, recursive=True)
    layout, at = {}, 0
    with system.open_output_stream(name) as out:
        for key, values in arrays.items():
            out.write(np.ascontiguousarray(values))
            layout[key] = [at, len(values), values.dtype.str]
            at += values.nbytes
    return {"folder": folder, "name": name, "arrays": layout}


def map_arrays(saved: dict) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory.

    A file in a remote store is first copied to a nameless local file, which
    vanishes with the worker.
    """
    system, _ = fs.FileSystem.from_uri(saved["folder"])
    if isinstance(system, fs.LocalFileSystem):
        file = open(saved["name"], "rb")
    else:
        file = tempfile.TemporaryFile()
        with system.open_input_stream(saved["name"]) as source:
            while piece := source.read(1 << 24):
                file.write(piece)
        file.flush()
    with file:
        filled = any(n for _, n, _ in saved["arrays"].values())
        whole = np.memmap(file, np.uint8, "r") if filled else np.zeros(0, np.uint8)
    return {key: whole[at:at + n * np.dtype(kind).itemsize].view(kind)
            for key, (at, n, kind) in saved["arrays"].items()}


# ---------------------------------------------------------------------------
# Counting


def compact(counts: np.ndarray) -> np.ndarray:
    """``counts`` in 32 bits if all of them fit, else in 64."""
    return counts.astype("<u4" if not len(counts) or counts.max() < 1 << 32 else "<i8")


def _four(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def discounts(seen: list[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, given how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = seen
    if not (n1 and n2 and n3):  # too little text for estimates
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    raw = [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(raw, [0, 0.01, 0.01, 0.01], [0, 0.99, 1.99, 2.99])


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays lie, by order and shard, and the totals that scoring needs."""

    order: int
    runs: dict[int, dict[int, dict]]
    words: dict[int, dict]
    shards: int
    run_discounts: dict[int, np.ndarray]
    word_discounts: np.ndarray
    tokens: int
    vocabulary: int
    preceding: int
    even_mass: float


_ROWS = "shard int, words binary, rest binary, counts binary, times binary, note string"
_ARROW = pa.schema([("shard", pa.int32()), *[(n, pa.binary()) for n in ("words", "rest", "counts", "times")],
                    ("note", pa.string())])


def fit(documents: DataFrame, folder: str, order: int = 3) -> NgramModel:
    """Count the whole texts of ``documents`` and write the model under ``folder``, a new folder.

    ``order`` is the longest run of words that is counted, 2 or more. A null text
    is empty and counts one end. The driver gets one short note per shard and order.
    """
    spark = documents.sparkSession
    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    usual = spark.sparkContext.broadcast(usual_words(documents))

    def summed(words: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        """Distinct columns of ``words`` and the sums of ``values`` for each."""
        key = _sequence(words)
        return [words[:, np.unique(key, return_index=True)[1]], *_sum_by(key, *values)[1:]]

    def by_shard(words: np.ndarray, counts: np.ndarray, times: np.ndarray) -> list[dict]:
        shard = _shard(_sequence(words[:-1] if len(words) > 1 else words), shards)
        order = np.lexsort([*words[::-1], shard])
        words, counts, times = words[:, order], counts[order], times[order]
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        rows = []
        for to in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(cuts[to], cuts[to + 1])
            places, rest = pack_words(words[:, own], usual.value)
            rows.append({"shard": to, "words": places, "rest": rest, "counts": pack_counts(counts[own]),
                         "times": pack_counts(times[own])})
        return rows

    def count(batches):
        for batch in batches:
            for _, texts in group_texts(batch, chars=_GROUP):
                tokens = _Tokens()
                numbers, _ = tokens.read(texts, order)
                runs = tokens.hashes.values[numbers]
                runs, counts = summed(runs, np.ones(runs.shape[1], np.int64))
                yield pa.RecordBatch.from_pylist(by_shard(runs, counts, counts), schema=_ARROW)

    def joined(table: pa.Table, size: int) -> list[np.ndarray]:
        words = [unpack_words(places.as_buffer(), rest.as_buffer(), usual.value).reshape(size, -1)
                 for places, rest in zip(table["words"], table["rest"])]
        return summed(np.concatenate(words, 1), *[np.concatenate(
            [unpack_counts(x.as_buffer(), w.shape[1]) for x, w in zip(table[n], words)]) for n in ("counts", "times")])

    def merge_runs(size: int):
        def merge(table: pa.Table) -> pa.Table:
            shard = table["shard"][0].as_py()
            if shard < 0:
                return table
            runs, c, times = joined(table, size)
            heads, total, one, two, more = _sum_by(
                _sequence(runs[:-1]), c, *[k.astype(np.int64) for k in (c == 1, c == 2, c > 2)])
            key = _sequence(runs)
            single, rest = np.sort(key[c == 1]), np.argsort(key[c > 1])
            lone, heavy = total == 1, total > 1  # most heads are followed once
            saved = save_arrays(folder, {
                "lone": heads[lone], "heads": heads[heavy], "total": compact(total[heavy]), "one": compact(one[heavy]),
                "two": compact(two[heavy]), "more": compact(more[heavy]), "single": single, "repeated": key[c > 1][rest],
                "count": compact(c[c > 1][rest])})
            note = {"shard": -1 - shard, "note": json.dumps(saved | {"runs": shard, "order": size, "seen": _four(c)})}
            lower = summed(runs[1:], np.where(runs[1] == _START, c, 1), times)
            return pa.Table.from_pylist([note, *by_shard(*lower)], schema=_ARROW)
        return merge

    def merge_words(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        if shard < 0:
            return table.select(["note"])
        word, before, times = joined(table, 1)
        saved = save_arrays(folder, {"word": word[0], "before": compact(before), "times": times})
        return pa.table({"note": [json.dumps(saved | {
            "words": shard, "seen": _four(before), "size": len(before), "tokens": int(times.sum()),
            "preceding": int(before.sum())})]})

    counted = documents.select("text").mapInArrow(count, _ROWS)
    for size in range(order, 1, -1):
        counted = counted.groupBy("shard").applyInArrow(merge_runs(size), _ROWS)
    notes = [json.loads(r["note"]) for r in counted.groupBy("shard").applyInArrow(merge_words, "note string").collect()]
    words = [n for n in notes if "words" in n]
    runs = {size: [n for n in notes if n.get("order") == size] for size in range(2, order + 1)}
    seen = [sum(n["seen"][k] for n in words) for k in range(4)]
    taken, size = discounts(seen), sum(n["size"] for n in words)
    preceding = sum(n["preceding"] for n in words)
    mass = taken[1] * seen[0] + taken[2] * seen[1] + taken[3] * (size - seen[0] - seen[1])
    return NgramModel(order, {k: {n["runs"]: n for n in some} for k, some in runs.items()},
                      {n["words"]: n for n in words}, shards,
                      {k: discounts([sum(n["seen"][i] for n in some) for i in range(4)]) for k, some in runs.items()},
                      taken, sum(n["tokens"] for n in words), size, preceding, mass / preceding if preceding else 1.0)


# ---------------------------------------------------------------------------
# Scoring


def _find(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``asked`` are among the sorted ``keys``, and where."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    known = np.flatnonzero(keys[at] == asked)
    return known, at[known]


class Scorer:
    """Looks up words and runs of words of groups of texts in a mapped model."""

    def __init__(self, model: NgramModel) -> None:
        self.model = model
        self.runs = {k: {s: map_arrays(saved) for s, saved in some.items()} for k, some in model.runs.items()}
        self.words = {s: map_arrays(saved) for s, saved in model.words.items()}

    def _by_shard(self, hashes: np.ndarray, tables: dict[int, dict]):
        """Shards that hold some of ``hashes``, each with the places of its hashes in sorted order."""
        order = np.argsort(hashes)
        cuts = np.searchsorted(_shard(hashes[order], self.model.shards), np.arange(self.model.shards + 1))
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            if shard in tables:
                yield tables[shard], order[cuts[shard]:cuts[shard + 1]]

    def _describe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per word: its count and its own probability."""
        m = self.model
        times, own = np.zeros(len(hashes), np.int64), np.full(len(hashes), m.even_mass / (m.vocabulary + 1))
        for table, at in self._by_shard(hashes, self.words):
            known, found = _find(table["word"], hashes[at])
            before = table["before"][found].astype(np.int64)
            times[at[known]] = table["times"][found]
            own[at[known]] += (before - m.word_discounts[np.minimum(before, 3)]) / m.preceding
        return times, own

    def _shares(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per run: its last word's discounted share after the others, and the mass left for the lower order."""
        key, first, inverse = np.unique(_sequence(runs), return_index=True, return_inverse=True)
        head, d = _sequence(runs[:-1, first]), self.model.run_discounts[len(runs)]
        count, total, left = np.zeros(len(key), np.int64), np.ones(len(key), np.int64), np.ones(len(key))
        for table, at in self._by_shard(head, self.runs[len(runs)]):
            left[at[_find(table["lone"], head[at])[0]]] = d[1]
            known, found = _find(table["heads"], head[at])
            total[at[known]] = table["total"][found]
            left[at[known]] = (d[1] * table["one"][found] + d[2] * table["two"][found]
                               + d[3] * table["more"][found]) / table["total"][found]
            at = np.sort(at)  # keys ascend
            count[at[_find(table["single"], key[at])[0]]] = 1
            known, found = _find(table["repeated"], key[at])
            count[at[known]] = table["count"][found]
        return ((count - d[np.minimum(count, 3)]) / total)[inverse], left[inverse]

    def scores(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probabilities by single words and by the model."""
        m, tokens = self.model, _Tokens()
        numbers, sizes = tokens.read(texts, m.order)
        hashes, last = tokens.hashes.values, numbers[-1]
        times, own = self._describe(hashes)
        chance = own[last]
        for size in range(2, m.order + 1):
            share, left = self._shares(hashes[numbers[-size:]])
            chance = share + left * chance
        base = np.log10((times + 0.5) / (m.tokens + 0.5 * (m.vocabulary + 1)))
        return {"n_tokens": sizes, "n_known": segment_sum((times[last] > 0).astype(np.int64), sizes),
                "base_score": segment_sum(base[last], sizes), "score": segment_sum(np.log10(chance), sizes)}


def score(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Log10 probability of every whole text, its end included: one row per row of ``documents``.

    Columns: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (from
    single words) and ``score``. ``pow(10, -score / n_tokens)`` is the perplexity.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches):
        scorer = Scorer(shared.value)
        for batch in batches:
            for docs, texts in group_texts(batch, chars=_GROUP):
                found = scorer.scores(texts)
                train = np.full(len(texts), scorer.model.tokens, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [docs.column(0), *[pa.array(v) for v in (found["n_tokens"], found["n_known"], train,
                                                             found["base_score"], found["score"])]],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out_scores(documents: DataFrame, folder: str, order: int = 3) -> DataFrame:
    """Scores of all documents by a model that has not read a fifth of them."""
    apart = held_out("doc_id", 5, 1)
    return score(documents, fit(documents.filter(~apart), folder, order)).withColumn("held_out", apart).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
