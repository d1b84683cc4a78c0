"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes. Where a token of either side ends at the same
byte, the text falls into a group: the shortest runs of tokens that hold the same
bytes on both sides. The last tokens of a group end together and are linked, and
how often two ids are linked in all texts tells which id of one vocabulary stands
for which of the other.

Finding the common ends is a merge of two sorted lists. The merge path of both
lists is cut by diagonals into pieces of equal work; a binary search on each
diagonal finds where a piece begins in either list. All pieces are then walked
side by side, whatever the lengths of texts and tokens. Common ends found by
different pieces are stitched into groups that may reach over several pieces.

Texts repeat their words, and neither tokenizer joins a space to what precedes
it. Each worker therefore aligns each distinct chunk between such places once.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aerotune.llm.words import (Column, WordTable, group_texts, prepare_batches, ranges, segment_sum,
                                split_all, tidy)
from aerotune.session import ensure_checkpoint_dir

DEFAULT_BYTE_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_PIECE_TOKENIZER = "piece_bpe_32k.model"
PIECE_WORK = 64  # ends that each piece of the merge path covers
HEAD_PAIRS = 300_000
_SPACE = "▁"  # how the piece tokenizer writes a space
_CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)  # a last space stays: the piece tokenizer needs text after one


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of both tokenizer files, as sent to the workers."""

    byte_config: str
    piece_model: bytes


def tokenizer_pair(folder: str | None = None) -> TokenizerPair:
    """Both tokenizers from ``folder``, by default the one named by ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, DEFAULT_BYTE_TOKENIZER), encoding="utf-8") as config, \
            open(os.path.join(folder, DEFAULT_PIECE_TOKENIZER), "rb") as model:
        return TokenizerPair(config.read(), model.read())


# ---------------------------------------------------------------------------
# The merge path


def diagonal_splits(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """For each diagonal d, how many of the first d merged values come from ``a``.

    Equal values are merged from ``a`` first. One binary search per diagonal, all at once.
    """
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = np.zeros(len(low), bool)
        taken[open_] = a[middle[open_]] <= b[diagonals[open_] - 1 - middle[open_]]
        low = np.where(open_ & taken, middle + 1, low)
        high = np.where(open_ & ~taken, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(i, j)`` with ``a[i] == b[j]`` of two strictly rising arrays, in order."""
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    diagonals = np.arange(0, total, work)
    i = diagonal_splits(a, b, diagonals)
    j = diagonals - i
    end = np.iinfo(np.int64).max
    a_open, b_open = np.append(a, end), np.append(b, end)
    found_i, found_j, found_at = [], [], []
    pieces = np.arange(len(diagonals))
    for step in range(work):
        left, right = a_open[i], b_open[j]
        from_a = left <= right
        # An equal pair is met when its value of a is taken, so exactly one piece reports it.
        both = np.flatnonzero((left == right) & (left < end))
        found_i.append(i[both])
        found_j.append(j[both])
        found_at.append(pieces[both] * work + step)
        i = np.minimum(i + from_a, len(a))
        j = np.minimum(j + ~from_a, len(b))
    order = np.argsort(np.concatenate(found_at), kind="stable")
    return np.concatenate(found_i)[order], np.concatenate(found_j)[order]


# ---------------------------------------------------------------------------
# Tokens and their bytes


def _byte_alphabet() -> dict[str, int]:
    """Byte of each character that byte-level vocabularies are written in.

    Printable characters of Latin-1 stand for themselves, the other bytes in
    order for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


# How byte-level tokenizers of this kind split texts before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteSide:
    """Ids and byte lengths by the byte-level tokenizer; the names of special tokens are plain text.

    If the vocabulary lists its merges in order, as usual, ids are also ranks, and
    the tiktoken library gives the same ids in a fraction of the time.
    """

    def __init__(self, config: str) -> None:
        self.tokenizer = Tokenizer.from_str(config)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        alphabet = _byte_alphabet()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        known = {i: bytes(alphabet[c] for c in token) for token, i in vocabulary.items()}
        self.bytes = [known.get(i, b"") for i in range(max(known) + 1)]
        self.sizes = np.array(list(map(len, self.bytes)))
        parts = json.loads(config)
        merges = [m if isinstance(m, str) else " ".join(m) for m in parts["model"]["merges"]]
        ranked = all(vocabulary.get(m.replace(" ", "")) == 256 + i for i, m in enumerate(merges))
        split = parts["pre_tokenizer"] or {}
        usual = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
        ranks = {token: i for i, token in known.items() if i < 256 + len(merges)}
        self.fast = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}) \
            if ranked and usual and not parts["normalizer"] else None

    def encode(self, text: str) -> list[int]:
        return self.fast.encode_ordinary(text) if self.fast else \
            self.tokenizer.encode(text, add_special_tokens=False).ids


class PieceSide:
    """Ids and byte lengths by the piece tokenizer, which puts a space before the text itself."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(len(self.model)))
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(_SPACE, " ").encode()
                      for i, piece in enumerate(pieces)]
        self.sizes = np.array(list(map(len, self.bytes)))

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text[1:], num_threads=1)


def _encode(side: ByteSide | PieceSide, text: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Ids and byte ends of a text that begins with a space; None if the tokens hold other bytes."""
    ids = side.encode(text)
    if b"".join(map(side.bytes.__getitem__, ids)) != text.encode():
        return None
    found = np.array(ids, np.int32)
    return found, np.cumsum(side.sizes[found])


def split_chunks(text: str) -> list[str]:
    """The text after a space, cut where a space follows anything but white space."""
    return _CUT.split(" " + text) if text else []


class Aligner:
    """Aligned tokens of distinct chunks, each worked out once per worker.

    With ``spelled``, each chunk's groups are also written out as text.
    """

    def __init__(self, pair: TokenizerPair, spelled: bool = True) -> None:
        self.spelled = spelled
        self.a, self.b = ByteSide(pair.byte_config), PieceSide(pair.piece_model)
        self.fill = 0  # how often the tables were emptied
        self._reset()

    def _reset(self) -> None:
        self.fill += 1
        self.table = WordTable(400_000)
        self.valid = Column(np.bool_)
        self.n_a, self.n_b = Column(np.int64), Column(np.int64)
        self.first, self.links = Column(np.int64), Column(np.int64)  # where a chunk's links begin; how many
        self.pairs = Column(np.int64)  # linked ids as a * 2^32 + b
        self.groups: list[str] = []

    def _add(self, texts: list[str], text: str) -> bool:
        """Aligns ``text``, the chunks ``texts`` one after another; False if its bytes are not kept."""
        found = _encode(self.a, text), _encode(self.b, text)
        if found[0] is None or found[1] is None:
            return False
        (a, a_ends), (b, b_ends) = found
        chunk_ends = np.cumsum([len(t.encode()) for t in texts])
        i, j = common_ends(a_ends, b_ends)
        stops = np.searchsorted(a_ends[i], chunk_ends) + 1  # both sides end where a chunk ends
        if not np.array_equal(a_ends[i[np.minimum(stops, len(i)) - 1]], chunk_ends):
            return False
        counts = np.diff(stops, prepend=0)
        self.first.extend(len(self.pairs.values) + stops - counts)
        self.links.extend(counts)
        self.pairs.extend((a[i].astype(np.int64) << 32) + b[j])
        self.n_a.extend(np.diff(i[stops - 1], prepend=-1))
        self.n_b.extend(np.diff(j[stops - 1], prepend=-1))
        self.valid.extend(np.ones(len(texts), bool))
        if not self.spelled:
            return True
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        spans, at_a, at_b = [], 0, 0
        for end_a, end_b in zip((i + 1).tolist(), (j + 1).tolist()):
            spans.append(f"{','.join(a_text[at_a:end_a])}|{','.join(b_text[at_b:end_b])}")
            at_a, at_b = end_a, end_b
        self.groups += [";".join(spans[s - n:s]) for s, n in zip(stops.tolist(), counts.tolist())]
        return True

    def _describe(self, chunks: list[str]) -> None:
        at = 0
        while at < len(chunks):
            # Many chunks at once, unless one could touch the next: then alone.
            end = at
            while end < len(chunks) and end < at + 5000 and not chunks[end][-1].isspace() \
                    and _SPACE not in chunks[end]:
                end += 1
            some = chunks[at:max(end, at + 1)]
            if not self._add(some, "".join(some)):
                for chunk in some:
                    if len(some) == 1 or not self._add([chunk], chunk):
                        for column in (self.valid, self.n_a, self.n_b, self.first, self.links):
                            column.extend(np.zeros(1, np.int64))
                        self.groups.append("")
            at += len(some)

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the chunks of all texts, and chunks per text; texts whose bytes are not kept have none."""
        if self.table.full():
            self._reset()
        chunks, counts = split_all(texts, split_chunks)
        numbers = self.table.numbers(chunks)
        self._describe(self.table.take_fresh())
        bad = segment_sum((~self.valid.values[numbers]).astype(np.int64), counts) > 0
        return numbers[~np.repeat(bad, counts)], np.where(bad, 0, counts)

    def linked(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Linked pairs of the given chunks one after another, and pairs per chunk."""
        each = self.links.values[numbers]
        return self.pairs.values[ranges(self.first.values[numbers], each)], each


@lru_cache(maxsize=1)
def worker_aligner(pair: TokenizerPair, spelled: bool) -> Aligner:
    """The aligner of this worker process, kept for its later tasks, which meet many of the same chunks."""
    return Aligner(pair, spelled)


# ---------------------------------------------------------------------------
# Counts over all texts


def link_counts(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Rows ``(pair, n, best)``: how often each pair of ids is linked in all texts.

    ``pair`` is ``a * 2^32 + b``. ``best`` marks the pairs whose count is the
    highest of their id b, ties included. One row per distinct pair, checkpointed.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prepare_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(tokenizers)

    def count(batches):
        aligner = worker_aligner(shared.value, spelled=False)
        seen = np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            used = np.flatnonzero(seen)
            pairs, each = aligner.linked(used)
            distinct, inside = np.unique(pairs, return_inverse=True)
            totals = np.zeros(len(distinct), np.int64)
            np.add.at(totals, inside, np.repeat(seen[used], each))
            return pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(totals)], names=["pair", "n"])
        for batch in batches:
            for _, texts in group_texts(batch):
                if aligner.table.full():
                    yield rows()
                    seen = np.zeros(0, np.int64)
                numbers, _ = aligner.numbers(texts)
                found = np.bincount(numbers, minlength=len(aligner.table))
                found[:len(seen)] += seen
                seen = found
        yield rows()

    counted = (documents.select("text").mapInArrow(tidy(count), "pair long, n long")
               .groupBy("pair").agg(F.sum("n").alias("n")).checkpoint())
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = counted.groupBy(second.alias("_b")).agg(F.max("n").alias("_most"))
    return (counted.join(highest, second == F.col("_b"))
            .select("pair", "n", (F.col("n") == F.col("_most")).alias("best")).checkpoint())


class LinkTotals:
    """What each chunk of an aligner adds to a document's sums, given the counts of frequent pairs."""

    def __init__(self, aligner: Aligner, keys: np.ndarray, counts: np.ndarray, best: np.ndarray) -> None:
        self.aligner, self.keys, self.counts, self.best = aligner, keys, counts, best  # sorted by key
        self._reset()

    def _reset(self) -> None:
        self.fill = self.aligner.fill
        self.count_sum, self.n_best = Column(np.int64), Column(np.int64)
        self.rare_first, self.n_rare, self.rare = Column(np.int64), Column(np.int64), Column(np.int64)

    def update(self) -> None:
        """Takes in the chunks that the aligner has met since the last call."""
        if self.fill != self.aligner.fill:
            self._reset()
        pairs, each = self.aligner.linked(np.arange(len(self.count_sum.values), len(self.aligner.table)))
        at = np.minimum(np.searchsorted(self.keys, pairs), max(len(self.keys) - 1, 0))
        known = self.keys[at] == pairs if len(self.keys) else np.zeros(len(pairs), bool)
        counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        counts[known], best[known] = self.counts[at[known]], self.best[at[known]]
        self.count_sum.extend(segment_sum(counts, each))
        self.n_best.extend(segment_sum(best, each))
        n_rare = segment_sum((~known).astype(np.int64), each)
        self.rare_first.extend(len(self.rare.values) + np.cumsum(n_rare) - n_rare)
        self.n_rare.extend(n_rare)
        self.rare.extend(pairs[~known])


_NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def align_documents(documents: DataFrame, tokenizers: TokenizerPair, head_pairs: int = HEAD_PAIRS,
                    digest: bool = False) -> DataFrame:
    """``doc_id`` and the aligned tokens of every row of ``documents``.

    ``groups`` is the text ``a1,a2|b1;a3|b2,b3`` of decimal ids; with ``digest``, the
    column is ``groups_sha256`` instead, empty without tokens. ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links`` count what the groups hold, ``count_sum`` adds up how
    often each link's pair occurs in all texts, and ``n_best`` counts the links whose
    pair is the most frequent of its id b. Texts that are null or empty, or that a
    tokenizer cannot give back byte by byte, have no tokens. Null ids and repeated
    rows are kept; other columns are not looked at.

    Counts of the ``head_pairs`` most frequent pairs are sent to the workers; links of
    rarer pairs are joined with their counts.
    """
    counts = link_counts(documents, tokenizers)
    top = counts.orderBy(F.desc("n"), "pair").limit(head_pairs).toArrow().sort_by("pair")
    head = [top.column(c).to_numpy() for c in ("pair", "n", "best")]
    shared = documents.sparkSession.sparkContext.broadcast((tokenizers, head))
    last = "groups_sha256" if digest else "groups"

    def run(batches):
        pair, known = shared.value
        aligner = worker_aligner(pair, spelled=True)
        totals = LinkTotals(aligner, *known)
        for batch in batches:
            for part, texts in group_texts(batch):
                numbers, chunks = aligner.numbers(texts)
                totals.update()
                links = segment_sum(aligner.links.values[numbers], chunks)  # one for each group
                sums = [segment_sum(c.values[numbers], chunks)
                        for c in (aligner.n_a, aligner.n_b, totals.n_best, totals.count_sum, totals.n_rare)]
                ends = np.cumsum(chunks)
                found = [";".join(map(aligner.groups.__getitem__, numbers[e - n:e].tolist()))
                         for e, n in zip(ends.tolist(), chunks.tolist())]
                if digest:
                    found = [sha256(g.encode()).hexdigest() if g else "" for g in found]
                rare = totals.rare.values[ranges(totals.rare_first.values[numbers], totals.n_rare.values[numbers])]
                offsets = pa.array(np.concatenate([[0], np.cumsum(sums[4])]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, (sums[0], sums[1], links, links, sums[2], sums[3])),
                     pa.array(found, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(rare, pa.int64()))],
                    names=["doc_id", *_NUMBERS, last, "_rare"])

    narrow = documents.select("doc_id", "text")
    schema = (f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, "
              + ", ".join(f"{c} long" for c in _NUMBERS) + f", {last} string, _rare array<long>")
    rows = narrow.mapInArrow(tidy(run), schema).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rare = (rows.select("_row", F.explode("_rare").alias("pair")).groupBy("_row", "pair")
            .agg(F.count(F.lit(1)).alias("_times")).join(counts, "pair")
            .groupBy("_row").agg(F.sum(F.col("_times") * F.col("n")).alias("_sum"),
                                 F.sum(F.when(F.col("best"), F.col("_times")).otherwise(0)).alias("_best")))
    mixed = (rows.filter(F.size("_rare") > 0).join(rare, "_row")
             .withColumns({"n_best": F.col("n_best") + F.col("_best"),
                           "count_sum": F.col("count_sum") + F.col("_sum")}))
    columns = ["doc_id", *_NUMBERS, last]
    return rows.filter(F.size("_rare") == 0).select(*columns).unionByName(mixed.select(*columns))
