"""Token ids of whole texts, worked out once per distinct piece of text.

Tokenizers of the kind used here drop white space and never join characters
across it, nor across the end of a run of letters. A text can therefore be cut
into pieces at those places, and its ids are the ids of its pieces one after
another. :func:`split_pieces` makes the cuts, and :class:`PieceIds` asks an
encoder only for pieces it has not met.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from aerotune.llm.words import (Column, WordTable, group_texts, prepare_batches, ranges, segment_sum,
                                split_all, tidy)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Lower-cased letters of Latin-1; only for texts without other characters.
_LETTERS = "a-zªµºß-öø-ÿ"
_LATIN_PIECE = re.compile(f"[{_LETTERS}]+|[^ \n\t\r{_LETTERS}][^ \n\t\r]*")
LETTER_RUN = re.compile(f"[{_LETTERS}]+")
_ANY_PIECE = re.compile("[^ \n\t\r]+")
_NOT_LATIN = re.compile("[^\x00-\xff]|<[|]")


def tokenizer_json(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the one in the folder ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        return file.read()


def split_pieces(text: str) -> list[str]:
    """Pieces whose ids, one after another, are the ids of ``text``.

    Lower-casing first, which saves many distinct pieces, is safe for Latin-1
    characters only. Other texts, and those that may hold the name of a special
    token, are cut at white space and left as they are.
    """
    if _NOT_LATIN.search(text):
        return _ANY_PIECE.findall(text)
    return _LATIN_PIECE.findall(text.lower())


class PieceIds:
    """Ids of texts from ``encode``, which maps a list of pieces to (all ids, ids per piece)."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encode = encode
        self._reset()

    def _reset(self) -> None:
        self.table = WordTable()
        self.ids, self.first, self.count = Column(np.int32), Column(np.int64), Column(np.int64)

    def _numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.table.full():
            self._reset()
        pieces, counts = split_all(texts, split_pieces)
        numbers = self.table.numbers(pieces)
        fresh = self.table.take_fresh()
        if fresh:
            try:
                ids, each = self.encode(fresh)
            except BaseException:
                self._reset()  # the table must not name pieces without ids
                raise
            self.first.extend(len(self.ids.values) + np.cumsum(each) - each)
            self.count.extend(each)
            self.ids.extend(ids)
        return numbers, counts

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and how many each text has."""
        numbers, counts = self._numbers(texts)
        each = self.count.values[numbers]
        return self.ids.values[ranges(self.first.values[numbers], each)], segment_sum(each, counts)

    def lengths(self, texts: list[str]) -> np.ndarray:
        """How many ids each text has."""
        numbers, counts = self._numbers(texts)
        return segment_sum(self.count.values[numbers], counts)


def letter_spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """How the model spells each Latin-1 letter; empty if a run of letters would not stay one word."""
    letters = "".join(c for c in map(chr, range(256)) if LETTER_RUN.fullmatch(c))
    normalize, split = tokenizer.normalizer, tokenizer.pre_tokenizer
    if split is None or (normalize and normalize.normalize_str(letters) != letters):
        return {}
    spelled = {ord(c): split.pre_tokenize_str(c)[0][0] for c in letters}
    whole = [word for word, _ in split.pre_tokenize_str(letters)] == [letters.translate(spelled)]
    return spelled if whole else {}


class LibraryEncoder:
    """Encodes pieces with the tokenizers library.

    Runs of Latin-1 letters, which most pieces are, go straight to the library's
    model, once it is sure that normalizing and splitting leave them whole. Other
    pieces are joined by a special token, which the library never merges with
    its neighbours, and encoded many at a time.
    """

    def __init__(self, config: str) -> None:
        self.tokenizer = Tokenizer.from_str(config)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [(i, t) for i, t in self.tokenizer.get_added_tokens_decoder().items()
                   if t.special and not (t.lstrip or t.rstrip or t.single_word or t.normalized)]
        self.mark_id, mark = max(special, key=lambda x: x[0]) if special else (None, None)
        self.mark = mark.content if mark else None
        self.letters = letter_spelling(self.tokenizer)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _together(self, pieces: list[str]) -> list[list[int]]:
        if self.mark is None or any(self.mark in p for p in pieces):
            return [self._ids(p) for p in pieces]
        ids = np.array(self._ids(self.mark.join(pieces) + self.mark), np.int32)
        ends = np.flatnonzero(ids == self.mark_id)
        return [part[1:].tolist() for part in np.split(np.insert(ids, 0, 0), ends + 1)[:-1]]

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        each: list[list[int]] = [[]] * len(pieces)
        rest = []
        tokenize = self.tokenizer.model.tokenize
        for i, piece in enumerate(pieces):
            if self.letters and LETTER_RUN.fullmatch(piece):
                each[i] = [t.id for t in tokenize(piece.translate(self.letters))]
            else:
                rest.append(i)
        for at in range(0, len(rest), 2000):
            some = rest[at:at + 2000]
            for i, ids in zip(some, self._together([pieces[i] for i in some])):
                each[i] = ids
        counts = np.fromiter(map(len, each), np.int64, len(each))
        return np.fromiter(chain.from_iterable(each), np.int32, int(counts.sum())), counts


@lru_cache(maxsize=1)
def known_pieces(config: str, make: Callable[[str], Callable] = LibraryEncoder) -> PieceIds:
    """The ids of pieces met so far in this process.

    Spark runs many tasks in one Python worker. Each goes on with what the tasks
    before it have worked out.
    """
    return PieceIds(make(config))


def id_batches(spark: SparkSession, config: str, make: Callable[[str], Callable]) -> Callable[[Iterator], Iterator]:
    """A function for ``mapInArrow`` that adds a column ``ids`` to batches with a column ``text``."""
    shared = spark.sparkContext.broadcast(config)

    def run(batches):
        known = known_pieces(shared.value, make)
        for batch in batches:
            for part, texts in group_texts(batch):
                ids, counts = known.encode_texts(texts)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "ids"])
    return run


def with_ids(documents: DataFrame, config: str,
             make: Callable[[str], Callable] = LibraryEncoder) -> DataFrame:
    """``documents`` with the ids of every whole text in a column ``ids`` (null text: none).

    An existing column ``ids`` is replaced.
    """
    prepare_batches(documents.sparkSession)
    documents = documents.drop("ids")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema) + ", ids array<int>"
    if not documents.columns:
        raise ValueError("documents have no columns")
    return documents.mapInArrow(tidy(id_batches(documents.sparkSession, config, make)), schema)
