"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding merges symbols by rank, yet its result can be found from left
to right: every prefix of a word has exactly one last token in its encoding. An
automaton over the vocabulary lists the tokens that end at a position. The
right one is the token that can stand next to the last token of the prefix
before it: encoding the two tokens' text gives those two tokens again. With the
last token of every prefix stored, following them back from the end of the word
gives its ids.

Time grows with the number of vocabulary matches, so even a word of a million
letters takes no more than proportional time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerotune.llm.tokens import LETTER_RUN, id_batches, letter_spelling, with_ids
from aerotune.llm.words import prepare_batches, tidy

_END = "\x00"  # stands for the end of a word; the byte alphabet has no such character


class PrefixEncoder:
    """Encodes pieces of text with the vocabulary and merges of a tokenizer file."""

    def __init__(self, config: str) -> None:
        settings = json.loads(config)
        model = settings["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("dropout") \
                or model.get("ignore_merges") or model.get("continuing_subword_prefix") \
                or not model.get("end_of_word_suffix"):
            raise ValueError("only plain BPE vocabularies with a word-end suffix are supported")
        self.suffix = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.names = {i: t for t, i in self.vocab.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        library = Tokenizer.from_str(config)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.letters = letter_spelling(library)
        self.added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        longest = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("|".join(map(re.escape, longest))) if longest else None
        self.automaton = ahocorasick.Automaton()
        for token, i in self.vocab.items():
            if token not in self.added and token != self.suffix:
                text = token.removesuffix(self.suffix) + _END if token.endswith(self.suffix) else token
                self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}

    def _merge(self, symbols: list[str]) -> list[str]:
        """The encoding by its definition: merge the best-ranked pair, leftmost first, until none is left."""
        while len(symbols) > 1:
            best = min(range(len(symbols) - 1),
                       key=lambda i: self.ranks.get((symbols[i], symbols[i + 1]), 1 << 60))
            if (symbols[best], symbols[best + 1]) not in self.ranks:
                break
            symbols[best:best + 2] = [symbols[best] + symbols[best + 1]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(self.suffix) and token != self.suffix:
            body = token.removesuffix(self.suffix)
            return [*body[:-1], body[-1] + self.suffix]
        return list(token)

    def can_follow(self, before: int, token: int) -> bool:
        """Whether the two tokens stay as they are when their joint text is encoded (-1: nothing before)."""
        pair = before << 32 | token
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) > 300_000:
                self.fits.clear()
            tokens = [self.names[t] for t in (before, token) if t >= 0]
            symbols = [s for t in tokens for s in self._symbols(t)]
            known = self.fits[pair] = self._merge(symbols) == tokens
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, written in the byte alphabet."""
        size = len(word) + 1
        last = [-2] * (size + 1)  # last token of each prefix; -2: no encoding ends here
        last[0] = -1
        start = [0] * (size + 1)
        for end, (token, length) in self.automaton.iter(word + _END):
            before = last[end + 1 - length]
            if last[end + 1] == -2 and before != -2 and self.can_follow(before, token):
                last[end + 1], start[end + 1] = token, end + 1 - length
        if last[size] == -2:
            raise ValueError("the vocabulary lacks a character of the byte alphabet")
        ids = []
        while size:
            ids.append(last[size])
            size = start[size]
        return ids[::-1]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of any text; names of special tokens become their ids."""
        if self.letters and LETTER_RUN.fullmatch(piece):
            return self.encode_word(piece.translate(self.letters))
        ids, at = [], 0
        found = self.added_pattern.finditer(piece) if self.added_pattern and "<" in piece else ()
        for match in found:
            ids += self._plain(piece[at:match.start()])
            ids.append(self.added[match[0]])
            at = match.end()
        return ids + self._plain(piece[at:])

    def _plain(self, text: str) -> list[int]:
        if not text:
            return []
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        words = self.pre_tokenizer.pre_tokenize_str(text) if self.pre_tokenizer else [(text, None)]
        return [i for word, _ in words if word for i in self.encode_word(word)]

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        each = [self.encode_piece(p) for p in pieces]
        return (np.array([i for ids in each for i in ids], np.int32),
                np.array([len(ids) for ids in each], np.int64))


def encode(documents: DataFrame, config: str) -> DataFrame:
    """``documents`` with the ids of every whole text in ``ids``; null and empty texts have none.

    All rows and other columns are kept; an existing column ``ids`` is replaced.
    """
    return with_ids(documents, config, PrefixEncoder)


def text_batches(spark: SparkSession, config: str) -> Callable[[Iterator], Iterator]:
    """A function for ``mapInArrow`` that adds a column ``decoded`` to batches with a column ``ids``."""
    settings = json.loads(config)
    if settings.get("decoder"):
        raise ValueError("only vocabularies without a decoder are supported")
    names = {i: t for t, i in settings["model"]["vocab"].items()}
    names |= {t["id"]: t["content"] for t in settings["added_tokens"]}
    shared = spark.sparkContext.broadcast([names.get(i, "") for i in range(max(names) + 1)])

    def run(batches):
        tokens = pa.array(shared.value, pa.string())
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            for start in range(0, batch.num_rows, 200):  # bounds the size of the joined texts
                part = batch.slice(start, 200)
                ids = part.column(at)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0)
                                                            .to_numpy(zero_copy_only=False))]), pa.int32()),
                    tokens.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(lists, " ")],
                                                 names=[*part.schema.names, "decoded"])
    return run


def decode(encoded: DataFrame, config: str) -> DataFrame:
    """``encoded`` with the text of its ``ids`` in a column ``decoded`` (null ids: empty text).

    Tokens are joined by one space, special tokens included, as is the rule for
    vocabularies without a decoder of their own.
    """
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(text_batches(encoded.sparkSession, config), encoded.withColumn("decoded", F.lit("")).schema)


def round_trip(documents: DataFrame, config: str) -> DataFrame:
    """Per document its ``ids``, their number, and digests of the ids and of their decoded text.

    :func:`encode` and :func:`decode` one after the other would keep two Python
    workers for every task. Here one worker does both.
    """
    spark = documents.sparkSession
    prepare_batches(spark)
    documents = documents.select("doc_id", "text")
    encoding, decoding = id_batches(spark, config, PrefixEncoder), text_batches(spark, config)

    def run(batches):
        return decoding(batch.select(["doc_id", "ids"]) for batch in encoding(batches))
    kind = documents.schema["doc_id"].dataType.simpleString()
    both = documents.mapInArrow(tidy(run), f"doc_id {kind}, ids array<int>, decoded string")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256)
                       .alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "ids")


def round_trip_digests(documents: DataFrame, config: str) -> DataFrame:
    """:func:`round_trip` without the ids themselves."""
    return round_trip(documents, config).drop("ids")
