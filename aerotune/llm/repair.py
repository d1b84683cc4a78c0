"""Token ids stored in grammar-compressed files with random access.

Documents are laid out in ascending order of their id. Each stretch of them
becomes one row of the file, compressed by Re-Pair: the ids are scanned for
pairs of neighbours that occur often, such pairs are replaced by new symbols,
and the scan is repeated on the shorter sequence until it hardly shrinks. All
frequent pairs of a scan are replaced together; where two of them overlap, the
more frequent one wins. A symbol never spans two documents.

With the rules, a row keeps how many ids each symbol stands for, so any
document, or any range of ids, is decoded without expanding the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotune.llm.sizes import broadcast_if_small
from aerotune.llm.tokens import known_pieces
from aerotune.llm.words import group_texts, ranges, segment_sum

END_ID = 2
FREQUENT = 4  # a pair must occur as often to get a rule
SAVING = 0.02  # scans end when one saves less than this share of the symbols
STRETCH = 4_000_000  # characters of text in one compressed row
_BITS = 21


def compress(ids: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Grammar of the ids of consecutive documents, each with ``counts`` ids (at least one).

    Returns ``symbols``, symbols per document in ``sizes``, the ``rules`` (two
    symbols each; rule r is symbol ``first + r``), the ids each rule stands for in
    ``spans``, and how many rules each scan made in ``scans``.
    """
    symbols = ids.astype(np.int64)
    last = np.zeros(len(symbols), bool)
    last[np.cumsum(counts) - 1] = True
    first = int(symbols.max()) + 1 if len(symbols) else 0
    rules, scans, made = [], [], 0
    while len(symbols) > 1:
        left, right = symbols[:-1], symbols[1:]
        pair = (left << 32) | right
        slot = ((pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)).astype(np.int64)
        # How often each pair may occur at most; pairs that share a slot are told apart below.
        often = np.bincount(slot, minlength=1 << _BITS).astype(np.int32)[slot]
        often[last[:-1]] = 0
        edge = np.concatenate([[0], often, [0]])
        ahead = (edge[1:-1] > edge[:-2]) & (edge[1:-1] >= edge[2:])
        at = np.flatnonzero(ahead & (often >= FREQUENT))
        if not len(at):
            break
        kinds, which, number = np.unique(pair[at], return_inverse=True, return_counts=True)
        good = number >= FREQUENT
        at, which = at[good[which]], (np.cumsum(good) - 1)[which][good[which]]
        if len(at) < SAVING * len(symbols):
            break
        kinds = kinds[good]
        symbols[at] = first + made + which
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([kinds >> 32, kinds & 0xFFFFFFFF], 1))
        scans.append(len(kinds))
        made += len(kinds)
    rules = np.concatenate(rules) if rules else np.zeros((0, 2), np.int64)
    grammar = {"symbols": symbols, "rules": rules, "scans": np.array(scans, np.int64), "first": first,
               "sizes": np.diff(np.flatnonzero(last), prepend=-1)}
    return grammar | {"spans": _expansions(grammar)[1][first:]}


def _expansions(grammar: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of every symbol in one array, how many each has, and where they start."""
    first, rules = grammar["first"], grammar["rules"]
    flat = np.arange(first, dtype=np.int64)
    length, start = np.ones(first, np.int64), np.arange(first, dtype=np.int64)
    done = 0
    for made in grammar["scans"].tolist():  # rules of a scan use symbols of earlier ones only
        pairs = rules[done:done + made].ravel()
        spans = length[pairs]
        new = spans.reshape(-1, 2).sum(1)
        start = np.concatenate([start, len(flat) + np.cumsum(new) - new])
        flat = np.concatenate([flat, flat[ranges(start[pairs], spans)]])
        length = np.concatenate([length, new])
        done += made
    return flat, length, start


class Reader:
    """Decodes documents or ranges of ids of one compressed row."""

    def __init__(self, grammar: dict) -> None:
        self.symbols, self.sizes = grammar["symbols"], grammar["sizes"]
        self.flat, self.length, self.start = _expansions(grammar)
        self.ends = np.cumsum(self.sizes)

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        return self.flat[ranges(self.start[symbols], self.length[symbols])]

    def document(self, i: int) -> np.ndarray:
        """Ids of the i-th document alone."""
        return self._expand(self.symbols[self.ends[i] - self.sizes[i]:self.ends[i]])

    def slice(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the row, whatever documents they belong to."""
        after = np.cumsum(self.length[self.symbols])
        low, high = np.searchsorted(after, start, "right"), np.searchsorted(after, end, "left") + 1
        skipped = int(after[low - 1]) if low else 0
        return self._expand(self.symbols[low:high])[start - skipped:end - skipped]

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in one array, and how many each has."""
        return self._expand(self.symbols), segment_sum(self.length[self.symbols], self.sizes)


_ARRAYS = ["symbols", "sizes", "rules", "spans", "scans"]


def write_tokens(documents: DataFrame, config: str, path: str) -> None:
    """Encode every whole text, end it with id 2, and write all ids under ``path``, a new folder.

    Rows are in ascending order of ``doc_id`` (null first, equal ids by text)
    within and across files; ``part`` and ``row`` number them. A null text is
    empty, so its document holds the end id alone.
    """
    documents = documents.select("doc_id", "text")
    shared = documents.sparkSession.sparkContext.broadcast(config)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches):
        known, row = known_pieces(shared.value), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            for docs, texts in group_texts(batch, chars=STRETCH):
                ids, counts = known.encode_texts(texts)
                ended = np.insert(ids, np.cumsum(counts), END_ID)
                grammar = compress(ended, counts + 1)
                offsets = pa.array([0, len(texts)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([row], pa.int32()), pa.array([len(ended)], pa.int64()),
                     pa.ListArray.from_arrays(offsets, docs.column(0)), pa.array([grammar["first"]], pa.int64()),
                     *[pa.array([grammar[a].astype("<u4").tobytes()], pa.binary()) for a in _ARRAYS]],
                    names=["part", "row", "tokens", "doc_ids", "first", *_ARRAYS])
                row += 1

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (documents.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, f"part int, row int, tokens long, doc_ids array<{kind}>, first long, "
                 + ", ".join(f"{a} binary" for a in _ARRAYS))
     .write.parquet(path))


def grammar_of(row: dict) -> dict:
    """The grammar kept in one row of a token file."""
    grammar = {a: np.frombuffer(row[a], "<u4").astype(np.int64) for a in _ARRAYS}
    return grammar | {"rules": grammar["rules"].reshape(-1, 2), "first": row["first"]}


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start`` (ids of all before it), ``n_tokens``, ``ids_crc32``.

    The checksum covers the document's ids as little-endian 32-bit integers.
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                stored_row = batch.slice(row, 1)
                one = {n: stored_row.column(i)[0].as_py() for i, n in enumerate(stored_row.schema.names)
                       if n != "doc_ids"}
                ids, counts = Reader(grammar_of(one)).documents()
                data, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(counts)
                sums = [zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
                docs = stored_row.column(stored_row.schema.get_field_index("doc_ids")).flatten()
                yield pa.RecordBatch.from_arrays(
                    [docs, *[pa.array([one[n]] * len(docs), pa.int32()) for n in ("part", "row")],
                     pa.array(ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                    names=["doc_id", "part", "row", "inside", "n_tokens", "ids_crc32"])

    documents = stored.mapInArrow(run, f"doc_id {kind}, part int, row int, inside long, n_tokens long, ids_crc32 long")
    # Ids before each row: parts are summed first, so that no window holds all rows.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("tokens").alias("_t")).select(
        "part", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_part"))
    inside = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rows = stored.select("part", "row", F.coalesce(F.sum("tokens").over(inside), F.lit(0)).alias("_row"))
    starts = rows.join(parts, "part").select("part", "row", (F.col("_part") + F.col("_row")).alias("_before"))
    return documents.join(broadcast_if_small(starts), ["part", "row"]).select(
        "doc_id", (F.col("_before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
