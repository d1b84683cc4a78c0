"""Similarity join of documents on word 5-grams, with Bayesian pruning of candidates.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.8. The join works on distinct sets of shingles, so exact
copies are one row however many there are:

1. Every text gets a MinHash signature. Bands of the signature put sets that
   may be similar into the same bucket. Buckets that share sets are joined into
   a group and compared together while that fits into one task. Loosely similar
   texts can chain into groups of any size; there every bucket is compared by
   itself, and a pair counts in the first bucket that it shares.
2. Within a group or bucket, signatures are compared a few values at a time. After each
   step a pair is dropped when the posterior probability that its similarity
   reaches the threshold, given the matches so far and a flat prior, is below
   a small tolerance.
3. The pairs that remain are verified on their whole sets of shingles.

Pairs never leave a task: it returns one row per set, with its number of links
and a set it is connected to. A bucket too large for one task is cut into blocks, and every pair of blocks is a task of its own.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotune.llm.components import connected_components
from aerotune.llm.sizes import broadcast_if_small
from aerotune.llm.words import Column, WordTable, group_texts, hash_words, mix, prepare_batches, split_all, tidy
from aerotune.session import ensure_checkpoint_dir

SHINGLE = 5
SIMILAR = 0.8
TOLERANCE = 1e-6
VALUES, ROWS = 125, 5  # MinHash values, and how many of them make a band
STEP = 25  # values compared between two looks at the posterior
BLOCK_SHINGLES = 600_000
LEAST_SHINGLES = 100  # what a smaller set counts as, so that a block's number of sets is bounded too
_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def fewest_matches(threshold: float = SIMILAR, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After n compared values, the fewest matches that keep a pair.

    With a flat prior, m matches of n leave a Beta(m + 1, n - m + 1) posterior.
    Its mass above the threshold is a binomial tail.
    """
    fewest = {}
    for n in range(STEP, VALUES + 1, STEP):
        mass = 0.0
        for m in range(n + 1):
            mass += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if mass >= tolerance:
                break
        fewest[n] = m
    return fewest


class Shingler:
    """Sorted distinct shingle hashes of texts."""

    def __init__(self) -> None:
        self._reset()

    def _reset(self) -> None:
        self.table, self.hashes = WordTable(200_000), Column(np.uint64)  # words are quick to hash anew

    def shingles(self, texts: list[str]) -> list[np.ndarray]:
        """One array per text: a text of fewer than five words is one shingle, one without words none."""
        if self.table.full():
            self._reset()
        words, counts = split_all([t.lower() for t in texts], str.split)
        numbers = self.table.numbers(words)
        self.hashes.extend(hash_words(self.table.take_fresh()))
        hashes = self.hashes.values[numbers]
        found, at = [], 0
        for n in counts.tolist():
            own = hashes[at:at + n]
            at += n
            size = min(n, SHINGLE)
            joint = np.full(max(n - size + 1, 0) if n else 0, np.uint64(size))
            for i in range(size if n else 0):
                joint = joint * np.uint64(0x9E3779B97F4A7C15) + own[i:i + len(joint)]
            found.append(np.unique(mix(joint)))
        return found


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values, one row per set (zeros for an empty set)."""
    out = np.zeros((len(sets), VALUES), np.uint64)
    start = 0
    while start < len(sets):  # in pieces that stay in the processor's cache
        end, total = start, 0
        while end < len(sets) and (end == start or total + len(sets[end]) <= 20_000):
            total += len(sets[end])
            end += 1
        sizes = np.array([len(s) for s in sets[start:end]])
        full = np.flatnonzero(sizes)
        if len(full):
            joint = np.concatenate(sets[start:end])
            starts = (np.cumsum(sizes) - sizes)[full]
            for k in range(VALUES):
                out[start + full, k] = np.minimum.reduceat(joint * _FACTORS[k], starts)
        start = end
    return out


def _profile(batches):
    """Per document: id and hash of its text, digest of its shingle set, number of shingles and band hashes."""
    shingler = Shingler()
    for batch in batches:
        for part, texts in group_texts(batch):
            sets = shingler.shingles(texts)
            values = mix(signatures(sets)).reshape(len(sets), -1, ROWS)
            bands = np.zeros(values.shape[:2], np.uint64)
            for i in range(ROWS):
                bands = mix(bands * np.uint64(3) + values[:, :, i])
            bands += mix(np.arange(bands.shape[1], dtype=np.uint64) + np.uint64(99))
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * bands.shape[1]
            yield pa.RecordBatch.from_arrays(
                [part.column(part.schema.get_field_index("doc_id")),
                 part.column(part.schema.get_field_index("text_hash")),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))],
                names=["doc_id", "text_hash", "key", "size", "bands"])


def _sets(batches):
    """Rows of candidate sets with their shingles; texts whose digest is another set's are left out."""
    shingler = Shingler()
    for batch in batches:
        for part, texts in group_texts(batch):
            sets = shingler.shingles(texts)
            keys = part.column(part.schema.get_field_index("key")).to_pylist()
            keep = pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() == k
                             for s, k in zip(sets, keys)])
            rest = part.select([n for n in part.schema.names if n != "text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=[*rest.schema.names, "shingles"]).filter(keep)


def linked(left: list[np.ndarray], right: list[np.ndarray], asked: np.ndarray | None = None) -> np.ndarray:
    """Which sets of ``left`` are similar to which of ``right``: a matrix of booleans.

    Only pairs that are true in the matrix ``asked`` are compared, if it is given.
    """
    a, b = signatures(left), signatures(right)
    fewest = fewest_matches()
    alive = np.ones((len(a), len(b)), bool) if asked is None else asked.copy()
    matches = np.zeros((len(a), len(b)), np.int16)
    for n in range(STEP, VALUES + 1, STEP):
        for i in np.flatnonzero(alive.any(1)):
            j = np.flatnonzero(alive[i])
            matches[i, j] += (b[j, n - STEP:n] == a[i, n - STEP:n]).sum(1)
        alive &= matches >= fewest[n]
    rows, cols = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
    if not len(rows):
        return alive
    # Exact intersections of all remaining sets at once, a range of shingles at a time.
    x, y = [left[i] for i in rows], [right[j] for j in cols]
    nx, ny = np.array([len(s) for s in x]), np.array([len(s) for s in y])
    hx, hy = np.concatenate(x), np.concatenate(y)
    both = np.intersect1d(hx, hy)
    common = np.zeros((len(x), len(y)), np.float32)

    def places(hashes, sizes):
        at = np.minimum(np.searchsorted(both, hashes), max(len(both) - 1, 0))
        known = both[at] == hashes if len(both) else np.zeros(len(hashes), bool)
        owner, at = np.repeat(np.arange(len(sizes)), sizes)[known], at[known]
        order = np.argsort(at, kind="stable")
        return owner[order], at[order]
    (ox, px), (oy, py) = places(hx, nx), places(hy, ny)
    width = max(64, 8_000_000 // (len(x) + len(y)))
    for start in range(0, len(both), width):
        def dense(owner, at, n, start=start):
            low, high = np.searchsorted(at, [start, start + width])
            table = np.zeros((n, min(width, len(both) - start)), np.float32)
            table[owner[low:high], at[low:high] - start] = 1
            return table
        common += dense(ox, px, len(x)) @ dense(oy, py, len(y)).T
    union = nx[:, None] + ny[None, :] - common
    alive[np.ix_(rows, cols)] &= common >= SIMILAR * union - 1e-6
    return alive


def _compare(table: pa.Table) -> pa.Table:
    """Links inside one block, or between two blocks, of a group or bucket."""
    keys = np.array(table["key"].to_pylist(), object)
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    copies = table["copies"].to_numpy()
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    block = table["block"].to_numpy()
    a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
    asked = np.ones((len(a), len(b)), bool)
    place = table["place"][0].as_py()
    if place:  # pairs that share an earlier bucket are compared there
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
        for earlier in bands[:, :place].T:
            asked &= earlier[a][:, None] != earlier[b][None, :]
    near = linked([sets[i] for i in a], [sets[i] for i in b], asked)
    links = np.zeros(len(keys), np.int64)
    head = np.arange(len(keys))
    if low == high:
        np.fill_diagonal(near, False)
        links[a] = near @ copies[a]
    else:
        links[a] += near @ copies[b]
        links[b] += near.T @ copies[a]
    # Hang every set under the first one it is connected to.
    i, j = np.nonzero(near)
    i, j = a[i], b[j]
    while True:
        lower = head.copy()
        np.minimum.at(lower, i, head[j])
        np.minimum.at(lower, j, head[i])
        lower = lower[lower]
        if (lower == head).all():
            break
        head = lower
    return pa.table({"key": table["key"].combine_chunks(), "links": links,
                     "head": pa.array(keys[head].tolist(), pa.binary())})


def _comparisons(sets: DataFrame) -> DataFrame:
    """Rows ``(key, unit, place, blocks)``: which sets are compared with which others, and in how many blocks.

    A unit is a whole group of buckets that share sets if it fits into one block
    (``place`` 0), else one bucket of the band number ``place``. Of buckets with
    the same members the first stands for all.
    """
    weight = F.greatest("size", F.lit(LEAST_SHINGLES))
    blocks = F.ceil(F.sum("weight") / BLOCK_SHINGLES).cast("int").alias("blocks")
    banded = sets.filter("size > 0").select("key", weight.alias("weight"), F.posexplode("bands").alias("place", "band"))
    buckets = banded.groupBy("band").agg(
        F.min("key").alias("head"), F.max("key").alias("last"), F.first("place").alias("place"), blocks,
        F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("digest"),
    ).filter(F.col("head") != F.col("last")).checkpoint()
    edges = banded.join(buckets.select("band", "head"), "band").select(
        F.col("key").alias("a"), F.col("head").alias("b")).distinct()
    groups = connected_components(edges).withColumnsRenamed({"node": "key", "component": "unit"})
    members = groups.join(sets.select("key", weight.alias("weight")), "key").checkpoint()
    sized = members.groupBy("unit").agg(blocks).checkpoint()
    small = members.join(sized.filter("blocks = 1"), "unit").select("key", "unit", F.lit(0).alias("place"), "blocks")
    # The head of every bucket lies in its group, so buckets are picked before their members.
    large = members.join(sized.filter("blocks > 1").select("unit"), "unit").select(F.col("key").alias("head"))
    picked = (buckets.join(large, "head").groupBy("members", "digest", "head", "last")
              .agg(F.min(F.struct("place", "band", "blocks")).alias("b")).select("b.*"))
    return small.unionByName(banded.select("key", "band").join(picked, "band").select(
        "key", F.unhex(F.hex("band")).alias("unit"), "place", "blocks"))


def _classified(documents: DataFrame) -> DataFrame:
    """Rows ``(doc_id, text_hash, component, class_id, links)``; see :func:`similarity_join`."""
    ensure_checkpoint_dir(documents.sparkSession)
    prepare_batches(documents.sparkSession)
    documents = documents.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    profiles = documents.mapInArrow(
        tidy(_profile), f"doc_id {kind}, text_hash long, key binary, size long, bands array<long>").checkpoint()
    # Every set is read from one row: that with the smallest id, or one without an id if there is no other.
    source = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash"))
    sets = profiles.groupBy("key").agg(
        source.alias("source"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"),
        F.first("bands").alias("bands")).select(
        "key", "copies", "size", "bands", F.col("source.doc_id").alias("first_id"),
        F.col("source.text_hash").alias("first_hash")).checkpoint()

    units = _comparisons(sets).groupBy("key").agg(
        F.collect_list(F.struct("unit", "place", "blocks")).alias("units"), F.max("place").alias("places"))
    placed = units.join(sets, "key").select(
        "key", "copies", "first_id", "first_hash", "units",
        F.slice("bands", F.lit(1), F.col("places")).alias("bands")).checkpoint()
    narrow = broadcast_if_small(placed, 100_000)
    kept = documents.join(narrow, documents["doc_id"].eqNullSafe(narrow["first_id"])
                          & (documents["text_hash"] == narrow["first_hash"])).select(
        "text", "key", "copies", "units", "bands").mapInArrow(
        tidy(_sets), "key binary, copies long, units array<struct<unit:binary,place:int,blocks:int>>, "
                     "bands array<long>, shingles binary")
    pairs = kept.select("key", "copies", "bands", "shingles", F.inline("units")).withColumn(
        "block", F.pmod(F.xxhash64("key"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "unit", "place", "copies", "block", "shingles", F.slice("bands", F.lit(1), F.col("place")).alias("bands"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = (pairs.dropDuplicates(["key", "unit", "low", "high"]).groupBy("unit", "low", "high")
             .applyInArrow(_compare, "key binary, links long, head binary").checkpoint())
    links = found.groupBy("key").agg(F.sum("links").alias("others"))
    classes = connected_components(found.select(F.col("key").alias("a"), F.col("head").alias("b")))

    known = sets.select("key", "copies", "first_id").join(links, "key", "left").join(
        classes.withColumnRenamed("node", "key"), "key", "left").select(
        "key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), "first_id",
        F.coalesce("component", "key").alias("component"))
    names = known.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return (profiles.select("doc_id", "text_hash", "key")
            .join(known.join(names, "component").select("key", "links", "class_id", "component"), "key").drop("key"))


def similarity_join(documents: DataFrame) -> DataFrame:
    """Class and number of links of every document: ``(doc_id, class_id, links)``.

    ``links`` counts the other documents with a similarity of at least 0.8,
    exact copies included. Documents connected by links share a class, named by
    its smallest ``doc_id``. Null and empty texts have no shingles and are copies
    of each other. There is one row per input row. Rows without an id are compared
    like all others; a class of such rows only has no name.
    """
    return _classified(documents).select("doc_id", "class_id", "links")


def keep_one(documents: DataFrame) -> DataFrame:
    """``documents`` without near-duplicates: of each class the row with the smallest ``doc_id`` stays.

    A row with an id is preferred to one without. Where rows repeat both id and
    text, one of them stays.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = (_classified(documents).groupBy("component", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows"))
             .groupBy("component").agg(F.min_by(F.struct("doc_id", "text_hash", "rows"), order).alias("kept"))
             .select(F.col("kept.doc_id").alias("_kept_id"), F.col("kept.text_hash").alias("_kept_text"),
                     F.col("kept.rows").alias("_kept_rows")).checkpoint())
    columns = documents.columns
    stay = documents.join(broadcast_if_small(first), documents["doc_id"].eqNullSafe(first["_kept_id"])
                          & (F.xxhash64(documents["text"]) == first["_kept_text"]))
    # Whole texts are shuffled for repeated rows only.
    return (stay.filter("_kept_rows = 1").select(columns)
            .unionByName(stay.filter("_kept_rows > 1").dropDuplicates(["_kept_id", "_kept_text"]).select(columns)))
