"""Fingerprints that tell how much of a text was edited.

A random walk reads a text: at every step it notes the character under it, then
moves on or stays, as a table shared by all texts says for that step and
character. After an insertion or deletion two walks soon fall into step again,
so texts at a small edit distance give notes at a small Hamming distance. Every
text is walked once from its start to its end, however long it is.

The fingerprint samples the notes at regular steps. The stride is a power of two
that grows with the text, so a fingerprint has 128 to 256 samples, and those of
a longer text can be compared with every second one of a shorter text. Bands of
samples find candidates, which are verified on their whole fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotune.llm.sizes import broadcast_if_small
from aerotune.llm.words import GROUP_CHARS, group_texts, mix, prepare_batches, ranges
from aerotune.session import ensure_checkpoint_dir

SAMPLES = 128
ALIKE = 0.8
BANDS, BAND_SAMPLES = 30, 8
BLOCK = 1000  # fingerprints of a band's bucket that are compared in one task
_PERIOD = 4096


def _stay_table() -> np.ndarray:
    """For each kind of character and step, after how many steps the walk moves on (1 to 255)."""
    moves = np.random.default_rng(2024).random((64, _PERIOD)) < 0.5
    moves[:, ::200] = True  # no stay is longer
    twice = np.concatenate([moves, moves], 1)
    stay = np.zeros((64, 2 * _PERIOD + 1), np.int64)
    for step in range(2 * _PERIOD - 1, -1, -1):
        stay[:, step] = np.where(twice[:, step], 1, stay[:, step + 1] + 1)
    return stay[:, :_PERIOD].astype(np.uint8).ravel()


_STAY = _stay_table()
_STAY_ROWS = [row.tobytes() for row in _STAY.reshape(-1, _PERIOD)]
_FEW = 64  # so many texts or fewer are walked faster one by one than side by side
# By code point: the row of the stay table, and the four-bit symbol that is noted.
_KNOWN = mix(np.arange(1 << 16, dtype=np.uint64) + np.uint64(7))
_KIND = (((_KNOWN >> np.uint64(40)) & np.uint64(63)) * np.uint64(_PERIOD)).astype(np.int32)
_SYMBOL = ((_KNOWN >> np.uint64(20)) & np.uint64(15)).astype(np.uint8)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def levels(sizes: np.ndarray) -> np.ndarray:
    """Stride of the samples, as a power of two, for texts of these lengths."""
    return np.maximum(0, np.floor(np.log2(np.maximum(sizes, 1) * 2 / SAMPLES))).astype(np.int64)


def _steps(kinds: np.ndarray, step: int) -> Iterator[int]:
    """Steps at which a walk that is at ``step`` now arrives at each character."""
    for start in range(0, len(kinds), 1 << 16):
        for row in map(_STAY_ROWS.__getitem__, (kinds[start:start + (1 << 16)] // _PERIOD).tolist()):
            yield step
            step += row[step & (_PERIOD - 1)]


def fingerprints(texts: list[str]) -> list[str]:
    """One per text: a letter for the stride, then a hexadecimal digit per sample."""
    sizes = np.array([len(t) for t in texts], np.int64)
    level = levels(sizes)
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    points = (points & 0xFFFF).astype(np.uint16)
    kind = _KIND[points]
    start = np.cumsum(sizes) - sizes
    # Texts are walked side by side, the longest first, and the last few one by one.
    order = np.argsort(-sizes, kind="stable")
    begin, left = start[order], sizes[order]
    together = int(left[_FEW]) if len(left) > _FEW else 0
    active = np.searchsorted(-left, -np.arange(together), "left")
    step = np.zeros(len(order), np.int32)
    arrival = np.zeros(len(points), np.int32)
    for i, n in enumerate(active.tolist()):
        at, now = begin[:n] + i, step[:n]
        arrival[at] = now
        now += _STAY[kind[at] + (now & (_PERIOD - 1))]
    for at, size, now in zip(begin[:_FEW].tolist(), left[:_FEW].tolist(), step[:_FEW].tolist()):
        if size > together:
            arrival[at + together:at + size] = np.fromiter(
                _steps(kind[at + together:at + size], now), np.int32, size - together)
    # The k-th sample of a text is the character under the walk at step k * stride.
    del kind
    shift, limit = np.repeat(level.astype(np.int32), sizes), np.repeat((2 * sizes).astype(np.int32), sizes)
    up = (np.int32(1) << shift) - 1
    first = (np.minimum(arrival, limit) + up) >> shift
    following = np.empty_like(first)
    following[:-1] = first[1:]
    ends = (start + sizes - 1)[sizes > 0]
    following[ends] = (limit[ends] + up[ends]) >> shift[ends]
    taken = following - first
    notes = _HEX[_SYMBOL[np.repeat(points, taken)]].tobytes().decode()
    total = np.concatenate([[0], np.cumsum(taken)])
    bounds = total[np.concatenate([[0], np.cumsum(sizes)])].tolist()
    return [chr(97 + k) + notes[a:b] for k, a, b in zip(level.tolist(), bounds, bounds[1:])]


def likeness(one: str, other: str) -> float:
    """Share of equal samples at common steps, from 0 to 1; two empty texts are alike."""
    if one[0] > other[0]:
        one, other = other, one
    finer = 1 << (ord(other[0]) - ord(one[0]))
    a = np.frombuffer(one[1:].encode(), np.uint8)[::finer]
    b = np.frombuffer(other[1:].encode(), np.uint8)
    size = max(len(a), len(b))
    common = min(len(a), len(b))
    return float((a[:common] == b[:common]).sum()) / size if size else 1.0


def splice(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many characters of the start of ``following``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


_RESULT = ("doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double, part int, place string, text string")


def _described(ids: list, texts: list[str], marks: list[str], after: list[str], after_marks: list[str]) -> dict:
    edited = [splice(t, n) for t, n in zip(texts, after)]
    edited_marks = fingerprints(edited)
    return {"doc_id": ids, "n_chars": [len(t) for t in texts],
            "edited_sha256": [hashlib.sha256(e.encode("utf-8", "surrogatepass")).hexdigest() for e in edited],
            "fingerprint": marks, "edited_fingerprint": edited_marks,
            "near_edited": [likeness(a, b) for a, b in zip(marks, edited_marks)],
            "near_next": [likeness(a, b) for a, b in zip(marks, after_marks)]}


def _batch(rows: dict, schema: pa.Schema) -> pa.RecordBatch:
    size = len(rows["doc_id"])
    return pa.RecordBatch.from_arrays([pa.array(rows.get(f.name, [None] * size), f.type) for f in schema],
                                      schema=schema)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the last column's texts one by one."""
    squeeze = zstandard.ZstdCompressor().compress
    for batch in batches:
        packed = pa.array([squeeze(text.as_buffer()) for text in batch.column(batch.num_columns - 1)], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed], names=batch.schema.names)


def _unpack(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of packed rows, so many at a time that the texts take a bounded room."""
    expand = zstandard.ZstdDecompressor().decompress
    ids, texts, held = [], [], 0
    for key, packed in zip(batch.column(0), batch.column(batch.num_columns - 1)):
        text = expand(packed.as_buffer()).decode()
        if texts and held + len(text) > GROUP_CHARS:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(key.as_py())
        texts.append(text)
        held += len(text)
    if texts:
        yield ids, texts


def edit_likeness(documents: DataFrame) -> DataFrame:
    """How alike each text is to an edited version of itself and to the next document.

    The next document is the one that follows by ``doc_id`` (null first, equal
    ids by a hash of their texts); the first follows the last. A null text is empty.
    Texts are shuffled once, compressed, into ranges of ids. A range's last document waits for the
    first text of the next range; these few rows are finished afterwards.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    prepare_batches(spark)
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = documents.schema["doc_id"].dataType
    result = _RESULT.format(kind=kind.simpleString())
    arrow = pa.schema([(c.split()[0], {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}.get(
        c.split()[1], pa.string())) for c in result.split(", ")])

    def run(batches):
        part, waiting = TaskContext.get().partitionId(), None
        schema = arrow
        for batch in batches:
            schema = arrow.set(0, pa.field("doc_id", batch.schema.field("doc_id").type))
            for ids, texts in _unpack(batch):
                marks = fingerprints(texts)
                if waiting is None:
                    yield _batch({"doc_id": ids[:1], "part": [part], "place": ["first"], "text": texts[:1]}, schema)
                else:
                    ids, texts, marks = [waiting[0], *ids], [waiting[1], *texts], [waiting[2], *marks]
                waiting = ids[-1], texts[-1], marks[-1]
                if len(ids) > 1:
                    yield _batch(_described(ids[:-1], texts[:-1], marks[:-1], texts[1:], marks[1:]), schema)
        if waiting is not None:
            yield _batch({"doc_id": [waiting[0]], "part": [part], "place": ["last"], "text": [waiting[1]]}, schema)

    def finish(batches):
        for batch in batches:
            for docs, texts in group_texts(batch):
                after = docs.column(2).to_pylist()
                rows = _described(docs.column(0).to_pylist(), texts, fingerprints(texts), after, fingerprints(after))
                yield _batch(rows, arrow.set(0, batch.schema.field("doc_id")))

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = documents.select("doc_id", F.xxhash64("text").alias("tie"), "text").mapInArrow(
        _pack, f"doc_id {kind.simpleString()}, tie long, text binary")
    found = (packed.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "tie")
             .mapInArrow(run, result).checkpoint())
    # One first and one last row per range: a window over the number of ranges.
    firsts = found.filter("place = 'first'").select(F.col("part").alias("_part"), F.col("text").alias("after"))
    order = Window.orderBy("_part")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = firsts.select("_part", F.coalesce(F.lead("after").over(order), F.first("after").over(every))
                              .alias("after"))
    lasts = found.filter("place = 'last'").join(following, F.col("part") == F.col("_part")).select(
        "doc_id", "text", "after").mapInArrow(finish, result).checkpoint()
    return found.filter("place IS NULL").unionByName(lasts).drop("part", "place", "text")


def _drawn() -> np.ndarray:
    """For fingerprints of n samples (row n), which sample each place of each band takes.

    Every place has an order of all samples of its own and takes the first one
    that the fingerprint has. So two fingerprints agree on a place with a
    probability equal to their likeness, wherever they differ and whatever their
    lengths. At a likeness of 0.8 they share a band with probability 0.996.
    """
    order = np.random.default_rng(5).random((2 * SAMPLES, BANDS * BAND_SAMPLES))
    taken = np.zeros((2 * SAMPLES + 1, BANDS * BAND_SAMPLES), np.int64)
    for n in range(1, 2 * SAMPLES):
        best = taken[n]
        taken[n + 1] = np.where(order[n] < order[best, np.arange(len(best))], n, best)
    return taken


_DRAWN = _drawn()


def _digits(fingerprints: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Samples of each fingerprint, one row each with zeros behind; how many there are; and its stride's letter."""
    data = np.array([f.encode() for f in fingerprints], f"S{2 * SAMPLES + 1}").view(np.uint8)
    data = data.reshape(len(fingerprints), -1)
    return data[:, 1:], np.array([len(f) - 1 for f in fingerprints], np.int64), data[:, 0]


def _coarser(digits: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The samples at the next stride."""
    half = np.zeros_like(digits)
    half[:, :SAMPLES] = digits[:, ::2]
    return half, (sizes + 1) // 2


def band_keys(fingerprints: list[str]) -> list[np.ndarray]:
    """Keys of each fingerprint's bands, at its own stride and, if a longer text can be alike, at the next."""
    def keys(digits, sizes, stride):
        at = _DRAWN[sizes]
        notes = (at << 8 | np.take_along_axis(digits, at, 1)).astype(np.uint64).reshape(len(at), BANDS, BAND_SAMPLES)
        key = mix(stride.astype(np.uint64)[:, None] << np.uint64(8) | np.arange(BANDS, dtype=np.uint64))
        for i in range(BAND_SAMPLES):
            key = mix(key * np.uint64(3) + notes[:, :, i])
        return key.view(np.int64)
    digits, sizes, stride = _digits(fingerprints)
    found = list(keys(digits, sizes, stride))
    near = np.flatnonzero(sizes >= int(2 * SAMPLES * ALIKE) - 1)
    for i, more in zip(near.tolist(), keys(*_coarser(digits[near], sizes[near]), stride[near] + 1)):
        found[i] = np.concatenate([found[i], more])
    return found


def _likenesses(marks: tuple[np.ndarray, ...], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """:func:`likeness` of rows ``a`` to rows ``b``, whose strides are equal or neighbours."""
    digits, sizes, stride = marks
    half, half_sizes = _coarser(digits, sizes)

    def side(one, other):
        finer = stride[one] < stride[other]
        rows = digits[one]
        rows[finer] = half[one[finer]]
        return rows, np.where(finer, half_sizes[one], sizes[one])
    (x, nx), (y, ny) = side(a, b), side(b, a)
    most = np.maximum(nx, ny)
    return (np.count_nonzero(x == y, axis=1) - (x.shape[1] - most)) / most


def _best_earlier(table: pa.Table) -> pa.Table:
    """For rows sorted by bucket and pair of blocks, the earlier text that each is most like, if one is alike."""
    task = np.stack([table[c].to_numpy() for c in ("bucket", "low", "high")])
    starts = np.flatnonzero(np.concatenate([[True], (task[:, 1:] != task[:, :-1]).any(0)]))
    ends = np.append(starts[1:], len(table))
    ids, block = table["first_id"].to_numpy(), table["block"].to_numpy()
    marks = _digits(table["fingerprint"].to_pylist())
    # Each row is compared with the later rows of its task; inside two blocks only across them.
    following = np.repeat(ends, ends - starts) - np.arange(len(table)) - 1
    rows, others, values = [], [], []
    cuts = np.concatenate([[0], np.cumsum(following)])
    at = 0
    while at < len(table):
        to = max(at + 1, int(np.searchsorted(cuts, cuts[at] + 50_000, "right")) - 1)
        a = np.repeat(np.arange(at, to), following[at:to])
        b = ranges(np.arange(at, to) + 1, following[at:to])
        across = (block[a] != block[b]) | (task[1][a] == task[2][a])
        a, b = a[across], b[across]
        alike = _likenesses(marks, a, b)
        near = np.flatnonzero((alike >= ALIKE) & (ids[a] != ids[b]))
        a, b = a[near], b[near]
        later = ids[a] > ids[b]
        rows.append(np.where(later, a, b))
        others.append(np.where(later, b, a))
        values.append(alike[near])
        at = to
    row, other, value = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, others, values))
    order = np.lexsort((ids[other], -value, row))
    row, other, value = row[order], other[order], value[order]
    best = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])) if len(row) else row
    return pa.table({"mark": table["mark"].take(pa.array(row[best])), "like_id": table["first_id"].take(
        pa.array(other[best])), "likeness": pa.array(value[best], pa.float64())})


def similar_texts(marked: DataFrame) -> DataFrame:
    """``marked``, rows with ``doc_id`` and ``fingerprint``, with the earlier text each is most like.

    Fingerprints that share a band of samples are candidates, and all of them are
    compared. A bucket of many fingerprints is cut into blocks, and every pair of
    blocks is compared on its own. ``like_id`` and ``likeness`` are null for texts
    without an earlier one alike, or without an id.
    """
    kind = marked.schema["doc_id"].dataType.simpleString()
    rows = marked.filter("doc_id IS NOT NULL AND length(fingerprint) > 1").select(
        "doc_id", "fingerprint", F.xxhash64("fingerprint").alias("mark"))
    firsts = rows.groupBy("mark").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    every = rows.drop("doc_id").join(broadcast_if_small(firsts), "mark")
    # Fingerprints are shuffled for repeated ones only.
    distinct = every.filter("copies = 1").unionByName(every.filter("copies > 1").dropDuplicates(["mark"]))

    def bands(batches):
        for batch in batches:
            keys = band_keys(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys])),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *keys]))], names=["mark", "bucket"])

    def compare(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            if not len(table):
                continue
            # The last task's rows may go on in the next batch.
            last = np.ones(len(table), bool)
            for c in ("bucket", "low", "high"):
                values = table[c].to_numpy()
                last &= values == values[-1]
            whole = len(table) - int(last.sum())
            held = table.slice(whole)
            if whole:
                yield from _best_earlier(table.slice(0, whole)).to_batches()
        if held is not None:
            yield from _best_earlier(held).to_batches()

    banded = distinct.select("mark", "fingerprint").mapInArrow(bands, "mark long, bucket long")
    bucket = Window.partitionBy("bucket")
    shared = banded.select("mark", "bucket", F.count(F.lit(1)).over(bucket).alias("size"),
                           F.bit_xor("mark").over(bucket).alias("_one"),
                           F.bit_xor(F.xxhash64("mark")).over(bucket).alias("_two")).filter("size > 1")
    # Of buckets with the same members one is compared.
    members = (shared.groupBy("mark", "size", "_one", "_two").agg(F.min("bucket").alias("bucket"))
               .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
               .select("mark", "bucket", "blocks", F.pmod(F.xxhash64("mark"), "blocks").cast("int").alias("block"))
               .checkpoint())
    needed = distinct.join(broadcast_if_small(members.select("mark").distinct()), "mark", "left_semi")
    tasks = (members.join(needed, "mark")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("mark", "first_id", "fingerprint", "bucket", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    alike = (tasks.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
             .mapInArrow(compare, f"mark long, like_id {kind}, likeness double"))
    best = alike.groupBy("mark").agg(F.min_by(F.struct("like_id", "likeness"), F.struct(
        -F.col("likeness"), "like_id")).alias("best"))
    known = firsts.join(best, "mark", "left").filter("copies > 1 OR best IS NOT NULL").select(
        F.col("mark").alias("_mark"), "first_id", "best").checkpoint()
    # A later copy is most like the first text with its fingerprint, unless an even earlier one equals it too.
    copy = (F.col("doc_id") > F.col("first_id")) & (F.coalesce("best.likeness", F.lit(0.0)) < 1)
    like = F.when(copy, F.struct(F.col("first_id").alias("like_id"), F.lit(1.0).alias("likeness"))).when(
        F.col("doc_id").isNotNull(), F.col("best"))
    return marked.join(broadcast_if_small(known), F.xxhash64("fingerprint") == F.col("_mark"), "left").select(
        *marked.columns, like["like_id"].alias("like_id"), like["likeness"].alias("likeness"))


def fingerprint_report(documents: DataFrame) -> DataFrame:
    """:func:`edit_likeness` with the earlier text that each document is most like, if any."""
    return similar_texts(edit_likeness(documents))
