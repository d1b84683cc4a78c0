"""Finding benchmark passages in training documents by winnowing.

Benchmark items are cut into windows of ten consecutive words. A document is
contaminated where it holds such a window. Comparing every window of the corpus
would be wasteful, so both sides are winnowed: of the k-gram hashes inside each
window only the smallest is kept as a fingerprint. Equal windows have equal
smallest hashes, which guarantees that no shared window is missed. Fingerprints
of documents and benchmark are joined, and each hit is extended to the whole
windows around it, which are compared word by word.

Everything is built from DataFrame functions. Texts stay in their rows: only
fingerprints, and the few windows that may match, are joined.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotune.llm.sizes import broadcast_if_small
from aerotune.session import ensure_checkpoint_dir

WINDOW = 10
GRAM = 5
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # what separates words, once A-Z are lower-cased


def _split(lowered: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _GAPS), "")


def exact_words(text: Column) -> Column:
    """Words of a text with only A-Z lower-cased."""
    return _split(F.translate(text, ascii_uppercase, ascii_lowercase))


def _folded_words(text: Column) -> Column:
    """As :func:`exact_words`, but all letters are lower-cased, which is much faster.

    There are as many words, and equal exact words stay equal, so fingerprints
    of these find every match. Both forms of the small sigma count as one: which of
    them a capital becomes depends on what follows the word.
    """
    return _split(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")))


def window_minima(hashes: Column, size: int) -> Column:
    """Smallest k-gram hash of each window of ``size`` words, given the words' hashes."""
    gram = min(GRAM, size)
    grams = F.when(F.size(hashes) >= size, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - gram),
        lambda i: F.xxhash64(F.lit(size), *[F.get(hashes, i + j) for j in range(gram)])))

    def minima(found: Column) -> Column:
        span = size - gram + 1
        return F.transform(F.sequence(F.lit(0), F.size(found) - span),
                           lambda i: F.least(*[F.get(found, i + j) for j in range(span)])
                           if span > 1 else F.get(found, i))
    # A one-element transform names the k-gram array, so that it is computed once per text.
    nothing = F.array().cast("array<bigint>")
    return F.when(F.size(hashes) >= size, F.get(F.transform(F.array(grams), minima), F.lit(0))).otherwise(nothing)


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _with_minima(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """Adds ``_min_<size>`` for every window size; expects ``_hashes``."""
    return rows.withColumns({f"_min_{n}": window_minima(F.col("_hashes"), n) for n in sizes})


def _hit_windows(size: int) -> Column:
    """Places ``(size, at)`` of a document's windows whose smallest hash is among ``marks``."""
    def place(mark: Column, i: Column) -> Column:
        return F.when(F.array_contains("marks", mark), F.struct(F.lit(size).alias("size"), (i + 1).alias("at")))
    return F.filter(F.transform(F.col(f"_min_{size}"), place), lambda spot: spot.isNotNull())


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows ``(size, window, items)`` of all items, with the ids they occur in.

    An item of fewer than ten words is one window; one without words has none.
    A null item id counts as an empty one.
    """
    words = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             exact_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    size = F.least(F.lit(WINDOW), F.size("words"))
    starts = words.select("item", "words", size.alias("size"),
                          F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at"))
    return (starts.select("item", "size", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ")
                          .alias("window"))
            .groupBy("size", "window").agg(F.sort_array(F.collect_set("item")).alias("items")))


def find_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document shares with the benchmark; one row per row of ``documents``.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside shared windows),
    ``items`` (sorted ids of the items that share a window) and
    ``contaminated``. A null text has no words. Rows that repeat both id and
    text each get the same answer; null ids are kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    windows = benchmark_windows(benchmark).checkpoint()
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # at most ten numbers
    counted = documents.select("doc_id", F.xxhash64("text").alias("_text"),
                               F.size(_folded_words(F.col("text"))).cast("long").alias("n_words"))
    nothing = F.array().cast("array<string>")
    if not sizes:
        return counted.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                              nothing.alias("items"), F.lit(False).alias("contaminated"))

    # Fingerprints of the windows; a document's fingerprints are joined with them.
    known = _with_minima(windows.withColumn("_hashes", _hashes(_folded_words(F.col("window")))), sizes)
    marks = known.select(F.explode(F.concat(*[F.when(F.col("size") == n, F.col(f"_min_{n}"))
                                              .otherwise(F.array().cast("array<bigint>"))
                                              for n in sizes])).alias("mark")).distinct().checkpoint()
    hashed = documents.withColumn("_text", F.xxhash64("text")).withColumn(
        "_hashes", _hashes(_folded_words(F.col("text"))))
    prints = _with_minima(hashed.select("doc_id", "_text", "_hashes"), sizes).select(
        "doc_id", "_text",
        F.explode(F.array_distinct(F.concat(*[F.col(f"_min_{n}") for n in sizes]))).alias("mark"))
    hits = (prints.join(broadcast_if_small(marks), "mark")
            .groupBy("doc_id", "_text").agg(F.collect_set("mark").alias("marks")).checkpoint())

    # Extend the hits: whole windows around them, compared word by word.
    hit = broadcast_if_small(hits, 50_000).select(F.col("doc_id").alias("_id"),
                                                  F.col("_text").alias("_hit"), "marks")
    near = _with_minima(
        hashed.join(hit, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hit"))),
        sizes)
    spots = near.dropDuplicates(["doc_id", "_text"]).select(
        "doc_id", "_text", exact_words(F.col("text")).alias("words"),
        F.concat(*[_hit_windows(n) for n in sizes]).alias("spots"))
    tried = (spots.select("doc_id", "_text", "words", F.explode("spots").alias("s"))
             .select("doc_id", "_text", F.col("s.at").alias("at"), F.col("s.size").alias("size"),
                     F.array_join(F.slice("words", F.col("s.at"), F.col("s.size")), " ").alias("window")))
    shared = tried.join(windows, ["size", "window"]).groupBy("doc_id", "_text").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(
            F.sequence(F.col("at"), F.col("at") + F.col("size") - 1))))).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    found = shared.select(F.col("doc_id").alias("_id"), F.col("_text").alias("_hit"), "n_hit", "items")
    return (counted.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hit")),
                         "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", nothing).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that share a window with the benchmark.

    All rows that repeat a contaminated row's id go with it.
    """
    shared = (find_benchmark(documents, benchmark).filter("contaminated")
              .select(F.col("doc_id").alias("_id")).distinct().checkpoint())
    return documents.join(broadcast_if_small(shared), documents["doc_id"].eqNullSafe(shared["_id"]), "left_anti")


def contamination_digests(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """:func:`find_benchmark` with the item ids reduced to their number and a digest."""
    return find_benchmark(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
