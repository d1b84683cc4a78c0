"""Record linkage by text prefixes without a cross product.

"Catalog value starts with the probe value" has no equality key, and Spark
would plan it as a nested loop. Both sides are keyed instead: each probe value
by its first ``min(L, length)`` characters, and each catalog value by each of
its prefixes of length 1 to ``L``. An equi-join on that key (plus any exact
key, such as the artist) finds every candidate exactly once, and the full
``startswith`` test runs as a residual. Catalog rows grow at most ``L``-fold,
and AQE splits the hot keys that short prefixes create.

Where another column has to be equal too, no catalog row is copied
(:func:`begun_by`): in sorted order, everything that starts with a value follows
it without a gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotune.functions.text import confidence_code, is_missing_text, normalize_key
from aerotune.operators.ordering import with_buckets
from aerotune.session import ensure_checkpoint_dir

PREFIX_LENGTH = 8


def probe_key(value: Column, length: int = PREFIX_LENGTH) -> Column:
    """First ``min(length, len(value))`` characters of a probe value."""
    return F.substring(value, 1, length)


def catalog_keys(value: Column, length: int = PREFIX_LENGTH, shortest: int = 1) -> Column:
    """Every prefix of a catalog value of length ``shortest`` to ``min(length, len(value))``."""
    n = F.least(F.length(value), F.lit(length))
    return F.when(n >= shortest, F.transform(F.sequence(F.lit(shortest), n), lambda i: F.substring(value, 1, i))) \
        .otherwise(F.array().cast("array<string>"))


def prefix_join(probe: DataFrame, probe_col: str, catalog: DataFrame, catalog_col: str,
                length: int = PREFIX_LENGTH, shortest: int = 1, also: Column | None = None) -> DataFrame:
    """Pairs where ``catalog[catalog_col]`` starts with ``probe[probe_col]``.

    Null or empty probe values match nothing. If every probe value has
    ``shortest`` characters or more, saying so spares copies of catalog rows.
    ``also`` is a further condition on a pair.
    Column names of the two sides must not collide.
    """
    p = probe.filter(F.col(probe_col).isNotNull() & (F.col(probe_col) != "")) \
        .withColumn("_pk", probe_key(F.col(probe_col), length))
    c = catalog.withColumn("_pk", F.explode(catalog_keys(F.col(catalog_col), length, shortest)))
    matches = (p["_pk"] == c["_pk"]) & c[catalog_col].startswith(p[probe_col])
    return p.join(c, matches if also is None else matches & also).drop(p["_pk"]).drop(c["_pk"])


def begun_by(rows: DataFrame, asked: DataFrame, group: str, value: str, rows_per_bucket: int = 250_000) -> DataFrame:
    """``rows`` with a column ``begins``: one row for each value of ``asked`` that their own value starts with.

    Both tables have the columns ``group``, which must be equal, and ``value``.
    Repeats in ``asked`` count once; nulls and empty values in it match nothing.

    Both are put in one order. The asked values that a row starts with are the
    last one before it or beginnings of that one, so each asked value carries
    the list of its own beginnings and every row looks at one list. A list from
    an earlier range of rows comes from a table with one row per range.
    """
    asked = asked.filter(F.col(group).isNotNull() & (F.col(value) != "")).select(group, value).distinct()
    starts = asked.select(group, value, F.explode(F.sequence(F.lit(1), F.length(value))).alias("_n")).select(
        group, value, F.xxhash64(F.substring(value, 1, F.col("_n"))).alias("_key"))
    lists = (starts.join(asked.select(group, F.col(value).alias("_start"), F.xxhash64(value).alias("_key")),
                         [group, "_key"])
             .filter(F.col(value).startswith(F.col("_start")))
             .groupBy(group, value).agg(F.collect_set("_start").alias("_starts")))
    both = rows.withColumn("_row", F.lit(1)).unionByName(
        lists.withColumn("_row", F.lit(0)), allowMissingColumns=True).withColumn("_spread", F.xxhash64(*rows.columns))
    listed = F.when(F.col("_row") == 0, F.struct(F.col(group).alias("group"), F.col("_starts").alias("starts")))
    count = both.count()
    both = with_buckets(both, [group, value, "_row"], "_spread", rows_per_bucket, count)
    before = F.lit(None)
    if count > rows_per_bucket:
        earlier = Window.partitionBy(F.lit(0)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        last = F.max_by(listed, F.when(F.col("_row") == 0, F.struct(group, value))).alias("_last")
        both = both.join(F.broadcast(both.groupBy("_bucket").agg(last).select(
            "_bucket", F.last("_last", True).over(earlier).alias("_before"))), "_bucket")
        before = F.col("_before")
    so_far = (Window.partitionBy("_bucket").orderBy(group, value, "_row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn("_near", F.coalesce(F.last(listed, True).over(so_far), before))
            .filter((F.col("_row") == 1) & (F.col("_near.group") == F.col(group)))
            .select(*rows.columns, F.explode("_near.starts").alias("begins"))
            .filter(F.col(value).startswith(F.col("begins"))))


def clean_downloads(downloads: DataFrame) -> DataFrame:
    """Download records with normalized keys and the ordinal confidence code.

    Rows whose artist or title is missing or normalizes to nothing are dropped.
    """
    return (downloads
            .filter(~is_missing_text("artist") & ~is_missing_text("title"))
            .select(normalize_key("artist").alias("artist"), normalize_key("title").alias("title"),
                    "price", "downloads", "confidence",
                    confidence_code("confidence").alias("confidence_id"))
            .filter((F.col("artist") != "") & (F.col("title") != "")))


LINK_COLUMNS = ["price", "downloads", "confidence", "confidence_id", "release", "title", "artist",
                "artist_familiarity", "artist_hotness"]


def _shortest_titles(records: DataFrame) -> DataFrame:
    """``records(artist, begins, record)`` without those that repeat a record of a shorter title.

    A song whose title starts with a title also starts with that title's own
    beginnings, so an equal record of one of them links it already.
    """
    names = records.select("artist", F.col("begins").alias("title")).distinct()
    shorter = (begun_by(names, names, "artist", "title").filter("begins <> title")
               .select("artist", F.col("title").alias("_title"), "begins"))
    repeats = (records.withColumnRenamed("begins", "_title").join(shorter, ["artist", "_title"])
               .join(records, ["artist", "begins", "record"], "left_semi")
               .select("artist", F.col("_title").alias("begins"), "record"))
    return records.join(repeats, ["artist", "begins", "record"], "left_anti")


LINK_KEY = ["artist", "begins"]


def link_sides(downloads: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct songs and distinct download records, both stored, that link where ``LINK_KEY`` is equal.

    ``begins`` is the download title that a song's title starts with. Every
    distinct linked row comes from exactly one song and one record.
    """
    ensure_checkpoint_dir(downloads.sparkSession)
    records = downloads.select("artist", F.col("title").alias("begins"), F.struct(
        "price", "downloads", "confidence", "confidence_id").alias("record")).distinct().checkpoint()
    songs = begun_by(
        catalog.select("artist", "title", "release", "artist_familiarity", "artist_hotness").distinct().checkpoint(),
        records.select("artist", F.col("begins").alias("title")), "artist", "title").checkpoint()
    return songs, _shortest_titles(records).checkpoint()


def weighted_songs(songs: DataFrame, records: DataFrame) -> DataFrame:
    """The songs of :func:`link_sides` that have links, with the number of their linked rows as ``links``."""
    return songs.join(records.groupBy(LINK_KEY).agg(F.count(F.lit(1)).alias("links")), LINK_KEY)


def link_downloads(downloads: DataFrame, catalog: DataFrame, rows_per_slice: int = 1_000_000) -> DataFrame:
    """Distinct (download, song) rows: equal artist, catalog title starts with the download title."""
    return linked_rows(*link_sides(downloads, catalog), rows_per_slice)


def linked_rows(songs: DataFrame, records: DataFrame, rows_per_slice: int = 1_000_000) -> DataFrame:
    """The linked rows of both sides of :func:`link_sides`.

    They can be far more than either side has, so they are never shuffled. A title
    with more than ``rows_per_slice`` links has its songs dealt over several slices.
    """
    key = LINK_KEY
    large = F.broadcast(
        songs.groupBy(key).agg(F.count(F.lit(1)).alias("_songs"))
        .join(records.groupBy(key).agg(F.count(F.lit(1)).alias("_records")), key)
        .select(*key, F.ceil(F.col("_songs") * F.col("_records") / rows_per_slice).alias("_slices"))
        .filter("_slices > 1"))
    slices = F.coalesce("_slices", F.lit(1))
    dealt = songs.join(large, key, "left").withColumn(
        "_slice", F.pmod(F.xxhash64("title", "release", "artist_hotness"), slices))
    copied = records.join(large, key, "left").select(
        *key, "record.*", F.explode(F.sequence(F.lit(0), slices - 1)).alias("_slice"))
    return dealt.join(copied.hint("merge"), [*key, "_slice"]).select(LINK_COLUMNS)


def parse_song_requests(requests: DataFrame, line_col: str = "line") -> DataFrame:
    """``artist;title`` lines as normalized request keys (null when missing or empty)."""
    parts = F.split(F.col(line_col), ";", -1)

    def part(i: int) -> Column:
        v = normalize_key(F.get(parts, i))
        return F.when(v != "", v)

    return requests.select("request_id", part(0).alias("artist"), part(1).alias("title"))


MATCH_COLUMNS = ["artist", "title", "release", "price", "confidence_id",
                 "artist_familiarity_imputed", "artist_hotness_imputed", "downloads"]


def _requests(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", F.col("artist").alias("r_artist"),
                           F.col("title").alias("r_title"))


def match_all(requests: DataFrame, features: DataFrame, short: int = 3) -> DataFrame:
    """Feature rows whose artist and title both start with the request's.

    Requests are matched with distinct names, by the first ``short`` characters
    of artist and title together, and only then with the rows of those names.
    """
    rows = features.select(MATCH_COLUMNS).distinct()
    names = (features.select("artist", "title").distinct()
             .withColumn("_a", F.explode(catalog_keys(F.col("artist"), short)))
             .withColumn("_t", F.explode(catalog_keys(F.col("title"), short))))
    asked = (_requests(requests).distinct().filter("r_artist <> '' AND r_title <> ''")
             .withColumn("_a", probe_key(F.col("r_artist"), short))
             .withColumn("_t", probe_key(F.col("r_title"), short)))
    found = asked.join(names, ["_a", "_t"]).filter(
        F.col("artist").startswith(F.col("r_artist")) & F.col("title").startswith(F.col("r_title")))
    return found.select("request_id", "artist", "title").join(rows, ["artist", "title"]).select(
        "request_id", *MATCH_COLUMNS)


def match_any(requests: DataFrame, features: DataFrame, length: int = PREFIX_LENGTH, slices: int = 16) -> DataFrame:
    """Feature rows whose artist or title starts with the request's.

    Rows are made distinct before they are matched, and a row that both parts
    find is left to the artist, so matches are never shuffled. Rows are dealt
    over ``slices``, each with all requests, so that one common beginning is
    not the work of a single task. Their number of partitions is fixed: matches
    can be many more than rows, so small partitions must not be merged.
    """
    parts = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = features.select(MATCH_COLUMNS).repartition(parts, *MATCH_COLUMNS).distinct().withColumn(
        "_slice", F.pmod(F.xxhash64(*MATCH_COLUMNS), F.lit(slices)))
    asked = _requests(requests).distinct().withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    same = F.col("_slice") == F.col("_part")
    by_artist = prefix_join(asked, "r_artist", rows, "artist", length, also=same)
    by_title = prefix_join(asked, "r_title", rows, "title", length, also=same).filter(
        F.col("r_artist").isNull() | (F.col("r_artist") == "") | ~F.col("artist").startswith(F.col("r_artist")))
    return by_artist.unionByName(by_title).select("request_id", *MATCH_COLUMNS)


def _ranked() -> Column:
    """A feature row as a struct whose minimum is the best match."""
    return F.struct((F.length("artist") + F.length("title")).alias("_len"), *[F.col(c) for c in MATCH_COLUMNS])


def _best_by_prefix(requests: DataFrame, rows: DataFrame, asked: str, value: str, length: int) -> DataFrame:
    """(request_id, _best): the best of ``rows`` whose ``value`` starts with each request's ``asked``.

    The best row of every prefix of up to ``length`` characters is worked out
    once, so a short prefix is one lookup however many rows start with it.
    Longer ones are looked up by their first ``length`` characters.
    """
    tops = (rows.select(F.explode(catalog_keys(F.col(value), length)).alias("_prefix"), "_row")
            .groupBy("_prefix").agg(F.min("_row").alias("_best")))
    short = requests.filter(F.length(asked) <= length).join(tops, F.col(asked) == F.col("_prefix"))
    long = prefix_join(requests.filter(F.length(asked) > length), asked, rows, value, length=length, shortest=length)
    return short.select("request_id", "_best").unionByName(
        long.groupBy("request_id").agg(F.min("_row").alias("_best")))


def _best_of_both(requests: DataFrame, rows: DataFrame, length: int, short: int) -> DataFrame:
    """(request_id, _best): the best of ``rows`` whose artist and title both start with the request's.

    If both are of up to ``short`` characters, the best row of that pair of
    prefixes is looked up. Otherwise the longer one finds the candidates.
    """
    requests = requests.filter("r_artist <> '' AND r_title <> ''")
    brief = F.greatest(F.length("r_artist"), F.length("r_title")) <= short
    tops = (rows.select(F.explode(catalog_keys(F.col("_artist"), short)).alias("_a"), "_title", "_row")
            .select("_a", F.explode(catalog_keys(F.col("_title"), short)).alias("_t"), "_row")
            .groupBy("_a", "_t").agg(F.min("_row").alias("_best")))
    found = requests.filter(brief).join(
        tops, (F.col("r_artist") == F.col("_a")) & (F.col("r_title") == F.col("_t"))).select("request_id", "_best")
    by_artist = F.length("r_artist") >= F.length("r_title")
    for chosen, asked, value, other, other_value in (
            (by_artist, "r_artist", "_artist", "r_title", "_title"),
            (~by_artist, "r_title", "_title", "r_artist", "_artist")):
        pairs = prefix_join(requests.filter(~brief & chosen), asked, rows, value, length=length, shortest=short + 1)
        found = found.unionByName(pairs.filter(F.col(other_value).startswith(F.col(other)))
                                  .groupBy("request_id").agg(F.min("_row").alias("_best")))
    return found


def match_tiers(requests: DataFrame, features: DataFrame, length: int = PREFIX_LENGTH,
                short: int = 3) -> DataFrame:
    """One row per request: its best match and tier (1 all prefixes, 2 any prefix, 3 none).

    The best match has the shortest artist plus title, then the smallest
    remaining columns in order, nulls first. What a request matches depends on
    artist and title only, so the best row of each such pair stands for all its rows.
    """
    rows = features.groupBy(F.col("artist").alias("_artist"), F.col("title").alias("_title")).agg(
        F.min(_ranked()).alias("_row"))
    asked = _requests(requests)
    b1 = _best_of_both(asked, rows, length, short).withColumnRenamed("_best", "_b1")
    b2 = (_best_by_prefix(asked, rows, "r_artist", "_artist", length)
          .unionByName(_best_by_prefix(asked, rows, "r_title", "_title", length))
          .groupBy("request_id").agg(F.min("_best").alias("_b2")))
    joined = requests.select("request_id").join(b1, "request_id", "left").join(b2, "request_id", "left")
    tier = F.when(F.col("_b1").isNotNull(), 1).when(F.col("_b2").isNotNull(), 2).otherwise(3)
    best = F.coalesce(F.col("_b1"), F.col("_b2"))
    return joined.select("request_id", *[best[c].alias(c) for c in MATCH_COLUMNS],
                         tier.cast("int").alias("match_tier"))
