"""Song clustering jobs over a folder of tables.

Five tasks cluster songs by loudness, length (duration), tempo, song hotness
and the pair (song hotness, artist hotness). Both methods use three clusters:
seeded k-means with exactly ten rounds, and head-linkage agglomeration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotune.operators import clustering, songs
from aerotune.operators.ordering import ordered_with_previous
from aerotune.plans.common import out_dir
from aerotune.session import ensure_checkpoint_dir
from aerotune.sources import reports
from aerotune.sources.songs import CATALOG_SCHEMA

K = 3
ROUNDS = 10
SEED = 42

ASSOCIATION_PAIRS = [("loudness", "hotness"), ("loudness", "combined_hotness"),
                     ("length", "hotness"), ("length", "combined_hotness"),
                     ("tempo", "hotness"), ("tempo", "combined_hotness"),
                     ("hotness", "combined_hotness")]


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song catalog with its declared all-text schema."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(f"{data_dir.rstrip('/')}/song_catalog.parquet")


def _points(spark: SparkSession, data_dir: str, keep_text: bool = False) -> DataFrame:
    return songs.feature_points(read_catalog(spark, data_dir), keep_text)


def song_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feature points of every clustering task."""
    return _points(spark, data_dir)


# ---------------------------------------------------------------------------
# k-means


def _kmeans(spark: SparkSession, data_dir: str, seed: int = SEED):
    return clustering.kmeans(_points(spark, data_dir), K, ROUNDS, seed)


def kmeans_song_clusters(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """k-means (k = 3, ten rounds, seeded) per task; writes 'centroid,value' lines per task."""
    assigned, _ = _kmeans(spark, data_dir, seed)
    out = assigned.select("task", "track_id", "cluster_id", "centroid_x", "centroid_y", "x", "y")
    path = out_dir(spark, "kmeans_song_clusters", data_dir)
    centroid = F.when(F.col("centroid_y").isNull(), F.col("centroid_x").cast("string")).otherwise(
        F.concat_ws("_", F.col("centroid_x").cast("string"), F.col("centroid_y").cast("string")))
    value = F.when(F.col("y").isNull(), F.col("x").cast("string")).otherwise(
        F.concat_ws("_", F.col("x").cast("string"), F.col("y").cast("string")))
    reports.write_table(out, f"{path}/assignments")
    written = spark.read.parquet(f"{path}/assignments")
    reports.write_lines(written.withColumn("line", F.concat_ws(",", centroid, value)),
                        "line", f"{path}/lines", ["task"])
    return written.select("task", "track_id", "cluster_id", "centroid_x", "centroid_y")


def kmeans_centroids(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Final centroids, sizes and costs of the k-means clusters per task."""
    assigned, _ = _kmeans(spark, data_dir, seed)
    return clustering.centroid_summary(assigned)


# ---------------------------------------------------------------------------
# Agglomeration


def _agglomerated(spark: SparkSession, data_dir: str, keep_text: bool = False) -> DataFrame:
    return clustering.agglomerate(_points(spark, data_dir, keep_text), K)


def agglomerative_clusters_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-linkage clusters of the four one-value tasks."""
    pts = _points(spark, data_dir).filter(F.col("task").isin(songs.ONE_VALUE_TASKS))
    return clustering.agglomerate(pts, K).select("task", "track_id", "x", "cluster_id")


def agglomerative_combined_hotness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-linkage clusters of songs by (song hotness, artist hotness)."""
    pts = _points(spark, data_dir).filter(F.col("task") == "combined_hotness")
    return clustering.agglomerate(pts, K).select("track_id", "x", "y", "cluster_id")


def approx_combined_hotness_clusters(spark: SparkSession, data_dir: str,
                                     block: int = 10_000) -> DataFrame:
    """The combined-hotness clustering scanned in blocks of ``block`` points."""
    pts = _points(spark, data_dir).filter(F.col("task") == "combined_hotness")
    return clustering.agglomerate(pts, K, block).select("track_id", "x", "y", "cluster_id")


def ordered_value_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct points per task in merge order, with the gap to the previous point."""
    pts = _points(spark, data_dir)
    distinct = pts.groupBy("task", "x", "y").agg(F.count(F.lit(1)).alias("songs"))
    keyed = distinct.withColumn("_norm", F.when(F.col("y").isNull(), F.col("x")).otherwise(
        F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y"))))
    seq = ordered_with_previous(keyed, ["task"], ["_norm", "x", "y"], ["x", "y"])
    dx = F.col("x") - F.col("prev_x")
    dy = F.col("y") - F.col("prev_y")
    gap = F.when(F.col("y").isNull(), F.abs(dx)).otherwise(F.sqrt(dx * dx + dy * dy))
    return seq.select("task", "position", "x", "y", gap.alias("gap"), "songs")


def _agglomerative_all(spark: SparkSession, data_dir: str, keep_text: bool = False) -> DataFrame:
    return _agglomerated(spark, data_dir, keep_text)


def cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, size, centre and range of every agglomerative cluster."""
    return clustering.label_clusters(_agglomerative_all(spark, data_dir), songs.TASK_LABELS)


def clustering_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted Rand index between k-means and agglomerative clusters per task."""
    ensure_checkpoint_dir(spark)
    pts = _points(spark, data_dir).checkpoint()
    km, _ = clustering.kmeans(pts, K, ROUNDS, SEED)
    ag = clustering.agglomerate(pts, K)
    return clustering.adjusted_rand(km, ag, ["task"], ["track_id"])


def cluster_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramér's V between the agglomerative classes of task pairs."""
    ag = _agglomerative_all(spark, data_dir)
    wide = ag.groupBy("track_id").pivot("task", list(songs.TASKS)).agg(F.first("cluster_id"))
    return clustering.cramers_v(wide, ASSOCIATION_PAIRS)


def agglomerative_cluster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agglomerative membership lines per task, written as one text output per task."""
    ag = _agglomerative_all(spark, data_dir, keep_text=True)
    line = F.when(F.col("y").isNull(), F.concat_ws(",", F.col("cluster_id").cast("string"), "x_text")) \
        .otherwise(F.concat(F.col("cluster_id").cast("string"), F.lit(","), F.col("x_text"),
                            F.lit(", "), F.col("y_text")))
    lines = ag.select("task", "track_id", line.alias("line"))
    path = out_dir(spark, "agglomerative_cluster_files", data_dir)
    reports.write_table(lines, f"{path}/table")
    written = spark.read.parquet(f"{path}/table")
    reports.write_lines(written, "line", f"{path}/lines", ["task"])
    return written


def run_cluster_songs(catalog: DataFrame, out: str, seed: int = SEED) -> DataFrame:
    """The whole clustering job: both methods on all five tasks, labelled and written.

    Writes ``assignments`` (Parquet) and one text output per method and task
    under ``out/lines``; returns the written assignments.
    """
    spark = catalog.sparkSession
    ensure_checkpoint_dir(spark)
    pts = songs.feature_points(catalog).checkpoint()
    km, _ = clustering.kmeans(pts, K, ROUNDS, seed)
    ag = clustering.agglomerate(pts, K)
    frames = []
    for method, assigned in (("kmeans", km), ("agglomerative", ag)):
        assigned = assigned.select("task", "track_id", "x", "y", "cluster_id").checkpoint()
        names = clustering.label_clusters(assigned, songs.TASK_LABELS).select(
            "task", "cluster_id", "label")
        frames.append(assigned.join(F.broadcast(names), ["task", "cluster_id"])
                      .select(F.lit(method).alias("method"), "task", "track_id", "cluster_id", "label"))
    both = frames[0].unionByName(frames[1])
    reports.write_table(both, f"{out}/assignments", partition_by=["method", "task"])
    written = spark.read.schema(both.schema).parquet(f"{out}/assignments")
    reports.write_lines(written.withColumn("line", F.concat_ws(",", F.col("cluster_id").cast("string"),
                                                               "label", "track_id")),
                        "line", f"{out}/lines", ["method", "task"])
    return written.select("method", "task", "track_id", "cluster_id", "label")


def cluster_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole song clustering job over the catalog."""
    return run_cluster_songs(read_catalog(spark, data_dir), out_dir(spark, "cluster_songs", data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)

_VALID = r"regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _val(c: str, nonzero: bool = False) -> str:
    v = f"CASE WHEN {_VALID.format(c=c)} THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    return f"CASE WHEN ({v}) <> 0 THEN ({v}) END" if nonzero else v


SONG_FEATURE_VALUES_SQL = f"""WITH t AS (SELECT DISTINCT ON (track_id) * FROM song_catalog),
v AS (SELECT track_id, {_val('loudness')} AS loud, {_val('duration')} AS dur, {_val('tempo')} AS tempo,
             {_val('song_hotttnesss', True)} AS sh, {_val('artist_hotttnesss', True)} AS ah FROM t)
SELECT 'loudness' AS task, track_id, loud AS x, NULL::DOUBLE AS y FROM v WHERE loud IS NOT NULL
UNION ALL SELECT 'length', track_id, dur, NULL FROM v WHERE dur IS NOT NULL
UNION ALL SELECT 'tempo', track_id, tempo, NULL FROM v WHERE tempo IS NOT NULL
UNION ALL SELECT 'hotness', track_id, sh, NULL FROM v WHERE sh IS NOT NULL
UNION ALL SELECT 'combined_hotness', track_id, sh, ah FROM v WHERE sh IS NOT NULL AND ah IS NOT NULL"""

ORDERED_VALUE_GAPS_SQL = f"""WITH p AS ({SONG_FEATURE_VALUES_SQL}),
d AS (SELECT task, x, y, count(*) AS songs,
             CASE WHEN y IS NULL THEN x ELSE sqrt(x * x + y * y) END AS nrm
      FROM p GROUP BY task, x, y),
o AS (SELECT *, row_number() OVER (PARTITION BY task ORDER BY nrm, x, y) - 1 AS position,
             lag(x) OVER (PARTITION BY task ORDER BY nrm, x, y) AS px,
             lag(y) OVER (PARTITION BY task ORDER BY nrm, x, y) AS py FROM d)
SELECT task, position, x, y,
       CASE WHEN y IS NULL THEN abs(x - px) ELSE sqrt((x - px) * (x - px) + (y - py) * (y - py)) END AS gap,
       songs
FROM o"""
