"""Download-count jobs over a folder of tables.

Download records name songs by free-text artist and a title that is usually
the start of the catalog title. The jobs link them to catalog songs, build a
feature table with imputed artist attributes, train a regression forest on
price, confidence, artist attributes and word embeddings, and answer
``artist;title`` requests by the best prefix match in the feature table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotune.functions.text import hashed_tokens_sql, is_missing_text, normalize_key, space_tokens
from aerotune.operators import features as feat
from aerotune.operators import linkage, songs
from aerotune.plans.common import inputs_id, out_dir, state_dir_for
from aerotune.plans.songs import read_catalog
from aerotune.sources import reports
from aerotune.sources import songs as song_files
from aerotune.sources.tables import VersionedTable

DOWNLOADS_SCHEMA = "artist string, title string, price double, downloads int, confidence string"
REQUESTS_SCHEMA = "request_id bigint, line string, expected_downloads int"
FEATURE_COLUMNS = [*linkage.LINK_COLUMNS, "artist_familiarity_imputed", "artist_hotness_imputed"]
DOWNLOAD_MODEL_TREES = 30
DOWNLOAD_MODEL_DEPTH = 17
PRICE_MODEL_DEPTH = 5


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download records with their declared schema."""
    return spark.read.schema(DOWNLOADS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/downloads.parquet")


def read_song_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(REQUESTS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/song_requests.parquet")


# ---------------------------------------------------------------------------
# Cleaning, linking and the feature table


def song_catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with normalized artist and title keys and numeric artist attributes."""
    return songs.clean_catalog(read_catalog(spark, data_dir))


def download_records_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download records with normalized keys and the ordinal confidence code."""
    return linkage.clean_downloads(read_downloads(spark, data_dir))


def _linked(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.link_downloads(download_records_clean(spark, data_dir),
                                  song_catalog_clean(spark, data_dir))


def link_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download records linked to catalog songs by artist and title prefix."""
    return _linked(spark, data_dir)


def imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values (lower medians) for missing artist familiarity and hotness."""
    return _fill_values(*_link_sides(spark, data_dir))


def _fill_values(linked_songs: DataFrame, linked_records: DataFrame) -> DataFrame:
    """Lower medians over all linked rows, from each song's number of links."""
    return feat.lower_medians(linkage.weighted_songs(linked_songs, linked_records), list(feat.IMPUTED), times="links")


def build_feature_table(downloads: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Link, clean and impute, then replace the Parquet feature table at ``path``."""
    sides = linkage.link_sides(linkage.clean_downloads(downloads), songs.clean_catalog(catalog))
    table_ = feat.impute(linkage.linked_rows(*sides), _fill_values(*sides))
    reports.write_table(table_.select(*FEATURE_COLUMNS), f"{path}/table")
    return downloads.sparkSession.read.parquet(f"{path}/table")


def feature_table_from_files(spark: SparkSession, catalog_path: str, downloads_path: str, store: str) -> DataFrame:
    """The feature table built from delivered text files.

    Saved under ``store`` as the new current version of a versioned table, in place
    of any earlier one. The order of files and records does not matter.
    """
    folder = VersionedTable(spark, store).commit_with(
        lambda path: build_feature_table(song_files.read_downloads(spark, downloads_path),
                                         song_files.read_song_catalog(spark, catalog_path), path))
    return spark.read.parquet(f"{folder}/table")


MODEL_INPUTS = ["downloads", "song_catalog"]


def song_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linked, cleaned and imputed feature table, written as Parquet.

    The new table replaces the current one; other jobs read it from there.
    """
    store = VersionedTable(spark, state_dir_for(spark, "song_feature_table", data_dir))
    folder = store.commit_with(
        lambda path: build_feature_table(read_downloads(spark, data_dir), read_catalog(spark, data_dir), path),
        batch=inputs_id(spark, data_dir, MODEL_INPUTS))
    return spark.read.parquet(f"{folder}/table")


def _feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current feature table, built first if the input files have changed since."""
    store = VersionedTable(spark, state_dir_for(spark, "song_feature_table", data_dir))
    folder = store.latest_paths().get(inputs_id(spark, data_dir, MODEL_INPUTS))
    return spark.read.parquet(f"{folder}/table") if folder else song_feature_table(spark, data_dir)


def correlations(linked: DataFrame, compat: bool = False) -> DataFrame:
    """Pearson correlation of familiarity and of artist hotness with downloads.

    Over complete pairs; ``compat`` counts every row with nulls as zero.
    """
    rows = []
    for f in feat.IMPUTED:
        x, y = F.col(f), F.col("downloads").cast("double")
        if compat:
            x, y = F.coalesce(x, F.lit(0.0)), F.coalesce(y, F.lit(0.0))
            keep = F.lit(True)
        else:
            keep = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(keep, x), F.when(keep, y)
        rows.append(F.struct(
            F.lit(f).alias("feature"), F.count(xs).alias("pairs"),
            F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys)).alias("correlation")))
    return linked.agg(*[r.alias(f"_{i}") for i, r in enumerate(rows)]).select(
        F.inline(F.array(*[F.col(f"_{i}") for i in range(len(rows))])))


def linked_correlations(linked_songs: DataFrame, linked_records: DataFrame, compat: bool = False) -> DataFrame:
    """:func:`correlations` of all linked rows of both sides, without building these rows.

    Every song with a link key is linked to every record with it. Within a key the
    two values are therefore uncorrelated, and counts, means and variances per
    key say everything about its rows.
    """
    def moments(value: F.Column, side: str) -> list[F.Column]:
        value = F.coalesce(value.cast("double"), F.lit(0.0)) if compat else value.cast("double")
        return [f(value).alias(f"{name}_{side}") for name, f in (
            ("n", F.count), ("mean", F.avg), ("var", F.var_pop), ("low", F.min), ("high", F.max))]

    key = linkage.LINK_KEY
    xs = linked_songs.groupBy(key).agg(*[F.struct(F.lit(f).alias("feature"), *moments(F.col(f), "x")).alias(f"_{f}")
                                         for f in feat.IMPUTED])
    both = (xs.select(*key, F.inline(F.array(*[F.col(f"_{f}") for f in feat.IMPUTED])))
            .join(linked_records.groupBy(key).agg(*moments(F.col("record.downloads"), "y")), key)
            .withColumn("n", F.col("n_x") * F.col("n_y")).filter("n > 0"))
    centres = both.groupBy("feature").agg(*[(F.sum(F.col("n") * F.col(f"mean_{s}")) / F.sum("n")).alias(f"centre_{s}")
                                            for s in "xy"])
    dx, dy = (F.col(f"mean_{s}") - F.col(f"centre_{s}") for s in "xy")
    n = F.col("n")
    sums = both.join(F.broadcast(centres), "feature").groupBy("feature").agg(
        F.sum("n").alias("pairs"), F.sum(n * dx * dy).alias("xy"),
        F.sum(n * (F.col("var_x") + dx * dx)).alias("xx"), F.sum(n * (F.col("var_y") + dy * dy)).alias("yy"),
        ((F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))).alias("vary"))
    names = linked_songs.sparkSession.createDataFrame([(f,) for f in feat.IMPUTED], "feature string")
    return names.join(sums, "feature", "left").select(
        "feature", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.when(F.col("vary"), F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy"))).alias("correlation"))


def _link_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return linkage.link_sides(download_records_clean(spark, data_dir), song_catalog_clean(spark, data_dir))


def download_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of artist familiarity and hotness with downloads over complete pairs."""
    return linked_correlations(*_link_sides(spark, data_dir))


def download_correlations_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlations counting missing values as zero."""
    return linked_correlations(*_link_sides(spark, data_dir), compat=True)


# ---------------------------------------------------------------------------
# Tokens, embeddings and vectors


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist, title and release of each feature row split at single spaces."""
    ft = _feature_table(spark, data_dir)
    return ft.select("artist", "title", "release",
                     *[space_tokens(c).alias(f"{c}_tokens") for c in ("artist", "title", "release")])


def text_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-10 word embeddings of artist, title and release tokens, averaged per row."""
    ft = _feature_table(spark, data_dir)
    out = ft.select("artist", "title", "release", *[
        F.expr(hashed_tokens_sql(c, feat.TOKEN_BUCKETS)).alias(f"{c}_tokens") for c in ("artist", "title", "release")])
    for c in ("artist", "title", "release"):
        src = out.withColumn(f"{c}_tokens", F.coalesce(f"{c}_tokens", F.array().cast("array<string>")))
        model = feat.TextEmbedding(vectorSize=feat.EMBEDDING_SIZE, minCount=0, seed=feat.SPLIT_SEED,
                                   inputCol=f"{c}_tokens", outputCol=f"{c}_vec", numPartitions=feat.EMBEDDING_PARTS).fit(src)
        out = model.transform(src).withColumn(f"{c}_vec", vector_to_array(F.col(f"{c}_vec")))
    return out.select("artist", "title", "release", "artist_vec", "title_vec", "release_vec")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-value feature vector of every feature row with a price."""
    ft = _feature_table(spark, data_dir).filter(F.col("price").isNotNull())
    pipe = feat.feature_pipeline()
    model = Pipeline(stages=pipe.getStages()[:-1]).fit(ft)
    return feat.as_array(model.transform(ft)).select("artist", "title", "release", "downloads", "features")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with downloads and price, each marked 'train' or 'test' (70/30, seeded)."""
    ft = _feature_table(spark, data_dir).filter(
        F.col("downloads").isNotNull() & F.col("price").isNotNull())
    return ft.select("artist", "title", "release", "price", "downloads",
                     feat.split_column().alias("split"))


# ---------------------------------------------------------------------------
# Training and scoring


def train_model(table_: DataFrame, model_path: str, label: str = "downloads",
                depth: int = DOWNLOAD_MODEL_DEPTH, trees: int = DOWNLOAD_MODEL_TREES,
                scalars: list[str] | None = None) -> DataFrame:
    """Split, fit on the training rows only, save, reload and evaluate on the held-out rows."""
    scalars = scalars if scalars is not None else feat.SCALARS
    usable = table_.filter(F.col(label).isNotNull() & F.col("price").isNotNull())
    marked = feat.spread(usable.withColumn("split", feat.split_column())).persist()
    train = marked.filter(F.col("split") == "train")
    test = marked.filter(F.col("split") == "test")
    if train.isEmpty():
        raise ValueError(f"no training rows: the feature table has no rows with {label} and price")
    pipe = feat.feature_pipeline(label, scalars, trees, depth)
    pipe.fit(train).write().save(model_path)
    model = PipelineModel.load(model_path)
    report = feat.evaluate(model, train, test, label, len(scalars) + 2 * feat.EMBEDDING_SIZE)
    reports.write_table(report, f"{model_path}-errors")
    marked.unpersist()
    return table_.sparkSession.read.parquet(f"{model_path}-errors")


def _model_store(spark: SparkSession, data_dir: str) -> VersionedTable:
    return VersionedTable(spark, state_dir_for(spark, "download_model", data_dir))


def train_download_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the download-count forest and make it the current model; report held-out and baseline error."""
    features = _feature_table(spark, data_dir)
    folder = _model_store(spark, data_dir).commit_with(
        lambda path: train_model(features, f"{path}/model"), batch=inputs_id(spark, data_dir, MODEL_INPUTS))
    return spark.read.parquet(f"{folder}/model-errors")


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alternative forest that predicts price (depth 5, price not a feature)."""
    ft = _feature_table(spark, data_dir)
    scalars = [c for c in feat.SCALARS if c != "price"]
    return train_model(ft, f"{out_dir(spark, 'price_model', data_dir)}/model", label="price",
                       depth=PRICE_MODEL_DEPTH, scalars=scalars)


def saved_download_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The current feature table and the folder of the model trained on it.

    Training happens only if the input files have changed since the last model.
    """
    key = inputs_id(spark, data_dir, MODEL_INPUTS)
    if key not in _model_store(spark, data_dir).latest_paths():
        train_download_model(spark, data_dir)
    return _feature_table(spark, data_dir), f"{_model_store(spark, data_dir).latest_paths()[key]}/model"


def download_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of what the splits of the saved download model achieve."""
    _, path = saved_download_model(spark, data_dir)
    shares = PipelineModel.load(path).stages[-1].importances()
    sizes = {"price": 1, "confidence": 1, "artist_familiarity": 1, "artist_hotness": 1,
             "artist_words": feat.EMBEDDING_SIZE, "title_words": feat.EMBEDDING_SIZE}
    rows, at = [], 0
    for name, size in sizes.items():
        rows.append((name, size, float(shares[at:at + size].sum())))
        at += size
    return spark.createDataFrame(rows, "feature string, feature_values int, importance double")


def song_request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``artist;title`` requests as normalized keys."""
    return linkage.parse_song_requests(read_song_requests(spark, data_dir))


def _requests_and_features(spark: SparkSession, data_dir: str):
    return song_request_parse(spark, data_dir), _feature_table(spark, data_dir)


def request_match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows whose artist and title both start with the request's."""
    return linkage.match_all(*_requests_and_features(spark, data_dir))


def request_match_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows whose artist or title starts with the request's."""
    return linkage.match_any(*_requests_and_features(spark, data_dir))


def request_match_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best match and matching tier of every request."""
    return linkage.match_tiers(*_requests_and_features(spark, data_dir))


def score_requests(model: PipelineModel, requests: DataFrame, features: DataFrame) -> DataFrame:
    """One integer prediction per parsed request: the model on its best match, else 4175."""
    return score_matches(model, linkage.match_tiers(requests, features))


def score_matches(model: PipelineModel, tiers: DataFrame) -> DataFrame:
    """:func:`score_requests` for requests whose best match is known."""
    matched = model.transform(tiers.filter(F.col("match_tier") < 3)).select(
        "request_id", "match_tier", feat.truncated_prediction().alias("predicted"))
    unmatched = tiers.filter(F.col("match_tier") == 3).select(
        "request_id", "match_tier", F.lit(feat.UNMATCHED_PREDICTION).alias("predicted"))
    return matched.unionByName(unmatched)


def predict_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted downloads for every request by the saved model, written keyed by request id."""
    ft, model_path = saved_download_model(spark, data_dir)
    model = PipelineModel.load(model_path)
    requests = song_request_parse(spark, data_dir)
    path = f"{out_dir(spark, 'predict_downloads', data_dir)}/predictions"
    tiers = linkage.match_tiers(requests, ft)
    reports.write_table(tiers, f"{path}-matches")
    reports.write_table(score_matches(model, spark.read.parquet(f"{path}-matches")), path)
    return spark.read.parquet(path)


def mse_by_model(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """Truncated mean squared error of the forest and of the constant 4175 answer."""
    pairs = predictions.join(requests.select("request_id", "expected_downloads"), "request_id") \
        .filter(F.col("expected_downloads").isNotNull())
    rows = []
    for name, pred in (("forest", F.col("predicted")), ("constant", F.lit(feat.UNMATCHED_PREDICTION))):
        err = (pred - F.col("expected_downloads")).cast("double")
        rows.append(F.struct(F.lit(name).alias("model"), F.count(F.lit(1)).alias("requests"),
                             F.floor(F.avg(err * err)).cast("bigint").alias("mse")))
    return pairs.agg(*[r.alias(f"_{i}") for i, r in enumerate(rows)]).select(
        F.inline(F.array(F.col("_0"), F.col("_1"))))


def prediction_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the predictions against the expected download counts."""
    return mse_by_model(predict_downloads(spark, data_dir), read_song_requests(spark, data_dir))


def run_download_predictor(downloads: DataFrame, catalog: DataFrame, requests: DataFrame,
                           out: str) -> DataFrame:
    """The whole download job: feature table, model, error reports and predictions.

    Writes ``features/table``, ``model``, ``report/rmse``, ``report/correlations``
    and ``predictions`` under ``out``; returns the predictions with the expected
    value of each request.
    """
    spark = downloads.sparkSession
    ft = build_feature_table(downloads, catalog, f"{out}/features")
    reports.write_counts(train_model(ft, f"{out}/model"), f"{out}/report/rmse")
    reports.write_counts(correlations(ft), f"{out}/report/correlations")
    model = PipelineModel.load(f"{out}/model")
    parsed = linkage.parse_song_requests(requests)
    reports.write_table(score_requests(model, parsed, ft), f"{out}/predictions")
    return (spark.read.parquet(f"{out}/predictions")
            .join(requests.select("request_id", "expected_downloads"), "request_id")
            .select("request_id", "match_tier", "predicted", "expected_downloads"))


def download_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole download prediction job over the tables."""
    return run_download_predictor(read_downloads(spark, data_dir), read_catalog(spark, data_dir),
                                  read_song_requests(spark, data_dir),
                                  out_dir(spark, "download_predictor", data_dir))


def unlinked_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download records that link to no catalog song, with the first reason that holds.

    ``key``: artist or title is missing; ``artist``: no catalog song has the
    artist; ``title``: none of the artist's titles starts with the record's.
    """
    downloads = read_downloads(spark, data_dir)
    catalog = song_catalog_clean(spark, data_dir).select("artist", "title").distinct()
    keys = [F.when(~is_missing_text(c), F.nullif(normalize_key(c), F.lit(""))).alias(f"_{c}")
            for c in ("artist", "title")]
    keyed = downloads.withColumns({f"_{c}": k for c, k in zip(("artist", "title"), keys)})
    # Each distinct name is looked up once, however many records repeat it.
    asked = keyed.filter("_artist IS NOT NULL AND _title IS NOT NULL").select("_artist", "_title").distinct()
    named = catalog.select(F.col("artist").alias("_artist"), F.lit(True).alias("_known")).distinct()
    names = {"_artist": "artist", "_title": "title"}
    starts = linkage.begun_by(catalog, asked.withColumnsRenamed(names), "artist", "title").select(
        F.col("artist").alias("_artist"), F.col("begins").alias("_title"), F.lit(True).alias("_starts")).distinct()
    known = asked.join(named, "_artist", "left").join(starts, ["_artist", "_title"], "left")
    reason = (F.when(F.col("_artist").isNull() | F.col("_title").isNull(), F.lit("key"))
              .when(F.col("_known").isNull(), F.lit("artist"))
              .when(F.col("_starts").isNull(), F.lit("title")))
    return (keyed.join(known, ["_artist", "_title"], "left").withColumn("reason", reason)
            .filter("reason IS NOT NULL").select(*downloads.columns, "reason"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)

_NUM = r"regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _norm(c: str) -> str:
    return f"regexp_replace(lower(trim({c})), '[^a-z0-9\\s'']', '', 'g')"


def _dec(c: str) -> str:
    return f"CASE WHEN {_NUM.format(c=c)} THEN TRY_CAST(trim({c}) AS DOUBLE) END"


SONG_CATALOG_CLEAN_SQL = f"""SELECT * FROM (
  SELECT track_id, {_norm('artist_name')} AS artist, {_norm('title')} AS title, release,
         {_dec('artist_familiarity')} AS artist_familiarity, {_dec('artist_hotttnesss')} AS artist_hotness
  FROM song_catalog
  WHERE artist_name IS NOT NULL AND artist_name NOT IN ('', 'NA')
    AND title IS NOT NULL AND title NOT IN ('', 'NA'))
WHERE artist <> '' AND title <> ''"""

DOWNLOAD_RECORDS_CLEAN_SQL = f"""SELECT * FROM (
  SELECT {_norm('artist')} AS artist, {_norm('title')} AS title, price, downloads, confidence,
         coalesce(list_position(['terrible', 'bad', 'average', 'good', 'very good', 'excellent'],
                                confidence), 0) AS confidence_id
  FROM downloads
  WHERE artist IS NOT NULL AND artist NOT IN ('', 'NA') AND title IS NOT NULL AND title NOT IN ('', 'NA'))
WHERE artist <> '' AND title <> ''"""

LINK_DOWNLOADS_SQL = f"""SELECT DISTINCT d.price, d.downloads, d.confidence, d.confidence_id, c.release,
       c.title, c.artist, c.artist_familiarity, c.artist_hotness
FROM ({DOWNLOAD_RECORDS_CLEAN_SQL}) d JOIN ({SONG_CATALOG_CLEAN_SQL}) c
  ON d.artist = c.artist AND starts_with(c.title, d.title)"""

IMPUTATION_MEDIANS_SQL = f"""WITH l AS ({LINK_DOWNLOADS_SQL})
SELECT 'artist_familiarity' AS "column", count(artist_familiarity) AS non_null,
       quantile_disc(artist_familiarity, 0.5) AS fill_value FROM l
UNION ALL
SELECT 'artist_hotness', count(artist_hotness), quantile_disc(artist_hotness, 0.5) FROM l"""

SONG_FEATURE_TABLE_SQL = f"""WITH l AS ({LINK_DOWNLOADS_SQL}),
m AS (SELECT quantile_disc(artist_familiarity, 0.5) AS fam, quantile_disc(artist_hotness, 0.5) AS hot FROM l)
SELECT l.*, coalesce(artist_familiarity, m.fam) AS artist_familiarity_imputed,
       coalesce(artist_hotness, m.hot) AS artist_hotness_imputed
FROM l, m"""

DOWNLOAD_CORRELATIONS_SQL = f"""WITH l AS ({LINK_DOWNLOADS_SQL})
SELECT 'artist_familiarity' AS feature,
       count(*) FILTER (WHERE artist_familiarity IS NOT NULL AND downloads IS NOT NULL) AS pairs,
       CASE WHEN stddev_samp(artist_familiarity) FILTER (WHERE downloads IS NOT NULL) > 0
             AND stddev_samp(downloads) FILTER (WHERE artist_familiarity IS NOT NULL) > 0
            THEN corr(artist_familiarity, downloads) END AS correlation FROM l
UNION ALL
SELECT 'artist_hotness',
       count(*) FILTER (WHERE artist_hotness IS NOT NULL AND downloads IS NOT NULL),
       CASE WHEN stddev_samp(artist_hotness) FILTER (WHERE downloads IS NOT NULL) > 0
             AND stddev_samp(downloads) FILTER (WHERE artist_hotness IS NOT NULL) > 0
            THEN corr(artist_hotness, downloads) END FROM l"""

DOWNLOAD_CORRELATIONS_COMPAT_SQL = f"""WITH l AS (
  SELECT coalesce(artist_familiarity, 0) AS f, coalesce(artist_hotness, 0) AS h,
         coalesce(downloads, 0)::DOUBLE AS d FROM ({LINK_DOWNLOADS_SQL}))
SELECT 'artist_familiarity' AS feature, count(*) AS pairs,
       CASE WHEN stddev_samp(f) > 0 AND stddev_samp(d) > 0 THEN corr(f, d) END AS correlation FROM l
UNION ALL
SELECT 'artist_hotness', count(*),
       CASE WHEN stddev_samp(h) > 0 AND stddev_samp(d) > 0 THEN corr(h, d) END FROM l"""


def _tokens_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN rtrim({c}) = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({c}), ' ') END")


TITLE_TOKENS_SQL = f"""SELECT artist, title, release, {_tokens_sql('artist')} AS artist_tokens,
       {_tokens_sql('title')} AS title_tokens, {_tokens_sql('release')} AS release_tokens
FROM ({SONG_FEATURE_TABLE_SQL})"""

SONG_REQUEST_PARSE_SQL = f"""SELECT request_id,
  nullif({_norm("string_split(line, ';')[1]")}, '') AS artist,
  nullif({_norm("string_split(line, ';')[2]")}, '') AS title
FROM song_requests"""

_MATCH_COLS = "f.artist, f.title, f.release, f.price, f.confidence_id, " \
              "f.artist_familiarity_imputed, f.artist_hotness_imputed, f.downloads"

REQUEST_MATCH_ALL_SQL = f"""SELECT DISTINCT r.request_id, {_MATCH_COLS}
FROM ({SONG_REQUEST_PARSE_SQL}) r JOIN ({SONG_FEATURE_TABLE_SQL}) f
  ON starts_with(f.artist, r.artist) AND starts_with(f.title, r.title)
WHERE r.artist IS NOT NULL AND r.title IS NOT NULL"""

REQUEST_MATCH_ANY_SQL = f"""SELECT DISTINCT r.request_id, {_MATCH_COLS}
FROM ({SONG_REQUEST_PARSE_SQL}) r JOIN ({SONG_FEATURE_TABLE_SQL}) f
  ON (r.artist IS NOT NULL AND starts_with(f.artist, r.artist))
  OR (r.title IS NOT NULL AND starts_with(f.title, r.title))"""

_ORDER = ("length(artist) + length(title), artist NULLS FIRST, title NULLS FIRST, release NULLS FIRST, "
          "price NULLS FIRST, confidence_id NULLS FIRST, artist_familiarity_imputed NULLS FIRST, "
          "artist_hotness_imputed NULLS FIRST, downloads NULLS FIRST")

REQUEST_MATCH_TIERS_SQL = f"""WITH a AS (SELECT *, 1 AS tier FROM ({REQUEST_MATCH_ALL_SQL})),
y AS (SELECT *, 2 AS tier FROM ({REQUEST_MATCH_ANY_SQL})
      WHERE request_id NOT IN (SELECT request_id FROM a)),
b AS (SELECT * FROM a UNION ALL SELECT * FROM y),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {_ORDER}) AS rn
                        FROM b) WHERE rn = 1)
SELECT r.request_id, best.artist, best.title, best.release, best.price, best.confidence_id,
       best.artist_familiarity_imputed, best.artist_hotness_imputed, best.downloads,
       coalesce(best.tier, 3) AS match_tier
FROM song_requests r LEFT JOIN best USING (request_id)"""

UNLINKED_DOWNLOADS_SQL = f"""WITH c AS (SELECT artist, title FROM ({SONG_CATALOG_CLEAN_SQL})),
d AS (SELECT *, CASE WHEN artist NOT IN ('', 'NA') THEN nullif({_norm('artist')}, '') END AS a,
             CASE WHEN title NOT IN ('', 'NA') THEN nullif({_norm('title')}, '') END AS t FROM downloads),
r AS (SELECT d.artist, d.title, price, downloads, confidence,
        CASE WHEN a IS NULL OR t IS NULL THEN 'key'
             WHEN NOT EXISTS (SELECT 1 FROM c WHERE c.artist = a) THEN 'artist'
             WHEN NOT EXISTS (SELECT 1 FROM c WHERE c.artist = a AND starts_with(c.title, t)) THEN 'title'
        END AS reason FROM d)
SELECT * FROM r WHERE reason IS NOT NULL"""
