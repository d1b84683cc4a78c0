"""Download feature table, model training and scoring with Spark ML.

The model is one saved ``PipelineModel`` holding every fitted stage --
tokenization, the artist and title word embeddings, vector assembly and the
regression forest -- so scoring needs nothing but the saved folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotune.functions.text import hashed_tokens_sql
from aerotune.operators.forest import RegressionForest
from aerotune.operators.ordering import with_buckets
from aerotune.session import ensure_checkpoint_dir

IMPUTED = {"artist_familiarity": "artist_familiarity_imputed",
           "artist_hotness": "artist_hotness_imputed"}
SCALARS = ["price", "confidence_id", "artist_familiarity_imputed", "artist_hotness_imputed"]
EMBEDDING_SIZE = 10
SPLIT_SEED = 5043
UNMATCHED_PREDICTION = 4175
# Word embeddings depend on how many parts they are trained in, so this number is
# the same for every table and cluster.
EMBEDDING_PARTS = 4
# Word2Vec keeps its vocabulary on the driver. Tokens are hashed into this many
# buckets first: every token counts, and the vocabulary stays below 2^18 words.
TOKEN_BUCKETS = 1 << 18
ROW_PARTS = 16


def lower_medians(df: DataFrame, cols: list[str], rows_per_bucket: int = 1_000_000,
                  times: str | None = None) -> DataFrame:
    """Per column: non-null count and the lower median (smallest v with half the values <= v).

    ``times`` names a column that says how often a row counts, if not once.
    Equal values are counted first. Ranges of values are summed to find the one
    that holds the middle rank, and only that range is put in order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    long = df.select((F.col(times) if times else F.lit(1)).cast("bigint").alias("_times"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])))
    counts = with_buckets(long.filter("value IS NOT NULL").groupBy("column", "value")
                          .agg(F.sum("_times").alias("n")).checkpoint(), ["column"], "value", rows_per_bucket)
    before = Window.partitionBy("column").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    middle = (counts.groupBy("column", "_bucket").agg(F.sum("n").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .withColumn("non_null", F.sum("_n").over(Window.partitionBy("column")))
              .withColumn("_rank", F.ceil(F.col("non_null") / 2))
              .filter((F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_before") + F.col("_n"))))
    upto = Window.partitionBy("column").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    found = (counts.join(middle.drop("_n"), ["column", "_bucket"])
             .withColumn("_upto", F.col("_before") + F.sum("n").over(upto))
             .filter(F.col("_upto") >= F.col("_rank"))
             .groupBy("column").agg(F.min("value").alias("fill_value"), F.first("non_null").alias("non_null")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(found, "column", "left").select(
        "column", F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"), "fill_value")


def impute(df: DataFrame, medians: DataFrame) -> DataFrame:
    """Adds ``<col>_imputed``: the value, or its column's lower median when null.

    The fill values are two scalars, read once and applied as literals.
    """
    fills = {r["column"]: r["fill_value"] for r in medians.collect()}
    out = df
    for c, name in IMPUTED.items():
        out = out.withColumn(name, F.coalesce(F.col(c), F.lit(fills.get(c)).cast("double")))
    return out


def split_column(seed: int = SPLIT_SEED, train_weight: float = 0.7,
                 cols: tuple[str, ...] = ("artist", "title", "release", "price", "confidence",
                                          "confidence_id", "artist_familiarity",
                                          "artist_hotness")) -> F.Column:
    """'train' or 'test' from a seeded hash of the row's non-label columns.

    Independent of partitioning and of the label, and repeatable.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    u = F.pmod(h, F.lit(1 << 30)) / float(1 << 30)
    return F.when(u < train_weight, F.lit("train")).otherwise(F.lit("test"))


class TextEmbedding(Word2Vec):
    """Word2Vec that learns from each distinct text once.

    How often a text is repeated only says how many download records link to its
    song. The texts are put in a fixed order, so that the spread of the rows changes
    the vectors by rounding only.
    """

    def _fit(self, dataset: DataFrame):
        words = self.getInputCol()
        return super()._fit(dataset.select(words).distinct().repartition(self.getNumPartitions(), words)
                            .sortWithinPartitions(words))


def feature_pipeline(label: str = "downloads", features: list[str] | None = None,
                     trees: int = 30, depth: int = 17, seed: int = SPLIT_SEED,
                     partitions: int = EMBEDDING_PARTS) -> Pipeline:
    """Tokens -> artist and title Word2Vec -> assembled vector -> regression forest."""
    scalars = features if features is not None else SCALARS
    if label in scalars:
        raise ValueError(f"label {label!r} is also a feature")
    tokens = SQLTransformer(statement=(
        f"SELECT *, {hashed_tokens_sql('artist', TOKEN_BUCKETS)} AS artist_tokens, "
        f"{hashed_tokens_sql('title', TOKEN_BUCKETS)} AS title_tokens FROM __THIS__"))
    artist_vec = TextEmbedding(vectorSize=EMBEDDING_SIZE, minCount=0, seed=seed, inputCol="artist_tokens",
                               outputCol="artist_vec", numPartitions=partitions)
    title_vec = TextEmbedding(vectorSize=EMBEDDING_SIZE, minCount=0, seed=seed, inputCol="title_tokens",
                              outputCol="title_vec", numPartitions=partitions)
    assemble = VectorAssembler(inputCols=[*scalars, "artist_vec", "title_vec"],
                               outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[tokens, artist_vec, title_vec, assemble, RegressionForest(label, trees, depth, seed)])


def spread(df: DataFrame, partitions: int = ROW_PARTS) -> DataFrame:
    """``df`` over at least ``partitions`` partitions.

    A table read from a single small file would otherwise be prepared in one task.
    """
    return df if df.rdd.getNumPartitions() >= partitions else df.repartition(partitions)


def embedding_stages(model: PipelineModel) -> PipelineModel:
    """The fitted stages up to the assembled feature vector."""
    return PipelineModel(stages=model.stages[:-1])


def rmse(predictions: DataFrame, label: str, prediction: str = "prediction") -> F.Column:
    err = F.col(prediction) - F.col(label)
    return F.sqrt(F.avg(err * err))


def evaluate(model: PipelineModel, train: DataFrame, test: DataFrame, label: str,
             num_features: int) -> DataFrame:
    """train_rows, test_rows, num_features, rmse and the predict-the-training-mean baseline."""
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("mean")).first()
    scored = model.transform(test)
    base_err = F.lit(stats["mean"]).cast("double") - F.col(label)
    return scored.agg(F.count(F.lit(1)).alias("test_rows"), rmse(scored, label).alias("rmse"),
                      F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse")).select(
        F.lit(stats["n"]).cast("bigint").alias("train_rows"), "test_rows",
        F.lit(num_features).alias("num_features"), "rmse", "baseline_rmse")


def as_array(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn(col, vector_to_array(F.col(col)))


def truncated_prediction(col: str = "prediction") -> F.Column:
    return F.col(col).try_cast("int")
