"""Token totals for every context limit, from one exact histogram of lengths.

Documents are counted by encoded length. The histogram has one row per distinct
length, however many documents there are, and sums over its longer end answer
what a training run asks about a context limit: how many tokens remain when
documents are cut there, how many documents are cut, and which limit leaves a
given share of the documents whole.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotune.llm.tokens import known_pieces
from aerotune.llm.words import group_texts
from aerotune.session import ensure_checkpoint_dir

_SPAN = 1024  # lengths summed together in the first of the two levels of suffix sums


def length_histogram(documents: DataFrame, config: str) -> DataFrame:
    """Rows ``(n_tokens, documents)``: documents per encoded length of the whole text (null: 0)."""
    shared = documents.sparkSession.sparkContext.broadcast(config)

    def run(batches):
        known = known_pieces(shared.value)
        for batch in batches:
            for _, texts in group_texts(batch):
                yield pa.RecordBatch.from_arrays([pa.array(known.lengths(texts), pa.int64())],
                                                 names=["n_tokens"])

    lengths = documents.select("text").mapInArrow(run, "n_tokens long")
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def limit_table(histogram: DataFrame) -> DataFrame:
    """What each observed length means as a context limit; an empty histogram gives no rows.

    ``cut_documents`` are longer than the limit, ``kept_tokens`` remain when every
    document is cut at it, ``lost_tokens`` do not, and ``whole_share`` of the
    documents fit. The smallest limit with a ``whole_share`` of at least q is
    the q-quantile of the lengths. Sums run over spans of lengths first, so no
    window holds the whole histogram.
    """
    ensure_checkpoint_dir(histogram.sparkSession)
    histogram = histogram.checkpoint()  # short, and read for both levels of sums
    spans = histogram.withColumn("_span", F.floor(F.col("n_tokens") / _SPAN)).withColumn(
        "_tokens", F.col("n_tokens") * F.col("documents"))
    later = Window.orderBy(F.col("_span").desc()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    above = (spans.groupBy("_span").agg(F.sum("documents").alias("_d"), F.sum("_tokens").alias("_t"))
             .select("_span", F.coalesce(F.sum("_d").over(later), F.lit(0)).alias("_above_d"),
                     F.coalesce(F.sum("_t").over(later), F.lit(0)).alias("_above_t"),
                     F.sum("_d").over(every).alias("_all_d"), F.sum("_t").over(every).alias("_all_t")))
    longer = (Window.partitionBy("_span").orderBy(F.col("n_tokens").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    cut = F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("_above_d")
    beyond = F.coalesce(F.sum("_tokens").over(longer), F.lit(0)) + F.col("_above_t")
    lost = F.col("_beyond") - F.col("n_tokens") * F.col("cut_documents")
    return (spans.join(above, "_span").withColumn("cut_documents", cut).withColumn("_beyond", beyond)
            .select("n_tokens", "documents", "cut_documents",
                    (F.col("_all_t") - lost).alias("kept_tokens"), lost.alias("lost_tokens"),
                    (1 - F.col("cut_documents") / F.col("_all_d")).alias("whole_share")))


def kept_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """One row with a column ``kept_<limit>`` for any limits, observed lengths or not."""
    def kept(limit: int) -> Column:
        total = F.sum(F.least(F.col("n_tokens"), F.lit(limit)) * F.col("documents"))
        return F.coalesce(total, F.lit(0)).alias(f"kept_{limit}")
    return histogram.agg(*[kept(limit) for limit in limits])
