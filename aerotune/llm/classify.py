"""Fitting text classifiers on a bounded labelled sample and scoring all documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotune.llm.subwords import Scorer, SubwordModel
from aerotune.llm.words import group_texts, prepare_batches, tidy


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether the crc32 of ``key`` as text falls into ``part``; a null key counts as empty text."""
    text = F.coalesce(F.col(key).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % parts == part


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int,
                    usable: Column | None = None) -> tuple[list[str], np.ndarray]:
    """At most ``rows`` labelled texts for the driver, the smallest by a hash of the id.

    Rows whose id or label is null teach nothing. A document labelled more than
    once counts with its largest label.
    """
    marks = labels.select("doc_id", label).dropna()
    if usable is not None:
        marks = marks.filter(usable)
    # The draw is made on the narrow table of labels; texts are read for the drawn ids only.
    drawn = (marks.groupBy("doc_id").agg(F.max(label).alias("_label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = (documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows).collect())
    return [r["text"] or "" for r in found], np.array([r["_label"] for r in found], np.int64)


def score_documents(documents: DataFrame, model: SubwordModel,
                    split: Callable[[str], list[str]]) -> DataFrame:
    """All rows and columns of ``documents`` plus the model's ``score`` of the whole text."""
    prepare_batches(documents.sparkSession)
    documents = documents.drop("score")
    schema = documents.withColumn("score", F.lit(0.0)).schema
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        scorer = Scorer(shared.value, split)
        for batch in batches:
            for part, texts in group_texts(batch):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scorer.scores(texts), pa.float64())],
                    names=[*part.schema.names, "score"])

    return documents.mapInArrow(tidy(run), schema)
