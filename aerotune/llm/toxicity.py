"""Toxicity classifier on bags of subwords.

Words are bags of character n-grams whose vectors are learned jointly with a
linear softmax (see :mod:`aerotune.llm.subwords`), so a misspelt insult shares
most of its vectors with the known spelling. Toxic words are few and a text may
be long: the vectors are averaged over passages of a few words, and the
document's score is the soft maximum over all its passages.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotune.llm.classify import held_out, labelled_sample, score_documents
from aerotune.llm.subwords import SubwordModel, train

TOXIC_AT = 0.5
TRAIN_ROWS = 4000
_WORD = re.compile(r"[^\W\d_]+")


def split_words(text: str) -> list[str]:
    """Lower-cased runs of letters."""
    return _WORD.findall(text.lower())


def fit(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
        rows: int = TRAIN_ROWS) -> SubwordModel:
    """Learn from at most ``rows`` labelled documents, drawn by a hash of their id.

    Without any, no text counts as toxic.
    """
    texts, marks = labelled_sample(documents, labels, "toxic", rows, usable)
    return train(texts, marks, split_words, window=4, sharpness=1.0, prior=1e-8, rate=1.0,
                 balance=3.0, untaught=-4.0)


def score(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """``documents`` with a column ``score``: how likely the whole text is toxic (0 to 1).

    An existing column ``score`` is replaced. Null and empty texts get the
    score of a text without words, which is the same for all of them.
    """
    return score_documents(documents, model, split_words)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and decision per document, learned without the rows held out for tests."""
    model = fit(documents, labels, ~held_out("doc_id", 5, 0))
    scored = score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"))
