"""Quality classifier: learned word and character n-gram vectors, averaged per document.

The hashed vectors of all words and their character n-grams are learned with a
softmax layer from labelled documents by stochastic gradient descent (see
:mod:`aerotune.llm.subwords`). A document's vector is the mean over its words,
so the score describes the whole text. Case and punctuation are kept, because
shouting, table debris and stray symbols are what marks poor text. A word that
repeats the one before it counts as one special word, whatever it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotune.llm.classify import held_out, labelled_sample, score_documents
from aerotune.llm.subwords import SubwordModel, train

KEEP_AT = 0.7
TRAIN_ROWS = 4000
REPEATED = "\x04again"


def split_words(text: str) -> list[str]:
    """Words between white space; an immediate repeat becomes a marker."""
    words = text.split()
    return words[:1] + [REPEATED if b == a else b for a, b in zip(words, words[1:])]


def fit(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
        rows: int = TRAIN_ROWS) -> SubwordModel:
    """Learn from at most ``rows`` labelled documents, drawn by a hash of their id.

    Without any, every text counts as good.
    """
    texts, marks = labelled_sample(documents, labels, "quality", rows, usable)
    return train(texts, marks, split_words, orders=(2, 3, 4), rate=0.3, epochs=6, untaught=4.0)


def score(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """``documents`` with a column ``score``: how likely the whole text is good (0 to 1).

    An existing column ``score`` is replaced. Null and empty texts get the
    score of a text without words, which is the same for all of them.
    """
    return score_documents(documents, model, split_words)


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and decision per document, learned without the rows held out for tests."""
    model = fit(documents, labels, ~held_out("doc_id", 4, 2))
    scored = score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= KEEP_AT).cast("int").alias("predicted"))
