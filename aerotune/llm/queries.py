"""The text operators applied to a folder of tables, one function per result.

Each takes ``(spark, data_dir)``, runs its operator over the whole table and
returns a narrow digest of what the operator produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerotune.llm import (alignment, bpe, decontaminate, edit_embedding, lengths, near_duplicates, ngram_model,
                          personal_data, quality, repair, resampling, toxicity, warc)
from aerotune.llm.tokens import tokenizer_json
from aerotune.session import fresh_dir
from aerotune.sources.tables import read_table


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and keep decision of every document."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"),
                                  read_table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision of every document."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "labels"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, kept tokens and cut documents for every context limit."""
    documents = read_table(spark, data_dir, "documents")
    return lengths.limit_table(lengths.length_histogram(documents, tokenizer_json()))


def exact_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_json())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    return decontaminate.contamination_digests(read_table(spark, data_dir, "documents"),
                                               read_table(spark, data_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of every document."""
    return near_duplicates.similarity_join(read_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, from archive files written for the whole table and read back."""
    return warc.archived_pages(read_table(spark, data_dir, "pages"), fresh_dir(spark, "page_archive"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from compressed token files."""
    path = fresh_dir(spark, "token_files")
    repair.write_tokens(read_table(spark, data_dir, "documents"), tokenizer_json(), path)
    return repair.read_tokens(spark, path)


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit fingerprints of every document, and how alike they are to edited and other texts."""
    return edit_embedding.fingerprint_report(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a smoothed trigram model."""
    return ngram_model.held_out_scores(read_table(spark, data_dir, "documents"),
                                       fresh_dir(spark, "ngram_model"))


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and place in the draw of every document, resampled towards the benchmark texts."""
    return resampling.importance_ranks(read_table(spark, data_dir, "documents"),
                                       read_table(spark, data_dir, "benchmark"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual each link is."""
    return alignment.align_documents(read_table(spark, data_dir, "documents"), alignment.tokenizer_pair(), digest=True)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of e-mail and IP addresses, card and phone numbers in every document."""
    documents = read_table(spark, data_dir, "documents")
    return personal_data.personal_data(documents, personal_data.fit(documents))
