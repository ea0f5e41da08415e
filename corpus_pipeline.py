"""Turn raw documents into mixed, tokenised training data, one stored stage after another.

Every stage reads what the one before has written, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.llm import decontamination, mixture, ngram_join, quality, token_files
from kessan.llm.queries import table, word_tokenizer
from kessan.llm.shared import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents graded as junk or as toxic."""
    kept = quality.select_quality(docs, table(spark, folder, "labels"))
    return kept.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest doc_id."""
    return ngram_join.one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    clean = decontamination.cut_benchmark_passages(docs, table(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents into an order that holds the target mixture of sources everywhere."""
    return mixture.mixed_corpus(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files in the order of the stored documents; return each document's place in them."""
    stored = docs.select("doc_id", "text", "_metadata.file_name", "_metadata.row_index")
    return token_files.token_index(stored, word_tokenizer(), [F.col("file_name"), F.col("row_index")])


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", cut_benchmark_passages),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; returns what the last one does."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
