"""Jobs over a landing folder: each reads whole tables and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.llm import (
    alignment,
    decontamination,
    fingerprints,
    licenses,
    main_text,
    mixture,
    nearest,
    ngram_join,
    quality,
    shards,
    token_files,
    vector_codes,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer(folder: str | None = None) -> str:
    """The tokenizer whose vocabulary marks word ends, from `folder` or the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def select_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The documents worth keeping, with their expected grade and the probability of the top grade."""
    kept = quality.select_quality(table(spark, folder, "documents").select("doc_id", "source", "lang", "text"),
                                  table(spark, folder, "labels"))
    return kept.drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.page_texts(table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words that lie in benchmark passages, and which items they are from."""
    return decontamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards with equal counts and the corpus's mixture of sources."""
    return shards.shard_assignments(table(spark, folder, "documents"))


def mixing_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document when sources are mixed by the square root of their size."""
    return mixture.mixing_schedule(table(spark, folder, "documents"))


def similarity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return ngram_join.similarity_components(table(spark, folder, "documents"))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, how alike they are, and groups of near-duplicates."""
    return fingerprints.fingerprint_report(table(spark, folder, "documents"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_report(table(spark, folder, "documents"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in the corpus's token files, read back from them."""
    return token_files.token_index(table(spark, folder, "documents"), word_tokenizer())


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code of every vector with its squared error, the error of its label, and the codebooks' digest."""
    return vector_codes.code_report(table(spark, folder, "embeddings"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece tokenizer match in every document."""
    names = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    with open(names[0], encoding="utf-8") as letters, open(names[1], "rb") as pieces:
        return alignment.align_tokenizers(table(spark, folder, "documents"), letters.read(), pieces.read())
