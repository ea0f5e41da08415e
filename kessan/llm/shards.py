"""Deal documents into shards that all have the corpus's mixture of sources.

Within each source, documents are shuffled by a seeded hash and ranked. Sorting
the whole corpus by rank / source size interleaves the sources in proportion, so
any stretch of that order holds the mixture; equal stretches become the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kessan.functions.distributed import rank_by_slice

SEED = 17
SLICES = 1024


def text_columns() -> dict:
    """The size (UTF-8 bytes of the text plus one) and checksum of a document; a null text is empty."""
    raw = F.coalesce("text", F.lit(""))
    return {"size": (F.octet_length(raw) + 1).cast("long"), "text_crc32": F.crc32(raw.cast("binary"))}


def rank_shuffled(docs: DataFrame, tie: Column, seed: int = SEED, slices: int = SLICES) -> DataFrame:
    """Add _source, _rank (1, 2, ... in a seeded shuffle of the source) and _source_size.

    `tie` orders documents with equal ids. A null source counts as the empty name. A source is
    ranked in `slices` tasks.
    """
    keyed = docs.withColumns({"_source": F.coalesce("source", F.lit("")), "_tie": tie,
                              "_key": F.xxhash64(F.lit(seed), "doc_id")})
    stretch = F.floor((F.col("_key").cast("double") / 2.0 ** 64 + 0.5) * slices)
    order = [F.col(c).asc() for c in ("_key", "doc_id", "_tie")]
    return rank_by_slice(keyed, ["_source"], stretch, order, "_rank", "_source_size").drop("_key", "_tie")


def deal_shards(docs: DataFrame, shards: int, seed: int = SEED, slices: int = SLICES) -> DataFrame:
    """Give each document a shard from 0 to shards - 1 and a slot (0, 1, ...) in it.

    Needs doc_id, source and text. Returns doc_id, source, size, text_crc32, shard and slot.
    Shards differ by one document at most, and each source's share of a shard is its share
    of the corpus to within about one document for each source.
    """
    rows = docs.select("doc_id", "source", *[c.alias(n) for n, c in text_columns().items()])
    ranked = rank_shuffled(rows, F.struct("text_crc32", "size"), seed, slices).withColumn("_share", (F.col("_rank") - 0.5) / F.col("_source_size"))
    order = [F.col(c).asc() for c in ("_share", "_source", "_rank")]
    placed = rank_by_slice(ranked, [], F.floor(F.col("_share") * slices), order, "_place", "_all")
    return (placed.withColumn("shard", F.expr(f"((_place - 1) * {shards}) div _all").cast("int"))
            .withColumn("slot", F.expr(f"_place - 1 - (shard * _all + {shards - 1}) div {shards}"))
            .select("doc_id", "source", "size", "text_crc32", "shard", "slot"))


def shard_assignments(docs: DataFrame, shards: int = 8) -> DataFrame:
    """The shard of every document, with the law that the shard sizes obey (`rows`: equal counts)."""
    return deal_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
