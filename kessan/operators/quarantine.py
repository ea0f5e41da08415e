"""Periodic filings that cannot be analysed, each with the first reason that applies.

A filing is never dropped silently: it either reaches the statements and
fundamentals or lands here. Reasons, in the order they are tested:

  NO_ARCHIVE       no download was ever landed for the document
  DOWNLOAD_FAILED  no download with status 200 and content
  BAD_ARCHIVE      the latest good download is not a readable ZIP
  NO_INSTANCE      the archive holds no public XBRL instance
  PARSE_ERROR      some public instance is not well-formed XML
  BAD_ENCODING     the first public instance is not valid UTF-8

There is no fallback to an older filing. Every input is a per-document
summary, so the whole check is a handful of left joins on doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATEMENT_TYPES = ("120", "130", "140", "150", "160")


def unusable_filings(filings: DataFrame, archives: DataFrame, members: DataFrame,
                     member_info: DataFrame) -> DataFrame:
    """filings: the current filings table; archives: landed downloads (only doc_id is read);
    members: unpacked members of every good download (status rows have file_ord NULL);
    member_info: one summary per shredded member."""
    cand = filings.filter(F.col("doc_type").isin(*STATEMENT_TYPES)).select("doc_id", "code", "doc_type")
    landed = archives.select("doc_id").distinct().withColumn("landed", F.lit(True))
    unpacked = members.groupBy("doc_id").agg(
        F.bool_and(F.coalesce(F.col("archive_ok"), F.lit(False))).alias("archive_ok"),
        F.max(F.col("file_ord").isNotNull()).alias("has_instance"),
        F.max(F.when(F.col("file_ord") == 1, F.col("valid_utf8"))).alias("first_utf8"))
    parsed = member_info.groupBy("doc_id").agg(F.bool_and("well_formed").alias("all_well_formed"))
    j = (cand.join(landed, "doc_id", "left").join(unpacked, "doc_id", "left")
         .join(parsed, "doc_id", "left"))
    reason = (F.when(F.col("landed").isNull(), F.lit("NO_ARCHIVE"))
              .when(F.col("archive_ok").isNull(), F.lit("DOWNLOAD_FAILED"))
              .when(~F.col("archive_ok"), F.lit("BAD_ARCHIVE"))
              .when(~F.col("has_instance"), F.lit("NO_INSTANCE"))
              .when(~F.coalesce(F.col("all_well_formed"), F.lit(True)), F.lit("PARSE_ERROR"))
              .when(~F.coalesce(F.col("first_utf8"), F.lit(True)), F.lit("BAD_ENCODING")))
    return j.select("doc_id", "code", "doc_type", reason.alias("reason")).filter(F.col("reason").isNotNull())
