"""Declared schemas of the landed tables and of the stage tables."""

from __future__ import annotations

from pyspark.sql import types as T

FILING_INDEX = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("list_date", T.DateType()),
    T.StructField("list_ord", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("edinet_code", T.StringType()),
    T.StructField("sec_code", T.StringType()),
    T.StructField("fund_code", T.StringType()),
    T.StructField("filer_name", T.StringType()),
    T.StructField("doc_type_code", T.StringType()),
    T.StructField("period_start", T.StringType()),
    T.StructField("period_end", T.StringType()),
    T.StructField("submit_datetime", T.StringType()),
    T.StructField("doc_description", T.StringType()),
    T.StructField("xbrl_flag", T.StringType()),
    T.StructField("withdrawal_status", T.StringType()),
])

FILING_ARCHIVES = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
])

LISTINGS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("sector33_code", T.StringType()),
    T.StructField("sector33_en", T.StringType()),
    T.StructField("sector33_ja", T.StringType()),
    T.StructField("row_ord", T.LongType()),
])

PRICE_HISTORIES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("trade_dates", T.ArrayType(T.DateType())),
    T.StructField("open", T.ArrayType(T.DoubleType())),
    T.StructField("high", T.ArrayType(T.DoubleType())),
    T.StructField("low", T.ArrayType(T.DoubleType())),
    T.StructField("close", T.ArrayType(T.DoubleType())),
    T.StructField("volume", T.ArrayType(T.LongType())),
])

QUOTE_SNAPSHOTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("shares_outstanding", T.DoubleType()),
    T.StructField("year_high", T.DoubleType()),
    T.StructField("year_low", T.DoubleType()),
    T.StructField("currency", T.StringType()),
])

NEWS_FEEDS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("query", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CONCEPT_TAGS = T.StructType([
    T.StructField("profile", T.StringType()),
    T.StructField("concept", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("tag_ord", T.IntegerType()),
])

SECTOR_GROUPS = T.StructType([
    T.StructField("sector_key", T.StringType()),
    T.StructField("sector17", T.StringType()),
    T.StructField("key_kind", T.StringType()),
])

LANDED = {
    "filing_index": FILING_INDEX,
    "filing_archives": FILING_ARCHIVES,
    "listings": LISTINGS,
    "price_histories": PRICE_HISTORIES,
    "quote_snapshots": QUOTE_SNAPSHOTS,
    "news_feeds": NEWS_FEEDS,
    "concept_tags": CONCEPT_TAGS,
    "sector_groups": SECTOR_GROUPS,
}

# Members of the downloaded archives: one row per public XBRL instance, plus
# one status row (file_ord NULL) per archive that is unreadable or has none.
ARCHIVE_MEMBERS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("file_ord", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("valid_utf8", T.BooleanType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("archive_ok", T.BooleanType()),
])

# One pass over each archive yields, per public instance, its facts, its
# contexts and a member summary, plus a status row for an archive that is
# unreadable or holds no instance; `kind` ('fact', 'context', 'member',
# 'archive') tells them apart and partitions the stored table.
XBRL_ITEMS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("file_ord", T.IntegerType()),
    # member and archive fields
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("valid_utf8", T.BooleanType()),
    T.StructField("archive_ok", T.BooleanType()),
    # fact fields
    T.StructField("fact_ord", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("context_ref", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("scale", T.StringType()),
    T.StructField("sign", T.StringType()),
    T.StructField("is_nil", T.BooleanType()),
    # context fields (for facts: those of the referenced context, if any)
    T.StructField("context_id", T.StringType()),
    T.StructField("period_type", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("first_member", T.StringType()),
    # member fields
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("rp_mentions", T.LongType()),
    T.StructField("ctx_max_end_text", T.StringType()),
])

NEWS_ITEMS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("entry_ord", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("published", T.StringType()),
    T.StructField("fetch_ok", T.BooleanType()),
])
