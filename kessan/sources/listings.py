"""The exchange's listed-company sheet -> one row per code."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.functions.columns import utrim

LISTING_FIELDS = ("name", "market", "sector33_code", "sector33_en", "sector33_ja")


def ingest_listings(sheet: DataFrame) -> DataFrame:
    """One row per distinct code; the line with the greatest row_ord wins.

    Codes stay text. Only the Japanese sector name is trimmed (U+3000 too).
    """
    best = F.max_by(F.struct(*LISTING_FIELDS), F.col("row_ord"))
    return (sheet.groupBy("code").agg(best.alias("r"))
            .select("code", "r.name", "r.market", "r.sector33_code", "r.sector33_en",
                    utrim("r.sector33_ja").alias("sector33_ja")))


# Header words that identify each field in the English or Japanese layout of
# the exchange's sheet; a field takes the first header (in column order) that
# contains one of its words.
HEADER_WORDS = {
    "code": ("Code", "コード"),
    "name": ("Name", "銘柄名"),
    "market": ("Section/Products", "Market", "市場・商品区分"),
    "sector33_code": ("33 Sector(Code)", "33業種コード"),
    "sector33_en": ("33 Sector(name)",),
    "sector33_ja": ("33業種区分",),
}


def read_listing_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The listed-company sheet exported as UTF-8 CSV -> the landed listings columns.

    Columns are found by their header words (English or Japanese layout),
    and every value stays text, so codes are never read as numbers. row_ord
    is the line's number in the file (the header is line 0), taken from the
    file itself, so "a later line wins" keeps its meaning. A field whose
    header is absent is NULL.
    """
    header_line = spark.read.text(path).first()[0].lstrip("\ufeff")
    header = next(csv.reader([header_line]))
    schema = ", ".join(f"c{i} STRING" for i in range(len(header)))
    picks = {}
    for field, words in HEADER_WORDS.items():
        taken = set(picks.values())
        picks[field] = next((i for i, h in enumerate(header) if i not in taken and any(w in h for w in words)), None)
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.regexp_replace("value", "\r", ""), "\n")).alias("row_ord", "line"))
    rows = lines.filter((F.col("row_ord") > 0) & (F.col("line") != "")).select(
        F.col("row_ord").cast("bigint").alias("row_ord"), F.from_csv("line", schema).alias("r"))
    return rows.select(
        *[(F.col(f"r.c{picks[f]}") if picks[f] is not None else F.lit(None).cast("string")).alias(f)
          for f in HEADER_WORDS], "row_ord")
