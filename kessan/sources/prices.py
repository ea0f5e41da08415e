"""Daily price responses and quote polls -> bars and latest quotes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.functions.columns import start_of_next_day

BAR_COLUMNS = ("code", "date", "open", "high", "low", "close", "adj_open", "adj_close")


def symbol_to_code(c: str) -> F.Column:
    return F.regexp_replace(F.col(c), r"\.T$", "")


def ingest_price_bars(histories: DataFrame) -> DataFrame:
    """One bar per code and date of the adjusted series, with raw prices beside it.

    The latest response per code and series is chosen with a partial
    aggregate; both series are then exploded from one array so that the
    second grouping (code, date) reuses the code partitioning: one shuffle.
    Codes without an adjusted series are dropped; codes without any raw
    series take their raw prices from the adjusted one.
    """
    h = histories.withColumn("code", symbol_to_code("symbol"))
    arrays = F.struct("trade_dates", "open", "high", "low", "close")

    def latest(series: str) -> F.Column:
        is_s = F.col("series") == series
        return F.max_by(F.when(is_s, arrays), F.when(is_s, F.col("fetched_at")))

    resp = h.groupBy("code").agg(latest("raw").alias("raw"), latest("adjusted").alias("adj"))
    resp = resp.filter(F.col("adj").isNotNull())

    def elements(side: str, tag: str) -> F.Column:
        z = F.arrays_zip(
            F.col(f"{side}.trade_dates").alias("date"), F.col(f"{side}.open").alias("open"),
            F.col(f"{side}.high").alias("high"), F.col(f"{side}.low").alias("low"),
            F.col(f"{side}.close").alias("close"))
        return F.transform(z, lambda e: F.struct(
            F.lit(tag).alias("s"), e["date"].alias("date"), e["open"].alias("open"),
            e["high"].alias("high"), e["low"].alias("low"), e["close"].alias("close")))

    empty = F.array().cast("array<struct<s:string,date:date,open:double,high:double,low:double,close:double>>")
    both = F.concat(elements("adj", "adj"), F.coalesce(elements("raw", "raw"), empty))
    rows = (resp.select("code", F.col("raw").isNotNull().alias("has_raw"), F.explode(both).alias("e"))
            .select("code", "has_raw", "e.*"))
    raw_side = F.when(F.col("has_raw"), F.lit("raw")).otherwise(F.lit("adj"))

    def pick(field: str, side: F.Column) -> F.Column:
        return F.max(F.when(F.col("s") == side, F.col(field)))

    bars = rows.groupBy("code", "date").agg(
        F.max(F.col("s") == "adj").alias("in_adj"),
        pick("open", raw_side).alias("open"),
        pick("high", raw_side).alias("high"),
        pick("low", raw_side).alias("low"),
        pick("close", raw_side).alias("close"),
        pick("open", F.lit("adj")).alias("adj_open"),
        pick("close", F.lit("adj")).alias("adj_close"),
    )
    return bars.filter(F.col("in_adj") & F.col("date").isNotNull()).select(*BAR_COLUMNS)


def latest_quotes(quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """Per code the quote poll with the greatest fetched_at before the end of as_of."""
    end = start_of_next_day(as_of)
    fields = F.struct("fetched_at", "last_price", "market_cap", "shares_outstanding", "year_high", "year_low")
    return (quotes.filter(F.col("fetched_at") < end)
            .withColumn("code", symbol_to_code("symbol"))
            .groupBy("code").agg(F.max_by(fields, F.col("fetched_at")).alias("q"))
            .select("code", "q.*"))
