"""Choosing companies and filings: universe, windows, newest and point-in-time filings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.config import FINANCIAL_NAME_WORDS, FINANCIAL_SECTORS, OTHER_SECTOR_GROUP, UNKNOWN_SECTOR
from kessan.functions.columns import contains_any, utrim
from kessan.functions.columns import literal_table

PERIODIC_TYPES = ("010", "120", "130", "150")
SECOND_QUARTER_MARKS = ("第2", "第２", "第二", "Quarter")
STATEMENT_TYPES = ("120", "130", "140", "150", "160")


def investable_universe(listings: DataFrame) -> DataFrame:
    """Ordinary shares on the Standard or Growth markets (4-character codes)."""
    market = F.lower(F.col("market"))
    keep = (F.length("code") == 4) & (F.contains(market, F.lit("standard")) | F.contains(market, F.lit("growth")))
    return listings.filter(keep).select("code", "name", "market", F.col("sector33_en").alias("sector"))


def annual_reports_in_window(filings: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Annual securities reports (type 120) listed in (as_of - days, as_of]."""
    lo = as_of - dt.timedelta(days=days)
    return (filings.filter((F.col("doc_type") == "120")
                           & (F.col("list_date") > F.lit(lo)) & (F.col("list_date") <= F.lit(as_of)))
            .select("doc_id", "code", "submit_ts", "list_date"))


def periodic_reports(filings: DataFrame) -> DataFrame:
    """Filings the factor screen may read: annual and corrections, and
    quarterly reports of the second quarter."""
    q2 = (F.col("doc_type") == "140") & contains_any("description", SECOND_QUARTER_MARKS)
    return (filings.filter(F.col("doc_type").isin(*PERIODIC_TYPES) | q2)
            .select("doc_id", "code", "doc_type", "description", "list_date", "list_ord"))


def universe_filings(filings: DataFrame, codes: DataFrame) -> DataFrame:
    """Filings of the companies in a universe or watchlist; no cap on codes."""
    return (filings.join(codes.select("code").distinct(), "code", "left_semi")
            .select("doc_id", "code", "doc_type", "description", "submit_ts", "list_date", "list_ord"))


def company_sectors(filings: DataFrame, listings: DataFrame) -> DataFrame:
    """Japanese 33-sector name of every filing company; '不明' when unlisted."""
    codes = filings.select("code").distinct()
    sectors = listings.select("code", utrim("sector33_ja").alias("sector"))
    return (codes.join(sectors, "code", "left")
            .select("code", F.coalesce("sector", F.lit(UNKNOWN_SECTOR)).alias("sector")))


def map_sector_groups(universe: DataFrame, sector_groups: DataFrame) -> DataFrame:
    """Exact lookup of each company's sector into 17 groups; 'Others' otherwise."""
    keys = F.broadcast(sector_groups.select(F.col("sector_key").alias("sector"), "sector17"))
    return (universe.join(keys, "sector", "left")
            .select("code", "sector", F.coalesce("sector17", F.lit(OTHER_SECTOR_GROUP)).alias("sector17")))


def latest_annual_filing(annual_reports: DataFrame, listings: DataFrame) -> DataFrame:
    """Newest annual report per listed code: greatest submit_ts (NULL lowest),
    ties to the smallest doc_id."""
    listed = annual_reports.join(listings.select("code").distinct(), "code", "left_semi")
    # An aggregate, combined map-side: a company with very many filings is never
    # gathered in one task. Order: a timestamp before none, the newest first,
    # then the smallest doc_id. Seconds since 1970 of the wall-clock time keep
    # the order free of any time zone.
    ts = F.col("submit_ts")
    seconds = (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
               + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))
    order = F.struct(ts.isNull().alias("no_ts"), (-seconds).alias("newest"), F.col("doc_id"))
    best = F.min_by(F.struct("doc_id", "submit_ts", "list_date"), order)
    return listed.groupBy("code").agg(best.alias("b")).select("code", "b.doc_id", "b.submit_ts", "b.list_date")


def as_of_dates(spark: SparkSession, dates: Sequence[dt.date], exits: Sequence[dt.date] | None = None) -> DataFrame:
    """A small table of as-of dates (and exits), the parameter of a run."""
    if exits is None:
        return literal_table(spark, [(d,) for d in dates], "as_of date")
    return literal_table(spark, list(zip(dates, exits)), "as_of date, exit_date date")


def filing_as_of(periodic: DataFrame, universe: DataFrame, dates: DataFrame, days_back: int) -> DataFrame:
    """Per as_of and universe code, the filing most recently listed in
    (as_of - days_back, as_of]: the greatest list_date, then the smallest list_ord.

    The dates table is a run parameter (a handful of rows), so it is broadcast
    and each filing meets only the windows that contain it. The choice is a
    min_by aggregate, combined map-side.
    """
    cand = periodic.join(universe.select("code").distinct(), "code", "left_semi")
    d = F.broadcast(dates.select("as_of"))
    joined = cand.join(d, (cand.list_date <= d.as_of) & (cand.list_date > F.date_sub(d.as_of, days_back)))
    order = F.struct(F.datediff("as_of", "list_date"), F.col("list_ord"), F.col("doc_id"))
    row = F.struct("doc_id", "doc_type", "description", "list_date")
    return (joined.groupBy("as_of", "code").agg(F.min_by(row, order).alias("f"))
            .select("as_of", "code", "f.doc_id", "f.doc_type", "f.description", "f.list_date"))


def flag_financial_companies(listings: DataFrame) -> DataFrame:
    """Banks, brokers, insurers, lessors and investment firms."""
    sector = utrim("sector33_ja")
    fin = contains_any("name", FINANCIAL_NAME_WORDS) | F.coalesce(sector.isin(*FINANCIAL_SECTORS), F.lit(False))
    return listings.select("code", "name", sector.alias("sector"), fin.alias("is_financial"))
