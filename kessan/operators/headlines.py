"""Officer-news headlines: grading, first five, verdicts and company matches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.config import DEPARTURE_WORDS, OFFICER_ROLES, RISK_WORDS, SHORT_TENURE_WORDS
from kessan.functions.columns import contains_any, start_of_next_day

SEVERITY = {"INFO": 0, "WARN": 1, "OUT": 2}


def headline_status(title: str | F.Column = "title") -> F.Column:
    return (F.when(contains_any(title, SHORT_TENURE_WORDS), F.lit("OUT"))
            .when(contains_any(title, RISK_WORDS), F.lit("WARN"))
            .otherwise(F.lit("INFO")))


def classify_headlines(items: DataFrame) -> DataFrame:
    return (items.filter(F.col("title").isNotNull())
            .select("code", "fetched_at", "entry_ord", "title", headline_status().alias("status")))


def latest_fetches(items: DataFrame, as_of: dt.date | None) -> DataFrame:
    """The rows of each code's latest fetch on or before the end of as_of."""
    if as_of is not None:
        items = items.filter(F.col("fetched_at") < start_of_next_day(as_of))
    last = items.groupBy("code").agg(F.max("fetched_at").alias("fetched_at"))
    return items.join(last, ["code", "fetched_at"], "left_semi")


def first_headlines(items: DataFrame, as_of: dt.date | None, n: int = 5) -> DataFrame:
    """First n items of each code's latest fetch, in feed order."""
    latest = latest_fetches(items, as_of)
    return (latest.filter(F.col("entry_ord").isNotNull() & (F.col("entry_ord") <= n))
            .select("code", "fetched_at", "entry_ord", "title", "published",
                    F.when(F.col("title").isNotNull(), headline_status()).otherwise(F.lit("INFO")).alias("status")))


def fetch_verdicts(items: DataFrame, n: int = 5) -> DataFrame:
    """One verdict per fetch (code, fetched_at) from its first n items alone."""
    counted = F.col("entry_ord").isNotNull() & (F.col("entry_ord") <= n)
    sev = F.when(counted & F.col("title").isNotNull(),
                 F.when(headline_status() == "OUT", 2).when(headline_status() == "WARN", 1).otherwise(0))
    g = items.groupBy("code", "fetched_at").agg(
        F.bool_and("fetch_ok").alias("ok"),
        F.count_if(counted).cast("int").alias("n_items"),
        F.max(sev).alias("sev"))
    verdict = (F.when(~F.col("ok"), F.lit("FETCH_FAILED")).when(F.col("sev") == 2, F.lit("OUT"))
               .when(F.col("sev") == 1, F.lit("WARN")).otherwise(F.lit("OK")))
    return g.select("code", "fetched_at", "n_items", verdict.alias("verdict"))


def news_verdict(items: DataFrame, as_of: dt.date | None) -> DataFrame:
    return fetch_verdicts(latest_fetches(items, as_of))


def officer_news_matches(items: DataFrame, companies: DataFrame) -> DataFrame:
    """Items naming a listed company together with an officer role and a departure word.

    An equi-join on the whole name, so every joined row is a real match and
    no candidate pairs are made: each candidate title emits its substrings of
    the lengths that company names have (a short list, bounded by the longest
    name), and those equal to a name meet it in the join. A name found in very
    many titles is a large join key whose rows are all output; adaptive query
    execution splits such a skewed partition.
    """
    t = items.filter(F.col("title").isNotNull()
                     & contains_any("title", OFFICER_ROLES) & contains_any("title", DEPARTURE_WORDS))
    t = t.select(F.col("code").alias("feed_code"), "fetched_at", "entry_ord", "title")
    names = companies.filter(F.char_length("name") > 0).select("code", "name")
    lengths = sorted(r[0] for r in names.select(F.char_length("name")).distinct().collect())
    if not lengths:
        return t.select(F.lit(None).cast("string").alias("code"), "feed_code", "fetched_at", "entry_ord",
                        "title").filter(F.lit(False))
    positions = F.sequence(F.lit(1), F.greatest(F.char_length("title"), F.lit(1)))
    subs = F.flatten(F.transform(positions, lambda p: F.array(*[F.substring(F.col("title"), p, k) for k in lengths])))
    tk = t.select("*", F.explode(F.array_distinct(subs)).alias("name"))
    m = tk.join(names, "name")
    return m.select("code", "feed_code", "fetched_at", "entry_ord", "title").distinct()
