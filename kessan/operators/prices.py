"""Point-in-time price inputs: as-of closes, next open, range position, returns.

Each probe (as_of, exit_date, code) reads the code's bars in
[as_of - 400 days, exit_date + 10 days). The periods table is a run
parameter of a few rows, so bars meet it in a broadcast range join; every
price input is then one conditional aggregate of a single grouping by
(as_of, code), combined map-side. No per-probe loop, no collect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.functions.columns import nan_to_null, one_month_earlier

PROBE_KEY = ("as_of", "exit_date", "code")


def _last(value: str, cond: F.Column) -> F.Column:
    ok = cond & F.col(value).isNotNull()
    return F.max_by(F.when(ok, F.col(value)), F.when(ok, F.col("date")))


def _first(value: str, cond: F.Column) -> F.Column:
    ok = cond & F.col(value).isNotNull()
    return F.min_by(F.when(ok, F.col(value)), F.when(ok, F.col("date")))


def probe_bar_stats(probes: DataFrame, bars: DataFrame) -> DataFrame:
    """All as-of price statistics of each probe in one aggregate.

    probes: (as_of, exit_date, code). One row per probe with a bar in its window.
    """
    periods = F.broadcast(probes.select("as_of", "exit_date").distinct())
    b = bars.select("code", "date", "open", "high", "low", "close", "adj_open", "adj_close").join(
        probes.select("code").distinct(), "code", "left_semi")
    in_window = (b.date >= F.date_sub(periods.as_of, 400)) & (b.date < F.date_add(periods.exit_date, 10))
    windowed = b.join(periods, in_window).join(probes.select(*PROBE_KEY), list(PROBE_KEY), "left_semi")
    as_of, exit_d = F.col("as_of"), F.col("exit_date")
    d = F.col("date")
    past_year = (d > F.date_sub(as_of, 365)) & (d <= as_of)
    return windowed.groupBy(*PROBE_KEY).agg(
        _last("close", d <= as_of).alias("entry_close_raw"),
        _last("adj_close", d <= exit_d).alias("exit_close_adj"),
        _last("adj_close", d <= one_month_earlier(as_of)).alias("month_close_adj"),
        _first("adj_open", d > as_of).alias("next_adj_open"),
        F.max(F.when(past_year, F.col("high"))).alias("year_high"),
        F.min(F.when(past_year, F.col("low"))).alias("year_low"),
    )


def asof_close_prices(stats: DataFrame) -> DataFrame:
    return stats.select(*PROBE_KEY, "entry_close_raw", "exit_close_adj", "month_close_adj")


def _with_entry(stats: DataFrame) -> DataFrame:
    s = stats.filter(F.col("entry_close_raw").isNotNull() & (F.col("entry_close_raw") != 0))
    entry = F.when(F.col("next_adj_open").isNotNull() & (F.col("next_adj_open") != 0), F.col("next_adj_open")) \
        .otherwise(F.col("entry_close_raw"))
    return s.withColumn("entry_price", entry)


def next_open_prices(stats: DataFrame) -> DataFrame:
    """First adjusted open strictly after as_of (a kept look-ahead); else the raw close."""
    return _with_entry(stats).select(*PROBE_KEY, "entry_price")


def _range_position() -> F.Column:
    hi, lo = F.col("year_high"), F.col("year_low")
    return F.when(hi.isNotNull() & lo.isNotNull() & (hi > lo),
                  (F.col("entry_close_raw") - lo) / (hi - lo)).otherwise(F.lit(0.5))


def price_range_position(stats: DataFrame) -> DataFrame:
    return _with_entry(stats).select(*PROBE_KEY, _range_position().alias("price_range"))


def _momentum() -> F.Column:
    m = F.col("month_close_adj")
    return F.when(m > 0, F.col("entry_price") / m - 1).otherwise(F.lit(0.0))


def momentum_1m(stats: DataFrame) -> DataFrame:
    return _with_entry(stats).select(*PROBE_KEY, _momentum().alias("momentum_1m"))


def _returns() -> tuple[F.Column, F.Column]:
    exit_price = F.coalesce(F.col("exit_close_adj"), F.lit(0.0))
    ret = F.when((exit_price > 0) & (F.col("entry_price") > 0),
                 exit_price / F.col("entry_price") - 1).otherwise(F.lit(0.0))
    return exit_price, ret


def holding_returns(stats: DataFrame) -> DataFrame:
    exit_price, ret = _returns()
    return _with_entry(stats).select(*PROBE_KEY, "entry_price", exit_price.alias("exit_price"),
                                     ret.alias("actual_return"))


def price_features(stats: DataFrame) -> DataFrame:
    exit_price, ret = _returns()
    return _with_entry(stats).select(
        *PROBE_KEY,
        F.col("entry_close_raw").alias("price_raw"), F.col("entry_price").alias("price"),
        exit_price.alias("exit_price"), ret.alias("actual_return"),
        _range_position().alias("price_range"), _momentum().alias("momentum_1m"))


def quote_features(latest: DataFrame, bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Live price inputs from each code's latest quote poll on or before as_of."""
    q = latest.select(
        "code",
        nan_to_null("last_price").alias("last_price"), nan_to_null("market_cap").alias("market_cap_q"),
        nan_to_null("shares_outstanding").alias("shares"),
        nan_to_null("year_high").alias("yh"), nan_to_null("year_low").alias("yl"),
    ).filter(F.col("last_price").isNotNull())
    lo = one_month_earlier(F.lit(as_of))
    recent = bars.filter((F.col("date") > lo) & (F.col("date") <= F.lit(as_of)) & F.col("adj_close").isNotNull())
    first_close = recent.groupBy("code").agg(F.min_by("adj_close", "date").alias("c"))
    q = q.join(first_close, "code", "left")
    cap = F.coalesce(F.col("market_cap_q"), F.col("last_price") * F.coalesce(F.col("shares"), F.lit(0.0)))
    rng = F.when(F.col("yh").isNotNull() & F.col("yl").isNotNull() & (F.col("yh") > F.col("yl")),
                 (F.col("last_price") - F.col("yl")) / (F.col("yh") - F.col("yl"))).otherwise(F.lit(0.5))
    mom = F.when(F.col("c") > 0, F.col("last_price") / F.col("c") - 1).otherwise(F.lit(0.0))
    return q.select(F.lit(as_of).alias("as_of"), "code", F.col("last_price").alias("price_raw"),
                    F.col("last_price").alias("price"), cap.alias("market_cap"),
                    rng.alias("price_range"), mom.alias("momentum_1m"))
