"""Point-in-time prices: as-of closes, the next open, range position, momentum, returns."""

from __future__ import annotations

import datetime as dt

import pytest

from kessan.operators import prices as pr
from kessan.sources import prices as src

D = dt.date


def _bars(spark, rows):
    return spark.createDataFrame(rows, "code string, date date, open double, high double, low double, "
                                       "close double, adj_open double, adj_close double")


def test_probe_statistics_worked_case(spark):
    bars = _bars(spark, [
        ("A", D(2022, 6, 1), 70.0, 70.0, 70.0, 70.0, 70.0, 70.0),  # older than a year: not in the range
        ("A", D(2022, 9, 1), 90.0, 110.0, 60.0, 90.0, 90.0, 90.0),
        ("A", D(2023, 5, 30), 80.0, 80.0, 80.0, 80.0, 80.0, 80.0),
        ("A", D(2023, 5, 31), 85.0, 85.0, 85.0, 85.0, 85.0, 85.0),  # a month before 30 June is 30 May
        ("A", D(2023, 6, 30), 100.0, 100.0, 100.0, 100.0, 100.0, 100.0),
        ("A", D(2023, 7, 3), 0.0, 105.0, 103.0, 104.0, 104.0, 104.0),
        ("A", D(2024, 3, 1), 130.0, 130.0, 130.0, 130.0, 130.0, 130.0),  # halted after this day
        ("A", D(2024, 7, 20), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),  # after exit + 10 days
        ("B", D(2023, 6, 1), None, None, None, None, None, None),
    ])
    probes = spark.createDataFrame([(D(2023, 6, 30), D(2024, 6, 30), c) for c in ("A", "B", "C")],
                                   "as_of date, exit_date date, code string")
    stats = pr.probe_bar_stats(probes, bars)
    close = {r.code: r for r in pr.asof_close_prices(stats).collect()}
    assert set(close) == {"A", "B"}
    a = close["A"]
    assert (a.entry_close_raw, a.exit_close_adj, a.month_close_adj) == (100.0, 130.0, 80.0)
    assert close["B"].entry_close_raw is None
    feats = {r.code: r for r in pr.price_features(stats).collect()}
    assert set(feats) == {"A"}
    f = feats["A"]
    assert f.price == 104.0  # the first adjusted open after the date
    assert f.price_range == pytest.approx(0.8)
    assert f.momentum_1m == pytest.approx(0.3)
    assert f.actual_return == pytest.approx(0.25)


def test_entry_falls_back_to_the_raw_close(spark):
    bars = _bars(spark, [("A", D(2023, 6, 30), 9.0, 11.0, 9.0, 10.0, 9.0, 10.0),
                         ("A", D(2023, 7, 3), 0.0, 11.0, 9.0, 10.0, 0.0, 10.0)])
    probes = spark.createDataFrame([(D(2023, 6, 30), D(2024, 6, 30), "A")], "as_of date, exit_date date, code string")
    r = pr.next_open_prices(pr.probe_bar_stats(probes, bars)).collect()[0]
    assert r.entry_price == 10.0


def test_bars_join_raw_and_adjusted_series(spark):
    t = dt.datetime
    rows = [
        ("A.T", "adjusted", t(2024, 1, 1), [D(2024, 1, 4), D(2024, 1, 5)], [1.0, 2.0], [1.0, 2.0], [1.0, 2.0],
         [1.5, 2.5], [10, 20]),
        ("A.T", "raw", t(2024, 1, 1), [D(2024, 1, 4)], [10.0], [11.0], [9.0], [None], [10]),
        ("A.T", "raw", t(2023, 1, 1), [D(2024, 1, 5)], [99.0], [99.0], [99.0], [99.0], [1]),  # older response
        ("B.T", "adjusted", t(2024, 1, 1), [D(2024, 1, 4)], [3.0], [3.5], [2.5], [3.2], [5]),
        ("C.T", "raw", t(2024, 1, 1), [D(2024, 1, 4)], [3.0], [3.5], [2.5], [3.2], [5]),
    ]
    df = spark.createDataFrame(rows, "symbol string, series string, fetched_at timestamp_ntz, "
                                     "trade_dates array<date>, open array<double>, high array<double>, "
                                     "low array<double>, close array<double>, volume array<bigint>")
    got = {(r.code, r.date): r for r in src.ingest_price_bars(df).collect()}
    assert set(got) == {("A", D(2024, 1, 4)), ("A", D(2024, 1, 5)), ("B", D(2024, 1, 4))}
    a4, a5 = got[("A", D(2024, 1, 4))], got[("A", D(2024, 1, 5))]
    assert (a4.open, a4.close, a4.adj_close) == (10.0, None, 1.5)
    assert (a5.open, a5.close, a5.adj_open) == (None, None, 2.0)
    b = got[("B", D(2024, 1, 4))]
    assert (b.open, b.high, b.close) == (3.0, 3.5, 3.2)  # no raw series: the adjusted one stands in


def test_day_cutoffs_ignore_the_session_time_zone(spark):
    t = dt.datetime
    rows = [("A.T", t(2025, 9, 30, 23, 59), 10.0, 1e9, 1e6, 12.0, 8.0, "JPY"),
            ("A.T", t(2025, 10, 1, 0, 0), 99.0, 1e9, 1e6, 12.0, 8.0, "JPY")]
    quotes = spark.createDataFrame(rows, "symbol string, fetched_at timestamp_ntz, last_price double, "
                                         "market_cap double, shares_outstanding double, year_high double, "
                                         "year_low double, currency string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = set()
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got.add(src.latest_quotes(quotes, D(2025, 9, 30)).collect()[0].last_price)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {10.0}
