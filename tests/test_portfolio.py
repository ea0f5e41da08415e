"""Top-N returns, trailing compounding and performance statistics."""

from __future__ import annotations

import datetime as dt

import pytest

from kessan.operators import portfolio as pf


def _yearly(spark, returns, top_n=10):
    rows = [(dt.date(2016 + i, 6, 30), dt.date(2017 + i, 6, 30), top_n, float(r)) for i, r in enumerate(returns)]
    return spark.createDataFrame(rows, "as_of date, exit_date date, top_n int, mean_return double")


def test_trailing_worked_case(spark):
    r = pf.trailing_cumulative_returns(_yearly(spark, [0.10, -0.20, 0.25])).collect()[0]
    assert r.cum_3y == pytest.approx(0.10)
    assert r.cum_5y is None and r.cum_9y is None
    assert r.avg_annual == pytest.approx(0.05)


def test_a_total_loss_gives_a_zero_product(spark):
    r = pf.trailing_cumulative_returns(_yearly(spark, [0.5, -1.0, 0.2])).collect()[0]
    assert r.cum_3y == pytest.approx(-1.0)


def test_performance_worked_case(spark):
    r = pf.performance_stats(_yearly(spark, [0.10, -0.20, 0.25])).collect()[0]
    assert r.n_periods == 3
    assert round(r.cagr, 6) == 0.03228
    assert round(r.sharpe, 6) == 0.218218
    assert round(r.max_drawdown, 6) == -0.2
    assert round(r.win_rate, 6) == 0.666667


def test_top_n_means_and_empty_years(spark):
    d = dt.date
    picks = spark.createDataFrame(
        [(d(2016, 6, 30), d(2017, 6, 30), k, 0.01 * k) for k in range(1, 13)],
        "as_of date, exit_date date, rank int, actual_return double")
    ret = {r.top_n: (r.n_held, round(r.mean_return, 6)) for r in pf.top_n_returns(picks).collect()}
    assert ret == {10: (10, 0.055), 15: (12, 0.065), 20: (12, 0.065), 30: (12, 0.065)}
    periods = spark.createDataFrame([(d(2016, 6, 30), d(2017, 6, 30)), (d(2017, 6, 30), d(2018, 6, 30))],
                                    "as_of date, exit_date date")
    yearly = pf.annual_rebalance_returns(periods, pf.top_n_returns(picks)).collect()
    assert len(yearly) == 8
    assert all(r.mean_return == 0.0 for r in yearly if r.as_of == d(2017, 6, 30))


def test_buy_and_hold_years(spark):
    d = dt.date
    rets = spark.createDataFrame([(d(2016, 6, 30), d(2025, 6, 30), 10, 2, 0.5)],
                                 "as_of date, exit_date date, top_n int, n_held bigint, mean_return double")
    r = pf.buy_and_hold_returns(rets).collect()[0]
    assert r.years == 9.0
