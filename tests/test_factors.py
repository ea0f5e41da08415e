"""The factor model: robust z-scores, ratios, screen and ranks, one cross-section per as_of."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kessan.operators import factors as fa

D1, D2 = dt.date(2023, 6, 30), dt.date(2024, 6, 30)


def _z(spark, values, log=False):
    rows = [(D1, f"C{i}", None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "as_of date, code string, x double")
    out = fa.robust_zscores(df, [("z", "x", log, False, False)]).collect()
    return [round(r.z, 4) for r in sorted(out, key=lambda r: int(r.code[1:]))]


def test_robust_z_worked_cases(spark):
    assert _z(spark, [1, 2, 3, 4, 100]) == [-1.349, -0.6745, 0.0, 0.6745, 3.5]
    assert _z(spark, [5, 5, 5, 9]) == [0.0, 0.0, 0.0, 0.0]
    assert _z(spark, [7]) == [0.0]
    # NULL counts as 0, so it is scored, not skipped
    assert _z(spark, [None, 1, 2])[0] == -0.6745


def test_robust_z_groups_by_date(spark):
    rows = [(D1, "A", 1.0), (D1, "B", 2.0), (D1, "C", 3.0), (D2, "A", 10.0), (D2, "B", 20.0), (D2, "C", 30.0)]
    df = spark.createDataFrame(rows, "as_of date, code string, x double")
    spec = [("z", "x", False, False, False)]
    both = {(r.as_of, r.code): r.z for r in fa.robust_zscores(df, spec).collect()}
    one = {(r.as_of, r.code): r.z for r in fa.robust_zscores(df.filter(F.col("as_of") == D2), spec).collect()}
    assert all(both[k] == v for k, v in one.items())


def _dataset(spark, rows):
    cols = ["as_of", "code", "name", "sector", "price_raw", "price", "net_shares", "net_debt", "fcf", "ebitda",
            "assets", "net_assets", "prev_assets", "prev_ebitda", "price_range", "momentum_1m", "asset_growth",
            "op_income", "net_income", "op_cash_flow", "tev_hint"]
    schema = ", ".join(f"{c} {'date' if c == 'as_of' else 'string' if c in ('code', 'name', 'sector') else 'double'}"
                       for c in cols)
    return spark.createDataFrame(rows, schema).drop("tev_hint")


def _company(code, sector, cap_shares, fcf, **kw):
    base = dict(as_of=D1, code=code, name=code, sector=sector, price_raw=1000.0, price=1000.0,
                net_shares=cap_shares, net_debt=0.0, fcf=fcf, ebitda=1e9, assets=1e10, net_assets=5e9,
                prev_assets=9e9, prev_ebitda=9e8, price_range=0.5, momentum_1m=0.0, asset_growth=0.05,
                op_income=8e8, net_income=6e8, op_cash_flow=7e8, tev_hint=0.0)
    base.update(kw)
    return base


def test_ratios_efficiency_sloan(spark):
    rows = [_company("A", "Foods", 1e7, 5e8, net_debt=-2e10),  # cap 1e10; TEV would be negative
            _company("B", "Foods", 1e7, 5e8, net_assets=0.0, prev_assets=0.0, assets=0.0),
            _company("C", "Foods", 0.0, 5e8)]  # no cap: dropped
    p = fa.prepare_cross_section(_dataset(spark, rows),
                                 spark.createDataFrame([("Foods", "Foods")], "sector_key string, sector17 string"))
    got = {r.code: r for r in p.collect()}
    assert sorted(got) == ["A", "B"]
    a, b = got["A"], got["B"]
    assert a.tev == 1e10 and a.market_cap_b == 10.0 and a.fcf_yield == 0.05
    assert a.roa == 0.1 and a.pbr == 2.0
    assert b.roa == 0.0 and b.pbr is None and b.sloan_ratio is None and b.fraud_flag == 0
    assert a.sloan_ratio == pytest.approx((6e8 - 7e8) / 9.5e9)
    # growth 1e9 of assets needs EBITDA growth of at least 1e9 * 0.1 = 1e8: 1e9 - 9e8 = 1e8
    assert a.is_efficient


def test_screen_runs_after_scoring_and_ranks_ties_by_code(spark):
    rows = [_company(c, "Foods", 1e7, 5e8) for c in ("B", "A", "C")]
    rows.append(_company("D", "Foods", 1e7, -1.0))  # fails the screen but counts in the medians
    ds = _dataset(spark, rows)
    groups = spark.createDataFrame([("Foods", "Foods")], "sector_key string, sector17 string")
    ranked = fa.factor_screen(ds, groups).orderBy("rank").collect()
    assert [(r.code, r.rank) for r in ranked] == [("A", 1), ("B", 2), ("C", 3)]
    funnel = fa.screen_funnel(fa.score_cross_sections(ds, groups)).collect()[0]
    assert (funnel.n_scored, funnel.n_passed) == (4, 3)
    assert all(-3.5 <= r.total_score <= 3.5 for r in ranked)
