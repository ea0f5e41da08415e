"""Price features, the factor screen and yearly returns equal a plain-Python brute force."""

from __future__ import annotations

import math
import os

import pytest

import brute_force_model as bm
from kessan import jobs


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_price_features(spark, folder):
    bars = [r.asDict() for r in jobs.ingest_price_bars(spark, folder).collect()]
    fund = jobs.extract_fundamentals(spark, folder).select("as_of", "code").collect()
    got = {(r.as_of, r.code): r for r in jobs.price_features(spark, folder).collect()}
    want = {}
    for as_of, exit_date in jobs.PERIODS:
        codes = {r.code for r in fund if r.as_of == as_of}
        for code, feats in bm.price_features(bars, as_of, exit_date, codes).items():
            want[(as_of, code)] = feats
    assert sorted(got) == sorted(want)
    for key, w in want.items():
        for col, v in w.items():
            assert _close(got[key][col], v), (key, col, got[key][col], v)


def test_factor_screen_funnel_and_returns(spark, folder):
    dataset = [r.asDict() for r in jobs.assemble_dataset(spark, folder).collect()]
    groups = {r.sector_key: r.sector17 for r in spark.read.parquet(f"{folder}/sector_groups.parquet").collect()}
    want, funnel = bm.factor_screen(dataset, groups)
    got = {(r.as_of, r.code): r for r in jobs.period_screen(spark, folder).collect()}
    assert sorted(got) == sorted((r["as_of"], r["code"]) for r in want)
    for r in want:
        g = got[(r["as_of"], r["code"])]
        for col in ("rank", "sector17", "price", "market_cap_b", "tev_b", "fcf_yield", "pbr", "roa", "sloan_ratio",
                    "total_score", "actual_return"):
            assert _close(g[col], r[col]), (r["as_of"], r["code"], col, g[col], r[col])
    got_funnel = {r.as_of: (r.n_scored, r.n_passed) for r in jobs.screen_funnel(spark, folder).collect()}
    assert got_funnel == funnel
    yearly = bm.yearly_returns(want, jobs.PERIODS)
    got_yearly = {(r.as_of, r.top_n): r.mean_return for r in jobs.annual_rebalance_returns(spark, folder).collect()}
    assert sorted(got_yearly) == sorted(yearly)
    for k, v in yearly.items():
        assert _close(got_yearly[k], v), k
