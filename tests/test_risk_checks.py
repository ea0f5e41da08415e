"""Risk checks on two-period statements: boundaries and worked cases."""

from __future__ import annotations

import math

import pytest

from kessan.operators import facts as fx
from kessan.operators import risk


def _statements(spark, rows):
    full = []
    for r in rows:
        base = {c: 0.0 for c in fx.STATEMENT_COLUMNS}
        base.update({k: float(v) if isinstance(v, int) else v for k, v in r.items()})
        full.append(base)
    schema = "doc_id string, code string, " + ", ".join(f"{c} double" for c in fx.STATEMENT_COLUMNS)
    cols = ["doc_id", "code", *fx.STATEMENT_COLUMNS]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in full], schema)


def test_big_bath_boundaries(spark):
    st = _statements(spark, [dict(doc_id=d, code="1", net_income_cur=ni, total_assets_cur=ta) for d, ni, ta in
                             [("a", -11, 100), ("b", -10, 100), ("c", -5, 100), ("d", -6, 100), ("e", 1, 0)]])
    got = {r.doc_id: r.verdict for r in risk.big_bath_check(st).collect()}
    assert got == {"a": "BIG_BATH", "b": "LOSS", "c": "OK", "d": "LOSS", "e": "NO_DATA"}


def test_related_party_grades(spark):
    st = _statements(spark, [dict(doc_id=d, code="1", sales_cur=s) for d, s in
                             [("a", 100), ("b", 100), ("c", 100), ("d", 0)]])
    mentions = spark.createDataFrame([("a", 5), ("b", 6), ("c", 20), ("d", 21)], "doc_id string, rp_mentions bigint")
    amounts = spark.createDataFrame([("a", 11.0), ("b", 10.0), ("c", 0.0), ("d", 5.0)],
                                    "doc_id string, rp_amount double")
    got = {r.doc_id: (r.mention_verdict, r.large, r.amount_ratio) for r in
           risk.related_party_check(st, mentions, amounts).collect()}
    assert got == {"a": ("OK", True, 0.11), "b": ("CAUTION", False, 0.1), "c": ("CAUTION", False, 0.0),
                   "d": ("ABNORMAL", False, 0.0)}


def test_late_filing(spark):
    import datetime as dt
    st = _statements(spark, [dict(doc_id=d, code="1") for d in "abc"])
    filings = spark.createDataFrame([("a", dt.datetime(2024, 7, 9, 15)), ("b", dt.datetime(2024, 7, 10, 9)),
                                     ("c", None)], "doc_id string, submit_ts timestamp_ntz")
    meta = spark.createDataFrame([(d, dt.date(2024, 3, 31)) for d in "abc"], "doc_id string, period_end date")
    got = {r.doc_id: (r.days, r.verdict) for r in risk.late_filing_check(st, filings, meta).collect()}
    assert got == {"a": (100, "OK"), "b": (101, "LATE"), "c": (None, "NO_DATA")}


def test_dechow(spark):
    st = _statements(spark, [
        dict(doc_id="a", code="1", total_assets_cur=1000, total_assets_prev=1000, current_assets_cur=500,
             current_liabilities_cur=300, current_assets_prev=400, current_liabilities_prev=300,
             receivables_cur=150, receivables_prev=100, inventory_cur=80, inventory_prev=100),
        dict(doc_id="b", code="1"),
        dict(doc_id="c", code="1", total_assets_cur=1, receivables_cur=1000)])
    got = {r.doc_id: r for r in risk.dechow_probability(st).collect()}
    a = got["a"]
    logit = -7.893 + (0.79 * 100 + 2.518 * 50 + 1.191 * -20) / 1000
    assert a.logit == pytest.approx(logit) and a.probability == pytest.approx(1 / (1 + math.exp(-logit)))
    assert a.verdict == "OK"
    assert got["b"].verdict == "NO_DATA" and got["b"].probability is None
    assert got["c"].verdict == "HIGH"


def test_sloan_by_sector(spark):
    st = _statements(spark, [dict(doc_id=d, code=c, net_income_cur=12, total_assets_cur=100) for d, c in
                             [("a", "1"), ("b", "2"), ("c", "3")]])
    sectors = spark.createDataFrame([("1", "機械"), ("2", "サービス業")], "code string, sector string")
    got = {r.doc_id: r.verdict for r in risk.sloan_ratio_check(st, sectors).collect()}
    assert got == {"a": "CAUTION", "b": "OK", "c": "CAUTION"}


def test_turnover_worked_case(spark):
    st = _statements(spark, [dict(doc_id="a", code="1", sales_cur=1200, sales_prev=1000, receivables_cur=300,
                                  receivables_prev=100, inventory_cur=150, inventory_prev=100, payables_cur=100),
                             dict(doc_id="z", code="1")])
    got = {r.item: r for r in risk.turnover_months(st).collect()}
    assert set(got) == {"receivables", "inventory", "payables"}
    assert got["receivables"].months_cur == 3.0 and got["receivables"].change == pytest.approx(1.8)
    assert got["receivables"].flag == "SLOW_COLLECTION"
    assert got["inventory"].months_cur == 1.5 and got["inventory"].change == pytest.approx(0.3)
    assert got["inventory"].flag is None
    assert got["payables"].months_cur == 1.0 and got["payables"].change is None


def test_altman(spark):
    st = _statements(spark, [
        dict(doc_id="m", code="1", total_assets_cur=1000, current_assets_cur=600, current_liabilities_cur=300,
             retained_earnings_cur=200, op_income_cur=100, net_assets_cur=500, sales_cur=1000),
        dict(doc_id="n", code="2", total_assets_cur=1000, current_assets_cur=600, current_liabilities_cur=300,
             retained_earnings_cur=200, op_income_cur=100, net_assets_cur=500, sales_cur=1000),
        dict(doc_id="f", code="3", total_assets_cur=1000), dict(doc_id="z", code="2")])
    sectors = spark.createDataFrame([("1", "機械"), ("2", "小売業"), ("3", "銀行業")], "code string, sector string")
    fin = spark.createDataFrame([("1", False), ("2", False), ("3", True)], "code string, is_financial boolean")
    got = {r.doc_id: r for r in risk.altman_z_score(st, sectors, fin).collect()}
    x1, x2, x3, x4 = 0.3, 0.2, 0.1, 1.0
    assert got["m"].z == pytest.approx(1.2 * x1 + 1.4 * x2 + 3.3 * x3 + 0.6 * x4 + 1.0)
    assert got["m"].verdict == "GREY"
    assert got["n"].z == pytest.approx(6.56 * x1 + 3.26 * x2 + 6.72 * x3 + 1.05 * x4)
    assert got["n"].verdict == "SAFE"
    assert (got["f"].z, got["f"].verdict) == (None, "NOT_APPLICABLE")
    assert got["z"].verdict == "NO_DATA"
