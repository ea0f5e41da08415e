"""News verdicts and the risk report equal a plain-Python brute force on the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

import brute_force as bf
from kessan import config, jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _items(body):
    """(title, pubDate) per item in document order; None when the body is not XML."""
    if body is None:
        return None
    try:
        dom = minidom.parseString(body)
    except (ExpatError, ValueError):
        return None
    out = []
    for item in bf._elements(dom):
        if item.localName != "item":
            continue
        kids = [c for c in item.childNodes if c.nodeType == c.ELEMENT_NODE]
        title = next((bf._text(c) for c in kids if c.localName == "title"), None)
        pub = next((bf._text(c) for c in kids if c.localName == "pubDate"), None)
        out.append((title, pub))
    return out


def _status(title):
    if any(w in title for w in config.SHORT_TENURE_WORDS):
        return "OUT"
    if any(w in title for w in config.RISK_WORDS):
        return "WARN"
    return "INFO"


def brute_verdicts(folder, as_of):
    end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    latest = {}
    for r in bf.table(folder, "news_feeds"):
        if r["fetched_at"] < end and (r["code"] not in latest or r["fetched_at"] > latest[r["code"]]["fetched_at"]):
            latest[r["code"]] = r
    out = {}
    for code, r in latest.items():
        items = _items(r["body"]) if r["http_status"] == 200 else None
        if items is None:
            out[code] = (r["fetched_at"], 0, "FETCH_FAILED")
            continue
        first = items[:5]
        statuses = {_status(t) for t, _ in first if t is not None}
        verdict = "OUT" if "OUT" in statuses else "WARN" if "WARN" in statuses else "OK"
        out[code] = (r["fetched_at"], len(first), verdict)
    return out


def test_news_verdicts(spark, folder):
    want = brute_verdicts(folder, dt.date(2025, 12, 31))
    got = {r.code: (r.fetched_at, r.n_items, r.verdict) for r in jobs.news_verdict(spark, folder).collect()}
    assert got == want


def _ratio(a, b):
    return a / b if b != 0 else None


def brute_checks(st, sector, is_fin, mentions, amount, period_end, submit_ts):
    out = {}
    r = _ratio(st["net_income_cur"], st["total_assets_cur"])
    out["big_bath"] = "NO_DATA" if r is None else "BIG_BATH" if r < -0.10 else "LOSS" if r < -0.05 else "OK"
    out["related_party"] = "OK" if mentions <= 5 else "CAUTION" if mentions <= 20 else "ABNORMAL"
    out["related_party_large"] = (amount / st["sales_cur"] if st["sales_cur"] > 0 else 0.0) > 0.10
    days = (submit_ts.date() - period_end).days if period_end and submit_ts else None
    out["late_filing"] = "NO_DATA" if days is None else "LATE" if days > 100 else "OK"
    mean = (st["total_assets_cur"] + st["total_assets_prev"]) / 2
    if mean == 0:
        out["dechow"] = "NO_DATA"
    else:
        d_wc = (st["current_assets_cur"] - st["current_liabilities_cur"]) - (
            st["current_assets_prev"] - st["current_liabilities_prev"])
        logit = -7.893 + (0.79 * d_wc + 2.518 * (st["receivables_cur"] - st["receivables_prev"])
                          + 1.191 * (st["inventory_cur"] - st["inventory_prev"])) / mean
        try:
            p = 1 / (1 + math.exp(-logit))
        except OverflowError:
            p = 0.0
        out["dechow"] = "HIGH" if p > 0.01 else "OK"
    s = _ratio(st["net_income_cur"] - st["op_cash_flow_cur"], st["total_assets_cur"])
    limit = 0.25 if sector in ("情報・通信業", "サービス業") else 0.10
    out["sloan"] = "NO_DATA" if s is None else "CAUTION" if abs(s) > limit else "OK"
    flags = []
    if st["sales_cur"] != 0:
        for item, flag in (("receivables", "SLOW_COLLECTION"), ("inventory", "EXCESS_STOCK"),
                           ("payables", "LATE_PAYMENT")):
            cur, prev = st[f"{item}_cur"], st[f"{item}_prev"]
            m_cur = 12 * cur / st["sales_cur"] if cur > 0 else None
            m_prev = 12 * prev / st["sales_prev"] if m_cur is not None and prev != 0 and st["sales_prev"] != 0 \
                else None
            if m_cur is not None and m_prev is not None and m_cur - m_prev > 1.0:
                flags.append(flag)
    out["turnover_flags"] = ",".join(flags)
    ta = st["total_assets_cur"]
    if is_fin:
        out["altman"] = "NOT_APPLICABLE"
    elif ta == 0:
        out["altman"] = "NO_DATA"
    else:
        x1 = (st["current_assets_cur"] - st["current_liabilities_cur"]) / ta
        x2, x3 = st["retained_earnings_cur"] / ta, st["op_income_cur"] / ta
        x4 = st["net_assets_cur"] / max(1.0, ta - st["net_assets_cur"])
        if sector in config.MANUFACTURING_SECTORS:
            z = 1.2 * x1 + 1.4 * x2 + 3.3 * x3 + 0.6 * x4 + st["sales_cur"] / ta
            out["altman"] = "DISTRESS" if z < 1.23 else "GREY" if z < 2.90 else "SAFE"
        else:
            z = 6.56 * x1 + 3.26 * x2 + 6.72 * x3 + 1.05 * x4
            out["altman"] = "DISTRESS" if z < 1.1 else "SAFE"
    return out


def test_risk_report(spark, folder):
    parsed = bf.parse_all(folder)
    statements = {r.doc_id: r.asDict() for r in jobs.pivot_statements(spark, folder).collect()}
    listings = {r.code: r for r in jobs.ingest_listings(spark, folder).collect()}
    latest = {r.doc_id: r for r in jobs.latest_annual_filing(spark, folder).collect()}
    news = brute_verdicts(folder, dt.date(2025, 12, 31))
    got = {r.code: r for r in jobs.risk_report(spark, folder).collect()}
    assert sorted(got) == sorted(st["code"] for st in statements.values())
    for doc, st in statements.items():
        code = st["code"]
        listed = listings.get(code)
        sector = listed.sector33_ja if listed else "不明"
        is_fin = bool(listed) and (any(w in listed.name for w in config.FINANCIAL_NAME_WORDS)
                                   or listed.sector33_ja in config.FINANCIAL_SECTORS)
        ms = parsed[doc]
        meta = bf.metadata(ms)
        mentions = sum(m.mentions for m in ms)
        amount = sum(abs(bf.number(f["text"])) for m in ms for f in m.facts
                     if "RelatedPartyTransactions" in f["tag"] and "Amount" in f["tag"] and bf.number(f["text"]) is not None)
        want = brute_checks(st, sector, is_fin, mentions, amount, meta["period_end"], latest[doc].submit_ts)
        row = got[code]
        assert row.doc_id == doc and row.sector == sector and row.is_financial == is_fin, code
        assert row.standard == meta["standard"], code
        assert row.news == (news[code][2] if code in news else None), code
        for k, v in want.items():
            assert row[k] == v, (code, k, row[k], v)
