"""Restatements, unusual ratios, text changes and the backtest of checks equal plain-Python versions."""

from __future__ import annotations

import datetime as dt
import html
import math
import os
import re
import statistics
from collections import Counter, defaultdict

import pytest

import brute_force as bf
from kessan import jobs
from kessan.operators import disclosures, factors, portfolio
from kessan.operators.facts import STATEMENT_COLUMNS
from kessan.operators.history import BACKTESTED, restatements

CONCEPTS = ["Sales", "OpIncome", "NetIncome", "TotalAssets", "NetAssets", "OpCashFlow", "CurrentAssets", "CurrentLiabilities",
            "RetainedEarnings", "CashAndEquivalents", "PPE", "Receivables", "Inventory", "Payables"]
ITEMS = dict(zip([c[:-4] for c in STATEMENT_COLUMNS if c.endswith("_cur")], CONCEPTS))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def parsed(folder):
    return bf.parse_all(folder)


@pytest.fixture(scope="module")
def reports(spark, folder, parsed):
    return [r for r in jobs.ingest_filing_index(spark, folder).collect() if r.doc_type in ("120", "130") and parsed.get(r.doc_id)]


@pytest.fixture(scope="module")
def figures(folder, parsed, reports):
    concepts = bf.concept_map(folder)
    return {r.doc_id: bf.statement(parsed[r.doc_id], bf.metadata(parsed[r.doc_id])["period_end"], concepts) for r in reports}


def chosen(reports):
    """The last submitted annual report of each company and fiscal year, by company in order."""
    best = {}
    for r in reports:
        if r.doc_type == "120" and r.period_end:
            key, rank = (r.code, r.period_end), (r.submit_ts or dt.datetime.min, [-ord(c) for c in r.doc_id])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, r)
    chains = defaultdict(list)
    for (code, _), (_, r) in sorted(best.items()):
        chains[code].append(r)
    return chains


def test_restatements(spark, folder, reports, figures):
    want = {}
    versions = [r for r in reports if r.period_end and r.submit_ts]
    for r in versions:
        before = [v for v in versions if (v.code, v.period_end) == (r.code, r.period_end) and v.submit_ts < r.submit_ts]
        if r.doc_type == "130" and before:
            last = max(v.submit_ts for v in before)
            old = min(v.doc_id for v in before if v.submit_ts == last)
            for item, concept in ITEMS.items():
                for period in ("Current", "Previous"):
                    a, b = figures[old].get((concept, period), 0.0), figures[r.doc_id].get((concept, period), 0.0)
                    if a and b and a != b:
                        want[r.doc_id, item, period] = (old, r.code, r.period_end, a, b, (b - a) / abs(a))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.restatements(spark, folder).collect()}
    assert got == want


def test_the_version_before_is_the_last_one_submitted(spark):
    day = dt.date(2020, 3, 31)
    at = lambda d: dt.datetime(2020, 6, d)
    reports = spark.createDataFrame(
        [("a", "1000", "120", at(1), day), ("c", "1000", "130", at(5), day), ("b", "1000", "130", at(5), day), ("d", "1000", "130", at(9), day),
         ("e", "1000", "130", at(1), day), ("f", "1000", "130", None, day), ("g", "1000", "130", at(9), None), ("h", "2000", "130", at(9), day)],
        "doc_id string, code string, doc_type string, submit_ts timestamp_ntz, period_end date")
    statements = spark.createDataFrame([(k, float(v), 5.0 * (k != "d")) for v, k in enumerate("abcdefgh", start=1)],
                                       "doc_id string, sales_cur double, sales_prev double")
    got = {(r.doc_id, r.original_doc_id, r.period, r.original, r.corrected) for r in
           restatements(reports, statements, ["sales_cur", "sales_prev"]).collect()}
    assert got == {("b", "a", "Current", 1.0, 2.0), ("c", "a", "Current", 1.0, 3.0), ("d", "b", "Current", 2.0, 4.0)}


def test_statement_anomalies(spark, folder, reports, figures):
    want = {}
    for code, chain in chosen(reports).items():
        values = defaultdict(list)
        for r in chain:
            v = lambda concept: figures[r.doc_id].get((concept, "Current"), 0.0)
            assets, sales = v("TotalAssets"), v("Sales")
            now = {"accruals": (v("NetIncome") - v("OpCashFlow")) / assets if assets else None,
                   "profit": v("NetIncome") / assets if assets else None,
                   **{item: 12 * v(item.title()) / sales if sales and v(item.title()) > 0 else None
                      for item in ("receivables", "inventory", "payables")}}
            for measure, value in now.items():
                known = [x for x in values[measure][-10:] if x is not None]
                if value is not None and len(known) >= 5:
                    sd = statistics.stdev(known) if len(set(known)) > 1 else 0.0
                    mean = statistics.mean(known)
                    want[r.doc_id, measure] = (code, r.period_end, value, len(known), mean, sd, (value - mean) / sd if sd else None)
                values[measure].append(value)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.statement_anomalies(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        for a, b in zip(got[key], row):
            assert a == b or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-12), key


def pieces(text):
    text = re.sub(r"\s+", "", html.unescape(re.sub(r"<[^>]*>", "", text or "")))
    return {text[k:k + 5] for k in range(len(text) - 4)}


def test_disclosure_text_changes(spark, folder, parsed, reports):
    sections = {}
    for r in reports:
        found = sections[r.doc_id] = defaultdict(set)
        for f in (f for m in parsed[r.doc_id] for f in m.facts if (f["tag"] or "").endswith("TextBlock")):
            found[f["tag"]] |= pieces(f["text"])
    want = {}
    with_facts = [r for r in reports if any(m.facts for m in parsed[r.doc_id])]
    for code, chain in chosen(with_facts).items():
        for old, new in zip(chain, chain[1:]):
            a, b = sections[old.doc_id], sections[new.doc_id]
            for tag in a.keys() | b.keys():
                x, y = a.get(tag, set()), b.get(tag, set())
                want[new.doc_id, tag] = (code, old.doc_id, len(x & y) / len(x | y) if x | y else None)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.disclosure_text_changes(spark, folder).collect()}
    assert got == want


def test_pieces_of_odd_texts(spark):
    day = dt.date(2020, 3, 31)
    reports = spark.createDataFrame([("a", "1", day, None), ("b", "1", day.replace(year=2021), None)],
                                    "doc_id string, code string, period_end date, submit_ts timestamp_ntz")
    texts = {"Emoji": ("ab🙂🙃cd🙂", "<p>ab🙂　🙃cd</p>"), "Short": ("abcd", "x"), "New": (None, "a &amp;lt; bcd"), "Gone": ("abcdef", None),
             "Cut": ("a < b < c > def", "a def"), "Long": ("xyz" * 40000, "xyz" * 3)}
    facts = spark.createDataFrame([(doc, f"{tag}TextBlock", t) for tag, pair in texts.items() for doc, t in zip("ab", pair)
                                   if t is not None or tag == "New"], "doc_id string, tag string, text string")
    got = {r.tag[:-9]: r.similarity for r in disclosures.disclosure_text_changes(reports, facts).collect()}
    want = {tag: len(pieces(a) & pieces(b)) / len(pieces(a) | pieces(b)) if pieces(a) | pieces(b) else None for tag, (a, b) in texts.items()}
    assert got == want and got["Emoji"] == 2 / 3 and got["Short"] is None and got["Long"] == 1.0


def test_risk_check_backtest(spark, folder, reports):
    changed = {(r.code, r.period_end) for r in jobs.restatements(spark, folder).collect()}
    history = {r.doc_id: r for r in jobs.risk_report_history(spark, folder).collect()}
    annual = [r for r in reports if r.doc_type == "120"]
    total = sum((r.code, r.period_end) in changed for r in annual)
    got = {(r.check_name, r.verdict): r for r in jobs.risk_check_backtest(spark, folder).collect()}
    for check in BACKTESTED:
        rows = [r for (name, _), r in got.items() if name == check]
        assert sum(r.n_reports for r in rows) == len(annual) and sum(r.n_restated for r in rows) == total
        listed = Counter(str(getattr(r, check)).lower() if isinstance(getattr(r, check), bool) else getattr(r, check) for r in history.values())
        assert all(got[check, verdict].n_reports >= n for verdict, n in listed.items())
    for r in got.values():
        assert r.restated_share == r.n_restated / r.n_reports
        assert r.lift is None if not total else math.isclose(r.lift, r.restated_share / (total / len(annual)), abs_tol=1e-12)


def test_screen_rule_effects(spark):
    fine = dict(market_cap_b=50.0, fcf_yield=0.1, pbr=1.0, fcf=1.0, asset_growth=0.1, is_efficient=True, fraud_flag=0)
    faults = [{}, {"pbr": None}, {"fcf": -1.0}, {"fraud_flag": 1}, {"market_cap_b": 1.0, "fcf": 0.0}, {"asset_growth": -1.0}, {}]
    rule_of = [None, "pbr", "fcf", "accruals", "two", "asset_growth", None]
    days = [(dt.date(y, 6, 30), dt.date(y + 1, 6, 30)) for y in (2020, 2021)]
    rows = [{**fine, **f, "as_of": day, "exit_date": end, "code": f"{k:04}", "total_score": float(k // 2), "actual_return": (k - 3) / 10}
            for day, end in days for k, f in enumerate(faults)]
    schema = ("as_of date, exit_date date, code string, total_score double, actual_return double, market_cap_b double, fcf_yield double, "
              "pbr double, fcf double, asset_growth double, is_efficient boolean, fraud_flag int")
    scored = spark.createDataFrame(rows, schema)
    periods = spark.createDataFrame(days, "as_of date, exit_date date")
    rules = ["none", *factors.screen_rules()]
    got = {(r.dropped_rule, r.top_n): r for r in portfolio.screen_rule_effects(periods, factors.with_dropped_rule(scored), rules, (1, 3)).collect()}
    assert set(got) == {(rule, n) for rule in rules for n in (1, 3)}
    for (rule, n), r in got.items():
        passing = sorted((-(k // 2), k) for k, name in enumerate(rule_of) if name in (None, rule))
        best = [(k - 3) / 10 for _, k in passing[:n]]
        assert r.n_passed == 2 * len(passing) and r.cagr == pytest.approx(sum(best) / len(best))


def test_rule_effects_without_dropping_equal_the_performance(spark, folder):
    effects = jobs.screen_rule_effects(spark, folder).collect()
    assert len(effects) == 32
    plain = {r.top_n: (r.cagr, r.sharpe, r.max_drawdown, r.win_rate) for r in jobs.performance_stats(spark, folder).collect()}
    assert {r.top_n: (r.cagr, r.sharpe, r.max_drawdown, r.win_rate) for r in effects if r.dropped_rule == "none"} == plain


def test_filing_delay_trend(spark, folder):
    rows = [r for r in jobs.ingest_filing_index(spark, folder).collect() if r.doc_type == "120"]
    days = lambda r: (r.submit_ts.date() - r.period_end).days if r.submit_ts and r.period_end else None
    want = {}
    for r in rows:
        before = [b for b in rows if r.period_end and b.code == r.code and b.period_end and b.period_end < r.period_end]
        old = min((b for b in before if b.period_end == max(x.period_end for x in before)),
                  key=lambda b: (b.submit_ts is None, b.submit_ts or dt.datetime.max, b.doc_id), default=None)
        known = old and days(old)
        want[r.doc_id] = (r.code, r.period_end, r.submit_ts and r.submit_ts.date(), days(r), old and old.doc_id, known,
                          days(r) - known if None not in (days(r), known) else None)
    assert {r.doc_id: tuple(r)[1:] for r in jobs.filing_delay_trend(spark, folder).collect()} == want


def test_survivorship_gap(spark, folder):
    from brute_force_model import price_features
    bars = [r.asDict() for r in jobs.ingest_price_bars(spark, folder).collect()]
    listed = {r.code for r in jobs.ingest_listings(spark, folder).collect()}
    got = {r.as_of: r for r in jobs.survivorship_gap(spark, folder).collect()}
    assert len(got) == 9
    for as_of, exit_date in jobs.PERIODS:
        codes = {b["code"] for b in bars if as_of < b["date"] <= exit_date}
        returns = {code: f["actual_return"] for code, f in price_features(bars, as_of, exit_date, codes).items()}
        kept = [r for code, r in returns.items() if code in listed]
        row, mean = got[as_of], lambda x: sum(x) / len(x) if x else None
        assert (row.n_all, row.n_survivors) == (len(returns), len(kept))
        gap = None if not kept else 0.0 if len(kept) == len(returns) else mean(kept) - mean(list(returns.values()))
        for a, b in ((row.return_all, mean(list(returns.values()))), (row.return_survivors, mean(kept)), (row.gap, gap)):
            assert a == b or math.isclose(a, b, abs_tol=1e-12)


def test_score_parts_and_vetted_picks(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    ranked = {(r.as_of, r.code): r for r in jobs.factor_screen(spark, folder).collect()}
    parts = jobs.score_attribution(spark, folder).collect()
    assert {(r.as_of, r.code) for r in parts} == set(ranked) and parts
    for r in parts:
        assert r["rank"] == ranked[r.as_of, r.code]["rank"] and sum(r[3:9]) == pytest.approx(r.total_score)
    picks = {r.code: r for r in jobs.live_screen(spark, folder).collect()}
    vetted = {r.code: r for r in jobs.vetted_picks(spark, folder).collect()}
    history = {r.doc_id: r for r in jobs.risk_report_history(spark, folder).collect()}
    listed = {r.doc_id: r.list_date for r in jobs.ingest_filing_index(spark, folder).collect()}
    assert set(vetted) == set(picks) and vetted
    for code, r in vetted.items():
        assert (r["rank"], r.total_score) == (picks[code]["rank"], picks[code].total_score)
        if r.doc_id:
            assert listed[r.doc_id] <= jobs.LIVE_AS_OF
            assert all(r[c] == history[r.doc_id][c] for c in ("auditor_category", *BACKTESTED))
