"""The XBRL-derived jobs equal a plain-Python brute force on the test tables."""

from __future__ import annotations

import math
import os

import pytest

import brute_force as bf
from kessan import jobs
from kessan.operators.facts import STATEMENT_COLUMNS
from kessan.operators.fundamentals import FUNDAMENTAL_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def parsed(folder):
    return bf.parse_all(folder)


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_facts_and_contexts(spark, folder, parsed):
    want_f = {(m.doc_id, m.file_ord, f["fact_ord"]): (f["tag"], f["context_ref"], f["text"], f["scale"], f["sign"],
                                                      f["is_nil"])
              for ms in parsed.values() for m in ms for f in m.facts}
    got_f = {(r.doc_id, r.file_ord, r.fact_ord): (r.tag, r.context_ref, r.text, r.scale, r.sign, r.is_nil)
             for r in jobs.shred_xbrl_facts(spark, folder).collect()}
    assert got_f == want_f
    want_c = {(m.doc_id, m.file_ord, cid): tuple(c.values()) for ms in parsed.values() for m in ms
              for cid, c in m.contexts.items()}
    got_c = {(r.doc_id, r.file_ord, r.context_id): (r.period_type, r.start_date, r.end_date, r.first_member)
             for r in jobs.shred_xbrl_contexts(spark, folder).collect()}
    assert got_c == want_c


def test_metadata_and_statements(spark, folder, parsed):
    latest = {r.doc_id: r.code for r in jobs.latest_annual_filing(spark, folder).collect()}
    concepts = bf.concept_map(folder)
    meta = {r.doc_id: r for r in jobs.filing_metadata(spark, folder).collect()}
    statements = {r.doc_id: r for r in jobs.pivot_statements(spark, folder).collect()}
    with_members = [d for d in latest if parsed.get(d)]
    assert sorted(statements) == sorted(with_members)
    names = [c for c in STATEMENT_COLUMNS if c.endswith("_cur")]
    concept_of = dict(zip(names, ["Sales", "OpIncome", "NetIncome", "TotalAssets", "NetAssets", "OpCashFlow",
                                  "CurrentAssets", "CurrentLiabilities", "RetainedEarnings", "CashAndEquivalents",
                                  "PPE", "Receivables", "Inventory", "Payables"]))
    for doc in with_members:
        want = bf.metadata(parsed[doc])
        got = meta[doc]
        assert (got.period_end_text, got.period_end, got.standard, got.is_consolidated) == (
            want["period_end_text"], want["period_end"], want["standard"], want["is_consolidated"]), doc
        values = bf.statement(parsed[doc], want["period_end"], concepts)
        row = statements[doc]
        for col, concept in concept_of.items():
            for suffix, period in (("_cur", "Current"), ("_prev", "Previous")):
                name = col[: -len("_cur")] + suffix
                assert _close(row[name], values.get((concept, period), 0.0)), (doc, name)


def test_fundamentals(spark, folder, parsed):
    concepts = bf.concept_map(folder)
    chosen = jobs.filing_as_of(spark, folder).collect()
    got = {(r.as_of, r.code): r for r in jobs.extract_fundamentals(spark, folder).collect()}
    want = {}
    for c in chosen:
        ms = parsed.get(c.doc_id) or []
        first = next((m for m in ms if m.file_ord == 1), None)
        if first is None or not first.valid_utf8 or not first.well_formed:
            continue
        want[(c.as_of, c.code)] = bf.fundamentals(first, c.as_of, concepts)
    assert sorted(got) == sorted(want)
    for key, w in want.items():
        g = got[key]
        if w is None:
            assert all(g[c] is None for c in FUNDAMENTAL_COLUMNS), key
            continue
        assert g.period_end == w["period_end"], key
        for col in FUNDAMENTAL_COLUMNS:
            assert _close(g[col], w[col]), (key, col, g[col], w[col])
