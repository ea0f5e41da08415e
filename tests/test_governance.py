"""Changes between consecutive annual reports, and the turnover of the screen's picks."""

from __future__ import annotations

import datetime as dt

from kessan.operators import governance as gv
from kessan.operators import portfolio as pf

D = dt.date
T = dt.datetime


def test_auditor_changes(spark):
    rows = [("1000", "a1", D(2021, 3, 31), T(2021, 6, 25), "有限責任 あずさ監査法人", "BIG4"),
            ("1000", "a2", D(2022, 3, 31), T(2022, 6, 25), "太陽有限責任監査法人", "OTHER"),
            ("1000", "a3", D(2023, 3, 31), T(2023, 6, 25), "不明", "OTHER"),
            ("1000", "a4", D(2024, 3, 31), T(2024, 6, 25), "太陽有限責任監査法人", "OTHER"),
            ("2000", "b1", D(2022, 12, 31), T(2023, 3, 25), "三優監査法人", "OTHER"),
            ("2000", "b2", D(2023, 12, 31), T(2024, 3, 25), "三優監査法人", "OTHER")]
    df = spark.createDataFrame(rows, "code string, doc_id string, period_end date, submit_ts timestamp_ntz, "
                                     "auditor string, category string")
    got = [(r.doc_id, r.previous_doc_id, r.previous_category, r.category) for r in gv.auditor_changes(df).collect()]
    assert got == [("a2", "a1", "BIG4", "OTHER")]


def test_risk_verdict_changes(spark):
    cols = ["code", "doc_id", "period_end", "submit_ts", *gv.CHECK_COLUMNS]
    rows = [("1000", "a1", D(2022, 3, 31), None, "OK", "OK", "OK", "OK", "OK", "SAFE"),
            ("1000", "a2", D(2023, 3, 31), None, "LOSS", "OK", "OK", "OK", "OK", "SAFE"),
            ("1000", "a3", D(2024, 3, 31), None, "LOSS", "OK", "OK", "OK", "OK", None)]
    schema = ", ".join(f"{c} {'date' if c == 'period_end' else 'timestamp_ntz' if c == 'submit_ts' else 'string'}"
                       for c in cols)
    got = {(r.doc_id, r.check, r.previous_verdict, r.verdict)
           for r in gv.risk_verdict_changes(spark.createDataFrame(rows, schema)).collect()}
    assert got == {("a2", "big_bath", "OK", "LOSS"), ("a3", "altman", "SAFE", None)}


def test_screen_turnover(spark):
    picks = [(D(2016, 6, 30), 1, "A"), (D(2016, 6, 30), 2, "B"),
             (D(2017, 6, 30), 1, "B"), (D(2017, 6, 30), 2, "C"), (D(2017, 6, 30), 3, "D")]
    df = spark.createDataFrame(picks, "as_of date, rank int, code string")
    periods = spark.createDataFrame([(D(y, 6, 30),) for y in (2016, 2017, 2018)], "as_of date")
    got = {(r.as_of, r.top_n): (r.n_held, r.n_previous, r.n_replaced, r.turnover)
           for r in pf.screen_turnover(periods, df, sizes=(2, 10)).collect()}
    assert got[(D(2016, 6, 30), 2)] == (2, 0, None, None)
    assert got[(D(2017, 6, 30), 2)] == (2, 2, 1, 0.5)
    assert got[(D(2017, 6, 30), 10)] == (3, 2, 1, 0.5)
    assert got[(D(2018, 6, 30), 10)] == (0, 3, 3, 1.0)  # nothing passed the screen: every pick was replaced


def test_auditor_tenure(spark):
    rows = [("1000", "a1", D(2020, 3, 31), None, "X監査法人", "OTHER"),
            ("1000", "a2", D(2021, 3, 31), None, "X監査法人", "OTHER"),
            ("1000", "a3", D(2022, 3, 31), None, "Y監査法人", "OTHER"),
            ("1000", "a4", D(2023, 3, 31), None, "Y監査法人", "OTHER"),
            ("1000", "a5", D(2024, 3, 31), None, "不明", "OTHER"),
            ("1000", "a6", D(2025, 3, 31), None, "Y監査法人", "OTHER"),
            ("2000", "b1", D(2024, 12, 31), None, "Z監査法人", "OTHER")]
    df = spark.createDataFrame(rows, "code string, doc_id string, period_end date, submit_ts timestamp_ntz, "
                                     "auditor string, category string")
    got = {r.doc_id: r.tenure for r in gv.auditor_tenure(df).collect()}
    assert got == {"a1": 1, "a2": 2, "a3": 1, "a4": 2, "a5": 1, "a6": 1, "b1": 1}
