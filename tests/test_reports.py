"""Report tables against hand-worked values."""

import datetime as dt

from kessan.operators import auditor
from kessan.operators import reports as rp

DAY = dt.date(2020, 6, 30)


def test_marked_picks(spark):
    rows = [(DAY, f"C{i}", 0.1, 0.2, float(10 - i), i) for i in range(1, 5)]
    df = spark.createDataFrame(rows, "as_of date, code string, fcf_yield double, roa double, total_score double, rank int")
    got = {r.code: (r.is_top, r.cutoff) for r in rp.mark_top_picks(df, 2).collect()}
    assert got == {"C1": (True, 8.0), "C2": (True, 8.0), "C3": (False, 8.0), "C4": (False, 8.0)}


def test_sector_distribution(spark):
    rows = [(DAY, "A", x) for x in (1.0, 2.0, 3.0, 4.0, 100.0)] + [(DAY, "B", 5.0)]
    got = {r.sector17: r for r in rp.sector_score_distribution(
        spark.createDataFrame(rows, "as_of date, sector17 string, total_score double")).collect()}
    a, b = got["A"], got["B"]
    assert (a.n, a.median, a.q1, a.q3, a.whisker_lo, a.whisker_hi, a.sector_order) == (5, 3.0, 2.0, 4.0, 1.0, 4.0, 2)
    assert (b.n, b.median, b.whisker_lo, b.whisker_hi, b.sector_order) == (1, 5.0, 5.0, 5.0, 1)


def test_histogram_edges(spark):
    rows = [(DAY, -1.7004036172163197)] + [(dt.date(2021, 6, 30), x / 10) for x in range(31)]
    hist = rp.score_histogram(spark.createDataFrame(rows, "as_of date, total_score double")).collect()
    assert [(r.bin, r.n) for r in hist if r.as_of == DAY and r.n] == [(16, 1)]
    later = [r for r in hist if r.as_of != DAY]
    for r in later:
        inside = [x / 10 for x in range(31) if r.bin_lo <= x / 10 < r.bin_hi or r.bin == 30 and x == 30]
        assert r.n == len(inside), r


def test_auditor_names(spark):
    cover = ["有限責任 あずさ監査法人", "PricewaterhouseCoopers京都監査法人", "監査法人の名称：ひびき監査法人", "京都監査法人"]
    texts = {"<p>当社の会計監査人は監査法人トーマツ であり、監査法人の名称：監査法人トーマツ</p>": "監査法人トーマツ",
             "会計監査人の名称　：　有限責任　あずさ監査法人": "有限責任 あずさ監査法人", "当社は有限責任あずさ監査法人と": "有限責任 あずさ監査法人",
             "x" * 60_000 + "、監査法人トーマツの": "監査法人トーマツ", "監査法人の名称": None,
             "当社の会計監査人は、ひびき監査法人であります。": "ひびき監査法人", "<td>監査法人の名称:さくら綜合監査法人（東京）</td>": "さくら綜合監査法人",
             "当監査法人は、大手監査法人から独立した監査法人であり、前任監査法人": None, "当監査法人は京都監査法人": "京都監査法人",
             "なお、PricewaterhouseCoopers京都監査法人は": "PricewaterhouseCoopers京都監査法人", "東西京都監査法人は": None}
    facts = spark.createDataFrame(
        [(str(i), 1, 1, "Note", t) for i, t in enumerate(texts)] + [(str(-1 - i), 1, 1, "AuditFirmDEI", t) for i, t in enumerate(cover)],
        "doc_id string, file_ord int, fact_ord int, tag string, text string")
    got = {int(r.doc_id): r.raw for r in auditor.member_auditors(facts).collect()}
    assert {i: raw for i, raw in got.items() if i >= 0} == {i: raw for i, raw in enumerate(texts.values()) if raw}
    assert [got[-1 - i] for i in range(4)] == [t.rpartition("：")[2] for t in cover]
    assert auditor.member_auditors(facts.where("text = '監査法人の名称'")).collect() == []
    raw = spark.createDataFrame([("a", "A&amp;amp;B&apos;s監査法人")], "doc_id string, raw string")
    assert auditor.clean_auditor_names(raw).first().auditor == "A&amp;B's監査法人"
