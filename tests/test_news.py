"""News feeds: parsing, grading, the first five headlines, verdicts and company matches."""

from __future__ import annotations

import datetime as dt

from kessan import schemas
from kessan.operators import headlines as hl
from kessan.sources import news

T = dt.datetime


def _rss(*items: tuple[str, str]) -> str:
    body = "".join(f"<item><title>{t}</title><link>http://example.test/{i}</link><pubDate>{p}</pubDate>"
                   f"<source>Example</source></item>" for i, (t, p) in enumerate(items))
    return f'<?xml version="1.0"?><rss version="2.0"><channel><title>q</title>{body}</channel></rss>'


# Headlines below are made up for the tests.
FEEDS = [
    ("1000", T(2025, 3, 1), "q", 200, _rss(("A社 CFOが就任直後に交代", "Mon, 03 Mar 2025 09:00:00 GMT"),
                                           ("A社 決算 &amp; 配当", ""))),
    ("1000", T(2025, 6, 1), "q", 200, _rss(*[(f"A社 お知らせ{i}", "") for i in range(5)],
                                           ("A社 CFOが突然辞任", ""))),
    ("2000", T(2025, 6, 1), "q", 500, None),
    ("3000", T(2025, 6, 1), "q", 200, "<rss><channel></channel></rss>"),
    ("4000", T(2025, 6, 1), "q", 200, "<rss><channel><item>"),
    ("5000", T(2026, 1, 2), "q", 200, _rss(("E社 ＣＦＯ退任", ""))),
    ("5000", T(2025, 6, 1), "q", 200, _rss(("E社 CFOが一身上の都合で辞任", ""))),
]


def _items(spark):
    return news.parse_news_feeds(spark.createDataFrame(FEEDS, schemas.NEWS_FEEDS))


def test_parse_positions_status_and_entities(spark):
    rows = _items(spark).collect()
    first = sorted((r for r in rows if r.code == "1000" and r.fetched_at == T(2025, 3, 1)), key=lambda r: r.entry_ord)
    assert [(r.entry_ord, r.title, r.published) for r in first] == [
        (1, "A社 CFOが就任直後に交代", "Mon, 03 Mar 2025 09:00:00 GMT"), (2, "A社 決算 & 配当", "")]
    by_code = {r.code: r for r in rows if r.code in ("2000", "3000", "4000")}
    assert (by_code["2000"].fetch_ok, by_code["2000"].entry_ord) == (False, None)
    assert (by_code["3000"].fetch_ok, by_code["3000"].entry_ord) == (True, None)
    assert by_code["4000"].fetch_ok is False


def test_grades(spark):
    df = spark.createDataFrame([("CFOが就任直後に交代",), ("CFOが一身上の都合で辞任",), ("CFOが退任",)], "title string")
    got = [r.s for r in df.select(hl.headline_status().alias("s")).collect()]
    assert got == ["OUT", "WARN", "INFO"]


def test_verdicts_use_the_latest_fetch_and_five_items(spark):
    got = {r.code: (r.n_items, r.verdict) for r in hl.news_verdict(_items(spark), dt.date(2025, 12, 31)).collect()}
    assert got == {"1000": (5, "OK"), "2000": (0, "FETCH_FAILED"), "3000": (0, "OK"),
                   "4000": (0, "FETCH_FAILED"), "5000": (1, "WARN")}
    first = hl.first_headlines(_items(spark), dt.date(2025, 12, 31)).collect()
    assert sorted(r.entry_ord for r in first if r.code == "1000") == [1, 2, 3, 4, 5]


def test_officer_matches_are_exact_substrings(spark):
    companies = spark.createDataFrame([("1000", "A社"), ("5000", "E社"), ("6000", "A")], "code string, name string")
    got = {(r.code, r.feed_code, r.entry_ord) for r in hl.officer_news_matches(_items(spark), companies).collect()}
    # 'ＣＦＯ' (full width) is not 'CFO'; the short name 'A' also matches titles naming 'A社'
    assert got == {("1000", "1000", 1), ("6000", "1000", 1), ("1000", "1000", 6), ("6000", "1000", 6),
                   ("5000", "5000", 1)}
