"""Streams equal their batch results, whatever the batch boundaries and after a restart."""

from __future__ import annotations

import datetime as dt

from kessan import schemas
from kessan.operators import headlines as hl
from kessan.sources import news
from kessan.streaming import news as nstream

D = dt.date
T = dt.datetime


def _index_rows():
    def row(doc, fetched, code="12340", doc_type="120", status="0", submit="2024-06-20 15:00", day=D(2024, 6, 20)):
        return (doc, day, 1, fetched, "E1", code, None, "x", doc_type, None, "2024-03-31", submit, "d", "1", status)
    return [
        [row("A", T(2024, 6, 20, 18)), row("B", T(2024, 6, 20, 18), code="56780")],
        [row("C", T(2025, 6, 25, 18), day=D(2025, 6, 25), submit="2025-06-25 15:00")],
        # a late refetch withdraws C, so A is again the newest; B is refetched with a new time
        [row("C", T(2025, 9, 1, 9), code=None, status="1", day=D(2025, 6, 25)),
         row("B", T(2025, 9, 1, 9), code="56780", submit="2024-06-21 09:00")],
        # one fetch of D, landed in two parts: the first lacks the code, the second the day
        [row("D", T(2025, 9, 2, 9), code=None, day=D(2025, 7, 1), submit="2025-07-01 15:00")],
        [row("D", T(2025, 9, 2, 9), code="56780", day=None, submit=None)],
    ]


def _land(spark, chunks, schema, landing):
    for k, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def test_news_alerts_keep_the_newest_fetch(spark, scratch):
    def rss(title):
        return f"<rss><channel><item><title>{title}</title><pubDate></pubDate></item></channel></rss>"
    # Headlines are made up for the test.
    chunks = [[("1000", T(2025, 6, 1), "q", 200, rss("CFOが就任直後に交代"))],
              [("1000", T(2025, 9, 1), "q", 200, rss("CFOが退任"))],
              [("1000", T(2025, 3, 1), "q", 200, rss("CFOが突然辞任"))]]  # arrives late and out of order
    landing, state, ckpt = (f"{scratch}/{n}" for n in ("landing", "state", "ckpt"))

    def run():
        nstream.start_news_alert_stream(spark, landing, state, ckpt, files_per_batch=1).awaitTermination()

    _land(spark, chunks[:2], schemas.NEWS_FEEDS, landing)
    run()
    _land(spark, chunks[2:], schemas.NEWS_FEEDS, landing)
    run()
    got = [tuple(r) for r in nstream.read_verdict_state(spark, state).collect()]
    everything = spark.createDataFrame([r for c in chunks for r in c], schemas.NEWS_FEEDS)
    want = [tuple(r) for r in hl.news_verdict(news.parse_news_feeds(everything), None).collect()]
    assert got == want == [("1000", T(2025, 9, 1), 1, "OK")]
