"""Raw downloads become the landed tables, each file once. All files are made up for the test."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark import TaskContext

from kessan.sources import archives, downloads, news, prices

AT = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)


def put(folder, path, content, at=AT):
    name = f"{folder}/{path}".format(at.strftime("%Y%m%dT%H%M%S%f"))
    os.makedirs(os.path.dirname(name), exist_ok=True)
    with open(name, "wb") as f:
        f.write(content)


def zipped(*names):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name in names:
            z.writestr(name, "<xbrl/>")
    return out.getvalue()


@pytest.fixture()
def raw(scratch):
    put(scratch, "raw/archives/D1/{}.zip", zipped("XBRL/PublicDoc/a.xbrl", "XBRL/AuditDoc/b.xbrl", "XBRL/PublicDoc/c.xbrl"))
    put(scratch, "raw/archives/D1/{}-2.zip", zipped("x.htm"))
    put(scratch, "raw/archives/D2/{}.zip", b"PK cut off")
    put(scratch, "raw/news/1000/{}.xml", "<rss><item><title>社長　辞任</title></item><item/></rss>".encode())
    put(scratch, "raw/news/2000/{}.xml", b"<rss><item>")
    put(scratch, "raw/prices/1000.T/raw/{}.csv", b"Date,Open,High,Low,Close,Volume\r\n2024-01-04,1.5,2,1,,10\r\n2024-01-05,,,,0.1,\r\n")
    put(scratch, "raw/prices/1000.T/adjusted/{}.csv", b"Date,Open,High,Low,Close,Volume\n")
    return f"{scratch}/raw"


def test_files_are_loaded_once_and_listed(spark, raw, scratch):
    tables = f"{scratch}/tables"
    listed = lambda: sorted(map(tuple, downloads.read_downloads(spark, tables).collect()), key=str)
    downloads.load_downloads(spark, raw, tables, files_per_batch=2)
    first = listed()
    assert first == sorted([
        ("archive", "D1", None, AT, "OK", 2), ("archive", "D1", None, AT, "OK", 0), ("archive", "D2", None, AT, "UNREADABLE", 0),
        ("news", "1000", None, AT, "OK", 2), ("news", "2000", None, AT, "UNREADABLE", 0),
        ("price", "1000.T", "raw", AT, "OK", 2), ("price", "1000.T", "adjusted", AT, "OK", 0)], key=str)
    files = set(downloads.read_loaded(spark, tables, "filing_archives").inputFiles())
    downloads.load_downloads(spark, raw, tables)
    assert listed() == first and set(downloads.read_loaded(spark, tables, "filing_archives").inputFiles()) == files
    put(raw, "archives/D3/{}.zip", zipped("PublicDoc/z.xbrl"), AT + dt.timedelta(days=1))
    downloads.load_downloads(spark, raw, tables)
    assert sorted(set(listed()) - set(first)) == [("archive", "D3", None, AT + dt.timedelta(days=1), "OK", 1)] and len(listed()) == len(first) + 1
    assert set(downloads.read_loaded(spark, tables, "filing_archives").inputFiles()) > files


def test_loaded_tables_feed_the_other_sources(spark, raw, scratch):
    tables = f"{scratch}/tables"
    downloads.load_downloads(spark, raw, tables)
    loaded = lambda name: downloads.read_loaded(spark, tables, name)
    rows = {r.series: r for r in loaded("price_histories").collect()}
    assert tuple(rows["raw"])[3:] == ([dt.date(2024, 1, 4), dt.date(2024, 1, 5)], [1.5, None], [2.0, None], [1.0, None], [None, 0.1], [10, None])
    assert rows["adjusted"].trade_dates == [] and prices.ingest_price_bars(loaded("price_histories")).count() == 0
    items = {(r.code, r.entry_ord, r.title, r.fetch_ok) for r in news.parse_news_feeds(loaded("news_feeds")).collect()}
    assert items == {("1000", 1, "社長　辞任", True), ("1000", 2, None, True), ("2000", None, None, False)}
    members = archives.unpack_archives(loaded("filing_archives").where("doc_id = 'D1'")).where("path is not null").collect()
    assert [(m.file_ord, m.path, bytes(m.content)) for m in members] == [(1, "XBRL/PublicDoc/a.xbrl", b"<xbrl/>"), (2, "XBRL/PublicDoc/c.xbrl", b"<xbrl/>")]


def test_empty_and_missing_folders(spark, scratch):
    os.makedirs(f"{scratch}/raw/news")
    downloads.load_downloads(spark, f"{scratch}/raw", f"{scratch}/tables")
    assert not os.path.exists(f"{scratch}/tables/filing_archives.parquet")


def test_many_folders_need_few_tasks(spark, scratch):
    started = lambda: spark.sparkContext.parallelize([0], 1).map(lambda _: TaskContext.get().taskAttemptId()).first()
    for k in range(150):
        put(scratch, f"raw/news/{k}/{{}}.xml", b"<rss><item/></rss>")
    put(scratch, "raw/news/7/.{}.xml", b"<rss>still being written")
    before = started()
    downloads.load_downloads(spark, f"{scratch}/raw", f"{scratch}/tables")
    assert started() - before < 100
    assert {(r.id, r.status, r.n_records) for r in downloads.read_downloads(spark, f"{scratch}/tables").collect()} == {
        (str(k), "OK", 1) for k in range(150)}


def test_a_stopped_load_is_finished_by_the_next(spark, raw, scratch, monkeypatch):
    listed = downloads._listed
    with monkeypatch.context() as stopped:
        stopped.setattr(downloads, "_listed", lambda feed, rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            downloads.load_downloads(spark, raw, f"{scratch}/tables")
    assert downloads._listed is listed
    downloads.load_downloads(spark, raw, f"{scratch}/tables")
    assert downloads.read_downloads(spark, f"{scratch}/tables").count() == 7
    assert downloads.read_loaded(spark, f"{scratch}/tables", "filing_archives").count() == 3
