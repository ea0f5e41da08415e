"""Landed daily lists -> current filings: refetches, withdrawals, funds, dates, merges."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from kessan import schemas
from kessan.plans.storage import Runs
from kessan.sources import filing_index as fi

D = dt.date
T = dt.datetime


def _rows(spark, rows):
    cols = [f.name for f in schemas.FILING_INDEX.fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schemas.FILING_INDEX)


def _row(doc_id, fetched, **kw):
    base = dict(doc_id=doc_id, list_date=D(2024, 6, 20), list_ord=1, fetched_at=fetched, edinet_code="E1",
                sec_code="12340", filer_name="テスト株式会社", doc_type_code="120", period_start="2023-04-01",
                period_end="2024-03-31", submit_datetime="2024-06-20 15:00", doc_description="有価証券報告書",
                xbrl_flag="1", withdrawal_status="0")
    base.update(kw)
    return base


def test_latest_fetch_wins_and_withdrawals_and_funds_drop(spark):
    rows = [
        _row("A", T(2024, 6, 20, 18), doc_description="old"),
        _row("A", T(2024, 6, 21, 9), doc_description="new"),
        # withdrawn later: the latest version has status 1 and empty fields
        _row("B", T(2024, 6, 20, 18)),
        _row("B", T(2024, 7, 1, 9), withdrawal_status="1", sec_code=None, doc_description=None),
        # funds have no code
        _row("C", T(2024, 6, 20, 18), sec_code=None),
        _row("D", T(2024, 6, 20, 18), sec_code=""),
        # a landing stored twice: same fetch, fields combined by greatest non-null
        _row("E", T(2024, 6, 20, 18), submit_datetime=None),
        _row("E", T(2024, 6, 20, 18), submit_datetime="2024/06/20 15:00"),
        _row("F", T(2024, 6, 20, 18), submit_datetime="2024-06-20 15:07", period_end="2024/03/31"),
    ]
    out = {r["doc_id"]: r for r in fi.ingest_filing_index(_rows(spark, rows)).collect()}
    assert sorted(out) == ["A", "E", "F"]
    assert out["A"]["description"] == "new"
    assert out["A"]["code"] == "1234"
    assert out["E"]["submit_ts"] is None  # a slash form is not read
    assert out["F"]["submit_ts"] == T(2024, 6, 20, 15, 7)
    assert out["F"]["period_end"] is None
    assert out["A"]["period_end"] == D(2024, 3, 31)


def test_merge_is_an_idempotent_upsert(spark, scratch):
    early = [_row("A", T(2024, 6, 20, 18), doc_description="v1"), _row("B", T(2024, 6, 20, 18))]
    batch = [_row("A", T(2025, 7, 1, 9), doc_description="v2"),
             _row("B", T(2025, 7, 1, 9), withdrawal_status="1", sec_code=None),
             _row("C", T(2025, 7, 1, 9), list_date=D(2024, 6, 20))]
    table = f"{scratch}/filings"
    fi.write_versions(_rows(spark, early), table)
    fi.merge_filing_batch(_rows(spark, batch), table)
    once = sorted(map(tuple, fi.read_filings(spark, table).collect()))
    fi.merge_filing_batch(_rows(spark, batch), table)
    twice = sorted(map(tuple, fi.read_filings(spark, table).collect()))
    whole = sorted(map(tuple, fi.ingest_filing_index(_rows(spark, early + batch)).collect()))
    assert once == twice == whole
    assert {r[0] for r in once} == {"A", "C"}


def test_daily_list_json_round_trip(spark, scratch, data_root):
    """Render landed index rows as daily JSON responses and read them back."""
    import json
    import os

    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "filing_index.parquet")).collect()
    by_fetch = {}
    for r in rows:
        by_fetch.setdefault((r.list_date, r.fetched_at), []).append(r)
    keep = set()
    for k, (key, docs) in enumerate(sorted(by_fetch.items())):
        # A landing stored twice holds the same list twice; one response file per fetch keeps one copy.
        docs = sorted({(d.list_ord, d.doc_id): d for d in docs}.values(), key=lambda d: d.list_ord)
        if [d.list_ord for d in docs] != list(range(1, len(docs) + 1)):
            continue
        keep.add(key)
        body = {"metadata": {"parameter": {"date": key[0].isoformat()}}, "results": [
            {"docID": d.doc_id, "edinetCode": d.edinet_code, "secCode": d.sec_code, "fundCode": d.fund_code,
             "filerName": d.filer_name, "docTypeCode": d.doc_type_code, "periodStart": d.period_start,
             "periodEnd": d.period_end, "submitDateTime": d.submit_datetime, "docDescription": d.doc_description,
             "xbrlFlag": d.xbrl_flag, "withdrawalStatus": d.withdrawal_status} for d in docs]}
        path = os.path.join(scratch, f"{k:05d}.json")
        with open(path, "w", encoding="utf-8") as f:
            json.dump(body, f, ensure_ascii=False)
        stamp = key[1].replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = sorted(tuple(r) for r in fi.read_daily_lists(spark, scratch).collect())
    want = sorted({tuple(r) for r in rows if (r.list_date, r.fetched_at) in keep})
    assert len(want) > 50 and got == want


def test_listing_sheet_csv_round_trip(spark, scratch, data_root):
    """Render the landed sheet as CSV in both layouts and read it back."""
    import csv
    import os

    from kessan.sources import listings

    rows = sorted(spark.read.parquet(os.path.join(data_root, "sf0.01", "listings.parquet")).collect(),
                  key=lambda r: r.row_ord)
    layouts = {
        "en.csv": ["Date", "Local Code", "Name (English)", "Section/Products", "33 Sector(Code)", "33 Sector(name)",
                   "33業種区分"],
        "ja.csv": ["日付", "コード", "銘柄名", "市場・商品区分", "33業種コード", "33 Sector(name)", "33業種区分"],
    }
    for name, header in layouts.items():
        path = os.path.join(scratch, name)
        with open(path, "w", encoding="utf-8", newline="") as f:
            w = csv.writer(f)
            w.writerow(header)
            for r in rows:
                w.writerow(["20250101", r.code, r.name, r.market, r.sector33_code, r.sector33_en, r.sector33_ja])
        got = [tuple(r) for r in listings.read_listing_sheet(spark, path).orderBy("row_ord").collect()]
        want = [(r.code, r.name, r.market, r.sector33_code, r.sector33_en, r.sector33_ja, k)
                for k, r in enumerate(rows, start=1)]
        assert got == want, name


def test_many_batches_stay_few_folders(spark, scratch, monkeypatch):
    """Folds leave the view as it is, stay out of sight until they are whole, and cover what they replace."""
    monkeypatch.setattr(Runs, "FOLD", 3)
    table, runs = f"{scratch}/filings", Runs(spark, f"{scratch}/filings")
    schema = spark.range(0).selectExpr("'' as doc", "0 as n").schema
    fold = lambda rows: rows.groupBy("doc").agg(F.max("n").alias("n")).coalesce(1)
    for k in range(14):
        runs.append(spark.createDataFrame([(f"d{k % 4}", k)], schema), fold)
        newest = {f"d{i % 4}": i for i in range(k + 1)}
        assert dict(map(tuple, fold(runs.read(schema)).collect())) == newest
        assert len(runs.current()) <= 2 * 3
    assert runs.current() == [(0, 8), (9, 11), (12, 12), (13, 13)]
    assert len(runs.covered()) == 15
    os.remove(f"{table}/000000000-000000008/_SUCCESS")  # as if that fold had been cut off
    assert runs.current()[:3] == [(0, 2), (3, 5), (6, 8)] and dict(map(tuple, fold(runs.read(schema)).collect())) == newest
