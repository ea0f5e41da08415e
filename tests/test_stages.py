"""Stored stages: what is built again when files land, and which dates a snapshot run computes."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from kessan import schemas
from kessan.plans import snapshots
from kessan.plans.pipeline import Pipeline
from kessan.sources import archives

PERIODS = [(dt.date(y, 6, 30), dt.date(y + 1, 6, 30)) for y in (2021, 2022, 2023)]


@pytest.fixture()
def landing(data_root, scratch):
    """A landing folder of its own, with a folder per table so that more files can land."""
    for name in schemas.LANDED:
        os.makedirs(f"{scratch}/{name}.parquet")
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet/part-0.parquet")
    return scratch


def test_new_news_is_seen_and_parses_no_archive(spark, landing):
    before = Pipeline.of(spark, landing)
    facts, items = before.facts().inputFiles(), before.news_items().count()
    assert Pipeline.of(spark, landing) is before
    shutil.copyfile(f"{landing}/news_feeds.parquet/part-0.parquet", f"{landing}/news_feeds.parquet/part-1.parquet")
    after = Pipeline.of(spark, landing)
    assert after is not before
    assert after.facts().inputFiles() == facts
    assert not set(after.news_items().inputFiles()) & set(before.news_items().inputFiles())
    assert after.news_items().count() >= items > 0


def test_a_new_archive_parses_itself_only(spark, landing, monkeypatch):
    """New downloads are parsed alone; one that replaces an earlier one replaces its facts too."""
    table, parsed = f"{landing}/filing_archives.parquet", []
    shred = archives.shred_archives
    monkeypatch.setattr(archives, "shred_archives", lambda rows: parsed.append(sorted(r.doc_id for r in rows.collect())) or shred(rows))
    rows = lambda: sorted(map(tuple, Pipeline.of(spark, landing).facts().select("doc_id", "fact_ord", "tag", "text").collect()), key=str)
    before = rows()
    assert len(parsed) == 1 and Pipeline(spark, landing).facts().count() == len(before) and len(parsed) == 1
    good = spark.read.parquet(f"{table}/part-0.parquet").where("http_status = 200 and content is not null").orderBy("doc_id", "fetched_at")
    old, new = good.first(), good.orderBy(F.desc("doc_id")).first()
    later = dt.datetime(2030, 1, 1)
    more = [(old.doc_id, later, 200, new.content), ("NEW", later, 200, new.content), ("LOST", later, 404, None)]
    spark.createDataFrame(more, schemas.FILING_ARCHIVES).coalesce(1).write.mode("append").parquet(table)
    after = rows()
    assert parsed[1:] == [sorted(["NEW", old.doc_id])]
    facts = lambda table, doc: [r[1:] for r in table if r[0] == doc]
    assert facts(after, old.doc_id) == facts(after, "NEW") == facts(before, new.doc_id)
    assert [r for r in after if r[0] not in ("NEW", old.doc_id)] == [r for r in before if r[0] != old.doc_id]


def test_batch_limits_hold_for_the_archive_stage_only(spark, landing):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    Pipeline.of(spark, landing).items()
    assert spark.conf.get(name) == before


def test_snapshots_compute_missing_dates_only_and_survive_a_stop(spark, landing, monkeypatch):
    pipeline, planned = Pipeline(spark, landing), []
    assemble = pipeline.assemble
    monkeypatch.setattr(pipeline, "assemble", lambda periods, days: planned.append(list(periods)) or assemble(periods, days))
    rows = lambda periods: sorted(map(tuple, snapshots.dataset_snapshots(pipeline, periods, 500).collect()))
    first = rows(PERIODS[:2])
    with monkeypatch.context() as stopped:  # the run ends after its rows are written, before they count
        def stop(*_):
            raise KeyboardInterrupt
        stopped.setattr(snapshots, "literal_table", stop)
        with pytest.raises(KeyboardInterrupt):
            rows(PERIODS)
    whole = rows(PERIODS)
    assert rows(PERIODS) == whole
    assert planned == [PERIODS[:2], PERIODS[2:], PERIODS[2:]]
    assert [r for r in whole if r[0] < PERIODS[2][0]] == first
    assert whole == sorted(map(tuple, assemble(PERIODS, 500).select(*snapshots.SNAPSHOT_COLUMNS).collect()))
