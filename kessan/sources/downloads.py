"""Folders of raw downloads -> the landed tables.

Downloads lie in one file each, and their paths say what they are:

    archives/<doc_id>/<time>.zip                filing archives
    news/<code>/<time>.xml                      news-search RSS responses
    prices/<symbol>/<series>/<time>.csv         daily prices (Date,Open,High,Low,Close,Volume)

<time> is when the file was fetched, as yyyyMMdd'T'HHmmssSSSSSS, and may be followed by '-' and anything.
Tasks list and read them. A ledger per feed holds the paths that are taken, so a second run reads only
files that have come since. Each batch is written to its own folder of the feed's table, beside a
batch of the `downloads` table that lists its files; a batch that counts already is not written again,
and one that a stopped run has left is written by the next.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs as stores
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan import schemas
from kessan.plans.storage import FileSystem
from kessan.sources.archives import public_instances
from kessan.sources.news import feed_items

FILES_PER_BATCH = 50_000
DOWNLOADS = "feed string, id string, series string, fetched_at timestamp_ntz, status string, n_records bigint"
BATCH_BYTES = 16 << 20


def _part(n: int) -> F.Column:
    """The n-th part of the path from its end, 1 being the file's name."""
    return F.element_at(F.split("path", "/"), -n)


def _fetched_at() -> F.Column:
    return F.to_timestamp_ntz(F.substring(_part(1), 1, 21), F.lit("yyyyMMdd'T'HHmmssSSSSSS"))


def archive_rows(files: DataFrame) -> DataFrame:
    return files.select(_part(2).alias("doc_id"), _fetched_at().alias("fetched_at"), F.lit(200).alias("http_status"), "content")


def news_rows(files: DataFrame) -> DataFrame:
    return files.select(_part(2).alias("code"), _fetched_at().alias("fetched_at"), F.lit("").alias("query"),
                        F.lit(200).alias("http_status"), F.col("content").cast("string").alias("body"))


def price_rows(files: DataFrame) -> DataFrame:
    """The lines behind the header, as one array per column; what is no number or date becomes NULL."""
    lines = F.filter(F.split(F.col("content").cast("string"), "\r?\n"), lambda line: F.trim(line) != "")
    fields = F.transform(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), lambda line: F.split(line, ","))
    column = lambda k, kind: F.transform("fields", lambda f: F.get(f, F.lit(k)).try_cast(kind))
    return files.select(_part(3).alias("symbol"), _part(2).alias("series"), _fetched_at().alias("fetched_at"), fields.alias("fields")).select(
        "symbol", "series", "fetched_at", column(0, "date").alias("trade_dates"),
        *[column(k, "double").alias(name) for k, name in enumerate(("open", "high", "low", "close"), start=1)],
        column(5, "bigint").alias("volume"))


def _counted(batches: Iterator[pa.RecordBatch], count: Callable) -> Iterator[pa.RecordBatch]:
    """Rows (id, fetched_at, content) -> the same with the number of records instead, NULL for an unreadable one."""
    for batch in batches:
        found = [count(x.as_py()) for x in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([None if x is None else len(x) for x in found], pa.int64())], ["id", "fetched_at", "n"])


def _listed(feed: str, rows: DataFrame) -> DataFrame:
    """One row of the `downloads` table per loaded file."""
    if feed == "price":
        counts = rows.select(F.col("symbol").alias("id"), "series", "fetched_at", F.size("trade_dates").alias("n"))
    else:
        key, content, count = ("doc_id", "content", public_instances) if feed == "archive" else ("code", "body", feed_items)
        counts = rows.select(key, "fetched_at", content).mapInArrow(
            lambda batches: _counted(batches, count), "id string, fetched_at timestamp_ntz, n bigint").withColumn("series", F.lit(None).cast("string"))
    status = F.when(F.col("n").isNull(), "UNREADABLE").otherwise("OK")
    return counts.select(F.lit(feed).alias("feed"), "id", "series", "fetched_at", status.alias("status"),
                         F.coalesce("n", F.lit(0)).cast("bigint").alias("n_records"))


def _store(folder: str) -> tuple[stores.FileSystem, str]:
    """The store that a full folder name is in, and the folder's path there."""
    if folder.startswith("file:"):
        return stores.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return stores.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _inside(batches: Iterator[pa.RecordBatch], store: stores.FileSystem, deep: bool) -> Iterator[pa.RecordBatch]:
    """What lies in some folders, or with `deep` all files below them; files stand for themselves."""
    for batch in batches:
        for path, is_file in zip(batch.column("path").to_pylist(), batch.column("is_file").to_pylist(), strict=True):
            found = [(path, True)] if is_file else [
                (x.path, x.is_file) for x in store.get_file_info(stores.FileSelector(path, recursive=deep)) if x.is_file or not deep]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.bool_())], ["path", "is_file"])


def _named(batches: Iterator[pa.RecordBatch], root: str, names: str) -> Iterator[pa.RecordBatch]:
    """The files whose names fit; like Spark's readers, without hidden ones and those still being copied."""
    for batch in batches:
        parts = [x.removeprefix(root).strip("/").split("/") for x in batch.column("path").to_pylist()]
        fits = [fnmatchcase(x[-1], names) and not any(p.startswith((".", "_")) for p in x) for x in parts]
        yield batch.select(["path"]).filter(pa.array(fits, pa.bool_()))


def _contents(batches: Iterator[pa.RecordBatch], store: stores.FileSystem) -> Iterator[pa.RecordBatch]:
    cut = lambda rows: pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.string()), pa.array([x[1] for x in rows], pa.binary())], ["path", "content"])
    for batch in batches:
        rows, held = [], 0
        for path in batch.column("path").to_pylist():
            with store.open_input_stream(path) as f:
                rows.append((path, f.read()))
            held += len(rows[-1][1])
            if held > BATCH_BYTES:
                yield cut(rows)
                rows, held = [], 0
        yield cut(rows)


def _files(spark: SparkSession, store: stores.FileSystem, root: str, names: str) -> DataFrame:
    """The paths of all files below a folder. One task reads the names in the folder itself, all tasks what is below."""
    kind = "path string, is_file boolean"
    top = spark.range(1, numPartitions=1).select(F.lit(root).alias("path"), F.lit(False).alias("is_file"))
    return (top.mapInArrow(lambda b: _inside(b, store, False), kind).repartition(_tasks(spark), "path")
            .mapInArrow(lambda b: _named(_inside(b, store, True), root, names), "path string"))


def _tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


FEEDS = {
    "archive": ("archives", "*.zip", archive_rows, "filing_archives"),
    "news": ("news", "*.xml", news_rows, "news_feeds"),
    "price": ("prices", "*.csv", price_rows, "price_histories"),
}


def load_downloads(spark: SparkSession, folder: str, tables: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Load the files that have come to `folder` since the last call into the landed tables under `tables`.

    Writes filing_archives, news_feeds, price_histories and downloads, each as <name>.parquet. An archive or
    response that cannot be read is loaded and listed as 'UNREADABLE'. Files must not change once they are there.
    """
    fs = FileSystem(spark)

    def write_once(rows: DataFrame, path: str) -> DataFrame:
        if not fs.exists(f"{path}/_SUCCESS"):
            rows.write.mode("append").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    for feed, (place, names, rows_of, table) in FEEDS.items():
        if not fs.exists(f"{folder}/{place}"):
            continue
        store, root = _store(fs.full_name(f"{folder}/{place}"))
        ledger = f"{tables}/_taken/{feed}"
        taken = [name for name, _, _, _ in fs.children(ledger) if fs.exists(f"{ledger}/{name}/_SUCCESS")]
        new = _files(spark, store, root, names)
        if taken:
            new = new.join(spark.read.schema("path string").parquet(*[f"{ledger}/{name}" for name in taken]), "path", "left_anti")
        new = new.persist()
        if count := new.count():
            # The name says how many batches the files make.
            taken.append(f"{uuid.uuid4().hex}-{-(-count // files_per_batch)}")
            new.write.parquet(f"{ledger}/{taken[-1]}")
        new.unpersist()
        for name in taken:
            batches = int(name.split("-")[1])
            for number in range(batches):
                listed = f"{tables}/downloads.parquet/batch={feed}-{name}-{number}"
                if fs.exists(f"{listed}/_SUCCESS"):
                    continue
                paths = spark.read.schema("path string").parquet(f"{ledger}/{name}").where(F.pmod(F.xxhash64("path"), F.lit(batches)) == number)
                files = paths.repartition(_tasks(spark), "path").mapInArrow(lambda b, s=store: _contents(b, s), "path string, content binary")
                rows = write_once(rows_of(files), f"{tables}/{table}.parquet/batch={name}-{number}")
                write_once(_listed(feed, rows), listed)


def read_downloads(spark: SparkSession, tables: str) -> DataFrame:
    """One row per loaded file: what it is, whether it can be read, and how many records it holds."""
    return spark.read.schema(DOWNLOADS).parquet(f"{tables}/downloads.parquet").select("feed", "id", "series", "fetched_at", "status", "n_records")


def read_loaded(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A table that `load_downloads` has filled, with the columns of the landed one."""
    return spark.read.schema(schemas.LANDED[name]).parquet(f"{tables}/{name}.parquet").select(*schemas.LANDED[name].names)
