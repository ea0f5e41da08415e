"""News-search responses -> one row per headline, in feed order."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from kessan import schemas


def _local(tag: object) -> str:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def feed_items(body: str | None) -> list[tuple[str | None, str | None]] | None:
    """(title, pubDate) of each item in document order; None if the body is not XML."""
    if body is None:
        return None
    try:
        root = ET.fromstring(body)
    except (ET.ParseError, ValueError):
        return None
    items = []
    for el in root.iter():
        if _local(el.tag) != "item":
            continue
        title = published = None
        for child in el:
            name = _local(child.tag)
            if name == "title" and title is None:
                title = "".join(child.itertext())
            elif name == "pubDate" and published is None:
                published = "".join(child.itertext())
        items.append((title, published))
    return items


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out_schema = pa.schema([
        ("code", pa.string()), ("fetched_at", pa.timestamp("us")), ("entry_ord", pa.int32()),
        ("title", pa.string()), ("published", pa.string()), ("fetch_ok", pa.bool_()),
    ])
    for rb in batches:
        cols = {k: [] for k in out_schema.names}
        codes = rb.column("code").to_pylist()
        fetched = rb.column("fetched_at").to_pylist()
        status = rb.column("http_status").to_pylist()
        bodies = rb.column("body").to_pylist()
        for code, ts, st, body in zip(codes, fetched, status, bodies):
            items = feed_items(body) if st == 200 else None
            if not items:
                cols["code"].append(code)
                cols["fetched_at"].append(ts)
                cols["entry_ord"].append(None)
                cols["title"].append(None)
                cols["published"].append(None)
                cols["fetch_ok"].append(items is not None)
                continue
            for i, (title, published) in enumerate(items, start=1):
                cols["code"].append(code)
                cols["fetched_at"].append(ts)
                cols["entry_ord"].append(i)
                cols["title"].append(title)
                cols["published"].append(published)
                cols["fetch_ok"].append(True)
        yield pa.RecordBatch.from_pydict(cols, schema=out_schema)


def parse_news_feeds(feeds: DataFrame) -> DataFrame:
    """One row per RSS item of each successful, parseable fetch.

    A successful feed without items gives one row with NULL entry_ord; a
    failed fetch (other status, NULL or unparseable body) one row with
    fetch_ok false. Parsing runs in Arrow batches inside the tasks.
    """
    return feeds.select("code", "fetched_at", "http_status", "body").mapInArrow(
        _parse_batches, schemas.NEWS_ITEMS)
