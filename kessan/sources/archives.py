"""Downloaded filing archives -> public XBRL members -> facts, contexts, summaries.

One Arrow-batched Python stage does the only work Spark has no built-in for:
opening ZIP archives and walking XML trees. Each archive is opened once and
each public instance parsed once where it is unpacked; the pass emits its
facts (with the period of the context they reference, looked up inside the
same task), its contexts and one summary row, so member bytes are never
stored. Everything downstream is plain DataFrame work on the stored result.
``unpack_archives`` gives the members' bytes themselves, on demand.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan import schemas
from kessan.config import RELATED_PARTY_WORD

XSI_NIL = "{http://www.w3.org/2001/XMLSchema-instance}nil"
_ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
# Output batches are cut at this many bytes of member content or rows.
_MAX_BATCH_BYTES = 64 << 20
_MAX_BATCH_ROWS = 4096


def latest_downloads(archives: DataFrame) -> DataFrame:
    """Per doc_id the content and time of its latest download with status 200 and content."""
    ok = archives.filter((F.col("http_status") == 200) & F.col("content").isNotNull())
    return ok.groupBy("doc_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by(F.col("content"), F.col("fetched_at")).alias("content"))


def latest_download_keys(archives: DataFrame) -> DataFrame:
    """Which download `latest_downloads` takes per document: (doc_id, fetched_at), and where its row is stored.

    Stored rows are told apart by file and row number, so repeated rows count once and no bytes are shuffled.
    """
    ok = archives.filter((F.col("http_status") == 200) & F.col("content").isNotNull())
    place = F.struct("fetched_at", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return ok.groupBy("doc_id").agg(F.max(place).alias("p")).select("doc_id", "p.*")


def chosen_downloads(archives: DataFrame, keys: DataFrame) -> DataFrame:
    """The downloads that `keys` (see `latest_download_keys`) names, with their bytes."""
    stored = archives.select("doc_id", "fetched_at", "content", F.col("_metadata.file_path").alias("file"),
                             F.col("_metadata.row_index").alias("row"))
    return stored.join(keys, ["doc_id", "fetched_at", "file", "row"], "left_semi").select("doc_id", "fetched_at", "content")


def public_instances(content: bytes) -> list[tuple[str, bytes]] | None:
    """Public XBRL instance members of a ZIP in directory order; None if unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            infos = [i for i in z.infolist() if i.filename.endswith(".xbrl") and "PublicDoc" in i.filename]
            return [(i.filename, z.read(i)) for i in infos]
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, EOFError, zlib.error,
            ValueError, NotImplementedError, RuntimeError, KeyError):
        return None


def _is_utf8(b: bytes) -> bool:
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


class _Columns:
    """Column lists that flush into Arrow batches of bounded size."""

    def __init__(self, schema: pa.Schema, size_field: str | None = None):
        self.schema = schema
        self.size_field = size_field
        self.reset()

    def reset(self) -> None:
        self.cols = {n: [] for n in self.schema.names}
        self.rows = 0
        self.bytes = 0

    def add(self, **values) -> None:
        self.extend(1, **{n: (v,) for n, v in values.items()})

    def extend(self, rows: int, **columns: Sequence) -> None:
        """Add `rows` rows, given as columns of that length; columns that are not given are NULL."""
        missing = [None] * rows
        for n, column in self.cols.items():
            column.extend(columns.get(n, missing))
        self.rows += rows
        if self.size_field in columns:
            self.bytes += sum(len(x) for x in columns[self.size_field] if x is not None)

    def full(self) -> bool:
        return self.rows >= _MAX_BATCH_ROWS or self.bytes >= _MAX_BATCH_BYTES

    def take(self) -> pa.RecordBatch:
        rb = pa.RecordBatch.from_pydict(self.cols, schema=self.schema)
        self.reset()
        return rb


_MEMBER_ARROW = pa.schema([
    ("doc_id", pa.string()), ("file_ord", pa.int32()), ("path", pa.string()),
    ("n_bytes", pa.int64()), ("valid_utf8", pa.bool_()), ("content", pa.binary()),
    ("archive_ok", pa.bool_()),
])


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = _Columns(_MEMBER_ARROW, "content")
    for rb in batches:
        for doc_id, content in zip(rb.column("doc_id").to_pylist(), rb.column("content").to_pylist()):
            members = public_instances(content)
            if not members:
                out.add(doc_id=doc_id, archive_ok=members is not None)
            else:
                for i, (path, data) in enumerate(members, start=1):
                    out.add(doc_id=doc_id, file_ord=i, path=path, n_bytes=len(data),
                            valid_utf8=_is_utf8(data), content=data, archive_ok=True)
            if out.full():
                yield out.take()
    if out.rows:
        yield out.take()


def unpack_archives(downloads: DataFrame) -> DataFrame:
    """Archive bytes -> one row per public instance member, plus a status row
    (file_ord NULL) for an unreadable archive or one without instances."""
    return downloads.select("doc_id", "content").mapInArrow(_unpack_batches, schemas.ARCHIVE_MEMBERS)


@lru_cache(maxsize=1 << 16)
def _local(tag: object) -> str | None:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else None


def _first(el: ET.Element, names: tuple[str, ...]) -> ET.Element | None:
    for d in el.iter():
        if d is not el and _local(d.tag) in names:
            return d
    return None


def _text(el: ET.Element) -> str:
    return "".join(el.itertext()) if len(el) else el.text or ""


def _iso(s: str | None) -> dt.date | None:
    if s is None or not _ISO.match(s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


def _read_context(el: ET.Element, period: ET.Element | None) -> tuple[str, dt.date, dt.date, str | None] | None:
    if period is None:
        return None
    instant = _first(period, ("instant",))
    if instant is not None:
        d = _iso(_text(instant).strip())
        if d is None:
            return None
        ptype, start, end = "instant", d, d
    else:
        s_el, e_el = _first(period, ("startDate",)), _first(period, ("endDate",))
        if s_el is None or e_el is None:
            return None
        start, end = _iso(_text(s_el).strip()), _iso(_text(e_el).strip())
        if start is None or end is None:
            return None
        ptype = "duration"
    member = _first(el, ("explicitMember",))
    return ptype, start, end, (_text(member).strip() if member is not None else None)


_ITEM_ARROW = pa.schema([(f.name, {
    "string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(),
    "date": pa.date32(), "timestamp_ntz": pa.timestamp("us")}[f.dataType.simpleString()]) for f in schemas.XBRL_ITEMS.fields])


def shred_instance(doc_id: str, file_ord: int, content: bytes, out: _Columns, path: str | None = None,
                   fetched_at: dt.datetime | None = None) -> None:
    """Append the facts, contexts and the summary row of one member."""
    text = content.decode("utf-8", errors="replace")
    mentions = text.count(RELATED_PARTY_WORD)
    summary = dict(kind="member", doc_id=doc_id, fetched_at=fetched_at, file_ord=file_ord, path=path, n_bytes=len(content),
                   valid_utf8=_is_utf8(content), archive_ok=True, rp_mentions=mentions)
    try:
        root = ET.fromstring(text)
    except (ET.ParseError, ValueError):
        out.add(**summary, well_formed=False)
        return
    contexts: dict[str, tuple] = {}
    facts = []
    max_end = None
    for el in root.iter():
        name = _local(el.tag)
        if name == "context":
            period = _first(el, ("period",))
            if period is not None:
                d = _first(period, ("instant", "endDate"))
                if d is not None:
                    t = _text(d).strip()
                    max_end = t if max_end is None or t > max_end else max_end
            cid = el.get("id")
            if cid and cid not in contexts:
                parsed = _read_context(el, period)
                if parsed is not None:
                    contexts[cid] = parsed
        ref = el.get("contextRef")
        if ref is not None:
            facts.append((name, ref, _text(el) or None, el.get("scale"), el.get("sign"),
                          el.get(XSI_NIL) == "true"))

    def add_all(kind: str, rows: list[tuple], *names: str) -> None:
        if rows:
            n = len(rows)
            out.extend(n, kind=[kind] * n, doc_id=[doc_id] * n, file_ord=[file_ord] * n, **dict(zip(names, zip(*rows))))

    period_columns = ("context_id", "period_type", "start_date", "end_date", "first_member")
    periods = {cid: (cid, *parsed) for cid, parsed in contexts.items()}
    unknown = (None,) * len(period_columns)
    add_all("context", list(periods.values()), *period_columns)
    add_all("fact", [(i, *fact, *periods.get(fact[1], unknown)) for i, fact in enumerate(facts, start=1)],
            "fact_ord", "tag", "context_ref", "text", "scale", "sign", "is_nil", *period_columns)
    out.add(**summary, well_formed=True, ctx_max_end_text=max_end)


def _shred_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = _Columns(_ITEM_ARROW, "text")
    for rb in batches:
        for doc_id, file_ord, content in zip(rb.column("doc_id").to_pylist(),
                                             rb.column("file_ord").to_pylist(),
                                             rb.column("content").to_pylist()):
            shred_instance(doc_id, file_ord, content, out)
            if out.full():
                yield out.take()
    if out.rows:
        yield out.take()


def shred_members(members: DataFrame) -> DataFrame:
    """Unpacked members -> XBRL items (kind 'fact', 'context' or 'member')."""
    return (members.filter(F.col("file_ord").isNotNull())
            .select("doc_id", "file_ord", "content")
            .mapInArrow(_shred_batches, schemas.XBRL_ITEMS))


def _unpack_and_shred_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = _Columns(_ITEM_ARROW, "text")
    for rb in batches:
        for doc_id, fetched_at, content in zip(*(rb.column(c).to_pylist() for c in ("doc_id", "fetched_at", "content"))):
            members = public_instances(content)
            if not members:
                out.add(kind="archive", doc_id=doc_id, fetched_at=fetched_at, archive_ok=members is not None)
            else:
                for i, (path, data) in enumerate(members, start=1):
                    shred_instance(doc_id, i, data, out, path=path, fetched_at=fetched_at)
                    if out.full():
                        yield out.take()
            if out.full():
                yield out.take()
    if out.rows:
        yield out.take()


def shred_archives(downloads: DataFrame) -> DataFrame:
    """Archive bytes (doc_id, fetched_at, content) -> XBRL items in one pass: each public instance is
    unpacked, parsed and summarised where it is opened, so no member's bytes are stored.

    Kinds: 'fact', 'context', 'member' (one per public instance, with its
    path, size and encoding status) and 'archive' (one per archive that is
    unreadable or holds no instance, file_ord NULL).
    """
    return downloads.select("doc_id", "fetched_at", "content").mapInArrow(_unpack_and_shred_batches, schemas.XBRL_ITEMS)


MEMBER_COLUMNS = ("doc_id", "file_ord", "path", "n_bytes", "valid_utf8", "archive_ok")


FACT_COLUMNS = ("doc_id", "file_ord", "fact_ord", "tag", "context_ref", "text", "scale", "sign", "is_nil")
CONTEXT_COLUMNS = ("doc_id", "file_ord", "context_id", "period_type", "start_date", "end_date", "first_member")
