"""Stage tables: build once, store as Parquet, read back.

A stage is stored under ``<root>/<name>/<input version>-<params-hash>/<attempt>/``. A write
goes to a fresh attempt folder and counts only once Spark has committed it
(the ``_SUCCESS`` marker), so a stopped run leaves at worst an uncommitted
attempt that is ignored; nothing is ever deleted or overwritten. The root
comes from the session: ``kessan.warehouse.dir`` if set, else a folder in
the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# What stored stages are computed by.
STAGE_SOURCES = ("config.py", "schemas.py", "functions/*.py", "operators/*.py", "plans/*.py", "sources/*.py")


def _source_version() -> str:
    """Hash of the source behind the stages, so that they follow its changes."""
    h = hashlib.sha1()
    pkg = Path(__file__).resolve().parents[1]
    for p in sorted(p for pattern in STAGE_SOURCES for p in pkg.glob(pattern)):
        h.update(p.relative_to(pkg).as_posix().encode())
        h.update(p.read_bytes())
    return h.hexdigest()[:12]


CODE_VERSION = _source_version()


def warehouse_root(spark: SparkSession) -> str:
    """Where stage tables live: a shared folder named by the session."""
    explicit = spark.conf.get("kessan.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not ckpt:
        if not sc.master.startswith("local"):
            raise ValueError("no shared folder for stage tables: set spark.checkpoint.dir "
                             "(or kessan.warehouse.dir) on the session")
        # A single-machine session: its own disk is the shared folder. Name it
        # on the session so that every later job finds the same one.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kessan-"))
        ckpt = sc.getCheckpointDir()
    return ckpt.rstrip("/") + "/kessan-warehouse"


class FileSystem:
    """The Hadoop file system of a path, as the cluster sees it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def full_name(self, path: str) -> str:
        """The path with the store it is in."""
        p, fs = self._fs(path)
        return fs.makeQualified(p).toString()

    def mkdirs(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.mkdirs(p)

    def children(self, path: str) -> list[tuple[str, bool, int, int]]:
        """(name, is_dir, length, modification time) of the entries under path."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            out.append((st.getPath().getName(), bool(st.isDirectory()), int(st.getLen()),
                        int(st.getModificationTime())))
        return sorted(out)

    def tree_signature(self, path: str) -> str:
        """A digest of every file's name, size and modification time under path."""
        p, fs = self._fs(path)
        h = hashlib.sha1()
        if fs.exists(p):
            it = fs.listFiles(p, True)
            rows = []
            while it.hasNext():
                st = it.next()
                rows.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
            for r in sorted(rows):
                h.update(repr(r).encode())
        return h.hexdigest()[:16]


class Runs:
    """A table that grows by batches and stays a bounded number of folders to read.

    Each batch is a folder named by its number. Once FOLD batches lie side by side, their rows are
    written again as one folder for the whole range, FOLD of those as one again, and so on, so a row
    is rewritten a few times however long the table lives. Readers take the committed folders that
    no larger committed one covers: they see a fold at once or not at all. Covered folders are never
    deleted here; `covered` lists them for whoever cleans up. One writer at a time.
    """

    FOLD = 16

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.fs = spark, root.rstrip("/"), FileSystem(spark)

    def _ranges(self) -> list[tuple[int, int]]:
        """First and last batch of every folder, the widest range first."""
        names = [name.split("-") for name, is_dir, _, _ in self.fs.children(self.root) if is_dir and name[:1].isdigit()]
        return sorted(((int(a), int(b)) for a, b in names), key=lambda r: (r[0] - r[1], r))

    def _path(self, first: int, last: int) -> str:
        return f"{self.root}/{first:09d}-{last:09d}"

    def current(self) -> list[tuple[int, int]]:
        """The ranges to read, in order."""
        taken: list[tuple[int, int]] = []
        for first, last in self._ranges():
            if not any(a <= first and last <= b for a, b in taken) and self.fs.exists(f"{self._path(first, last)}/_SUCCESS"):
                taken.append((first, last))
        return sorted(taken)

    def covered(self) -> list[str]:
        """Folders that readers no longer take."""
        current = self.current()
        return [self._path(*r) for r in self._ranges() if r not in current and any(a <= r[0] and r[1] <= b for a, b in current)]

    def read(self, schema: T.StructType, ranges: Sequence[tuple[int, int]] | None = None) -> DataFrame:
        paths = [self._path(*r) for r in (self.current() if ranges is None else ranges)]
        if not paths:
            return self.spark.createDataFrame(self.spark.sparkContext.emptyRDD(), schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def append(self, rows: DataFrame, fold: Callable[[DataFrame], DataFrame]) -> None:
        """Add a batch; `fold` reduces and lays out the rows of a batch, or of several together."""
        number = 1 + max((last for _, last in self._ranges()), default=-1)
        fold(rows).write.parquet(self._path(number, number))
        while True:
            tail = self.current()[-self.FOLD:]
            sizes = {last - first for first, last in tail}
            if len(tail) < self.FOLD or len(sizes) > 1:
                return
            fold(self.read(rows.schema, tail)).write.parquet(self._path(tail[0][0], tail[-1][1]))


def params_key(params: dict | None) -> str:
    text = json.dumps(params or {}, sort_keys=True, default=str)
    return hashlib.sha1(text.encode()).hexdigest()[:12]


class StageStore:
    """Build-once stage tables under one root."""

    def __init__(self, spark: SparkSession, root: str, version: Callable[[str], str]):
        """version: names the state of the inputs of a stage, by the stage's name."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version
        self.fs = FileSystem(spark)
        self._memo: dict[str, DataFrame] = {}

    def committed(self, table_dir: str) -> str | None:
        """The first committed attempt under a table folder, if any."""
        for name, is_dir, _, _ in self.fs.children(table_dir):
            if is_dir and self.fs.exists(f"{table_dir}/{name}/_SUCCESS"):
                return f"{table_dir}/{name}"
        return None

    def batches(self, home: str) -> list[str]:
        """The committed batches of a growing table, written as <home>/batch=<id>."""
        return [name.removeprefix("batch=") for name, is_dir, _, _ in self.fs.children(home)
                if is_dir and name.startswith("batch=") and self.fs.exists(f"{home}/{name}/_SUCCESS")]

    def stage(self, name: str, build: Callable[[], DataFrame], *,
              partition_by: Sequence[str] = (), cluster: bool = False,
              range_by: Sequence[str] = (), params: dict | None = None) -> DataFrame:
        """Read the stored stage, building and storing it first if needed.

        ``cluster`` shuffles rows by the partition columns before writing, so
        each partition folder gets one file; use it only where one partition
        value is small, never for coarse keys. ``range_by`` instead writes
        files that each hold a contiguous, sorted range of those columns: no
        folder per value, and a range filter skips files by their min/max
        statistics. It suits fine-grained keys such as days.
        """
        key = f"{name}/{self.version(name)}-{params_key(params)}"
        if key in self._memo:
            return self._memo[key]
        table_dir = f"{self.root}/{key}"
        path = self.committed(table_dir)
        schema = None
        if path is None:
            df = build()
            schema = df.schema
            if cluster and partition_by:
                df = df.repartition(*partition_by)
            if range_by:
                df = df.repartitionByRange(*range_by).sortWithinPartitions(*range_by)
            path = f"{table_dir}/{uuid.uuid4().hex}"
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        try:
            out = self.spark.read.parquet(path)
        except AnalysisException:
            # An empty table has no files to take the schema from.
            schema = schema or build().schema
            out = self.spark.read.schema(schema).parquet(path)
        self._memo[key] = out
        return out
