"""Stored model-input snapshots: one partition per (as_of, exit_date), built only when missing.

Layout under ``<stage root>/snapshots/<input version>/lookback=<days>/``::

    <attempt>/data/as_of=.../exit_date=.../part-*.parquet
    <attempt>/dates/part-*.parquet      the (as_of, exit_date) pairs the attempt built

A run lists the pairs already stored, builds the rows of the missing ones in
one plan, writes them to a fresh attempt folder, and only then writes the
attempt's ``dates`` table. An attempt counts once its ``dates`` table is
committed, so a run stopped at any point leaves nothing half-stored: the next
run does not see the partial attempt and builds those dates again. A pair is
served from the first committed attempt that holds it, so no date is read
twice. The look-back days are part of the path, so a changed look-back never
serves stale rows; the folders above it name the landed data and the
library version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.functions.columns import literal_table
from kessan.plans.storage import FileSystem

_NUMBERS = (
    "price_raw", "price", "exit_price", "actual_return", "price_range", "momentum_1m", "assets", "net_assets", "cash",
    "debt", "net_shares", "op_income", "net_income", "depreciation", "op_cash_flow", "capex", "ebitda", "net_debt",
    "fcf", "prev_assets", "prev_ebitda", "asset_growth",
)
SNAPSHOT_SCHEMA = ("as_of date, exit_date date, code string, name string, sector string, market string, "
                   "doc_title string, " + ", ".join(f"{name} double" for name in _NUMBERS))
SNAPSHOT_COLUMNS = tuple(field.split()[0] for field in SNAPSHOT_SCHEMA.split(", "))


def _committed_attempts(fs: FileSystem, table_dir: str) -> list[str]:
    out = []
    for name, is_dir, _, mtime in fs.children(table_dir):
        if is_dir and fs.exists(f"{table_dir}/{name}/dates/_SUCCESS"):
            out.append((mtime, name))
    return [f"{table_dir}/{name}" for _, name in sorted(out)]


def dataset_snapshots(pipeline, periods: Sequence[tuple[dt.date, dt.date]], days_back: int) -> DataFrame:
    """The stored assemble-dataset rows of every period, storing missing periods first."""
    spark = pipeline.spark
    fs = FileSystem(spark)
    table_dir = f"{pipeline.store.root}/snapshots/{pipeline.version('dataset')}/lookback={int(days_back)}"
    wanted = {(a, e) for a, e in periods}

    owner: dict[tuple[dt.date, dt.date], str] = {}
    for attempt in _committed_attempts(fs, table_dir):
        for r in spark.read.parquet(f"{attempt}/dates").collect():
            owner.setdefault((r["as_of"], r["exit_date"]), attempt)

    missing = sorted(wanted - owner.keys())
    if missing:
        attempt = f"{table_dir}/{uuid.uuid4().hex}"
        rows = pipeline.assemble(missing, days_back).select(*SNAPSHOT_COLUMNS)
        (rows.repartition("as_of").write.mode("errorifexists")
         .partitionBy("as_of", "exit_date").parquet(f"{attempt}/data"))
        literal_table(spark, missing, "as_of date, exit_date date") \
            .coalesce(1).write.mode("errorifexists").parquet(f"{attempt}/dates")
        for pair in missing:
            owner[pair] = attempt

    parts = []
    by_attempt: dict[str, list[tuple[dt.date, dt.date]]] = {}
    for pair in sorted(wanted):
        by_attempt.setdefault(owner[pair], []).append(pair)
    for attempt, pairs in by_attempt.items():
        data = f"{attempt}/data"
        if not fs.exists(data):
            continue
        df = spark.read.schema(SNAPSHOT_SCHEMA).option("basePath", data).parquet(data)
        cond = reduce(lambda a, b: a | b, [(F.col("as_of") == F.lit(a)) & (F.col("exit_date") == F.lit(e))
                                           for a, e in pairs])
        parts.append(df.filter(cond).select(*SNAPSHOT_COLUMNS))
    if not parts:
        return literal_table(spark, [], SNAPSHOT_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), parts)
