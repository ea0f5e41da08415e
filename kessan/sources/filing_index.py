"""Daily filing lists -> the filings table.

The stored table holds *version records*: one row per document and fetch,
already reduced to the latest fetch of each document in the batch that wrote
it, range-partitioned by ``list_date`` (each file holds a contiguous run of
list days, in order). The current filings are a view over it:
the record with the greatest ``fetched_at`` per document (fields of tied
records combined by taking the greatest non-null value), minus withdrawn
documents and funds without a security code.

Because that reduction is associative, commutative and idempotent, a new
batch is merged by *appending* its records: replaying a batch, or applying
batches in any order or split, gives the same view. Neighbouring batches are
folded into one now and then, which the view does not show either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kessan import schemas
from kessan.functions.columns import iso_date, submit_timestamp
from kessan.plans.storage import Runs

VERSION_FIELDS = (
    "list_date", "list_ord", "edinet_code", "sec_code", "filer_name", "doc_type_code",
    "period_end", "submit_datetime", "doc_description", "withdrawal_status",
)
VERSION_COLUMNS = ("doc_id", "fetched_at") + VERSION_FIELDS

FILINGS_SCHEMA = (
    "doc_id string, code string, edinet_code string, doc_type string, description string, "
    "filer_name string, submit_ts timestamp_ntz, period_end date, list_date date, list_ord int"
)
FILINGS_COLUMNS = (
    "doc_id", "code", "edinet_code", "doc_type", "description", "filer_name",
    "submit_ts", "period_end", "list_date", "list_ord",
)


# One landed daily-list response as the disclosure service returns it: the
# requested day under metadata.parameter.date, the documents in list order
# under results.
DAILY_LIST_JSON = T.StructType([
    T.StructField("metadata", T.StructType([
        T.StructField("parameter", T.StructType([T.StructField("date", T.StringType())])),
    ])),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("docID", T.StringType()),
        T.StructField("edinetCode", T.StringType()),
        T.StructField("secCode", T.StringType()),
        T.StructField("fundCode", T.StringType()),
        T.StructField("filerName", T.StringType()),
        T.StructField("docTypeCode", T.StringType()),
        T.StructField("periodStart", T.StringType()),
        T.StructField("periodEnd", T.StringType()),
        T.StructField("submitDateTime", T.StringType()),
        T.StructField("docDescription", T.StringType()),
        T.StructField("xbrlFlag", T.StringType()),
        T.StructField("withdrawalStatus", T.StringType()),
    ]))),
])


def read_daily_lists(spark: SparkSession, path: str) -> DataFrame:
    """Landed daily-list JSON responses (one document per file) -> index rows.

    list_date is the requested day, list_ord the 1-based position in the
    day's results, fetched_at the time the response file was landed (its
    modification time, as wall-clock time in the session time zone). A response without results gives
    no rows. The output has the landed filing_index columns, ready for
    ingest_filing_index or merge_filing_batch.
    """
    raw = spark.read.schema(DAILY_LIST_JSON).option("multiLine", True).json(path)
    rows = raw.select(
        F.to_date(F.col("metadata.parameter.date")).alias("list_date"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.posexplode("results").alias("pos", "r"))
    return rows.select(
        F.col("r.docID").alias("doc_id"), "list_date", (F.col("pos") + 1).cast("int").alias("list_ord"),
        "fetched_at", F.col("r.edinetCode").alias("edinet_code"), F.col("r.secCode").alias("sec_code"),
        F.col("r.fundCode").alias("fund_code"), F.col("r.filerName").alias("filer_name"),
        F.col("r.docTypeCode").alias("doc_type_code"), F.col("r.periodStart").alias("period_start"),
        F.col("r.periodEnd").alias("period_end"), F.col("r.submitDateTime").alias("submit_datetime"),
        F.col("r.docDescription").alias("doc_description"), F.col("r.xbrlFlag").alias("xbrl_flag"),
        F.col("r.withdrawalStatus").alias("withdrawal_status"))


def latest_versions(rows: DataFrame) -> DataFrame:
    """One version record per doc_id: the latest fetch, ties combined field-wise.

    A single hash aggregate with map-side combine: each field is the maximum
    of struct(fetched_at, field is not null, field), which selects the rows of
    the greatest fetch and, among them, the greatest non-null value.
    """
    aggs = [F.max("fetched_at").alias("fetched_at")]
    for c in VERSION_FIELDS:
        best = F.max(F.struct(F.col("fetched_at"), F.col(c).isNotNull(), F.col(c)))
        aggs.append(best.getField(c).alias(c))
    return rows.select(*VERSION_COLUMNS).groupBy("doc_id").agg(*aggs)


def current_filings(versions: DataFrame) -> DataFrame:
    """The view of the filings table: one current row per listed-company filing."""
    latest = latest_versions(versions)
    live = latest.filter(
        (F.coalesce(F.col("withdrawal_status"), F.lit("")) != "1")
        & F.col("sec_code").isNotNull()
        & (F.col("sec_code") != "")
    )
    return live.select(
        "doc_id",
        F.substring("sec_code", 1, 4).alias("code"),
        "edinet_code",
        F.col("doc_type_code").alias("doc_type"),
        F.col("doc_description").alias("description"),
        "filer_name",
        submit_timestamp("submit_datetime").alias("submit_ts"),
        iso_date("period_end").alias("period_end"),
        "list_date",
        "list_ord",
    )


def ingest_filing_index(index_rows: DataFrame) -> DataFrame:
    """Landed daily lists -> one current row per filing (doc_id)."""
    return current_filings(index_rows)


VERSION_SCHEMA = T.StructType([schemas.FILING_INDEX[c] for c in VERSION_COLUMNS])


def _by_list_date(records: DataFrame) -> DataFrame:
    """The newest version of each document, in files that each hold a contiguous range of list days, in order."""
    return latest_versions(records).repartitionByRange("list_date").sortWithinPartitions("list_date")


def write_versions(records: DataFrame, table_path: str) -> None:
    """Add the version records of a batch to the filings table (see ``Runs`` for how its files stay few).

    A list-date window skips files by their statistics. A folder per day would add a file per touched
    day on every batch.
    """
    Runs(records.sparkSession, table_path).append(records.select(*VERSION_COLUMNS), _by_list_date)


def read_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """The version records of a stored filings table."""
    return Runs(spark, table_path).read(VERSION_SCHEMA)


def read_filings(spark: SparkSession, table_path: str) -> DataFrame:
    """The current filings of a stored filings table."""
    return current_filings(read_versions(spark, table_path))


def merge_filing_batch(batch_rows: DataFrame, table_path: str) -> None:
    """Upsert a batch of landed index rows into a stored filings table.

    Documents first seen are inserted, refetched ones superseded by their
    latest version and withdrawn ones hidden, all by appending the batch's
    version records; the table is never rebuilt as a whole, and a replayed
    batch changes nothing in the view.
    """
    write_versions(batch_rows, table_path)
