"""Changes between a company's consecutive annual reports: auditor rotation and risk verdicts.

Both read the history of every annual report (one row per report) and compare
each report with the same company's previous one, ordered by fiscal period
end, then submission time, then doc_id. A company files one annual report a
year, so a window per company holds a handful of rows however large the
history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The verdict columns of the history table that are compared report to report.
CHECK_COLUMNS = ("big_bath", "related_party", "late_filing", "dechow", "sloan", "altman")


def _in_order(key: str = "code") -> Window:
    return Window.partitionBy(key).orderBy(F.col("period_end").asc_nulls_first(),
                                           F.col("submit_ts").asc_nulls_first(), F.col("doc_id"))


def auditor_changes(reports: DataFrame) -> DataFrame:
    """Reports whose audit firm differs from the company's previous report.

    reports: (code, doc_id, period_end, submit_ts, auditor, category) per annual report.
    A report without a previous one, or whose auditor is unknown ('不明') on
    either side, is not a change.
    """
    w = _in_order()
    r = reports.select(
        "code", "doc_id", "period_end", "submit_ts", "auditor", "category",
        F.lag("doc_id").over(w).alias("previous_doc_id"),
        F.lag("auditor").over(w).alias("previous_auditor"),
        F.lag("category").over(w).alias("previous_category"))
    known = (F.col("auditor") != "不明") & (F.col("previous_auditor") != "不明")
    return r.filter(F.col("previous_doc_id").isNotNull() & known & (F.col("auditor") != F.col("previous_auditor"))) \
        .select("code", "doc_id", "period_end", "previous_doc_id", "previous_auditor", "auditor",
                "previous_category", "category")


def risk_verdict_changes(history: DataFrame) -> DataFrame:
    """One row per report and check whose verdict differs from the company's previous report."""
    checks = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("string").alias("verdict"))
                       for c in CHECK_COLUMNS])
    long = history.select("code", "doc_id", "period_end", "submit_ts", F.inline(checks))
    w = Window.partitionBy("code", "check").orderBy(F.col("period_end").asc_nulls_first(),
                                                    F.col("submit_ts").asc_nulls_first(), F.col("doc_id"))
    r = long.select("code", "doc_id", "period_end", "check", "verdict",
                    F.lag("doc_id").over(w).alias("previous_doc_id"),
                    F.lag("verdict").over(w).alias("previous_verdict"))
    changed = F.col("previous_doc_id").isNotNull() & ~F.col("verdict").eqNullSafe(F.col("previous_verdict"))
    return r.filter(changed).select("code", "doc_id", "period_end", "check", "previous_doc_id",
                                    "previous_verdict", "verdict")


def auditor_tenure(reports: DataFrame) -> DataFrame:
    """Per annual report: how many consecutive reports, up to and including it, the
    same audit firm signed for the company. An unknown auditor ('不明') starts a new
    run, since continuity cannot be shown.

    reports: (code, doc_id, period_end, submit_ts, auditor, category) per annual report.
    """
    w = _in_order()
    changed = (F.lag("auditor").over(w).isNull() | (F.col("auditor") != F.lag("auditor").over(w))
               | (F.col("auditor") == "不明"))
    runs = reports.withColumn("_run", F.sum(F.when(changed, 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    tenure = F.row_number().over(Window.partitionBy("code", "_run").orderBy(
        F.col("period_end").asc_nulls_first(), F.col("submit_ts").asc_nulls_first(), F.col("doc_id")))
    return runs.select("code", "doc_id", "period_end", "auditor", "category", tenure.alias("tenure"))
