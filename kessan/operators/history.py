"""What a company's reports say about each other over the years: corrected figures and unusual ratios.

All functions take a row per report with the company's code. A company files a handful of annual
reports and corrections, so windows over a company or one of its fiscal years stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kessan.operators import risk

FISCAL_YEAR = ("code", "period_end")


def restatements(reports: DataFrame, statements: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Figures that each correction of an annual report changed: one row per correction, item and period.

    A correction (doc_type '130') is compared with the version before it: of the same company and
    fiscal year, the report submitted last before it (of several at that moment, the smallest doc_id).
    0 means that a statement lacks the item, so an item that is 0 on either side is no change.
    Versions without a fiscal year or submission time are left out.
    """
    versions = reports.where("doc_type in ('120', '130') and period_end is not null and submit_ts is not null")
    moments = versions.groupBy(*FISCAL_YEAR, "submit_ts").agg(F.min("doc_id").alias("first"))
    earlier = F.lag("first").over(Window.partitionBy(*FISCAL_YEAR).orderBy("submit_ts"))
    pairs = (versions.where("doc_type = '130'").select("doc_id", *FISCAL_YEAR, "submit_ts")
             .join(moments.withColumn("original_doc_id", earlier), [*FISCAL_YEAR, "submit_ts"])
             .where("original_doc_id is not null").select("doc_id", "original_doc_id", *FISCAL_YEAR))
    figures = F.struct(*columns)
    both = (pairs.join(statements.select("doc_id", figures.alias("new")), "doc_id")
            .join(statements.select(F.col("doc_id").alias("original_doc_id"), figures.alias("old")), "original_doc_id"))
    changes = F.array(*[
        F.struct(F.lit(name.rpartition("_")[0]).alias("item"),
                 F.lit("Current" if name.endswith("_cur") else "Previous").alias("period"),
                 F.col(f"old.{name}").alias("original"), F.col(f"new.{name}").alias("corrected")) for name in columns])
    changed = F.filter(changes, lambda c: (c["original"] != 0) & (c["corrected"] != 0) & (c["original"] != c["corrected"]))
    return both.select("doc_id", "original_doc_id", *FISCAL_YEAR, F.inline(changed)).select(
        "doc_id", "item", "period", "original_doc_id", *FISCAL_YEAR, "original", "corrected",
        ((F.col("corrected") - F.col("original")) / F.abs("original")).alias("change_ratio"))


def filing_delay_trend(reports: DataFrame) -> DataFrame:
    """Days from fiscal year end to submission of each annual report, and the change from the year before.

    The report before is that of the greatest earlier fiscal year that the company has one for; of
    several, the one submitted first, then the smallest doc_id. A change above 0 is a longer delay.
    """
    days = F.datediff(F.to_date("submit_ts"), F.col("period_end"))
    rows = reports.select("doc_id", *FISCAL_YEAR, "submit_ts", F.to_date("submit_ts").alias("submit_date"), days.alias("days"))
    first = F.min(F.struct(F.col("submit_ts").isNull(), "submit_ts", "doc_id", "days"))
    years = rows.where("period_end is not null").groupBy(*FISCAL_YEAR).agg(first.alias("first"))
    before = F.lag("first").over(Window.partitionBy("code").orderBy("period_end"))
    return rows.join(years.select(*FISCAL_YEAR, before.alias("prev")), [*FISCAL_YEAR], "left").select(
        "doc_id", *FISCAL_YEAR, "submit_date", "days", F.col("prev.doc_id").alias("prev_doc_id"),
        F.col("prev.days").alias("prev_days"), (F.col("days") - F.col("prev.days")).alias("change"))


def one_per_year(reports: DataFrame) -> DataFrame:
    """The report submitted last for each company and fiscal year; ties go to the smallest doc_id."""
    last = Window.partitionBy(*FISCAL_YEAR).orderBy(F.col("submit_ts").desc_nulls_last(), "doc_id")
    return (reports.where("period_end is not null").withColumn("_place", F.row_number().over(last))
            .where("_place = 1").drop("_place"))


def statement_anomalies(reports: DataFrame, statements: DataFrame, years: int = 10, least: int = 5) -> DataFrame:
    """Each report's risk ratios against those of the company's `years` reports before it.

    A row needs a value and at least `least` earlier ones. z is how many sample standard deviations
    the value lies from their mean; NULL where all earlier values are equal. Only earlier reports
    count, so a row never changes when later ones arrive.
    """
    measures = {"accruals": risk.accrual_ratio(), "profit": risk.profit_ratio(),
                **{item: risk.months_of_sales(item) for item, _ in risk.TURNOVER_ITEMS}}
    rows = one_per_year(reports).select("doc_id", "period_end").join(statements, "doc_id").select(
        "doc_id", *FISCAL_YEAR, F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value"))
                                                   for name, value in measures.items()])))
    before = Window.partitionBy("code", "measure").orderBy("period_end").rowsBetween(-years, -1)
    seen = rows.withColumns({
        "n_history": F.count("value").over(before).cast("int"), "mean": F.avg("value").over(before),
        "sd": F.when(F.min("value").over(before) == F.max("value").over(before), 0.0)
               .otherwise(F.stddev_samp("value").over(before))})
    return seen.where((F.col("n_history") >= least) & F.col("value").isNotNull()).select(
        "doc_id", "measure", *FISCAL_YEAR, "value", "n_history", "mean", "sd",
        F.when(F.col("sd") != 0, (F.col("value") - F.col("mean")) / F.col("sd")).alias("z"))


BACKTESTED = ("big_bath", "related_party", "related_party_large", "late_filing", "dechow", "sloan", "turnover_flags", "altman")


def risk_check_backtest(checks: DataFrame, restated: DataFrame) -> DataFrame:
    """How often reports with each verdict of each check were later corrected in their figures.

    checks: one row per report with its verdicts and `listed_period_end`, the fiscal year in the
    filing index; restated: any rows with the company and fiscal year of corrected reports.
    lift compares a verdict's share of corrected reports with that of all reports.
    """
    known = restated.select("code", F.col("period_end").alias("listed_period_end"), F.lit(1).alias("hit")).distinct()
    verdicts = F.array(*[F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c).cast("string"), F.lit("")).alias("verdict"))
                         for c in BACKTESTED])
    counts = (checks.join(known, ["code", "listed_period_end"], "left").select("hit", F.inline(verdicts))
              .groupBy("check_name", "verdict").agg(F.count(F.lit(1)).alias("n_reports"), F.count("hit").alias("n_restated")))
    check = Window.partitionBy("check_name")  # every report has one verdict of each check
    overall = F.sum("n_restated").over(check) / F.sum("n_reports").over(check)
    share = F.col("n_restated") / F.col("n_reports")
    return counts.select("check_name", "verdict", "n_reports", "n_restated", share.alias("restated_share"),
                         F.when(overall > 0, share / overall).alias("lift"))
