"""Governance and accounting risk checks over the two-period statement.

Each check returns its number and an ASCII verdict; a zero denominator gives
a NULL number and 'NO_DATA'. The verdicts are expressions over one row that holds
a report's statement and what else a check needs, so all of them fit one projection
(`all_verdicts`); each `*_check` function projects one of them with its numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.config import LOOSE_SLOAN_SECTORS, MANUFACTURING_SECTORS


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den != 0, num / den)


def profit_ratio() -> F.Column:
    """Net income relative to total assets."""
    return _ratio(F.col("net_income_cur"), F.col("total_assets_cur"))


def big_bath_verdict() -> F.Column:
    ratio = profit_ratio()
    return (F.when(ratio.isNull(), "NO_DATA").when(ratio < -0.10, "BIG_BATH")
            .when(ratio < -0.05, "LOSS").otherwise("OK"))


def big_bath_check(statements: DataFrame) -> DataFrame:
    return statements.select("doc_id", profit_ratio().alias("ratio"), big_bath_verdict().alias("verdict"))


def _mentions() -> F.Column:
    return F.coalesce("rp_mentions", F.lit(0)).cast("bigint")


def _amount_ratio() -> F.Column:
    amount = F.coalesce("rp_amount", F.lit(0.0))
    return F.when(F.col("sales_cur") > 0, amount / F.col("sales_cur")).otherwise(F.lit(0.0))


def mention_verdict() -> F.Column:
    return F.when(_mentions() <= 5, "OK").when(_mentions() <= 20, "CAUTION").otherwise("ABNORMAL")


def related_party_check(statements: DataFrame, mentions: DataFrame, amounts: DataFrame) -> DataFrame:
    s = (statements.select("doc_id", "sales_cur")
         .join(mentions, "doc_id", "left").join(amounts, "doc_id", "left"))
    return s.select("doc_id", _mentions().alias("rp_mentions"), mention_verdict().alias("mention_verdict"),
                    F.coalesce("rp_amount", F.lit(0.0)).alias("rp_amount"), _amount_ratio().alias("amount_ratio"),
                    (_amount_ratio() > 0.10).alias("large"))


def _days_to_submission() -> F.Column:
    return F.datediff(F.to_date("submit_ts"), F.col("period_end"))


def late_filing_verdict() -> F.Column:
    days = _days_to_submission()
    return F.when(days.isNull(), "NO_DATA").when(days > 100, "LATE").otherwise("OK")


def late_filing_check(statements: DataFrame, filings: DataFrame, metadata: DataFrame) -> DataFrame:
    s = (statements.select("doc_id").join(filings.select("doc_id", "submit_ts"), "doc_id", "left")
         .join(metadata.select("doc_id", "period_end"), "doc_id", "left"))
    return s.select("doc_id", "period_end", F.to_date("submit_ts").alias("submit_date"),
                    _days_to_submission().alias("days"), late_filing_verdict().alias("verdict"))


def _dechow_logit() -> F.Column:
    mean_assets = (F.col("total_assets_cur") + F.col("total_assets_prev")) / 2
    d_wc = ((F.col("current_assets_cur") - F.col("current_liabilities_cur"))
            - (F.col("current_assets_prev") - F.col("current_liabilities_prev")))
    d_rec = F.col("receivables_cur") - F.col("receivables_prev")
    d_inv = F.col("inventory_cur") - F.col("inventory_prev")
    return F.when(mean_assets != 0, -7.893 + (0.79 * d_wc + 2.518 * d_rec + 1.191 * d_inv) / mean_assets)


def _dechow_probability() -> F.Column:
    logit = _dechow_logit()
    return F.when(logit.isNotNull(), 1.0 / (1.0 + F.exp(-logit)))


def dechow_verdict() -> F.Column:
    prob = _dechow_probability()
    return F.when(prob.isNull(), "NO_DATA").when(prob > 0.01, "HIGH").otherwise("OK")


def dechow_probability(statements: DataFrame) -> DataFrame:
    return statements.select("doc_id", _dechow_logit().alias("logit"), _dechow_probability().alias("probability"),
                             dechow_verdict().alias("verdict"))


def accrual_ratio() -> F.Column:
    """The Sloan ratio on current total assets."""
    return _ratio(F.col("net_income_cur") - F.col("op_cash_flow_cur"), F.col("total_assets_cur"))


def sloan_verdict() -> F.Column:
    ratio = accrual_ratio()
    limit = F.when(F.col("sector").isin(*LOOSE_SLOAN_SECTORS), 0.25).otherwise(0.10)
    return F.when(ratio.isNull(), "NO_DATA").when(F.abs(ratio) > limit, "CAUTION").otherwise("OK")


def sloan_ratio_check(statements: DataFrame, sectors: DataFrame) -> DataFrame:
    s = statements.join(sectors.select("code", "sector"), "code", "left")
    return s.select("doc_id", "sector", accrual_ratio().alias("ratio"), sloan_verdict().alias("verdict"))


TURNOVER_ITEMS = (("receivables", "SLOW_COLLECTION"), ("inventory", "EXCESS_STOCK"), ("payables", "LATE_PAYMENT"))


def months_of_sales(item: str) -> F.Column:
    """How many months of sales an item of the current statement stands for; NULL without sales."""
    cur, sales = F.col(f"{item}_cur"), F.col("sales_cur")
    return F.when((cur > 0) & (sales != 0), 12 * cur / sales)


def _previous_months(item: str) -> F.Column:
    prev, sales = F.col(f"{item}_prev"), F.col("sales_prev")
    return F.when(months_of_sales(item).isNotNull() & (prev != 0) & (sales != 0), 12 * prev / sales)


def _turnover_flag(item: str, flag: str) -> F.Column:
    return F.when(months_of_sales(item) - _previous_months(item) > 1.0, F.lit(flag))


def turnover_months(statements: DataFrame) -> DataFrame:
    rows = [F.struct(F.lit(item).alias("item"), months_of_sales(item).alias("months_cur"),
                     _previous_months(item).alias("months_prev"),
                     (months_of_sales(item) - _previous_months(item)).alias("change"),
                     _turnover_flag(item, flag).alias("flag")) for item, flag in TURNOVER_ITEMS]
    return (statements.filter(F.col("sales_cur") != 0)
            .select("doc_id", F.inline(F.array(*rows))))


def turnover_flags() -> F.Column:
    """The flags of all items, comma-joined; '' without any."""
    return F.array_join(F.array_compact(F.array(*[_turnover_flag(*item) for item in TURNOVER_ITEMS])), ",")


def _altman() -> tuple[F.Column, F.Column, F.Column]:
    ta = F.col("total_assets_cur")
    x1 = (F.col("current_assets_cur") - F.col("current_liabilities_cur")) / ta
    x2 = F.col("retained_earnings_cur") / ta
    x3 = F.col("op_income_cur") / ta
    x4 = F.col("net_assets_cur") / F.greatest(F.lit(1.0), ta - F.col("net_assets_cur"))
    manuf = F.col("sector").isin(*MANUFACTURING_SECTORS)
    z_m = 1.2 * x1 + 1.4 * x2 + 3.3 * x3 + 0.6 * x4 + F.col("sales_cur") / ta
    z_o = 6.56 * x1 + 3.26 * x2 + 6.72 * x3 + 1.05 * x4
    fin = F.coalesce("is_financial", F.lit(False))
    z = F.when(~fin & (ta != 0), F.when(manuf, z_m).otherwise(z_o))
    model = F.when(fin, "NOT_APPLICABLE").when(manuf, "MANUFACTURING").otherwise("NON_MANUFACTURING")
    verdict = (F.when(fin, "NOT_APPLICABLE").when(ta == 0, "NO_DATA")
               .when(manuf, F.when(z < 1.23, "DISTRESS").when(z < 2.90, "GREY").otherwise("SAFE"))
               .otherwise(F.when(z < 1.1, "DISTRESS").otherwise("SAFE")))
    return model, z, verdict


def altman_z_score(statements: DataFrame, sectors: DataFrame, financial: DataFrame) -> DataFrame:
    s = (statements.join(sectors.select("code", "sector"), "code", "left")
         .join(financial.select("code", "is_financial"), "code", "left"))
    model, z, verdict = _altman()
    return s.select("doc_id", model.alias("model"), z.alias("z"), verdict.alias("verdict"))


def all_verdicts() -> list[F.Column]:
    """Every check's verdict over a row with the statement, submit_ts, period_end, sector, is_financial,
    rp_mentions and rp_amount of a report."""
    return [big_bath_verdict().alias("big_bath"), mention_verdict().alias("related_party"),
            (_amount_ratio() > 0.10).alias("related_party_large"), late_filing_verdict().alias("late_filing"),
            dechow_verdict().alias("dechow"), sloan_verdict().alias("sloan"), turnover_flags().alias("turnover_flags"),
            _altman()[2].alias("altman")]
