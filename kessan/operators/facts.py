"""XBRL facts -> values, cover-page metadata and the risk screen's statements.

Inputs are the stored shred outputs: ``facts`` rows carry the period of the
context they reference (``context_id`` is NULL when the reference names no
readable context of the same member), ``contexts`` one row per context and
``member_info`` one summary per member. Every order-dependent choice is a
``min_by``/``max_by`` over stored ordinals (file_ord, fact_ord, tag_ord).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kessan.config import ADDITIVE_CONCEPTS, PRIORITY_CONCEPTS, STATEMENT_CONCEPTS, SUMMARY_ITEMS
from kessan.functions.columns import INTEGER_PATTERN, contains_any, iso_date, to_number, utrim

EXCLUDED_CONTEXT_WORDS = ("Separate", "Individual", "Segment", "Row", "Column")


# ---------------------------------------------------------------- values

def fact_number(text: str | F.Column = "text") -> F.Column:
    """The number in a fact's trimmed text (scale and sign not applied)."""
    return to_number(utrim(text))


def scaled_value() -> F.Column:
    """number x 10^scale, negated when sign is '-'; NULL if text or scale is bad."""
    scale = utrim("scale")
    scale_ok = F.col("scale").isNull() | F.coalesce(scale.rlike(INTEGER_PATTERN), F.lit(False))
    exponent = F.coalesce(scale.try_cast("int"), F.lit(0))
    v = fact_number() * F.pow(F.lit(10.0), exponent)
    v = F.when(F.col("sign") == "-", -v).otherwise(v)
    return F.when(scale_ok, v)


def normalize_fact_values(facts: DataFrame) -> DataFrame:
    return (facts.select("doc_id", "file_ord", "fact_ord", scaled_value().alias("value"))
            .filter(F.col("value").isNotNull()))


def duration_days() -> F.Column:
    return F.when(F.col("period_type") == "duration",
                  F.datediff("end_date", "start_date")).otherwise(F.lit(0))


def annualized(value: F.Column, days: F.Column) -> F.Column:
    """Scale a partial-year flow to a yearly rate (bands inclusive)."""
    return (F.when((days >= 80) & (days <= 100), value * 4)
            .when((days >= 170) & (days <= 200), value * 2)
            .when((days >= 260) & (days <= 280), value * 12 / 9)
            .when((days > 0) & (days < 350), value * 365 / days)
            .otherwise(value))


def annualize_flows(facts: DataFrame) -> DataFrame:
    known = facts.filter(F.col("context_id").isNotNull())
    v = known.select("doc_id", "file_ord", "fact_ord", duration_days().alias("days"),
                     scaled_value().alias("value")).filter(F.col("value").isNotNull())
    return v.withColumn("annualized", annualized(F.col("value"), F.col("days")))


def concept_map(concept_tags: DataFrame) -> DataFrame:
    """The concept map with repeated (profile, concept, tag) rows collapsed."""
    return concept_tags.groupBy("profile", "concept", "tag").agg(F.min("tag_ord").alias("tag_ord"))


def bind_facts(facts: DataFrame, concepts: DataFrame) -> DataFrame:
    """Facts with a known context, once per concept their exact tag maps to.

    The concept map is a fixed list of a few hundred tags: broadcast.
    """
    known = facts.filter(F.col("context_id").isNotNull())
    return known.join(F.broadcast(concepts), "tag").select(
        "doc_id", "file_ord", "fact_ord", "profile", "concept", "tag", "tag_ord",
        "context_id", "period_type", "start_date", "end_date", "first_member", "text")


# ------------------------------------------------------- cover-page metadata

def _last(value: F.Column, cond: F.Column, order: str = "fact_ord") -> F.Column:
    """value of the row with the greatest ordinal among rows meeting cond."""
    return F.max_by(F.when(cond, value), F.when(cond, F.col(order)))


def dei_by_member(facts: DataFrame) -> DataFrame:
    """Per member: the last period end, accounting standard and consolidation flag."""
    dei = facts.filter(F.contains(F.col("tag"), F.lit("DEI")))
    is_pe = F.contains(F.col("tag"), F.lit("CurrentPeriodEndDate"))
    is_std = F.contains(F.col("tag"), F.lit("AccountingStandards"))
    is_cons = F.contains(F.col("tag"), F.lit("WhetherConsolidatedFinancialStatementsArePrepared"))
    text = F.coalesce(utrim("text"), F.lit(""))
    return dei.groupBy("doc_id", "file_ord").agg(
        F.max(is_pe).alias("has_pe_fact"),
        _last(text, is_pe).alias("pe_text"),
        _last(text, is_std).alias("std_text"),
        _last(F.lower(text) == "true", is_cons).alias("cons_flag"),
    )


def infer_period_end(docs: DataFrame, facts: DataFrame, member_info: DataFrame) -> DataFrame:
    """Documents without any cover-page period end: the latest context date
    text of the first member that has context dates (a kept quirk: usually
    the filing-date context)."""
    with_pe = facts.filter(F.contains("tag", F.lit("DEI")) & F.contains("tag", F.lit("CurrentPeriodEndDate")))
    todo = docs.select("doc_id").join(with_pe.select("doc_id").distinct(), "doc_id", "left_anti")
    cand = member_info.filter(F.col("ctx_max_end_text").isNotNull()).join(todo, "doc_id", "left_semi")
    first = F.min_by(F.struct("file_ord", "ctx_max_end_text"), F.col("file_ord"))
    return (cand.groupBy("doc_id").agg(first.alias("f"))
            .select("doc_id", "f.file_ord", F.col("f.ctx_max_end_text").alias("inferred_text")))


def filing_metadata(docs: DataFrame, members: DataFrame, facts: DataFrame, member_info: DataFrame,
                    member_auditors: DataFrame) -> DataFrame:
    """Period end, accounting standard, consolidation flag and auditor per document.

    Members are taken in file order, stopping after the first member at which
    both a period end and an auditor are known; later members never count.
    """
    kept = members.filter(F.col("file_ord").isNotNull()).select("doc_id", "file_ord") \
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    m = (kept.join(dei_by_member(facts), ["doc_id", "file_ord"], "left")
         .join(member_auditors.select("doc_id", "file_ord", "raw", "tier"), ["doc_id", "file_ord"], "left"))
    has_pe = F.coalesce(F.col("pe_text") != "", F.lit(False))
    has_aud = F.col("raw").isNotNull()
    upto = Window.partitionBy("doc_id").orderBy("file_ord").rowsBetween(Window.unboundedPreceding, 0)
    m = (m.withColumn("_pe", has_pe).withColumn("_aud", has_aud)
         .withColumn("_both", F.max("_pe").over(upto) & F.max("_aud").over(upto)))
    stop = F.min(F.when(F.col("_both"), F.col("file_ord"))).over(Window.partitionBy("doc_id"))
    taken = m.withColumn("_stop", stop).filter(F.col("_stop").isNull() | (F.col("file_ord") <= F.col("_stop")))
    std_ok = F.col("std_text").isNotNull() & (F.col("std_text") != "") & (F.col("std_text") != "Japan GAAP")
    meta = taken.groupBy("doc_id").agg(
        _last(F.col("pe_text"), F.col("_pe"), "file_ord").alias("pe_text"),
        _last(F.col("std_text"), std_ok, "file_ord").alias("standard"),
        _last(F.col("cons_flag"), F.col("cons_flag").isNotNull(), "file_ord").alias("is_consolidated"),
        _last(F.struct("raw", "tier", "file_ord"), F.col("_aud"), "file_ord").alias("aud"),
    )
    inferred = infer_period_end(docs, facts, member_info).select("doc_id", "inferred_text")
    meta = meta.join(inferred, "doc_id", "left")
    pe_text = F.coalesce(F.col("pe_text"), F.col("inferred_text"))
    return meta.select(
        "doc_id",
        pe_text.alias("period_end_text"),
        iso_date(pe_text).alias("period_end"),
        F.coalesce("standard", F.lit("Japan GAAP")).alias("standard"),
        F.coalesce("is_consolidated", F.lit(True)).alias("is_consolidated"),
        F.col("aud.raw").alias("auditor_raw"),
        F.col("aud.tier").alias("auditor_tier"),
        F.col("aud.file_ord").alias("auditor_file_ord"),
    )


def related_party_mentions(docs: DataFrame, member_info: DataFrame) -> DataFrame:
    return (member_info.join(docs.select("doc_id"), "doc_id", "left_semi")
            .groupBy("doc_id").agg(F.sum("rp_mentions").cast("bigint").alias("rp_mentions")))


def related_party_amounts(docs_with_members: DataFrame, facts: DataFrame) -> DataFrame:
    """Sum of |amount| of related-party transaction facts in every context."""
    rp = facts.filter(F.contains("tag", F.lit("RelatedPartyTransactions")) & F.contains("tag", F.lit("Amount")))
    sums = (rp.join(docs_with_members.select("doc_id"), "doc_id", "left_semi")
            .groupBy("doc_id").agg(F.sum(F.abs(fact_number())).alias("rp_amount")))
    return (docs_with_members.select("doc_id").join(sums, "doc_id", "left")
            .select("doc_id", F.coalesce("rp_amount", F.lit(0.0)).alias("rp_amount")))


# ------------------------------------------------ statement contexts (risk)

def statement_period(period_end: F.Column) -> F.Column:
    """'Current', 'Previous' or NULL for a row with context id, member and end date."""
    cid = F.col("context_id")
    excluded = contains_any(cid, EXCLUDED_CONTEXT_WORDS)
    bad_member = F.col("first_member").isNotNull() & ~F.contains(F.col("first_member"), F.lit("ConsolidatedMember"))
    end = F.col("end_date")
    prev = F.add_months(period_end, -12)
    period = (F.when((end == period_end) | (end == F.date_add(period_end, 1)), F.lit("Current"))
              .when((end == prev) | (end == F.date_add(prev, 1)), F.lit("Previous")))
    return F.when(~excluded & ~bad_member & period_end.isNotNull(), period)


def classify_statement_contexts(contexts: DataFrame, metadata: DataFrame) -> DataFrame:
    pe = metadata.filter(F.col("period_end").isNotNull()).select("doc_id", "period_end")
    c = contexts.join(pe, "doc_id")
    return (c.withColumn("period", statement_period(F.col("period_end")))
            .filter(F.col("period").isNotNull())
            .select("doc_id", "file_ord", "context_id", "period",
                    F.contains("context_id", F.lit("NonConsolidated")).alias("is_nc")))


def statement_candidates(bound: DataFrame, metadata: DataFrame, profile: str) -> DataFrame:
    """Bound facts of a profile in a Current/Previous context with a numeric value."""
    pe = metadata.filter(F.col("period_end").isNotNull()).select("doc_id", "period_end")
    b = bound.filter(F.col("profile") == profile).join(pe, "doc_id")
    return (b.withColumn("period", statement_period(F.col("period_end")))
            .withColumn("is_nc", F.contains("context_id", F.lit("NonConsolidated")))
            .withColumn("value", fact_number())
            .filter(F.col("period").isNotNull() & F.col("value").isNotNull()))


def resolve_by_priority(bound: DataFrame, metadata: DataFrame) -> DataFrame:
    """One value per document, concept and period: the best tag first, then
    the first file, consolidated before parent-only, the first fact."""
    cand = statement_candidates(bound, metadata, "priority")
    order = F.struct("tag_ord", "file_ord", "is_nc", "fact_ord")
    return (cand.groupBy("doc_id", "concept", "period")
            .agg(F.min_by(F.struct("value", "tag", "context_id"), order).alias("b"))
            .select("doc_id", "concept", "period", "b.value", "b.tag", "b.context_id"))


def sum_tag_groups(bound: DataFrame, metadata: DataFrame) -> DataFrame:
    """Receivables, inventory, payables: per tag, the first file with a value,
    its consolidated facts summed (else its parent-only ones), then summed
    over tags. A fact written twice counts twice."""
    cand = statement_candidates(bound, metadata, "additive")
    per_file = cand.groupBy("doc_id", "concept", "period", "tag", "file_ord").agg(
        F.sum(F.when(~F.col("is_nc"), F.col("value"))).alias("cons"),
        F.sum(F.when(F.col("is_nc"), F.col("value"))).alias("nc"))
    per_file = per_file.withColumn("amount", F.coalesce("cons", "nc"))
    per_tag = per_file.groupBy("doc_id", "concept", "period", "tag").agg(
        F.min_by(F.col("amount"), F.col("file_ord")).alias("amount"))
    return per_tag.groupBy("doc_id", "concept", "period").agg(F.sum("amount").alias("value"))


STATEMENT_COLUMNS = tuple(f"{c}_{p}" for _, c in STATEMENT_CONCEPTS for p in ("cur", "prev"))


def pivot_statements(docs_with_members: DataFrame, by_priority: DataFrame, tag_groups: DataFrame) -> DataFrame:
    """Two-period, fourteen-item statement per document; absent items are 0."""
    vals = (by_priority.select("doc_id", "concept", "period", "value")
            .unionByName(tag_groups.select("doc_id", "concept", "period", "value")))
    aggs = []
    for concept, name in STATEMENT_CONCEPTS:
        for period, suffix in (("Current", "cur"), ("Previous", "prev")):
            cond = (F.col("concept") == concept) & (F.col("period") == period)
            aggs.append(F.max(F.when(cond, F.col("value"))).alias(f"{name}_{suffix}"))
    wide = vals.groupBy("doc_id").agg(*aggs)
    out = docs_with_members.select("doc_id", "code").join(wide, "doc_id", "left")
    return out.select("doc_id", "code", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in STATEMENT_COLUMNS])


def statement_summary(statements: DataFrame) -> DataFrame:
    """Eight headline items in millions of yen, '-' for exactly zero."""
    def shown(c: str) -> F.Column:
        millions = F.bround(F.col(c) / 1_000_000, 0).cast("bigint")
        return F.when(F.col(c) == 0, F.lit("-")).otherwise(F.format_number(millions, 0))

    items = F.array(*[
        F.struct(F.lit(i).alias("item_ord"), F.lit(item).alias("item"),
                 shown(f"{col}_cur").alias("current"), shown(f"{col}_prev").alias("previous"))
        for i, (item, col) in enumerate(SUMMARY_ITEMS, start=1)])
    return statements.select("doc_id", F.inline(items))


__all__ = [
    "ADDITIVE_CONCEPTS", "PRIORITY_CONCEPTS", "annualize_flows", "bind_facts", "classify_statement_contexts",
    "concept_map", "filing_metadata", "infer_period_end", "normalize_fact_values", "pivot_statements",
    "related_party_amounts", "related_party_mentions", "resolve_by_priority", "statement_summary",
    "sum_tag_groups",
]
