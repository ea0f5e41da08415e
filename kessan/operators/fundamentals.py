"""Point-in-time fundamentals for the factor screen.

For each (as_of, doc_id) chosen by ``filing_as_of`` only the document's first
member is read, and only if it is valid UTF-8 and well-formed. Contexts are
admitted up to as_of + 90 days; a target reporting date anchors the search;
each concept then takes the best-scoring candidate fact. Everything is keyed
by (as_of, doc_id) because admission depends on the as-of date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.config import ANCHOR_TAGS, FLOW_CONCEPTS, PARENT_PREFERRED_CONCEPTS, PRIOR_CONCEPTS
from kessan.functions.columns import one_year_earlier, utrim
from kessan.operators.facts import annualized, duration_days, scaled_value

KEY = ("as_of", "doc_id")
# The scored concepts the fundamentals are built from.
SCORED = ("Assets", "NetAssets", "Cash", "Debt", "OpIncome", "NetIncome", "Depreciation",
          "IssuedShares", "TreasuryShares", "OpeCF", "Capex")


def usable_first_members(members: DataFrame, member_info: DataFrame) -> DataFrame:
    """Documents whose first member is valid UTF-8 and well-formed XML."""
    first = members.filter((F.col("file_ord") == 1) & F.col("valid_utf8")).select("doc_id")
    ok = member_info.filter((F.col("file_ord") == 1) & F.col("well_formed")).select("doc_id")
    return first.join(ok, "doc_id", "left_semi")


def _admission(as_of: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    cid = F.col("context_id")
    admitted = F.col("end_date") <= F.date_add(as_of, 90)
    is_cons = ~F.contains(cid, F.lit("NonConsolidated")) & ~F.contains(cid, F.lit("Separate"))
    is_prior = F.lower(cid).rlike("prior|prev|ly")
    return admitted, is_cons, is_prior


def admit_contexts(selected: DataFrame, contexts: DataFrame, usable: DataFrame) -> DataFrame:
    """Contexts of each selected filing's first member ending by as_of + 90 days."""
    sel = selected.select("as_of", "doc_id").join(usable, "doc_id", "left_semi")
    c = contexts.filter(F.col("file_ord") == 1).join(sel, "doc_id")
    admitted, is_cons, is_prior = _admission(F.col("as_of"))
    return c.filter(admitted).select("as_of", "doc_id", "context_id", "period_type", "start_date", "end_date",
                                     is_cons.alias("is_consolidated"), is_prior.alias("is_prior"))


def admitted_facts(selected: DataFrame, facts: DataFrame, usable: DataFrame) -> DataFrame:
    """Facts of each selected filing's first member whose context is admitted."""
    sel = selected.select("as_of", "doc_id").join(usable, "doc_id", "left_semi")
    f = facts.filter((F.col("file_ord") == 1) & F.col("context_id").isNotNull()).join(sel, "doc_id")
    admitted, is_cons, is_prior = _admission(F.col("as_of"))
    return (f.filter(admitted)
            .withColumn("is_consolidated", is_cons).withColumn("is_prior", is_prior))


def anchor_target_date(admitted_ctx: DataFrame, admitted_fx: DataFrame) -> DataFrame:
    """Greatest end date among anchor-tag facts with text; else among all admitted contexts."""
    anchored = (admitted_fx.filter(F.col("tag").isin(*ANCHOR_TAGS) & (F.coalesce(utrim("text"), F.lit("")) != ""))
                .groupBy(*KEY).agg(F.max("end_date").alias("anchor_end")))
    every = admitted_ctx.groupBy(*KEY).agg(F.max("end_date").alias("ctx_end"))
    return (every.join(anchored, list(KEY), "left")
            .select(*KEY, F.coalesce("anchor_end", "ctx_end").alias("target_date")))


def scored_candidates(admitted_fx: DataFrame, targets: DataFrame, concepts: DataFrame) -> DataFrame:
    """Admitted facts with text and a value, bound to scored concepts, beside
    their target date; the value is annualised for flow concepts."""
    scored = F.broadcast(concepts.filter(F.col("profile") == "scored").select("concept", "tag", "tag_ord"))
    f = (admitted_fx.filter(F.coalesce(utrim("text"), F.lit("")) != "")
         .withColumn("raw_value", scaled_value()).filter(F.col("raw_value").isNotNull())
         .join(scored, "tag").join(targets, list(KEY)))
    days = duration_days()
    value = F.when(F.col("concept").isin(*FLOW_CONCEPTS), annualized(F.col("raw_value"), days)) \
        .otherwise(F.col("raw_value"))
    prefer = ~F.col("concept").isin(*PARENT_PREFERRED_CONCEPTS)
    base = (F.when(F.col("is_consolidated") == prefer, 1000).otherwise(0) - F.length("context_id"))
    return f.select(*KEY, "concept", "tag", "tag_ord", "fact_ord", "context_id", "end_date", "target_date",
                    "is_prior", value.alias("value"), days.alias("duration_days"), base.alias("base_score"))


def _best(cands: DataFrame, keys: list[str], score: F.Column) -> DataFrame:
    order = F.struct(score.alias("s"), (-F.col("tag_ord")).alias("t"), (-F.col("fact_ord")).alias("f"))
    pick = F.max_by(F.struct("value", "duration_days", "context_id"), order)
    return cands.groupBy(*keys).agg(pick.alias("b")).select(*keys, "b.value", "b.duration_days", "b.context_id")


def _near(d: F.Column, t: F.Column) -> F.Column:
    return F.abs(F.datediff(d, t)) <= 90


def _complete(best: DataFrame, targets: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Every (as_of, doc_id) with a target and every named concept; no candidate gives 0, 0, NULL."""
    grid = targets.select(*KEY, F.explode(F.array(*[F.lit(n) for n in names])).alias("concept"))
    return grid.join(best, [*KEY, "concept"], "left").select(
        *KEY, "concept",
        F.coalesce("value", F.lit(0.0)).alias("value"),
        F.coalesce("duration_days", F.lit(0)).alias("duration_days"),
        "context_id")


def resolve_current_by_score(cands: DataFrame, targets: DataFrame, concepts: DataFrame) -> DataFrame:
    near = cands.filter(_near(F.col("end_date"), F.col("target_date")))
    score = F.col("base_score") - F.when(F.col("is_prior"), 5000).otherwise(0)
    best = _best(near, [*KEY, "concept"], score)
    scored = concepts.where("profile = 'scored'").select("concept").distinct().orderBy("concept").collect()  # the fixed map
    return _complete(best, targets, tuple(r.concept for r in scored))


def resolve_prior_by_score(cands: DataFrame, targets: DataFrame, concepts: DataFrame) -> DataFrame:
    prior_target = one_year_earlier(F.col("target_date"))
    older_prior = F.col("is_prior") & (F.col("end_date") < F.col("target_date"))
    c = cands.filter(F.col("concept").isin(*PRIOR_CONCEPTS)) \
        .filter(older_prior | _near(F.col("end_date"), prior_target))
    score = (F.col("base_score") + F.when(F.col("is_prior"), 5000).otherwise(0)
             + F.when(older_prior, 8000).otherwise(0))
    best = _best(c, [*KEY, "concept"], score)
    return _complete(best, targets, PRIOR_CONCEPTS)


def sum_debt_components(cands: DataFrame, targets: DataFrame) -> DataFrame:
    """Each debt tag resolved on its own, then summed (totals and parts both count)."""
    near = cands.filter((F.col("concept") == "Debt") & _near(F.col("end_date"), F.col("target_date")))
    score = F.col("base_score") - F.when(F.col("is_prior"), 5000).otherwise(0)
    per_tag = _best(near, [*KEY, "tag"], score)
    debt = per_tag.groupBy(*KEY).agg(F.sum("value").alias("debt"))
    return (targets.select(*KEY).join(debt, list(KEY), "left")
            .select(*KEY, F.coalesce("debt", F.lit(0.0)).alias("debt")))


def _wide(long: DataFrame, names: tuple[str, ...], prefix: str = "") -> DataFrame:
    aggs = []
    for n in names:
        aggs.append(F.max(F.when(F.col("concept") == n, F.col("value"))).alias(f"{prefix}{n}"))
        aggs.append(F.max(F.when(F.col("concept") == n, F.col("duration_days"))).alias(f"{prefix}{n}_days"))
    return long.groupBy(*KEY).agg(*aggs)


def net_shares_expr(issued: F.Column, treasury_raw: F.Column) -> tuple[F.Column, F.Column]:
    t = F.abs(treasury_raw)
    treasury = F.when((issued > 0) & (t > issued), F.lit(0.0)).otherwise(t)
    net = F.greatest(issued - treasury, F.lit(0.0))
    net = F.when((net == 0) & (issued > 0), issued).otherwise(net)
    return treasury, net


def fundamentals_from(current: DataFrame, prior: DataFrame, debt: DataFrame) -> DataFrame:
    """One row per (as_of, doc_id) with a target: resolved values and the
    derived share count, cash metrics and asset growth."""
    cur = _wide(current.filter(F.col("concept") != "Debt"), tuple(c for c in SCORED if c != "Debt"))
    prev = _wide(prior, PRIOR_CONCEPTS, "prev_")
    w = cur.join(prev, list(KEY), "left").join(debt, list(KEY), "left")
    issued = F.col("IssuedShares")
    treasury, net = net_shares_expr(issued, F.col("TreasuryShares"))
    capex = F.abs(F.col("Capex"))
    prev_assets = F.col("prev_Assets")
    growth = F.when(prev_assets > 0, (F.col("Assets") - prev_assets) / prev_assets).otherwise(F.lit(0.0))
    half_year = (F.col("OpIncome_days") >= 150) & (F.col("OpIncome_days") < 250)
    growth = F.when(half_year, growth * 2).otherwise(growth)
    return w.select(
        *KEY,
        F.col("Assets").alias("assets"), F.col("NetAssets").alias("net_assets"), F.col("Cash").alias("cash"),
        F.col("debt"), issued.alias("issued_shares"), treasury.alias("treasury_shares"), net.alias("net_shares"),
        F.col("OpIncome").alias("op_income"), F.col("NetIncome").alias("net_income"),
        F.col("Depreciation").alias("depreciation"), F.col("OpeCF").alias("op_cash_flow"),
        capex.alias("capex"),
        (F.col("OpIncome") + F.col("Depreciation")).alias("ebitda"),
        (F.col("debt") - F.col("Cash")).alias("net_debt"),
        (F.col("OpeCF") - capex).alias("fcf"),
        prev_assets.alias("prev_assets"),
        (F.col("prev_OpIncome") + F.col("prev_Depreciation")).alias("prev_ebitda"),
        growth.alias("asset_growth"),
    )


FUNDAMENTAL_COLUMNS = (
    "assets", "net_assets", "cash", "debt", "issued_shares", "treasury_shares", "net_shares", "op_income",
    "net_income", "depreciation", "op_cash_flow", "capex", "ebitda", "net_debt", "fcf", "prev_assets",
    "prev_ebitda", "asset_growth",
)


def extract_fundamentals(selected: DataFrame, usable: DataFrame, targets: DataFrame, values: DataFrame) -> DataFrame:
    """One row per (as_of, code) whose filing has a usable first member; a
    filing without admitted contexts keeps its row with NULL values."""
    sel = selected.select("as_of", "code", "doc_id").join(usable, "doc_id", "left_semi")
    out = sel.join(targets, list(KEY), "left").join(values, list(KEY), "left")
    return out.select("as_of", "code", "doc_id", F.col("target_date").alias("period_end"),
                      *FUNDAMENTAL_COLUMNS)
