"""The sector-neutral multi-factor model, over every as-of cross-section at once.

Every statistic is grouped by as_of (and sector group), so many dates run in
one plan and a many-date run equals its single-date runs. Medians are exact
and ranks are total, both computed without gathering a cross-section in one
task (see ``kessan.functions.distributed``). The screen runs after scoring,
because the medians are taken over the whole unfiltered cross-section.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.config import DEFAULT_FACTOR_CONFIG, MODEL_INPUTS, OTHER_SECTOR_GROUP, FactorConfig
from kessan.functions.columns import zero_fill
from kessan.functions.distributed import exact_quantiles, rank_within


def coerce_model_inputs(dataset: DataFrame) -> DataFrame:
    """The fifteen numeric inputs made total: NULL or NaN -> 0 (so a missing
    range position becomes 0, not 0.5, a kept quirk)."""
    return dataset.withColumns({c: zero_fill(c) for c in MODEL_INPUTS})


def resolve_market_cap(coerced: DataFrame) -> DataFrame:
    """Quoted cap when the cross-section has one summing to non-zero; else
    raw price x net shares. Rows with cap <= 0 are dropped."""
    computed = F.col("price_raw") * F.col("net_shares")
    if "market_cap" in coerced.columns:
        quoted = zero_fill("market_cap")
        # One row per date: a table bounded by the run's dates.
        totals = coerced.groupBy("as_of").agg(F.sum(quoted).alias("_quoted_total"))
        coerced = coerced.join(F.broadcast(totals), "as_of")
        cap = F.when(F.col("_quoted_total") != 0, quoted).otherwise(computed)
        return coerced.withColumn("market_cap", cap).drop("_quoted_total").filter(F.col("market_cap") > 0)
    return coerced.withColumn("market_cap", computed).filter(F.col("market_cap") > 0)


def valuation_ratios(df: DataFrame) -> DataFrame:
    cap = F.col("market_cap")
    tev = F.when(cap + F.col("net_debt") > 0, cap + F.col("net_debt")).otherwise(cap)
    return df.withColumns({
        "tev": tev,
        "market_cap_b": cap / 1e9,
        "tev_b": tev / 1e9,
        "fcf_yield": F.try_divide(F.col("fcf"), cap),
        "roa": F.when(F.col("assets") > 0, F.col("ebitda") / F.col("assets")).otherwise(F.lit(0.0)),
        "pbr": F.when(F.col("net_assets") > 0, cap / F.col("net_assets")),
    })


def investment_efficiency(df: DataFrame) -> DataFrame:
    d_assets = F.col("assets") - F.col("prev_assets")
    d_ebitda = F.col("ebitda") - F.col("prev_ebitda")
    prev_roa = F.when(F.col("prev_assets") > 0, F.col("prev_ebitda") / F.col("prev_assets")).otherwise(F.lit(0.05))
    efficient = F.when(d_assets <= 0, F.lit(True)).otherwise(d_ebitda >= d_assets * F.greatest(prev_roa, F.lit(0.05)))
    return df.withColumn("is_efficient", efficient)


def modified_sloan(df: DataFrame, limit: float = DEFAULT_FACTOR_CONFIG.limits.sloan_limit) -> DataFrame:
    avg = F.when(F.col("prev_assets") > 0, (F.col("assets") + F.col("prev_assets")) / 2).otherwise(F.col("assets"))
    avg = F.when(avg != 0, avg)
    earnings = F.when(F.col("net_income") == 0, F.col("op_income")).otherwise(F.col("net_income"))
    ratio = (earnings - F.col("op_cash_flow")) / avg
    return df.withColumns({
        "sloan_ratio": ratio,
        "fraud_flag": F.when(F.abs(ratio) > limit, F.lit(1)).otherwise(F.lit(0)),
    })


# The robust z-scores of the model: (output, input column, log, negated, within sector group).
MARKET_FACTORS = (
    ("m_fcf", "fcf_yield", False, False, False),
    ("m_pbr", "pbr", True, False, False),
    ("m_roa", "roa", False, False, False),
)
SECTOR_FACTORS = (
    ("z_fcf", "fcf_yield", False, False, True),
    ("z_roa", "roa", False, False, True),
    ("z_mom", "momentum_1m", False, False, True),
    ("z_tech", "price_range", False, True, True),
    ("z_pbr", "pbr", True, True, True),
    ("z_size", "tev_b", True, True, True),
)


def robust_zscores(df: DataFrame, specs, cfg: FactorConfig = DEFAULT_FACTOR_CONFIG) -> DataFrame:
    """Add robust z-scores: 0.6745 (x - median) / MAD per as_of (and sector group),
    clipped to +-3.5; MAD 0 gives 0. NULL counts as 0 first; with log, x becomes
    ln(1 + max(x, 1e-9)).

    Every factor becomes rows of one long table keyed by (as_of, group, factor),
    so the medians and the MADs of all factors take one exact-quantile pass
    each; no cross-section is gathered in one task. Rows are keyed by
    (as_of, code).
    """
    r = cfg.robust
    items = []
    for name, column, log, _, by_sector in specs:
        v = F.coalesce(F.col(column).cast("double"), F.lit(0.0))
        if log:
            v = F.log1p(F.greatest(v, F.lit(r.log_floor)))
        grp = F.col("sector17") if by_sector else F.lit("")
        items.append(F.struct(F.lit(name).alias("factor"), grp.alias("grp"), v.alias("v")))
    long = df.select("as_of", "code", F.inline(F.array(*items)))
    keys = ["as_of", "grp", "factor"]
    # One row per date, group and factor: a table bounded by the run's dates.
    med = exact_quantiles(long, keys, "v", [0.5], prefix="med")
    dev = long.join(F.broadcast(med), keys).withColumn("dev", F.abs(F.col("v") - F.col("med0")))
    mad = exact_quantiles(dev, keys, "dev", [0.5], prefix="mad")
    z = r.scale * (F.col("v") - F.col("med0")) / F.col("mad0")
    z = F.when(F.col("mad0") == 0, F.lit(0.0)).otherwise(F.least(F.greatest(z, F.lit(-r.clip)), F.lit(r.clip)))
    negated = [name for name, _, _, neg, _ in specs if neg]
    if negated:
        z = F.when(F.col("factor").isin(*negated), -z).otherwise(z)
    scored = dev.join(F.broadcast(mad), keys).select("as_of", "code", "factor", z.alias("z"))
    wide = scored.groupBy("as_of", "code").agg(
        *[F.max(F.when(F.col("factor") == name, F.col("z"))).alias(name) for name, *_ in specs])
    return df.join(wide, ["as_of", "code"])


def prepare_cross_section(dataset: DataFrame, sector_groups: DataFrame) -> DataFrame:
    """Inputs -> caps -> ratios -> efficiency -> accruals -> sector group."""
    df = coerce_model_inputs(dataset)
    df = resolve_market_cap(df)
    df = valuation_ratios(df)
    df = investment_efficiency(df)
    df = modified_sloan(df)
    keys = F.broadcast(sector_groups.select(F.col("sector_key").alias("sector"), "sector17"))
    df = df.join(keys, "sector", "left").withColumn(
        "sector17", F.coalesce("sector17", F.lit(OTHER_SECTOR_GROUP)))
    return df


def market_zscores(df: DataFrame) -> DataFrame:
    """Market-wide z-scores of FCF yield, log price-to-book and ROA per as_of."""
    return robust_zscores(df, MARKET_FACTORS)


def sector_zscores(df: DataFrame) -> DataFrame:
    """Z-scores within each (as_of, sector group); range, price-to-book and size negated."""
    return robust_zscores(df, SECTOR_FACTORS)


def composite_scores(df: DataFrame, cfg: FactorConfig = DEFAULT_FACTOR_CONFIG) -> DataFrame:
    w = cfg.weights
    s_val = w.fcf_in_value * F.col("z_fcf") + w.pbr_in_value * F.col("z_pbr")
    m_val = w.fcf_in_value * F.col("m_fcf") - w.pbr_in_value * F.col("m_pbr")
    s_tech = w.range_in_technical * F.col("z_tech") + w.momentum_in_technical * F.col("z_mom")
    df = df.withColumns({"s_val": s_val, "m_val": m_val, "s_tech": s_tech})
    total = (w.value * (w.sector_share * F.col("s_val") + w.market_share * F.col("m_val"))
             + w.quality * (w.sector_share * F.col("z_roa") + w.market_share * F.col("m_roa"))
             + w.technical * F.col("s_tech") + w.size * F.col("z_size"))
    return df.withColumn("total_score", total)


def score_cross_sections(dataset: DataFrame, sector_groups: DataFrame,
                         cfg: FactorConfig = DEFAULT_FACTOR_CONFIG) -> DataFrame:
    """Every row of every cross-section with its factors and scores (before the screen)."""
    df = prepare_cross_section(dataset, sector_groups)
    df = robust_zscores(df, MARKET_FACTORS + SECTOR_FACTORS, cfg)
    return composite_scores(df, cfg)


def screen_rules(cfg: FactorConfig = DEFAULT_FACTOR_CONFIG) -> dict[str, F.Column]:
    """The screen's rules by name; a missing value passes none of them."""
    lim = cfg.limits
    rules = {
        "size": (F.col("market_cap_b") >= lim.min_cap_b) & (F.col("market_cap_b") < lim.max_cap_b),
        "fcf_yield": F.col("fcf_yield") < lim.max_fcf_yield,
        "pbr": F.col("pbr") > lim.min_pbr,
        "fcf": F.col("fcf") > 0,
        "asset_growth": F.col("asset_growth") >= 0,
        "efficiency": F.col("is_efficient"),
        "accruals": F.col("fraud_flag") == 0,
    }
    return {name: F.coalesce(rule, F.lit(False)) for name, rule in rules.items()}


def screen_condition(cfg: FactorConfig = DEFAULT_FACTOR_CONFIG) -> F.Column:
    return reduce(and_, screen_rules(cfg).values())


def with_dropped_rule(scored: DataFrame, cfg: FactorConfig = DEFAULT_FACTOR_CONFIG) -> DataFrame:
    """Every row once for each rule without which it passes the screen, and for 'none' if it passes as it is.

    A row that fails one rule passes without that rule only; one that fails none passes every time.
    """
    rules = screen_rules(cfg)
    failed = F.array_compact(F.array(*[F.when(~rule, F.lit(name)) for name, rule in rules.items()]))
    variants = F.when(F.size("_failed") == 0, F.array(*map(F.lit, ["none", *rules]))).when(F.size("_failed") == 1, F.col("_failed"))
    return scored.withColumn("_failed", failed).withColumn("dropped_rule", F.explode(variants)).drop("_failed")


def apply_screen(scored: DataFrame, cfg: FactorConfig = DEFAULT_FACTOR_CONFIG) -> DataFrame:
    return scored.filter(F.coalesce(screen_condition(cfg), F.lit(False)))


def screen_funnel(scored: DataFrame, cfg: FactorConfig = DEFAULT_FACTOR_CONFIG) -> DataFrame:
    passed = F.coalesce(screen_condition(cfg), F.lit(False))
    return scored.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if(passed).alias("n_passed"))


def with_rank(screened: DataFrame) -> DataFrame:
    """rank = 1, 2, ... per as_of by total score, ties by code (a distributed sort)."""
    return rank_within(screened, "as_of", "total_score", "code")


def rank_top_n(screened: DataFrame, n: int) -> DataFrame:
    """Best n per as_of by total score (ties by code)."""
    return with_rank(screened).filter(F.col("rank") <= n).select("as_of", "rank", "code", "total_score")


FACTOR_SCREEN_COLUMNS = (
    "as_of", "code", "rank", "name", "sector17", "price", "market_cap_b", "tev_b", "price_range",
    "momentum_1m", "fcf_yield", "pbr", "roa", "asset_growth", "fcf", "sloan_ratio", "total_score",
)


def rank_screened(scored: DataFrame, cfg: FactorConfig = DEFAULT_FACTOR_CONFIG,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Screen and rank scored cross-sections; all screened rows kept."""
    return with_rank(apply_screen(scored, cfg)).select(*FACTOR_SCREEN_COLUMNS, *extra)


SCORE_PARTS = ("s_val", "m_val", "z_roa", "m_roa", "s_tech", "z_size")


def score_attribution(ranked: DataFrame, cfg: FactorConfig = DEFAULT_FACTOR_CONFIG) -> DataFrame:
    """What each factor adds to the total score of every ranked company, within its sector and market-wide."""
    w = cfg.weights
    parts = {
        "value_sector": w.value * w.sector_share * F.col("s_val"), "value_market": w.value * w.market_share * F.col("m_val"),
        "quality_sector": w.quality * w.sector_share * F.col("z_roa"), "quality_market": w.quality * w.market_share * F.col("m_roa"),
        "technical": w.technical * F.col("s_tech"), "size": w.size * F.col("z_size")}
    return ranked.select("as_of", "code", "rank", *[part.alias(name) for name, part in parts.items()], "total_score")


def factor_screen(dataset: DataFrame, sector_groups: DataFrame, cfg: FactorConfig = DEFAULT_FACTOR_CONFIG,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Score, screen and rank every cross-section; all screened rows kept."""
    return rank_screened(score_cross_sections(dataset, sector_groups, cfg), cfg, extra)
