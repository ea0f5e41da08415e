"""Top-N portfolio returns over holding periods, and their statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kessan.config import PORTFOLIO_SIZES


def _sizes(sizes: Sequence[int]) -> F.Column:
    return F.array(*[F.lit(int(n)) for n in sizes])


def top_n_returns(period_picks: DataFrame, sizes: Sequence[int] = PORTFOLIO_SIZES, by: Sequence[str] = ()) -> DataFrame:
    """Equal-weight mean return of ranks <= N per period (all rows when fewer), for each strategy in the columns `by`.

    Each pick counts once for every portfolio size its rank falls within
    (at most len(sizes) rows per pick), then one aggregate per period and size.
    """
    p = period_picks.select(*by, "as_of", "exit_date", "rank", "actual_return")
    held = p.select(*by, "as_of", "exit_date", "actual_return",
                    F.explode(F.filter(_sizes(sizes), lambda n: F.col("rank") <= n)).alias("top_n"))
    return held.groupBy(*by, "as_of", "exit_date", "top_n").agg(
        F.count(F.lit(1)).alias("n_held"), F.avg("actual_return").alias("mean_return"))


def annual_rebalance_returns(periods: DataFrame, returns: DataFrame,
                             sizes: Sequence[int] = PORTFOLIO_SIZES, by: Sequence[str] = ()) -> DataFrame:
    """Every entry and N, for each strategy in the columns `by` of both tables; a period without screened rows counts as 0.0."""
    grid = periods.select(*by, "as_of", "exit_date", F.explode(_sizes(sizes)).alias("top_n"))
    return (grid.join(returns.select(*by, "as_of", "top_n", "mean_return"), [*by, "as_of", "top_n"], "left")
            .select(*by, "as_of", "exit_date", "top_n", F.coalesce("mean_return", F.lit(0.0)).alias("mean_return")))


def screen_turnover(periods: DataFrame, period_picks: DataFrame, sizes: Sequence[int] = PORTFOLIO_SIZES) -> DataFrame:
    """Per portfolio size and yearly rebalance: how many of the previous period's
    top-N picks were replaced.

    periods: one as_of per rebalance, one year apart; each gives a row, also when
    its screen is empty. period_picks: (as_of, rank, code).
    turnover = replaced / n_previous, NULL for the first period or when the
    previous period held nothing. Equi-joins on (top_n, as_of, code) only.
    """
    held = period_picks.select("as_of", "code", F.explode(F.filter(_sizes(sizes), lambda n: F.col("rank") <= n))
                               .alias("top_n"))
    previous = held.select(F.add_months("as_of", 12).alias("as_of"), "code", "top_n")
    kept = held.join(previous, ["as_of", "code", "top_n"]).groupBy("as_of", "top_n").agg(
        F.count(F.lit(1)).alias("n_kept"))
    n_now = held.groupBy("as_of", "top_n").agg(F.count(F.lit(1)).alias("n_held"))
    n_prev = previous.groupBy("as_of", "top_n").agg(F.count(F.lit(1)).alias("n_previous"))
    grid = periods.select("as_of", F.explode(_sizes(sizes)).alias("top_n"))
    keys = ["as_of", "top_n"]
    out = (grid.join(n_now, keys, "left").join(n_prev, keys, "left").join(kept, keys, "left")
           .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_held", "n_kept")}))
    replaced = F.col("n_previous") - F.col("n_kept")
    return out.select("as_of", "top_n", "n_held", F.coalesce("n_previous", F.lit(0)).alias("n_previous"),
                      F.when(F.col("n_previous") > 0, replaced).alias("n_replaced"),
                      F.when(F.col("n_previous") > 0, replaced / F.col("n_previous")).alias("turnover"))


def buy_and_hold_returns(returns: DataFrame) -> DataFrame:
    """Kept (non-empty) entries held to one exit; years rounded half-even."""
    years = F.bround(F.datediff("exit_date", "as_of") / 365.25, 1)
    return returns.filter(F.col("as_of") <= F.col("exit_date")).select(
        "as_of", "exit_date", years.alias("years"), "top_n", "mean_return")


def trailing_cumulative_returns(yearly: DataFrame, horizons: Sequence[int] = (3, 5, 9)) -> DataFrame:
    """Compounded return over the last k periods (NULL with fewer) and the mean."""
    w = Window.partitionBy("top_n").orderBy(F.col("as_of").desc())
    r = yearly.withColumn("_back", F.row_number().over(w))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for k in horizons:
        aggs.append((F.product(F.when(F.col("_back") <= k, 1 + F.col("mean_return"))) - 1).alias(f"_c{k}"))
    aggs.append(F.avg("mean_return").alias("avg_annual"))
    g = r.groupBy("top_n").agg(*aggs)
    cols = [F.when(F.col("_n") >= k, F.col(f"_c{k}")).alias(f"cum_{k}y") for k in horizons]
    return g.select("top_n", *cols, "avg_annual")


def performance_stats(yearly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """CAGR, Sharpe (zero risk-free rate), maximum drawdown and win rate per N and strategy in the columns `by`."""
    upto = Window.partitionBy(*by, "top_n").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    r = yearly.withColumn("_wealth", F.product(1 + F.col("mean_return")).over(upto))
    r = r.withColumn("_peak", F.greatest(F.lit(1.0), F.max("_wealth").over(upto)))
    r = r.withColumn("_dd", F.col("_wealth") / F.col("_peak") - 1)
    g = r.groupBy(*by, "top_n").agg(
        F.count(F.lit(1)).cast("int").alias("n_periods"),
        F.product(1 + F.col("mean_return")).alias("_growth"),
        F.avg("mean_return").alias("_mean"),
        F.stddev_samp("mean_return").alias("_sd"),
        F.min("_dd").alias("_dd"),
        F.avg(F.when(F.col("mean_return") > 0, 1.0).otherwise(0.0)).alias("win_rate"),
    )
    cagr = F.pow(F.col("_growth"), 1.0 / F.col("n_periods")) - 1
    sharpe = F.when((F.col("n_periods") >= 2) & (F.col("_sd") != 0), F.col("_mean") / F.col("_sd"))
    return g.select(*by, "top_n", "n_periods", cagr.alias("cagr"), sharpe.alias("sharpe"),
                    F.least(F.col("_dd"), F.lit(0.0)).alias("max_drawdown"), "win_rate")


def screen_rule_effects(periods: DataFrame, passed: DataFrame, rules: Sequence[str],
                        sizes: Sequence[int] = PORTFOLIO_SIZES) -> DataFrame:
    """Performance of the top-N portfolios with one screening rule left out at a time.

    passed: (dropped_rule, as_of, exit_date, code, total_score, actual_return), a row per company that
    passes without the rule. Every rule and N has a row, also where nothing passes.
    """
    rule = ["dropped_rule"]
    best = Window.partitionBy(*rule, "as_of").orderBy(F.desc("total_score"), "code")
    picks = passed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= max(sizes))
    grid = periods.withColumn("dropped_rule", F.explode(F.array(*map(F.lit, rules))))
    yearly = annual_rebalance_returns(grid, top_n_returns(picks, sizes, rule), sizes, rule)
    counts = passed.groupBy(*rule).agg(F.count(F.lit(1)).alias("n"))
    return performance_stats(yearly, rule).join(counts, rule, "left").select(
        *rule, "top_n", F.coalesce("n", F.lit(0)).alias("n_passed"), "cagr", "sharpe", "max_drawdown", "win_rate")


def survivorship_gap(periods: DataFrame, returns: DataFrame, listed: DataFrame) -> DataFrame:
    """Mean return of all companies of each period, of those in `listed` (code), and the difference.

    returns: (as_of, code, actual_return), a row per company. A mean over no company is NULL, and so is the gap.
    """
    listed = listed.select("code", F.lit(True).alias("survives")).distinct()
    kept = F.when(F.col("survives"), F.col("actual_return"))
    means = returns.join(listed, "code", "left").groupBy("as_of").agg(
        F.count("actual_return").alias("n_all"), F.count(kept).alias("n_survivors"),
        F.avg("actual_return").alias("return_all"), F.avg(kept).alias("return_survivors"))
    # The same companies have the same mean, whatever order they were added up in.
    gap = F.when(F.col("n_all") == F.col("n_survivors"), 0.0).otherwise(F.col("return_survivors") - F.col("return_all"))
    return periods.join(means, "as_of", "left").select(
        "as_of", "exit_date", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_all", "n_survivors")],
        "return_all", "return_survivors", F.when(F.col("n_all") > 0, gap).alias("gap"))
