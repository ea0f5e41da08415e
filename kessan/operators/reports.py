"""Report tables behind the screen's printout and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kessan.functions.columns import display_round
from kessan.functions.distributed import exact_quantiles


def _cut(c: str, n: int = 16) -> F.Column:
    return F.when(F.char_length(c) > n, F.concat(F.substring(c, 1, n), F.lit(".."))).otherwise(F.col(c))


def _pct(c: str) -> F.Column:
    return F.concat(display_round(F.col(c) * 100, 1), F.lit("%"))


def picks_table(picks: DataFrame, n: int = 20) -> DataFrame:
    """Display columns of the top picks; rounding is half-even on the exact double."""
    return picks.filter(F.col("rank") <= n).select(
        "as_of", "rank", "code",
        _cut("name").alias("name_disp"), _cut("sector17").alias("sector_disp"),
        F.format_number("price", 0).alias("price_disp"),
        display_round("market_cap_b", 1).alias("cap_disp"),
        display_round("price_range", 2).alias("range_disp"),
        _pct("momentum_1m").alias("mom_disp"), _pct("fcf_yield").alias("fcf_disp"),
        display_round("pbr", 2).alias("pbr_disp"), _pct("roa").alias("roa_disp"),
        display_round("total_score", 2).alias("score_disp"), _pct("actual_return").alias("ret_disp"),
    )


def mark_top_picks(screened: DataFrame, n: int = 30) -> DataFrame:
    is_top = F.col("rank") <= n
    # One row per date: a table bounded by the run's dates.
    cutoffs = screened.groupBy("as_of").agg(F.min(F.when(is_top, F.col("total_score"))).alias("cutoff"))
    return screened.join(F.broadcast(cutoffs), "as_of").select(
        "as_of", "code", "fcf_yield", "roa", "total_score", is_top.alias("is_top"), "cutoff")


def score_histogram(screened: DataFrame, bins: int = 30) -> DataFrame:
    """Counts in equal-width bins per date; all bins present, the top edge in the last."""
    rng = screened.groupBy("as_of").agg(F.min("total_score").alias("lo"), F.max("total_score").alias("hi"))
    flat = F.col("lo") == F.col("hi")
    rng = rng.select("as_of", flat.alias("flat"), F.when(flat, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                     F.when(flat, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    s = screened.select("as_of", "total_score").join(F.broadcast(rng), "as_of")  # one row per date
    # Division may put a score on the wrong side of an edge; the edges as printed decide.
    near = F.floor((F.col("total_score") - F.col("lo")) / F.col("w")).cast("int")
    near = near + F.when(F.col("total_score") >= F.col("lo") + (near + 1) * F.col("w"), 1).when(
        F.col("total_score") < F.col("lo") + near * F.col("w"), -1).otherwise(0)
    k = F.when(F.col("flat"), bins // 2 + 1).otherwise(F.greatest(F.lit(1), F.least(near + 1, F.lit(bins))))
    counts = s.groupBy("as_of", k.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select("as_of", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["as_of", "bin"], "left")
            .select("as_of", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def sector_score_distribution(screened: DataFrame) -> DataFrame:
    """Box-plot statistics of total scores per date and sector group."""
    counts = screened.groupBy("as_of", "sector17").agg(F.count(F.lit(1)).alias("n"))
    quartiles = exact_quantiles(screened, ["as_of", "sector17"], "total_score", [0.5, 0.25, 0.75])
    g = counts.join(quartiles, ["as_of", "sector17"]).select(
        "as_of", "sector17", "n", F.col("q0").alias("median"), F.col("q1").alias("q1"), F.col("q2").alias("q3"))
    s = screened.select("as_of", "sector17", "total_score").join(g, ["as_of", "sector17"])
    iqr = F.col("q3") - F.col("q1")
    whisk = s.groupBy("as_of", "sector17", "n", "median", "q1", "q3").agg(
        F.min(F.when(F.col("total_score") >= F.col("q1") - 1.5 * iqr, F.col("total_score"))).alias("whisker_lo"),
        F.max(F.when(F.col("total_score") <= F.col("q3") + 1.5 * iqr, F.col("total_score"))).alias("whisker_hi"))
    w = Window.partitionBy("as_of").orderBy(F.col("median").desc(), F.col("sector17").asc())
    return whisk.withColumn("sector_order", F.row_number().over(w)).select(
        "as_of", "sector17", F.col("n").cast("bigint").alias("n"), "median", "q1", "q3",
        "whisker_lo", "whisker_hi", "sector_order")
