"""Exact quantiles and ranks over groups of any size, without gathering a group in one task.

A window partitioned by a grouping key sends the whole group to one task. The
factor model's groups are whole market cross-sections (one per date), so both
its medians and its ranks are computed here with aggregates and range
partitioning instead.

Exact quantiles (linear interpolation between order statistics, as Spark's
``percentile`` and a textbook median define them) take these aggregations:

1. per group: the count, the minimum and maximum, and approximate quantiles
   just below and above each wanted probability (Greenwald-Khanna sketch with
   relative rank error 1/accuracy, merged map-side);
2. per group, bracket and value: how many rows hold the value, counting all
   values below the bracket under one key and dropping those above it (ties
   collapse into one row, so a value shared by a third of all rows is one row,
   not a third of the data);
3. per group and bracket: the number of values below the bracket and the
   bracket's sorted (value, count) pairs, whose walk gives the wanted order
   statistics; a last small aggregate puts the probabilities side by side.

For groups of up to ``2 * accuracy`` values the bracket is the whole group, so
the result never depends on the sketch; larger groups have a bracket of about
``6 / accuracy`` of their values, which the sketch's guarantee contains.

Ranks (1, 2, ... by a score, ties broken by a second column) are taken slice by
slice: a slice is a stretch of the order that a row's own values decide. A row's
rank is its position within its slice plus the sizes of the earlier slices of its
group, taken from a small table of slice sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kessan.functions.columns import literal_table

DEFAULT_ACCURACY = 10_000
RANK_CUTS = 63


def exact_quantiles(long: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    accuracy: int = DEFAULT_ACCURACY, prefix: str = "q") -> DataFrame:
    """Exact quantiles of ``value`` per group: keys + ``{prefix}0``, ``{prefix}1``, ... per prob.

    NULL values are ignored; groups without values give no row.
    """
    keys = list(keys)
    v = F.col(value)
    rows = long.select(*keys, v.cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    w = 3.0 / accuracy
    brackets = [x for p in probs for x in (max(p - w, 0.0), min(p + w, 1.0))]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", brackets, accuracy).alias("_b"))
    small = F.col("_n") <= 2 * accuracy
    per_prob = F.array(*[F.struct(
        F.lit(i).alias("_i"), F.lit(float(p)).alias("_p"),
        F.when(small, F.col("_min")).otherwise(F.col("_b")[2 * i]).alias("_lo"),
        F.when(small, F.col("_max")).otherwise(F.col("_b")[2 * i + 1]).alias("_hi"))
        for i, p in enumerate(probs)])
    bounds = stats.select(*keys, "_n", F.inline(per_prob))

    # One pass: values below a bracket are counted under a NULL value, values
    # inside it by value (ties collapse into counts), values above it drop out.
    j = rows.join(bounds, keys)
    slot = F.when(F.col("_v") < F.col("_lo"), F.lit(None).cast("double")).otherwise(F.col("_v"))
    counted = (j.filter(F.col("_v") <= F.col("_hi"))
               .groupBy(*keys, "_n", "_i", "_p", slot.alias("_slot")).agg(F.count(F.lit(1)).alias("_c")))
    sel = counted.groupBy(*keys, "_n", "_i", "_p").agg(
        F.coalesce(F.sum(F.when(F.col("_slot").isNull(), F.col("_c"))), F.lit(0)).alias("_below"),
        F.sort_array(F.collect_list(F.when(F.col("_slot").isNotNull(), F.struct(
            F.col("_slot").alias("_v"), F.col("_c").alias("_c"))))).alias("_vals"))
    pos = F.col("_p") * (F.col("_n") - 1)
    k_lo = F.floor(pos) - F.col("_below")
    k_hi = F.ceil(pos) - F.col("_below")

    def nth(k: Column) -> Column:
        # Walk the sorted (value, count) pairs; keep the value whose run covers position k.
        init = F.struct(F.lit(0).cast("bigint").alias("cum"), F.lit(None).cast("double").alias("x"))
        return F.aggregate(
            "_vals", init,
            lambda acc, e: F.struct(
                (acc["cum"] + e["_c"]).alias("cum"),
                F.when(acc["x"].isNull() & (acc["cum"] + e["_c"] > k), e["_v"]).otherwise(acc["x"]).alias("x")),
        )["x"]

    x_lo, x_hi = nth(k_lo), nth(k_hi)
    q = x_lo + (pos - F.floor(pos)) * (x_hi - x_lo)
    picked = sel.select(*keys, "_i", q.alias("_q"))
    out = picked.groupBy(*keys).agg(*[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"{prefix}{i}")
                                      for i in range(len(probs))])
    return out


def rank_by_slice(rows: DataFrame, groups: Sequence[str], slices: Column, order: Sequence[Column],
                  name: str = "rank", total: str | None = None) -> DataFrame:
    """``name`` = 1, 2, ... within each group in the given order, a slice of a group per task.

    ``slices`` numbers consecutive stretches of the order and must depend on the row's own
    values only, so that a row counts in the same slice wherever Spark computes it. With
    ``total``, that column holds the size of the group. Group columns must not be NULL.
    """
    keys = [*groups, "_slice"]
    cut = rows.withColumn("_slice", slices)
    sizes = cut.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    group = Window.partitionBy(*[F.col(g) for g in groups]) if groups else Window.partitionBy(F.lit(0))
    earlier = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_size").over(group).alias("_total"))
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    added = [(F.col("_before") + position).alias(name)] + ([F.col("_total").alias(total)] if total else [])
    return cut.join(offsets, keys).select(*[f"`{c}`" for c in rows.columns], *added)


def rank_within(df: DataFrame, group: str, score: str, tie: str, name: str = "rank") -> DataFrame:
    """``name`` = 1, 2, ... within each group by ``score`` descending, ties by ``tie`` ascending.

    Each group is cut at approximate quantiles of its scores. They are computed once and become
    constants of the plan (RANK_CUTS numbers per group), so a row's slice never changes.
    """
    probs = [i / (RANK_CUTS + 1) for i in range(1, RANK_CUTS + 1)]
    found = df.groupBy(group).agg(F.percentile_approx(score, probs, 1000).alias("_cuts")).collect()
    schema = T.StructType([df.schema[group], T.StructField("_cuts", T.ArrayType(T.DoubleType()))])
    cuts = literal_table(df.sparkSession, [(r[group], r["_cuts"] or []) for r in found], schema)
    above = F.size(F.filter("_cuts", lambda c: c > F.col(score)))
    cut = df.join(F.broadcast(cuts), group).withColumn("_at", F.when(F.col(score).isNull(), RANK_CUTS).otherwise(above))
    ranked = rank_by_slice(cut, [group], F.col("_at"), [F.col(score).desc(), F.col(tie).asc()], name)
    return ranked.select(*[f"`{c}`" for c in df.columns], F.col(name).cast("int").alias(name))
