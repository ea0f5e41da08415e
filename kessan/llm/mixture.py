"""Interleave sources so that every prefix of the corpus follows target weights.

The sources share slots of one block each, as tasks share a processor under a
proportionate-fair schedule: block j of a source with weight w is released at
floor(j / w) and due at ceil((j + 1) / w), and each slot goes to the released
block that is due first. The schedule is cut into cycles that are computed apart
from each other, by SQL functions. How many blocks a source has given before a
cycle follows from its exact weight, so rounding never adds up, however many
cycles there are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kessan.llm.shards import SEED, rank_shuffled, text_columns

CYCLE = 1000
BLOCK_ROWS = 8
LEAST_SHARE = 1e-9  # of a source without weight: it follows when the others have run out


def _shares(docs: DataFrame, weights: Mapping[str, float] | None, flatten: float, block_rows: int) -> DataFrame:
    """One row: all sources with their blocks, their share of the slots, and the time when they run out.

    Time counts slots as long as no source has run out.
    """
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    weight = F.pow("n", F.lit(flatten))
    if weights is not None:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
        weight = F.coalesce(named[F.col("source")], F.lit(0.0)) if weights else F.lit(0.0)
    row = (sizes.withColumn("w", weight.cast("double")).withColumn("blocks", F.expr(f"(n + {block_rows - 1}) div {block_rows}"))
           .agg(F.sort_array(F.collect_list(F.struct("source", "blocks", "w"))).alias("s"), F.sum("w").alias("all")))
    share = lambda x: F.greatest(x["w"] / F.greatest("all", F.lit(1e-300)), F.lit(LEAST_SHARE))
    return row.select(F.transform("s", lambda x, i: F.struct(
        x["source"].alias("source"), x["blocks"].alias("blocks"), share(x).alias("share"), (x["blocks"] / share(x)).alias("end"),
        ((i + 0.5) / F.size("s")).alias("offset"))).alias("sources"))


def _cycles(shares: DataFrame, cycle: int) -> DataFrame:
    """One row per cycle of about `cycle` slots: when it begins, and what each source gives before and in it.

    A cycle also ends when a source runs out. Sources round at different points (`offset`), so that
    those of equal weight do not all give a block more or less at once.
    """
    turns = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0)), F.transform("sources", lambda x: x["end"]))))
    spans = (shares.withColumn("turns", turns).select("sources", F.posexplode("turns").alias("k", "since"), "turns")
             .withColumn("until", F.get("turns", F.col("k") + 1)).where("until is not null")
             .withColumn("rate", F.aggregate("sources", F.lit(0.0), lambda a, x: a + F.when(x["end"] > F.col("since"), x["share"]).otherwise(0.0))))
    steps = F.greatest(F.lit(1), F.ceil((F.col("until") - F.col("since")) * F.col("rate") / cycle - 1e-6)).cast("long")
    rows = spans.withColumn("steps", steps).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("steps") - 1)).alias("step"))
    time = lambda step: F.when(step == F.col("steps"), F.col("until")).otherwise(F.col("since") + step * cycle / F.col("rate"))
    given = lambda x, at: F.when(x["end"] <= at, x["blocks"]).otherwise(
        F.least(x["blocks"], F.floor(x["share"] * at + x["offset"])))
    rows = rows.withColumns({"from": time(F.col("step")), "to": time(F.col("step") + 1)})
    parts = F.transform("sources", lambda x: F.struct(
        x["source"].alias("source"), x["share"].alias("share"), given(x, F.col("from")).alias("before"),
        given(x, F.col("to")).alias("after")))
    return rows.select("rate", "from", parts.alias("parts")).select(
        "rate", "from", F.aggregate("parts", F.lit(0).cast("long"), lambda a, x: a + x["before"]).alias("begin"),
        F.filter("parts", lambda x: x["after"] > x["before"]).alias("parts")).where("size(parts) > 0")


def _earliest_deadlines(parts: Column, begin: Column, since: Column, rate: Column) -> Column:
    """Who gets each slot of a cycle: an array of (source number, block, release, deadline).

    Should no block be released, the one due first goes ahead of its time.
    """
    def pick(state: Column, slot: Column) -> Column:
        def due(part: Column, i: Column) -> Column:
            block = F.element_at(state["next"], (i + 1).cast("int"))
            at = lambda j: (j / part["share"] - since) * rate
            release = begin + F.floor(at(block) + 1e-6)
            return F.when(block < part["after"], F.struct(
                (release > slot).alias("early"), (begin + F.ceil(at(block + 1) - 1e-6)).alias("deadline"), i.cast("long").alias("i"),
                block.alias("j"), release.alias("release")))
        return F.struct(F.array_min(F.transform(parts, due)).alias("pick"), state["next"].alias("next"), state["out"].alias("out"))

    def step(state: Column, slot: Column) -> Column:
        picked = pick(state, slot)
        return F.struct(
            F.transform(picked["next"], lambda j, i: F.when(i == picked["pick"]["i"], j + 1).otherwise(j)).alias("next"),
            F.concat(picked["out"], F.array(picked["pick"])).alias("out"))

    entry = "array<struct<early:boolean,deadline:bigint,i:bigint,j:bigint,release:bigint>>"
    slots = F.aggregate(parts, F.lit(0).cast("long"), lambda a, x: a + x["after"] - x["before"])
    start = F.struct(F.transform(parts, lambda x: x["before"]).alias("next"), F.array().cast(entry).alias("out"))
    return F.aggregate(F.sequence(begin, begin + slots - 1), start, step, lambda state: state["out"])


def _schedule(cycles: DataFrame) -> DataFrame:
    """The slot, release and deadline of every block; cycles are dealt over all tasks."""
    tasks = int(cycles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    given = cycles.repartition(tasks, "begin").select("parts", "begin", F.posexplode(
        _earliest_deadlines(F.col("parts"), F.col("begin"), F.col("from"), F.col("rate"))).alias("at", "x"))
    return given.select(F.expr("parts[x.i].source").alias("_source"), F.col("x.j").alias("mix_block"), "x.release", "x.deadline",
                        (F.col("begin") + F.col("at")).alias("slot"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5, cycle: int = CYCLE,
                block_rows: int = BLOCK_ROWS, seed: int = SEED) -> DataFrame:
    """Add the place of every document in a mixture of its sources; no document is lost or repeated.

    Target weights are given by source name, or else are source sizes to the power `flatten`
    (1 keeps the corpus's own mixture, 0 treats sources alike). A source with no given weight
    follows when the others have run out. When a source runs out, the others share its slots by
    their weights. A null source counts as the empty name.

    Where cycles of `cycle` slots hold whole blocks of every source, no source is ever a whole block
    ahead of or behind its weight. Other weights are rounded where cycles meet, which can make it
    about two blocks, more with many sources that give less than a block a cycle; it does not grow
    with the corpus.

    Adds mix_block (number of the document's block in its source), release, deadline and slot of
    that block, and mix_order, by which sorting gives the mixed corpus. Columns of these names
    are replaced.
    """
    added = ["mix_block", "release", "deadline", "slot", "mix_order"]
    tie = F.struct(*[c.alias(n) for n, c in text_columns().items()]) if "text" in docs.columns else F.lit(0)
    ranked = rank_shuffled(docs.drop(*added), tie, seed)
    schedule = _schedule(_cycles(_shares(docs, weights, flatten, block_rows), cycle))
    placed = ranked.withColumn("mix_block", F.expr(f"(_rank - 1) div {block_rows}")).join(schedule, ["_source", "mix_block"])
    placed = placed.withColumn("mix_order", F.col("slot") * block_rows + (F.col("_rank") - 1) % block_rows)
    return placed.select(*[f"`{c}`" for c in docs.columns if c not in added], *added)


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The documents, unchanged, sorted into their mixture; Spark writes them to files in this order."""
    return mix_sources(docs, **options).orderBy("mix_order").select(*[f"`{c}`" for c in docs.columns])


def mixing_schedule(docs: DataFrame) -> DataFrame:
    """Every document's place in the mixture, with the release and deadline of its block."""
    return mix_sources(docs.select("doc_id", "source"))
