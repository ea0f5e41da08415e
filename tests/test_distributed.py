"""Exact quantiles and ranks over groups too large for one task equal their plain definitions."""

from __future__ import annotations

import random

import numpy as np

from kessan.functions.distributed import exact_quantiles, rank_within


def test_exact_quantiles_with_ties_beyond_the_sketch(spark):
    random.seed(7)
    # Half the values are drawn from three repeated numbers, so ties straddle the quantiles.
    rows = [(f"g{i % 2}", random.choice([1.0, 2.0, 2.0, 3.0]) if i % 2 else random.gauss(0, 1)) for i in range(6000)]
    rows += [("tiny", 5.0), ("tiny", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, ["g"], "v", [0.5, 0.25, 0.9], accuracy=100).collect()}
    for g in ("g0", "g1", "tiny"):
        vals = [v for k, v in rows if k == g]
        assert np.allclose(got[g], np.percentile(vals, [50, 25, 90])), g


def test_rank_within_spans_slices(spark):
    random.seed(3)
    rows = [(d, f"C{i:05d}", float(random.randint(0, 50))) for d in ("a", "b") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, code string, score double").repartition(7)
    got = {(r.g, r.code): r.rank for r in rank_within(df, "g", "score", "code").collect()}
    for g in ("a", "b"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        assert [got[(g, r[1])] for r in ordered] == list(range(1, len(ordered) + 1))


def test_rank_within_keeps_every_wide_row_over_many_partitions(spark):
    rows = (spark.range(200_000).repartition(9)
            .selectExpr("cast(id % 3 as string) g", "lpad(cast(id as string), 9, '0') code",
                        "floor(pmod(xxhash64(id), 5000)) / 7.0 score", "repeat(sha2(cast(id as string), 256), 3) wide"))
    ranked = rank_within(rows, "g", "score", "code")
    assert ranked.count() == 200_000
    got = ranked.select("g", "code", "score", "rank").toPandas().sort_values(["g", "rank"])
    want = got.sort_values(["g", "score", "code"], ascending=[True, False, True])
    assert (got.code.to_numpy() == want.code.to_numpy()).all()
    assert (got["rank"].to_numpy() == got.groupby("g").cumcount().to_numpy() + 1).all()
