"""Nearest neighbours: exact distances, ties by id, and recall against measuring every pair."""

import numpy as np
from pyspark.sql import functions as F

from kessan.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank int"


def plain(ids, vectors, k=10):
    out = {}
    for i, v in zip(ids, vectors):
        if i % 100 == 0:
            far = np.sqrt(((vectors.astype(float) - v.astype(float)) ** 2).sum(1))
            out[i] = sorted((float(d), int(j)) for d, j in zip(far, ids) if j != i)[:k]
    return out


def search(table):
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((r.score, r.vec_id))
    return got


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((6000, 48)).astype("f4") + 1
    vectors[4000:] = vectors[5]  # a third of all rows are one vector
    vectors[100:140] = vectors[200:240] + rng.standard_normal((40, 48)).astype("f4") * 0.01
    ids = rng.permutation(6000)
    table = spark.createDataFrame([(int(i), v.tolist(), 0) for i, v in zip(ids, vectors)], SCHEMA).repartition(3)
    want, got = plain(ids, vectors), search(table)
    assert set(got) == set(want)
    hits = [len({j for _, j in got[i]} & {j for _, j in want[i]}) for i in want]
    assert sum(hits) >= 0.97 * 10 * len(want)
    far = {(i, j): d for i in want for d, j in want[i]}
    assert all(abs(d - far[i, j]) < 1e-12 for i in got for d, j in got[i] if (i, j) in far)
    copies = [i for i, v in zip(ids, vectors) if i % 100 == 0 and (v == vectors[5]).all()]
    assert copies and all(got[i] == want[i] for i in copies)


def test_few_rows_and_unusable_ones(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [1.0, 0.0], 1), (100, [0.0, 0.0], 1), (200, None, 1),
            (300, [float("nan"), 1.0], 1), (400, [1.0], 1), (None, [1.0, 0.0], 1), (500, [3.0, 0.0], None), (500, [3.0, 0.0], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert search(table) == {0: [(0.0, 2), (2 ** 0.5, 1), (2.0, 500), (2.0, 500)], 500: [(2.0, 0), (2.0, 2), (10 ** 0.5, 1)]}
    assert search(table.limit(0)) == {}
    assert search(table.limit(1)) == {}
