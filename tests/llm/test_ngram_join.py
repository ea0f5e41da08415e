"""Similarity components against a comparison of all pairs, and the signatures' guarantee."""

import random
from contextlib import contextmanager

import numpy as np

from kessan.llm import ngram_join
from kessan.llm.components import connected_components
from kessan.llm.ngram_join import one_of_each, outline, outside, signatures, signatures_by_band, similarity_components
from kessan.llm.shared import scratch_tables


def shingle_set(text, size=4):
    own = (text or "").encode().lower().split()
    return {tuple(own[i:i + size]) for i in range(max(len(own) - size + 1, min(len(own), 1)))}


def plain_components(rows, size=4, percent=85):
    sets = {d: shingle_set(t, size) for d, t in rows}
    label = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if x == old else x for d, x in label.items()}
    return {(d, len(sets[d]), label[d]) for d in sets}


def edit(rng, words, share):
    return [rng.choice(["neu", "alt", "rot"]) + str(rng.randrange(99)) if rng.random() < share else w for w in words]


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(2)
    for _ in range(1500):
        size, percent = int(rng.choice([1, 2, 5, 7, 12, 30, 90, 400])), int(rng.choice([80, 85]))
        a = rng.integers(0, 1 << 63, size, np.uint64)
        drop, more = int(rng.integers(0, size // 5 + 1)), rng.integers(0, 1 << 63, int(rng.integers(0, size // 5 + 1)), np.uint64)
        b = np.concatenate((a[drop:], more))
        if 100 * (size - drop) >= percent * (size + len(more)):
            assert set(signatures(np.unique(a), percent)) & set(signatures(np.unique(b), percent))


def test_similar_sets_share_as_many_signatures_as_promised():
    rng = np.random.default_rng(3)
    for _ in range(1500):
        size, percent = int(rng.choice([2, 7, 12, 30, 90, 400])), int(rng.choice([80, 85]))
        a = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        more = rng.integers(0, 1 << 63, int(rng.integers(0, size * (100 - percent) // percent + 1)), np.uint64)
        b = np.unique(np.concatenate((a, more)))
        one, two = list(signatures_by_band(a, percent)), list(signatures_by_band(b, percent))
        assert any(len(np.intersect1d(x, y)) >= max(n, m) for x, n in one for y, m in two)


def test_few_pairs_of_a_group_with_a_common_passage_are_compared(spark, monkeypatch):
    compared = {}

    @contextmanager
    def counting(session):
        with scratch_tables(session) as keep:
            def count(table, name):
                kept = keep(table, name)
                compared[name] = kept.count()
                return kept
            yield count

    monkeypatch.setattr(ngram_join, "scratch_tables", counting)
    rng = random.Random(9)
    passage = [f"w{rng.randrange(9000)}" for _ in range(120)]
    rows = [(k, " ".join(passage + [f"x{rng.randrange(10 ** 6)}" for _ in range(60)])) for k in range(60)]
    rows += [(100 + k, f"{text} end") for k, text in rows[:5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in similarity_components(docs).select("doc_id", "n_shingles", "component_id").collect()} == plain_components(rows)
    assert compared["rest-sifted"] < len(rows)


def test_texts_stay_where_they_are(spark, monkeypatch):
    plans = {}

    @contextmanager
    def watched(session):
        with scratch_tables(session) as keep:
            def note(table, name):
                plans[name] = table._jdf.queryExecution().optimizedPlan().toString()
                return keep(table, name)
            yield note

    monkeypatch.setattr(ngram_join, "scratch_tables", watched)
    texts = spark.createDataFrame([(k, f"a b c d e f g {k // 2}") for k in range(100)], "doc_id int, text string")
    groups = spark.createDataFrame([(k // 2, k, k - k % 2) for k in range(40)], "signature bigint, doc_id bigint, first bigint")
    links = ngram_join.group_links(texts, groups, 4, 85)
    assert {tuple(sorted(x)) for x in links.collect()} == {(k, k + 1) for k in range(0, 40, 2)}
    assert "text" in plans["sets"] and "Join" not in plans["sets"]


def test_outlines_are_small_and_miss_no_element():
    rng = np.random.default_rng(5)
    for size in (0, 1, 30, 5000):
        own, others = rng.integers(0, 1 << 63, size, np.uint64), rng.integers(0, 1 << 63, 4000, np.uint64)
        drawn = np.frombuffer(outline(own), np.uint8)
        assert drawn.nbytes * 4 == own.nbytes
        assert not len(outside(own, drawn)) and len(outside(others, drawn)) > 3500


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    rows = []
    for base in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 6, 20, 60, 300]))]
        for _ in range(rng.choice([1, 4, 9])):
            if rng.random() < 0.3:
                words = edit(rng, words, 0.03)
            rows.append((len(rows), " ".join(edit(rng, words, rng.choice([0, 0.01, 0.03, 0.05])))))
    rows += [(900, ""), (901, "  \n"), (902, "one"), (903, "ONE"), (904, rows[0][1].upper()), (905, None)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, component long").repartition(3)
    assert {tuple(r) for r in similarity_components(docs).select("doc_id", "n_shingles", "component_id").collect()} == plain_components(rows)
    again = docs.union(docs.limit(5)).union(spark.createDataFrame([(None, "one", 1)], docs.schema))
    assert similarity_components(again).count() == len(rows) + 6
    kept = {r.doc_id for r in one_of_each(docs).collect()}
    assert kept == {d for d, _, c in plain_components(rows, 5, 80) if d == c}
    assert similarity_components(docs.limit(0)).count() == 0


def test_large_groups_of_edits_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "LISTED", 5)
    rng = random.Random(7)
    base = [f"w{rng.randrange(9000)}" for _ in range(300)]
    rows = [(k, " ".join(edit(rng, base, 0.03))) for k in range(25)]
    rows += [(100 + k, " ".join(edit(rng, text.split(), 0.005))) for k, (_, text) in enumerate(rows[::5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in similarity_components(docs).select("doc_id", "n_shingles", "component_id").collect()} == plain_components(rows)


def test_long_chains_join(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
