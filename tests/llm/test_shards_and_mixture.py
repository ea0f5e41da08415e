"""Shards match the mixture; the mixed order keeps every source within a block of its weight."""

import random
import zlib
from collections import Counter

from kessan.llm.mixture import mix_sources, mixed_corpus
from kessan.llm.shards import deal_shards, shard_assignments

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def corpus(spark, sizes, odd=True):
    rows = [(i, f"text {i}", "en", s, 6, "x") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    if odd:
        rows += [(3, "again", "en", "a", 5, None), (3, "again", "en", "a", 5, None), (None, None, None, None, None, None)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5), rows


def test_shards(spark):
    docs, rows = corpus(spark, {"a": 300, "b": 95, "c": 50, "d": 1})
    got = deal_shards(docs, 8).collect()
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in got), key=str) == sorted(
        ((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows), key=str)
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard in range(8):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        shares = Counter(r.source for r in own)
        assert abs(shares["a"] - 302 / 8) <= 3 and abs(shares["b"] - 95 / 8) <= 3
    again = {(r.doc_id, r.text_crc32): r.shard for r in deal_shards(docs.repartition(2), 8).collect()}
    assert all(again[(r.doc_id, r.text_crc32)] == r.shard for r in got if r.doc_id != 3)
    assert shard_assignments(docs.limit(0)).count() == 0


def test_mixture_stays_within_a_block_of_the_weights(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    docs, rows = corpus(spark, {"a": 400, "b": 100, "c": 120}, odd=False)
    got = mix_sources(docs, weights, cycle=10, block_rows=2).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert len({r.mix_order for r in got}) == len(got)
    slots = {r.slot: r.source for r in got}
    assert sorted(slots) == list(range(310))
    assert all(r.release <= r.slot < r.deadline for r in got)
    given = Counter()
    for slot in range(160):  # source b, with 50 blocks, runs out after 16 cycles of 10 slots
        given[slots[slot]] += 1
        assert all(abs(given[s] - w * (slot + 1)) < 1 for s, w in weights.items())


def test_rounded_weights_do_not_add_up(spark):
    for weights, sizes, slots in (({"a": 1 / 3, "b": 2 / 3}, {"a": 2000, "b": 4000}, 6000),
                                  ({"a": 0.97, "b": 0.02, "c": 0.01}, {"a": 3880, "b": 80, "c": 40}, 4000)):
        docs, rows = corpus(spark, sizes, odd=False)
        got = sorted((r.slot, r.source) for r in mix_sources(docs, weights, cycle=10, block_rows=1).collect())
        assert [slot for slot, _ in got] == list(range(slots))
        given, furthest = Counter(), 0
        for slot, source in got:
            given[source] += 1
            furthest = max(furthest, *(abs(given[s] - w * (slot + 1)) for s, w in weights.items()))
        assert furthest < (1 if len(weights) == 2 else 2)


def test_mixed_corpus_keeps_rows_and_columns(spark):
    docs, rows = corpus(spark, {"a": 40, "b": 9, "c": 5})
    out = mixed_corpus(docs)
    assert out.columns == docs.columns
    assert Counter(map(tuple, out.collect())) == Counter(rows)
    assert mixed_corpus(docs.limit(0)).count() == 0
    assert mix_sources(docs, {}).count() == len(rows)
