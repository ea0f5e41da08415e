"""Benchmark passages: the index search against a plain scan of all windows."""

import hashlib
import random
import re
import tracemalloc

import numpy as np

from kessan.llm import arrays
from kessan.llm.decontamination import contamination_report, cut_benchmark_passages

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        other = words(item)
        for i in range(max(len(other) - window + 1, min(len(other), 1))):
            run = other[i:i + window]
            for k in range(len(own) - len(run) + 1):
                if own[k:k + len(run)] == run:
                    hit.update(range(k, k + len(run)))
                    found.add(str(name))
    joined = ",".join(sorted(found))
    return len(own), len(hit), len(found), hashlib.sha256(joined.encode()).hexdigest(), bool(hit)


def test_report_equals_a_plain_scan(spark):
    rng = random.Random(4)
    vocabulary = ["the", "of", "Été", "a1", "x", "42", "naïve", "end"]
    speak = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ".", "\n", "--"]) for _ in range(n))
    items = [(i, speak(rng.choice([3, 9, 10, 14, 25]))) for i in range(12)] + [(12, None), (13, ""), (2, "of of")]
    docs = [(i, speak(rng.choice([0, 1, 5, 40, 200]))) for i in range(60)]
    docs += [(100 + i, f"Ωmega {speak(7)} {items[i][1]} {speak(3)} unheard words {items[i + 1][1]}") for i in range(10)]
    docs += [(200, None), (201, ""), (202, items[5][1].upper()), (202, items[5][1].upper()), (None, "of of")]
    frame = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, n_words string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, contamination_report(frame, bench).collect()), key=str)
    want = sorted([(d, *plain(t, [i for i in items if i[1]])) for d, t in docs], key=str)
    assert got == want


def test_blocks_of_items_give_the_same_spans_and_cut_text(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Keep this: {item.title()}! And this."), (2, "one two three"), (3, None)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([("a", item), ("b", "and"), ("c", "zz")], "item_id string, text string")
    from kessan.llm.decontamination import find_benchmark_passages
    one = find_benchmark_passages(docs, bench).orderBy("doc_id").collect()
    many = find_benchmark_passages(docs, bench, block_bytes=8).orderBy("doc_id").collect()
    assert one == many
    assert one[0].word_spans == [[2, 14]] and one[0].found_items == ["a", "b"]
    cut = {r.doc_id: r.text for r in cut_benchmark_passages(docs, bench).collect()}
    assert cut == {1: "Keep this: \n this.", 2: "one two three", 3: None}


def test_no_documents_and_no_items(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert contamination_report(docs, bench).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert contamination_report(some, bench).first().n_words == 2


def test_hashing_a_large_shard_takes_little_memory():
    data = np.frombuffer(b"some words " * 400_000, np.uint8)
    arrays._powers.cache_clear()
    tracemalloc.start()
    words = arrays.find_words(data, np.array([0, len(data)]), arrays.LETTER_WORDS)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 * len(data)
    assert len(words.hashes) == 800_000 and len(set(words.hashes[::2].tolist())) == len(set(words.hashes[1::2].tolist())) == 1


def test_words_longer_than_a_piece_keep_their_hashes():
    long = b"x" * (arrays.PIECE_BYTES + 5)
    data = np.frombuffer(b" a " + long + b" b " + long + b"y a b", np.uint8)
    a, x, b, y, *again = arrays.find_words(data, np.array([0, len(data)]), arrays.LETTER_WORDS).hashes.tolist()
    assert again == [a, b] and len({a, b, x, y}) == 4
    assert x == arrays.find_words(np.frombuffer(long, np.uint8), np.array([0, len(long)]), arrays.LETTER_WORDS).hashes[0]
