"""Fingerprints against exact Jaccard similarities and a plain walk over the sorted documents."""

import hashlib
import random

import numpy as np

from kessan.llm.fingerprints import compare_with_edits, fingerprint, fingerprint_report, fingerprints_of, near_duplicate_groups


def jaccard(a, b):
    sets = []
    for text in (a, b):
        words = text.encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_likeness_estimates_jaccard():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    for share in (0.0, 0.3, 0.7, 0.95):
        a = [rng.choice(words) for _ in range(900)]
        b = a[:int(900 * share)] + [rng.choice(words) for _ in range(900 - int(900 * share))]
        one, two = fingerprints_of([" ".join(a), " ".join(b)])
        assert abs((one == two).mean() - jaccard(" ".join(a), " ".join(b))) < 0.14
    assert (fingerprints_of(["", "a b", "A  b"])[1] == fingerprints_of(["a b"])[0]).all()


def test_edited_copies(spark):
    rng = random.Random(3)
    speak = lambda n: " ".join(rng.choice(["käse", "brot", "\U0001F600", "öl", "salz"]) for _ in range(n))
    rows = [(i * 3, speak(rng.choice([0, 1, 9, 60]))) for i in range(90)] + [(9, None), (9, "x"), (12, "x"), (None, "tail é")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int").repartition(4)
    order = sorted(rows, key=lambda r: (-r[0] if r[0] is not None else 1, r[1] is not None, (r[1] or "").encode()))
    want = []
    for k, (doc, text) in enumerate(order):
        text, after = text or "", order[(k + 1) % len(order)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        prints = fingerprints_of([text, edited, after])
        want.append((doc, len(text), hashlib.sha256(edited.encode()).hexdigest(), prints[0].tobytes().hex(), prints[1].tobytes().hex(),
                     float((prints[0] == prints[1]).mean()), float((prints[0] == prints[2]).mean())))
    for parts in (1, 7, None):
        assert sorted(map(tuple, compare_with_edits(docs, parts).collect()), key=str) == sorted(want, key=str)
    plain = {(r.doc_id, r.fingerprint) for r in fingerprint(docs).collect()}
    assert plain == {(w[0], w[3]) for w in want}
    assert compare_with_edits(docs.limit(0)).count() == 0
    assert np.isclose(compare_with_edits(docs.where("doc_id = 12").limit(1)).first().near_next, 1.0)


def test_near_duplicates_share_a_group(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(9000)}" for _ in range(300)] for _ in range(8)]
    texts = {10 * i + k: " ".join(words[:40 * k] + ["new"] * (k > 0) + words[40 * k:]) for i, words in enumerate(base) for k in range(4)}
    texts |= {200: None, 201: "", 202: " ".join(base[0][:150]), 203: "one", 204: "one"}
    docs = spark.createDataFrame([*texts.items(), (None, "one")], "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert got == {**{d: d // 10 * 10 for d in texts if d < 100}, 200: 200, 201: 201, 202: 202, 203: 203, 204: 203, None: None}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_copies_behind_heavier_edits_share_a_group(spark):
    rng = random.Random(6)
    base = [f"w{rng.randrange(9000)}" for _ in range(400)]

    def edited(words, edits):
        words = list(words)
        for place in rng.sample(range(0, len(words), 8), edits):
            words[place] = f"x{rng.randrange(10 ** 6)}"
        return " ".join(words)

    texts = {k: edited(base, 14) for k in range(30)} | {100: " ".join(base), 101: edited(base, 6)}
    assert jaccard(texts[100], texts[101]) > 0.8 > max(jaccard(texts[k], texts[d]) for k in range(30) for d in (100, 101))
    docs = spark.createDataFrame([*texts.items(), (None, "one")], "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in fingerprint_report(docs).collect()}
    assert got == {**{k: k for k in range(30)}, 100: 100, 101: 100, None: None}


def test_groups_reach_their_documents_without_moving_fingerprints(spark):
    same = "one two three four five six seven eight nine ten"
    rows = [(9, same), (4, same), (4, f"{same} "), (2, "other words"), (None, same), (7, None)]
    report = fingerprint_report(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.group_id or 0) for r in report.collect()) == [(0, 0), (2, 2), (4, 4), (4, 4), (7, 7), (9, 4)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "Join" not in plan
