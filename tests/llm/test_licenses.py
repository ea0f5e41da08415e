"""Licence notices against a plain scan of every position."""

import random
import re

from kessan.llm.licenses import NAMED, license_report

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    own = WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    places = [(i, n.label) for n in NAMED for i in range(len(own)) if tuple(own[i:i + len(n.words)]) == n.words]
    starts = [i for i, _ in places]
    return (len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def test_report_equals_a_plain_scan(spark):
    rng = random.Random(2)
    bits = ["under the MIT License", "Apache License, Version 2.0", "CC BY-NC 4.0", "under the mit", "license", "apache", "by nc",
            "cc", "Ünder", "2", "version", "text", "All rights reserved."]
    texts = ["; ".join(rng.choice(bits) for _ in range(rng.randint(0, 25))) for _ in range(150)]
    texts += [None, "", "cc by nc", "GNU General Public License, version 3", "word " * 50_000 + "under the MIT license"]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = license_report(docs).collect()
    key = lambda r: str(r)
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got), key=key) == sorted(
        ((i // 2, *plain(t)) for i, t in enumerate(texts)), key=key)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in got)
    assert any(r.labels == "gpl" for r in got) and all(r.score > 0.999 for r in got if r.n_base)
    assert license_report(docs.limit(0)).count() == 0
