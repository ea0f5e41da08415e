"""Aligned tokens equal a plain version that walks over every byte and compares every pair."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from kessan.llm.alignment import align_tokenizers, overlaps

TEXTS = ["Hello world", "the cat sat on the mat, the cat sat", "", None, " two  spaces\n\tand tabs ", "naïve Straße 漢字かな 🙂🙂 ١٢٣",
         "<|endoftext|> <s> </s> <unk> <0x0A>", "▁changed", "a" * 3000, "=-=-=" * 200, "ZmFrZQ==QUJDREVGR0hJSktMTU5PUA", "\x00 \x7f", "é"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain_alignment(texts, files):
    a_words, b_words = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a_words.encode_special_tokens = True
    keep = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in keep} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in keep)}

    def spans(tokens):
        at, out = 0, []
        for number, raw in tokens:
            out.append((number, at, at + len(raw)))
            at += len(raw)
        return out

    rows, linked = [], Counter()
    for text in texts:
        a = [(k, bytes(letters[c] for c in a_words.id_to_token(k))) for k in a_words.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for k in b_words.encode(text or ""):
            piece = b_words.id_to_piece(k)
            b.append((k, bytes([int(piece[3:5], 16)]) if b_words.is_byte(k) else piece.replace("▁", " ").encode()))
        raw = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != raw or b"".join(x for _, x in b) != raw:
            rows.append(None)
            continue
        a, b, groups, begin = spans(a), spans(b), [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append([[k for k, s, _ in side if begin <= s < end] for side in (a, b)])
            begin = end
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        linked.update(set(links))
        over = sum(s < f and t < e for _, s, e in a for _, t, f in b) if len(a) * len(b) < 10 ** 6 else None
        rows.append((len(a), len(b), groups, links, over))
    most = {}
    for (x, _), n in linked.items():
        most[x] = max(most.get(x, 0), n)
    out = []
    for row in rows:
        if row is None:
            out.append((0, 0, 0, 0, 0, 0, "", 0))
            continue
        n_a, n_b, groups, links, over = row
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((n_a, n_b, len(groups), len(links), sum(linked[p] == most[p[0]] for p in links),
                    sum(linked[p] for p in links), hashlib.sha256(text.encode()).hexdigest(), over))
    return out


def test_alignment_equals_the_plain_version(spark, files):
    rng = random.Random(8)
    words = "the data of über markets -- 12,345 foo_bar naïve 東京 don't re-entry\n http://x.y/z?q=1 \t".split(" ")
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)] + ["the cat"] * 20
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, slice int").repartition(4)
    got = [tuple(r)[1:] for r in align_tokenizers(docs, *files).orderBy("doc_id").collect()]
    want = plain_alignment(texts, files)
    assert got == want
    assert got[7][0] == 0 and got[6][0] > 0  # one text is changed by a tokenizer, names of special tokens are not
    assert align_tokenizers(docs.limit(0), *files).collect() == []
    assert [tuple(r) for r in align_tokenizers(docs.where("text is null"), *files).collect()] == [(3, 0, 0, 0, 0, 0, 0, "", 0)]


def test_overlaps_count_shared_bytes():
    a, b, n = overlaps(np.array([2, 5, 6]), np.array([3, 6]))
    assert list(zip(a.tolist(), b.tolist(), n.tolist())) == [(0, 0, 2), (1, 0, 1), (1, 1, 2), (2, 1, 1)]
