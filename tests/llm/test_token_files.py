"""Token blocks: ids equal the plain tokenizer's, and compression is an exact round trip."""

import os
import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kessan.llm.token_files import WordIds, compress, expand, token_index


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


ODD = ["", " ", "I'll say: it's 'tis!'s don't", "ÉTÉ naïve Straße x²µª", "<|endoftext|> a<|startoftext|>b <|", "Σας ΣΑΣ İstanbul İ",
       "á é b c ́x", "\x1cab\x1fc \x00 \x7f", "漢字 かな 12345 🙂🙂", "tab\tnew\nline\r\n", "a" * 5000, "--''--'re'"]


def test_word_ids_equal_the_whole_tokenizer(vocabulary):
    plain, fast, rng = Tokenizer.from_str(vocabulary), WordIds(vocabulary), random.Random(6)
    letters = "abcXYZéÉßñ'’.,!&$#0123456789 \n-<|>"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(800)]
    for text in texts:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert fast.encode(text) == struct.pack(f"<{len(ids)}I", *ids), repr(text)


def test_compression_round_trip_and_random_access():
    rng = np.random.default_rng(1)
    for ids in ([], [7], [5] * 999, rng.integers(0, 4, 30_000), np.tile(rng.integers(0, 50_000, 300), 100)):
        ids = np.array(ids, "<u4")
        packed = compress(ids)
        assert (expand(*packed) == ids).all() and len(expand(*packed)) == len(ids)
        assert (expand(*packed, 100, 140) == ids[100:140]).all()
    assert len(packed[3]) < len(ids) / 5


def test_token_index(spark, vocabulary):
    plain = Tokenizer.from_str(vocabulary)
    rows = [(i * 7 % 40, t) for i, t in enumerate(ODD)] + [(50, None), (50, "b"), (50, "b"), (None, "x")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, start string").repartition(3)
    want, start = [], 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    got = [tuple(r) for r in token_index(docs, vocabulary).collect()]
    assert sorted(got, key=lambda r: r[1]) == want
    assert token_index(docs.limit(0), vocabulary).count() == 0
