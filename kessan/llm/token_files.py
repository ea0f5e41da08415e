"""Store token ids of a corpus as grammar-compressed blocks that can be read at any document.

Documents are tokenised in id order. Each block of ids is compressed by repeatedly
replacing frequent pairs of neighbouring symbols with a new symbol (Re-Pair). A
block keeps its rules and how many ids every rule expands to, so a reader finds
any id range by adding up lengths and expands just the symbols around it.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from kessan.llm.shared import written

END_ID = 2
BLOCK_IDS = 1 << 20
MEMO_WORDS = 600_000
ROUNDS = 3
ROUND_RULES = 4096
LEAST_COUNT = 16
TABLE = 1 << 18

BLOCKS = ("part int, block int, start bigint, doc_ids array<bigint>, n_tokens array<int>, first_rule int, "
          "rules binary, rule_lengths binary, symbols binary")


class WordIds(dict):
    """Ids of words between white space, as little-endian 32-bit bytes, each worked out once.

    For tokenizers that drop white space, so that a text's ids are those of its words in turn.
    Words of ASCII and Latin-1 letters go to the merge model directly, which is much faster than
    the whole tokenizer; all others take the whole way.
    """

    PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
    PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        # Byte-level vocabularies write a byte as its Latin-1 character, or as one from 256 on if that is not printable.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.letters = {b: chr(b) if b in printable else chr(next(others)) for b in range(256)}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self._encode_word(word)
        if len(self) >= MEMO_WORDS:  # words in use come back from the older half
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        if self.PLAIN.fullmatch(word) and "<|" not in word:
            known = self.pieces
            if len(known) >= MEMO_WORDS:
                known.clear()
            return b"".join([known.get(piece) or self._merge(piece) for piece in self.PIECES.findall(word.lower())])
        return self._pack(self.tokenizer.encode(word, add_special_tokens=False).ids)

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, piece: str) -> bytes:
        written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        found = self.pieces[piece] = self._pack([token.id for token in self.model.tokenize(written)])
        return found

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):  # white space to Python only
            return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """First rule number, rules (pairs of symbols), ids per rule, and the remaining symbols.

    Each round counts all neighbouring pairs, gives the most frequent ones a rule each and
    replaces them from left to right; the next round sees the new symbols.
    """
    symbols = ids.astype(np.uint64)
    first = int(ids.max()) + 1 if len(ids) else 0
    rules: list[np.ndarray] = []
    lengths = np.ones(first, np.int64)
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        ordered = np.sort(pairs)
        edge = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
        counts = np.diff(edge)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(often):
            break
        often = often[np.argsort(-counts[often], kind="stable")[:ROUND_RULES]]
        chosen = np.sort(ordered[edge[often]])
        # A table by the pairs' hash finds their rules; of two rules with one hash, the earlier goes unused.
        hashed = lambda x: ((x ^ (x >> np.uint64(23))) & np.uint64(TABLE - 1)).astype(np.int32)
        table = np.full(TABLE, -1, np.int32)
        table[hashed(chosen)] = np.arange(len(chosen))
        rule = table[hashed(pairs)]
        at = np.flatnonzero(rule >= 0)
        at = at[chosen[rule[at]] == pairs[at]]
        rule = rule[at]
        # Neighbouring matches overlap: in each run of them, take every other one.
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        taken = (np.arange(len(at)) - run) % 2 == 0
        at, rule = at[taken], rule[taken]
        new = np.column_stack((chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF))).astype(np.int64)
        symbols[at] = (len(lengths) + rule).astype(np.uint64)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules.append(new)
        lengths = np.concatenate((lengths, lengths[new].sum(1)))
    pairs = np.concatenate(rules) if rules else np.zeros((0, 2), np.int64)
    return first, pairs.astype("<u4"), lengths[first:].astype("<u4"), symbols.astype("<u4")


def expand(first: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray,
           begin: int = 0, end: int | None = None) -> np.ndarray:
    """Ids begin to end of a block (all by default): only the symbols that cover them are expanded."""
    size = np.concatenate((np.ones(first, np.int64), lengths.astype(np.int64)))
    after = np.cumsum(size[symbols])
    total = int(after[-1]) if len(after) else 0
    end = total if end is None else min(end, total)
    if begin >= end:
        return np.zeros(0, "<u4")
    left, right = int(np.searchsorted(after, begin, "right")), int(np.searchsorted(after, end, "left")) + 1
    skipped = int(after[left - 1]) if left else 0
    out = symbols[left:right].astype(np.int64)
    while len(where := np.flatnonzero(out >= first)):
        grown = np.repeat(out, 1 + (out >= first))
        where = where + np.arange(len(where))
        pair = rules[grown[where] - first]
        grown[where], grown[where + 1] = pair[:, 0], pair[:, 1]
        out = grown
    return out[begin - skipped:end - skipped].astype("<u4")


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    words, part = _word_ids(tokenizer_json), TaskContext.get().partitionId()
    end, schema = struct.pack("<I", end_id), None
    docs: list[int | None] = []
    texts: list[bytes] = []
    block = start = held = 0

    def close() -> pa.RecordBatch:
        first, rules, lengths, symbols = compress(np.frombuffer(b"".join(texts), "<u4"))
        counts = [len(x) // 4 for x in texts]
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([start], pa.int64()),
            pa.array([docs], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int32())), pa.array([first], pa.int32()),
            *(pa.array([x.tobytes()], pa.binary()) for x in (rules, lengths, symbols))], names)

    names = [field.split()[0] for field in BLOCKS.split(", ")]
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1), strict=True):
            ids = words.encode(text.as_py() or "") + end
            docs.append(doc.as_py())
            texts.append(ids)
            held += len(ids) // 4
            if held >= BLOCK_IDS:
                yield close()
                block, start, held, docs, texts = block + 1, start + held, 0, [], []
    if docs:
        yield close()


def encode_corpus(docs: DataFrame, tokenizer_json: str, order: list[Column] | None = None,
                  end_id: int = END_ID) -> DataFrame:
    """Blocks of token ids, in files, of all documents by `order` (doc_id by default).

    Every document's ids end with `end_id`; a null text has no other ids. Documents with equal
    order are ordered by text. Blocks hold BLOCK_IDS ids, or more if a single text has more.
    """
    order = order or [F.col("doc_id")]
    keyed = docs.select("doc_id", "text", F.struct(*order).alias("_order"))
    rows = keyed.repartitionByRange("_order").sortWithinPartitions("_order", "text").select("doc_id", "text")
    return written(rows.mapInArrow(lambda b: _blocks(b, tokenizer_json, end_id), BLOCKS), "tokens")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            x = {name: batch.column(k)[row].as_py() for k, name in enumerate(batch.schema.names)}
            ids = expand(x["first_rule"], np.frombuffer(x["rules"], "<u4").reshape(-1, 2),
                         np.frombuffer(x["rule_lengths"], "<u4"), np.frombuffer(x["symbols"], "<u4"))
            ends = np.cumsum(x["n_tokens"])
            starts = ends - x["n_tokens"]
            raw = memoryview(ids.tobytes())
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(x["doc_ids"], pa.int64()), pa.array(starts + x["before"] + x["start"], pa.int64()),
                pa.array(x["n_tokens"], pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(blocks: DataFrame) -> DataFrame:
    """Per document, from the expanded blocks: ids before it in the corpus, its ids, and their CRC-32."""
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(before), "part").mapInArrow(  # one row per task that wrote blocks
        _documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_index(docs: DataFrame, tokenizer_json: str, order: list[Column] | None = None) -> DataFrame:
    """Write the corpus as token blocks and describe every document as read back from them."""
    return read_token_index(encode_corpus(docs, tokenizer_json, order))
