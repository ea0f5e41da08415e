"""Which tokens of two tokenizers stand for the same bytes of a text, and how usual each match is.

Both tokenizers cut a text, with a space before it, into runs of bytes. As sparse matrices of
tokens by bytes, A and B, the product A·Bᵀ links tokens that overlap. Offsets where tokens of both
end cut the text into groups, the smallest stretches that both spell in whole tokens; the product
of tokens by groups links all tokens of a group. A pair of token ids counts every document of the
corpus that links it, so a usual translation of a token stands out against chance neighbours.

No token crosses a single space between words, so texts are cut there, and each distinct stretch of
a slice of the corpus is encoded and aligned once. A slice sends each of its id pairs once to be
counted and gets the corpus-wide count back, so a pair that every document has costs one row a slice.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kessan.llm.arrays import text_slices
from kessan.llm.shared import written

SLICE_BYTES = 4 << 20
STRETCHES_AT_ONCE = 1 << 13


class Rows(NamedTuple):
    """A sparse matrix by rows: row i has the columns columns[starts[i]:starts[i + 1]], with these values."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def owners(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=self.width)
        return Rows(np.concatenate(([0], np.cumsum(counts))), self.owners()[order], self.values[order], len(self.starts) - 1)

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of every entry of the product: each row adds up the rows of `other` it points to."""
        counts = np.diff(other.starts)[self.columns]
        before = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) + np.repeat(other.starts[self.columns] - before, counts)
        place = np.repeat(self.owners(), counts) * other.width + other.columns[at]
        place, value = summed(place, np.repeat(self.values, counts) * other.values[at])
        return place // max(1, other.width), place % max(1, other.width), value


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the values of each."""
    if not len(keys):
        return keys, values
    if (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(values, first)


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of A and of B that share bytes, and how many, from the offsets where the tokens end."""
    size = int(a_ends[-1]) if len(a_ends) else 0
    a, b = (Rows(np.concatenate(([0], ends)), np.arange(size), np.ones(size, np.int64), size) for ends in (a_ends, b_ends))
    by_byte = Rows(np.arange(size + 1), b.owners(), b.values, len(b_ends))  # b transposed: a byte has one token
    return a.times(by_byte)


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets where tokens of both end, and the group that each token of A and of B lies in."""
    at_end = np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 1, bool)
    at_end[b_ends] = True
    common = a_ends[at_end[a_ends]]
    return common, np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)


def group_links(a_ids: np.ndarray, a_groups: np.ndarray, b_ids: np.ndarray, b_groups: np.ndarray,
                n_groups: int, ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per group and pair of ids: the group, A's id, B's id, and how many pairs of tokens it stands for.

    Tokens of a group that repeat an id are one row of the matrices, so a long run of few ids stays small.
    """
    def incidence(tokens: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, Rows]:
        keys, counts = summed(groups * ids + tokens, np.ones(len(tokens), np.int64))
        return keys % ids, Rows(np.arange(len(keys) + 1), keys // ids, counts, n_groups)

    a_distinct, a = incidence(a_ids, a_groups)
    b_distinct, b = incidence(b_ids, b_groups)
    row, column, count = a.times(b.transposed())
    return a.columns[row], a_distinct[row], b_distinct[column], count


class Vocabularies:
    """A byte-level tokenizer (A) and a sentence-piece model (B), with the bytes of all their tokens."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True  # their names in a text are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        # Byte-level vocabularies write a byte as its Latin-1 character, or as one from 256 on if that is not printable.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        letters = {chr(x) if x in printable else chr(next(others)): x for x in range(256)}
        entries = self.a.get_vocab()
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, number in entries.items():
            self.a_bytes[number] = bytes(letters[c] for c in entry) if letters.keys() >= set(entry) else entry.encode()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode()
                        for k in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(k)]]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in s], np.int64) for s in (self.a_bytes, self.b_bytes))
        self.ids = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [b"%d%c" % (k, end) for end in b",|;" for k in range(self.ids)]
        # Without tokens that have a space behind a printed character, texts can be cut before single spaces.
        crossing = any(re.search(r"\S ", word.decode(errors="replace")) for word in self.a_bytes + self.b_bytes)
        self.stretches = re.compile("(?!)" if crossing else r"(?<=\S) (?=\S)").split

    def encode(self, stretches: list[str]) -> Iterator[tuple[list[int], list[int], bool]]:
        """Ids of each stretch with a space before it, and whether both tokenizers leave it as it is."""
        a_bytes, b_bytes = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        spaced = [" " + text for text in stretches]
        a = self.a.encode_batch_fast(spaced, add_special_tokens=False)
        b = self.b.encode(stretches, num_threads=1)
        for text, x, y in zip(spaced, a, b, strict=True):
            x = x.ids
            same = b"".join(map(a_bytes, x)) == b"".join(map(b_bytes, y)) == text.encode()
            yield (x, y, True) if same else ([], [], False)


@lru_cache(maxsize=1)
def _vocabularies(byte_tokenizer: str, piece_model: bytes) -> Vocabularies:
    return Vocabularies(byte_tokenizer, piece_model)


class Aligned(NamedTuple):
    """What is known of each of several stretches of text."""

    same: np.ndarray  # whether both tokenizers leave it as it is
    figures: np.ndarray  # n_a, n_b, n_groups, n_links, n_overlaps
    written: list[bytes]  # its groups of ids
    starts: np.ndarray  # where its distinct id pairs begin
    pairs: np.ndarray
    links: np.ndarray  # how many links each pair has

    @staticmethod
    def joined(parts: list[Aligned]) -> Aligned:
        same, figures, written_out, starts, pairs, links = zip(*parts, strict=True)
        before = np.cumsum([0, *map(len, pairs)])
        starts = [np.zeros(1, np.int64), *(s[1:] + n for s, n in zip(starts, before))]
        return Aligned(np.concatenate(same), np.concatenate(figures), list(chain.from_iterable(written_out)),
                       *map(np.concatenate, (starts, pairs, links)))


def align(stretches: list[str], words: Vocabularies) -> Aligned:
    """Align all stretches at once; no group spans two, as both tokenizers end a token at the end of each."""
    encoded = list(words.encode(stretches))
    n_a, n_b = (np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1))
    a, b = (np.array(list(chain.from_iterable(e[side] for e in encoded)), np.int64) for side in (0, 1))
    a_ends, b_ends = np.cumsum(words.a_sizes[a]), np.cumsum(words.b_sizes[b])
    a_owners = np.repeat(np.arange(len(stretches)), n_a)
    common, a_groups, b_groups = token_groups(a_ends, b_ends)
    group_owners = np.zeros(len(common), np.int64)
    group_owners[a_groups] = a_owners

    # Written out, a group has its tokens of A, then those of B.
    a_counts, b_counts = (np.bincount(g, minlength=len(common)) for g in (a_groups, b_groups))
    codes = np.empty(len(a) + len(b), np.int64)
    last = lambda groups: np.append(groups[1:] != groups[:-1], True) if len(groups) else np.zeros(0, bool)
    codes[np.arange(len(a)) + (np.cumsum(b_counts) - b_counts)[a_groups]] = a + words.ids * last(a_groups)
    codes[np.arange(len(b)) + np.cumsum(a_counts)[b_groups]] = b + 2 * words.ids * last(b_groups)
    ends, tokens = np.cumsum(n_a + n_b).tolist(), list(map(words.written.__getitem__, codes.tolist()))
    written_out = [b"".join(tokens[begin:end]) for begin, end in zip([0, *ends], ends)]

    shared, _, _ = overlaps(a_ends, b_ends)
    group, x, y, count = group_links(a, a_groups, b, b_groups, len(common), words.ids)
    keys, links = summed((group_owners[group] * words.ids + x) * words.ids + y, count)
    owners, pairs = np.divmod(keys, words.ids ** 2)
    per = lambda owner, weights=None: np.bincount(owner, weights, len(stretches)).astype(np.int64)
    figures = np.column_stack((n_a, n_b, per(group_owners), per(owners, links), per(a_owners[shared])))
    return Aligned(np.array([e[2] for e in encoded], bool), figures, written_out,
                   np.searchsorted(owners, np.arange(len(stretches) + 1)), pairs, links)


class Places(dict):
    """Numbers new keys in the order in which they come up."""

    def __missing__(self, key: str) -> int:
        self[key] = place = len(self)
        return place


FIGURES = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps")
SLICES = ("slice bigint, doc_ids array<bigint>, digests array<string>, figures binary, n_pairs binary, places binary, "
          "links binary, pairs array<bigint>, n_docs array<int>")


def _slices(batches: Iterator[pa.RecordBatch], byte_tokenizer: str, piece_model: bytes) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text) -> one row per slice: its documents, their links as places among its id pairs, and the pairs."""
    words, number = _vocabularies(byte_tokenizer, piece_model), TaskContext.get().partitionId() << 32
    for rows, _, _ in text_slices(batches, limit=SLICE_BYTES):
        known = Places()
        used = [np.array([known[s] for s in words.stretches(text)] if text else [], np.int32) for text in rows.column(1).to_pylist()]
        stretches = list(known)
        found = Aligned.joined([align(stretches[k:k + STRETCHES_AT_ONCE], words)
                                for k in range(0, len(stretches) + 1, STRETCHES_AT_ONCE)])
        used = [u if found.same[u].all() else u[:0] for u in used]
        digests = [hashlib.sha256(b"".join(map(found.written.__getitem__, u.tolist()))[:-1]).hexdigest() if len(u) else ""
                   for u in used]
        stretch, owner = np.concatenate(used), np.repeat(np.arange(len(used)), [len(u) for u in used])
        figures = np.column_stack([np.bincount(owner, f[stretch], len(used)) for f in found.figures.T])
        pairs, place = np.unique(found.pairs, return_inverse=True)
        counts = np.diff(found.starts)[stretch]
        at = np.arange(counts.sum()) + np.repeat(found.starts[stretch] - (np.cumsum(counts) - counts), counts)
        keys, links = summed(np.repeat(owner, counts) * max(1, len(pairs)) + place[at], found.links[at])
        owner, place = np.divmod(keys, max(1, len(pairs)))
        # Pairs of texts that were left out have no document here and are not sent.
        n_docs = np.bincount(place, minlength=len(pairs))
        pairs, place, n_docs = pairs[n_docs > 0], (np.cumsum(n_docs > 0) - 1)[place], n_docs[n_docs > 0]
        binary = [(figures, "<i8"), (np.bincount(owner, minlength=len(used)), "<i4"), (place, "<i4"), (links, "<i4")]
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([digests], pa.list_(pa.string())),
             *(pa.array([x.astype(kind).tobytes()], pa.binary()) for x, kind in binary),
             pa.ListArray.from_arrays([0, len(pairs)], pa.array(pairs, pa.int64())),
             pa.ListArray.from_arrays([0, len(pairs)], pa.array(n_docs, pa.int32()))],
            [field.split()[0] for field in SLICES.split(", ")])
        number += 1


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices with the corpus-wide counts of their pairs -> one row per document."""
    for batch in batches:
        for row in range(batch.num_rows):
            x = {name: batch.column(k)[row] for k, name in enumerate(batch.schema.names)}
            figures = np.frombuffer(x["figures"].as_buffer(), "<i8").reshape(-1, len(FIGURES))
            n_pairs, places, links = (np.frombuffer(x[name].as_buffer(), "<i4") for name in ("n_pairs", "places", "links"))
            # Twice the count, plus one where no other partner of A's id has a higher one.
            known = x["known"].values.to_numpy() if x["known"].is_valid else np.zeros(0, np.int64)
            found = known[places]
            owner = np.repeat(np.arange(len(figures)), n_pairs)
            total, best = np.zeros(len(figures), np.int64), np.zeros(len(figures), np.int64)
            np.add.at(total, owner, (found >> 1) * links)
            np.add.at(best, owner, (found & 1) * links)
            yield pa.RecordBatch.from_arrays(
                [x["doc_ids"].values, *(pa.array(figures[:, k]) for k in range(4)), pa.array(best), pa.array(total),
                 x["digests"].values, pa.array(figures[:, 4])], [field.split()[0] for field in DOCUMENTS.split(", ")])


DOCUMENTS = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
             "groups_sha256 string, n_overlaps bigint")


def pair_counts(slices: DataFrame, ids: int) -> DataFrame:
    """Per linked pair of ids (pair = A's id * ids + B's id): n documents that link it, and whether it is A's most usual."""
    counts = slices.select(F.inline(F.arrays_zip("pairs", "n_docs"))).groupBy("pairs").agg(F.sum("n_docs").alias("n"))
    counts = written(counts.select(F.col("pairs").alias("pair"), F.expr(f"pairs div {ids}").alias("a"), "n"), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links between them, and how usual the links are.

    `byte_tokenizer` is the JSON of a byte-level tokenizer (A), `piece_model` a sentence-piece model (B) that puts a
    space before a text. n_best counts links whose pair is linked in as many documents as any other pair of A's id;
    count_sum adds up the documents of all links' pairs. groups_sha256 digests the ids, group by group. Null and empty
    texts, and texts that a tokenizer changes, have zeros and an empty digest. Repeated rows count as documents of
    their own.
    """
    ids = _vocabularies(byte_tokenizer, piece_model).ids
    slices = written(docs.select("doc_id", "text").mapInArrow(lambda b: _slices(b, byte_tokenizer, piece_model), SLICES), "aligned")
    asked = slices.select("slice", F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(pair_counts(slices, ids), "pair").groupBy("slice").agg(
        F.sort_array(F.collect_list(F.struct("place", (2 * F.col("n") + F.col("best").cast("int")).alias("known")))).alias("x"))
    whole = slices.drop("pairs", "n_docs").join(answers.select("slice", F.col("x.known").alias("known")), "slice", "left")
    return whole.mapInArrow(_documents, DOCUMENTS)
