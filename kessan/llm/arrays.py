"""Word and shingle hashes of many texts at once, as numpy arrays over UTF-8 bytes.

The Arrow functions of this package read a text column as one byte buffer and
work on it in slices of bounded size, so memory follows the slice (or the one
longest text), never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
PIECE_BYTES = (1 << 18) - 2
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)


def _word_table(is_word) -> np.ndarray:
    """256 bytes: 0 for a separator, else the byte with A-Z lowered."""
    low = bytes(range(256)).lower()
    return np.array([b if is_word(b) else 0 for b in low], np.uint8)


# Words of letters and digits: every ASCII character but a-z and 0-9 separates (after lowering A-Z).
LETTER_WORDS = _word_table(lambda b: b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A)
# Words between white space. NUL must stay a word byte, so it takes the value 0xFF, which UTF-8 never uses.
SPACED_WORDS = _word_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
SPACED_WORDS[0] = 0xFF


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches so that each slice holds `limit` text bytes or a single longer text.

    Yields the rows, their bytes, and the n + 1 byte offsets. A null text reads as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        kind = np.int64 if pa.types.is_large_string(values.type) else np.int32
        _, bounds, data = values.buffers()
        at = np.frombuffer(bounds, kind)[values.offset:values.offset + len(values) + 1].astype(np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        begin = 0
        while begin < len(values):
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, "right")) - 1)
            yield batch.slice(begin, end - begin), raw[at[begin]:at[end]], at[begin:end + 1] - at[begin]
            begin = end


@lru_cache(maxsize=2)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    n = 1 << log_size
    up, down = np.empty(n, np.uint64), np.empty(n, np.uint64)
    up[0] = down[0] = 1
    have = 1
    while have < n:
        up[have:2 * have] = up[:have] * np.uint64(pow(BASE, have, 1 << 64))
        down[have:2 * have] = down[:have] * np.uint64(pow(UNBASE, have, 1 << 64))
        have *= 2
    return up, down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of several texts: hashes, byte spans, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def find_words(data: np.ndarray, at: np.ndarray, table: np.ndarray, head: int | None = None) -> Words:
    """Words of the texts in `data`, whose offsets are `at`; `table` says what a word is.

    With `head`, only the first `head` bytes of each word count for its hash and span.
    """
    low = table[data]
    inside = np.zeros(len(low) + 2, bool)
    inside[1:-1] = low != 0
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(low))]  # a word never crosses into the next text
    both = edges[inside[edges] & inside[edges + 1]]
    opens[both] = True
    closes[both - 1] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if head is not None:
        ends = np.minimum(ends, starts + head)
    return Words(_span_hashes(low, starts, ends), starts, ends, np.searchsorted(starts, at))


def _span_hashes(low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ordered byte spans. Sums take many times the room of the bytes, so they cover one piece at a time."""
    hashes = np.empty(len(starts), np.uint64)
    begin = 0
    while begin < len(starts):
        shift = starts[begin]
        end = max(begin + 1, int(np.searchsorted(ends, shift + PIECE_BYTES, "right")))
        piece = low[shift:ends[end - 1]]
        up, down = _powers(max(10, int(len(piece) + 1).bit_length()))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[:len(piece)], out=total[1:])
        first = starts[begin:end] - shift
        hashes[begin:end] = mix((total[ends[begin:end] - shift] - total[first]) * down[first])
        begin = end
    return hashes


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words, text by text, and each text's offset among them.

    A text with fewer words, but at least one, has one shingle of all of them.
    """
    n, counts = len(words.hashes), words.counts()
    factors = [np.uint64(pow(BASE, 2 * j + 3, 1 << 64)) for j in range(size)]
    runs = np.maximum(counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(runs)))
    first = np.repeat(words.offsets[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    total = np.zeros(len(first), np.uint64)
    short = np.repeat(counts < size, runs)
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    whole = np.zeros(n, np.uint64)
    for j, factor in enumerate(factors):
        whole += padded[j:j + n] * factor
    total = whole[first]
    for k in np.flatnonzero(short):
        text = int(np.searchsorted(offsets, k, "right")) - 1
        own = words.hashes[words.offsets[text]:words.offsets[text + 1]]
        total[k] = np.sum(own * np.array(factors[:len(own)], np.uint64), dtype=np.uint64) + np.uint64(len(own))
    return mix(total), offsets
