"""Find and cut benchmark passages in training documents with an FM-index per shard.

Every Arrow slice of documents is a shard. Its words become a string of
numbers (one per benchmark word), the Burrows-Wheeler transform of that string
is held in a wavelet matrix, and all benchmark windows are searched backwards
at once. Sampled suffix positions locate the occurrences, whose word spans are
merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.llm.arrays import LETTER_WORDS, find_words, text_slices

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 8 << 20
SAMPLE_EVERY = 8


class WaveletMatrix:
    """Rank queries over a string of small numbers, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        low, high = np.zeros(len(upto), np.int64), upto
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros + before[low], low - before[low])
            high = np.where(one, zeros + before[high], high - before[high])
        return high - low


class PhraseIndex:
    """FM-index of stretches of numbered words, parted by zeros (the first element is a zero)."""

    def __init__(self, codes: np.ndarray, size: int):
        gap = codes == 0
        order = self._suffixes(codes, gap)
        last = codes[order - 1]  # position 0 is a gap, so the wrap around never matters
        self.first = np.concatenate(([0], np.cumsum(np.bincount(codes, minlength=size))))
        self.tree, self.last = WaveletMatrix(last, size), last
        sampled = (order % SAMPLE_EVERY == 0) | (last == 0)  # the first word of a stretch ends every walk
        self.sampled, self.order = sampled, np.where(sampled, order, -1)

    @staticmethod
    def _suffixes(codes: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """Suffix order by prefix doubling; each gap counts as a symbol of its own, so order is settled within a stretch."""
        rank = np.where(gap, np.cumsum(gap) - 1, gap.sum() + codes)
        step, n = 1, len(codes)
        while True:
            after = np.zeros(n, np.int64)
            after[:-step] = rank[step:] + 1
            key = rank * (int(rank.max()) + int(n) + 2) + after
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            new = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
            rank = np.empty(n, np.int64)
            rank[order] = new
            step *= 2
            if new[-1] == n - 1 or step >= n:
                return order

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [begin, end) of the suffixes that start with each pattern; patterns are right-aligned."""
        begin, end = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last), np.int64)
        width = patterns.shape[1]
        for back in range(width):
            live = np.flatnonzero((lengths > back) & (begin < end))
            if not len(live):
                break
            symbol = patterns[live, width - 1 - back]
            ranks = self.tree.rank(np.tile(symbol, 2), np.concatenate((begin[live], end[live])))
            begin[live] = self.first[symbol] + ranks[:len(live)]
            end[live] = self.first[symbol] + ranks[len(live):]
        return begin, np.maximum(begin, end)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to a sampled one and add the steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(live := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[live]]
            rows[live] = self.first[symbol] + self.tree.rank(symbol, rows[live])
            steps[live] += 1
        return self.order[rows] + steps


@dataclass
class Phrases:
    """Distinct windows of one block of benchmark items, as numbers in its vocabulary."""

    vocabulary: np.ndarray  # sorted word hashes; word i has the number i + 1
    windows: np.ndarray     # right-aligned numbers, zeros before
    lengths: np.ndarray
    items: list[str]
    owners: np.ndarray      # items of window i: owners[bounds[i]:bounds[i + 1]]
    bounds: np.ndarray


def build_phrases(items: list[tuple[str, str]], window: int) -> Phrases:
    """Every run of `window` words of each item; a shorter item is one run."""
    raw = [text.encode() for _, text in items]
    at = np.concatenate(([0], np.cumsum([len(x) for x in raw]))).astype(np.int64)
    words = find_words(np.frombuffer(b"".join(raw), np.uint8), at, LETTER_WORDS)
    vocabulary, codes = np.unique(words.hashes, return_inverse=True)
    found: dict[tuple, set[int]] = {}
    names = sorted({name for name, _ in items})
    number = {name: i for i, name in enumerate(names)}
    for k, (name, _) in enumerate(items):
        own = (codes[words.offsets[k]:words.offsets[k + 1]] + 1).tolist()
        for i in range(max(len(own) - window + 1, min(len(own), 1))):
            found.setdefault(tuple(own[i:i + window]), set()).add(number[name])
    windows = np.zeros((len(found), window), np.int64)
    for i, run in enumerate(found):
        windows[i, window - len(run):] = run
    owners = [sorted(x) for x in found.values()]
    return Phrases(vocabulary, windows, np.array([len(x) for x in found], np.int64), names,
                   np.array([x for own in owners for x in own], np.int64),
                   np.concatenate(([0], np.cumsum([len(x) for x in owners]))).astype(np.int64))


def _expand(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, and the range that each is from."""
    size = end - begin
    owner = np.repeat(np.arange(len(begin)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + begin[owner], owner


def occurrences(words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of every occurrence in a shard."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(phrases.lengths) or not len(words.hashes):
        return none
    place = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[place] == words.hashes
    # A window lies in a stretch of benchmark words of one text; shorter stretches can't hold any window.
    opens = known & ~np.concatenate(([False], known[:-1]))
    starts = words.offsets[:-1][words.offsets[:-1] < len(known)]
    opens[starts] = known[starts]
    stretch = np.cumsum(opens)
    long_enough = np.bincount(stretch[known], minlength=int(stretch[-1]) + 1) >= phrases.lengths.min()
    kept = np.flatnonzero(known & long_enough[stretch])
    if not len(kept):
        return none
    breaks = np.flatnonzero(np.diff(stretch[kept])) + 1
    codes = np.concatenate(([0], np.insert(place[kept] + 1, breaks, 0), [0]))
    origin = np.concatenate(([-1], np.insert(kept, breaks, -1), [-1]))
    index = PhraseIndex(codes, len(phrases.vocabulary) + 1)
    rows, window = _expand(*index.search(phrases.windows, phrases.lengths))
    return (origin[index.locate(rows)], window) if len(rows) else none


def _scan(batches: Iterator[pa.RecordBatch], phrases: Phrases, keep_text: bool) -> Iterator[pa.RecordBatch]:
    for shard in text_slices(batches, limit=SHARD_BYTES):
        yield _scanned(*shard, phrases, keep_text)


def _scanned(rows: pa.RecordBatch, data: np.ndarray, at: np.ndarray, phrases: Phrases, keep_text: bool) -> pa.RecordBatch:
    words = find_words(data, at, LETTER_WORDS)
    first, window = occurrences(words, phrases)
    doc = np.searchsorted(words.offsets, first, "right") - 1
    pair = np.unique(doc * max(1, len(phrases.lengths)) + window)
    doc, which = pair // max(1, len(phrases.lengths)), pair % max(1, len(phrases.lengths))
    owner, source = _expand(phrases.bounds[which], phrases.bounds[which + 1])
    items = [set(x or ()) for x in rows.column("found_items").to_pylist()]
    for d, i in zip(doc[source].tolist(), phrases.owners[owner].tolist(), strict=True):
        items[d].add(phrases.items[i])
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + phrases.lengths[window], -1)
    hit = np.cumsum(cover)[:-1] > 0
    spans = rows.column("word_spans").to_pylist()
    touched = {d: None for d in words.owners()[hit].tolist()}
    for k in range(rows.num_rows):
        if k in touched:
            own = np.zeros(words.offsets[k + 1] - words.offsets[k] + 2, np.int8)
            own[1:-1] = hit[words.offsets[k]:words.offsets[k + 1]]
            for a, b in spans[k] or ():
                own[a + 1:b + 1] = 1
            edge = np.diff(own)
            spans[k] = np.column_stack((np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))).tolist()
    new = {"n_words": pa.array(words.counts(), pa.int64()),
           "word_spans": pa.array([x or [] for x in spans], pa.list_(pa.list_(pa.int64()))),
           "found_items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
    keep = [c for c in rows.schema.names if c not in new and (keep_text or c != "text")]
    return pa.RecordBatch.from_arrays([rows.column(c) for c in keep] + list(new.values()), keep + list(new))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                            block_bytes: int = BLOCK_BYTES, keep_text: bool = False, cut: bool = False) -> DataFrame:
    """Mark the words of `docs.text` that lie in a window of any benchmark item.

    `benchmark` has item_id and text. Adds n_words, word_spans (merged ranges
    [first, last + 1) of hit words) and found_items (sorted item ids), and drops the text
    unless `keep_text`. With `cut`, the text stays, each span in it a line break. Columns of
    `docs` under these three names are replaced. Benchmark items go to the tasks in blocks of
    at most `block_bytes` (or one longer item), one pass over the documents per block. A null
    text or item has no words; items with a null id are skipped; repeated items count once.
    No shuffle: documents stay where they are.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    frame = docs.drop("n_words", "word_spans", "found_items").withColumns({
        "n_words": F.lit(0).cast("long"), "word_spans": F.array().cast("array<array<bigint>>"),
        "found_items": F.array().cast("array<string>")})
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block) if blocks > 1 else items
        phrases = build_phrases([(r.item_id, r.text) for r in part.collect()], window)
        text_stays = keep_text or cut or block < blocks - 1
        names = [f for f in frame.schema.fields if text_stays or f.name != "text"]
        schema = frame.select(*[f"`{f.name}`" for f in names]).schema
        # The last scan cuts as well, so that a task holds one slice of text, not two.
        finish = _cut if cut and block == blocks - 1 else iter
        frame = frame.mapInArrow(lambda b, p=phrases, t=text_stays, f=finish: f(_scan(b, p, t)), schema)
    return frame


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, at in text_slices(batches, limit=SHARD_BYTES):
        words = find_words(data, at, LETTER_WORDS)
        texts, raw = rows.column("text").to_pylist(), data.tobytes()
        for k, spans in enumerate(rows.column("word_spans").to_pylist()):
            if spans:
                kept, begin = [], int(at[k])
                for a, b in spans:
                    kept.append(raw[begin:words.starts[words.offsets[k] + a]])
                    begin = int(words.ends[words.offsets[k] + b - 1])
                texts[k] = b"\n".join([*kept, raw[begin:int(at[k + 1])]]).decode()
        place = rows.schema.get_field_index("text")
        yield rows.set_column(place, rows.schema.field(place), pa.array(texts, rows.schema.field(place).type))


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents with every hit word span replaced by a line break; all else stays as it was."""
    return find_benchmark_passages(docs, benchmark, window, cut=True)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, how many are hit, and a digest of the benchmark items found in it."""
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark)
    n_hit = F.aggregate("word_spans", F.lit(0).cast("long"), lambda total, x: total + x[1] - x[0])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("found_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"),
                        (F.size("word_spans") > 0).alias("contaminated"))


