"""Compress vectors to one byte per part: product codebooks trained by distance to shared prefixes.

Vectors become whole numbers and are cut into equal parts. Every part position has a codebook of
up to 256 entries. Each slice of the table keeps its distinct parts in lexicographic order, which
is the depth-first order of a trie over their components: parts with a common prefix share the
distances of that prefix to all entries, and only the components behind it are added. The leaves
choose the nearest entry and add themselves, weighted by how often they occur, to its next mean.

Training reads every vector in every pass. Only sums per entry leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.llm.shared import written
from kessan.llm.vectors import matrix, usable_vectors

PARTS = 4
ENTRIES = 256
PASSES = 4
SCALE = 1024
# Components beyond this are cut to it, so that squared distances of whole vectors fit 64 bits.
LARGEST = 1 << 27
SLICE_ROWS = 1 << 14
LEAVES = 256


def whole_numbers(vectors: np.ndarray, parts: int) -> np.ndarray:
    """floor(SCALE * x) of every component, padded with zeros to a multiple of `parts` columns."""
    with np.errstate(over="ignore"):
        scaled = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(scaled, ((0, 0), (0, -scaled.shape[1] % parts)))


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, each row's place among them, and how often each occurs."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    first = np.concatenate(([True], (ordered[1:] != ordered[:-1]).any(axis=1)))
    place = np.empty(len(parts), np.int32)
    place[order] = np.cumsum(first) - 1
    return ordered[first], place, np.diff(np.append(np.flatnonzero(first), len(parts)))


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codebook entry (the first of equally near ones) of each part, and its squared distance.

    `parts` are distinct and in lexicographic order. They are visited depth first, LEAVES at a time;
    `path` keeps the distances along the last branch, where the next group of leaves goes on.
    """
    n, width = parts.shape
    reach = int(max(parts.max(initial=0), entries.max()) - min(parts.min(initial=0), entries.min()))
    kind = np.int32 if width * reach ** 2 < 1 << 31 else np.int64
    parts, entries = parts.astype(kind), entries.astype(kind)
    new = np.ones((n, width), bool)  # where a part leaves the branch of the one before it
    np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1, out=new[1:])
    path = np.zeros((width, len(entries)), kind)
    chosen, distance = np.empty(n, np.int32), np.empty(n, np.int64)
    for begin in range(0, n, LEAVES):
        group, opens = parts[begin:begin + LEAVES], new[begin:begin + LEAVES]
        above, node = np.zeros((1, len(entries)), kind), np.zeros(len(group), np.int64)
        for depth in range(width):
            at = np.flatnonzero(opens[:, depth])
            sums = group[at, depth][:, None] - entries[:, depth]
            sums *= sums
            sums += above[node[at]]
            shared = not opens[0, depth]
            if shared:
                sums = np.concatenate((path[depth:depth + 1], sums))
            node = np.cumsum(opens[:, depth]) - (not shared)
            path[depth] = sums[-1]
            above = sums
        best = above.argmin(axis=1)
        chosen[begin:begin + LEAVES] = best
        distance[begin:begin + LEAVES] = above[np.arange(len(best)), best]
    return chosen, distance


def _slices(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Rows (vec_id, label, embedding) -> one row per slice with its distinct parts by position."""
    for batch in batches:
        for begin in range(0, batch.num_rows, SLICE_ROWS):
            rows = batch.slice(begin, SLICE_ROWS)
            whole = whole_numbers(matrix(rows.column(2)), parts)
            found = [distinct_parts(p) for p in np.split(whole, parts, axis=1)]
            columns = [[x.astype(kind).tobytes() for x in part]
                       for part, kind in zip(zip(*found, strict=True), ("<i4", "<i4", "<i4"), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())),
                 pa.array([rows.column(1).to_pylist()], pa.list_(pa.string())),
                 pa.array([whole.shape[1] // parts], pa.int32()),
                 *(pa.array([c], pa.list_(pa.binary())) for c in columns)],
                ["ids", "labels", "width", "parts", "places", "counts"])


SLICES = ("ids array<bigint>, labels array<string>, width int, parts array<binary>, places array<binary>, "
          "counts array<binary>")


def _numbers(data: bytes, width: int = 1) -> np.ndarray:
    found = np.frombuffer(data, "<i4")
    return found.reshape(-1, width) if width > 1 else found


def _entry_sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per part position and entry: how many parts are nearest to it, and their sums."""
    positions, entries, width = codebooks.shape
    counts, sums = np.zeros((positions, entries), np.int64), np.zeros((positions, entries, width), np.int64)
    for batch in batches:
        for row in batch.select(["parts", "counts"]).to_pylist():
            for p in range(positions):
                parts, often = np.frombuffer(row["parts"][p], "<i4").reshape(-1, width), _numbers(row["counts"][p])
                chosen, _ = nearest_entries(parts, codebooks[p])
                order = np.argsort(chosen, kind="stable")
                used, starts = np.unique(chosen[order], return_index=True)
                counts[p, used] += np.add.reduceat(often[order].astype(np.int64), starts)
                sums[p, used] += np.add.reduceat(parts[order].astype(np.int64) * often[order][:, None], starts, axis=0)
    at, entry = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(at, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[at, entry]),
         pa.array(list(sums[at, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])


def first_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """Part position x entry x component, from the vectors with the smallest ids."""
    rows = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    whole = whole_numbers(np.array([r[0] for r in rows]), parts)
    return np.stack(np.split(whole, parts, axis=1))


def train_codebooks(slices: DataFrame, codebooks: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """Replace every entry by the floored mean of the parts nearest to it, `passes` times; unused entries stay."""
    width = codebooks.shape[2]
    for _ in range(passes):
        now = codebooks
        found = slices.mapInArrow(lambda batches, now=now: _entry_sums(batches, now),
                                  "part int, entry int, n bigint, sums array<bigint>")
        means = found.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("sums")[k]) for k in range(width)])
        codebooks = now.copy()
        for part, entry, n, *sums in means.collect():  # one row per entry
            codebooks[part, entry] = [s // n for s in sums]
    return codebooks


def _codes(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    positions, _, width = codebooks.shape
    for batch in batches:
        for row in batch.to_pylist():
            code, error = np.empty((len(row["ids"]), positions), np.uint8), np.zeros(len(row["ids"]), np.int64)
            for p in range(positions):
                chosen, distance = nearest_entries(np.frombuffer(row["parts"][p], "<i4").reshape(-1, width), codebooks[p])
                place = _numbers(row["places"][p])
                code[:, p], error = chosen[place], error + distance[place]
            text = code.tobytes().hex()
            size = 2 * positions
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(row["labels"], pa.string()),
                 pa.array([text[k:k + size] for k in range(0, len(text), size)], pa.string()), pa.array(error)],
                ["vec_id", "label", "code", "error"])


def compress_vectors(table: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     passes: int = PASSES) -> tuple[DataFrame, np.ndarray]:
    """Codes of every usable vector (vec_id, label as text, code in hex digits, squared error), and the codebooks.

    The table has the columns vec_id, embedding and label. Vectors that `usable_vectors` leaves out get no
    row; equal rows get equal rows. Vectors whose length `parts` does not divide are padded with zeros,
    and components are cut to +-2**27 / SCALE. At most 256 entries fit one byte.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of one byte per part holds 1 to 256 entries")
    vectors = usable_vectors(table.select("vec_id", F.col("label").cast("string").alias("label"), "embedding"))
    slices = written(vectors.mapInArrow(lambda batches: _slices(batches, parts), SLICES), "vector-slices")
    codebooks = first_codebooks(vectors, parts, entries) if slices.head(1) else np.zeros((parts, 0, 0), np.int64)
    if codebooks.size:
        codebooks = train_codebooks(slices, codebooks, passes)
    codes = slices.mapInArrow(lambda batches: _codes(batches, codebooks), "vec_id bigint, label string, code string, error bigint")
    return codes, codebooks


def decompress(codes: list[str], codebooks: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for, to within their error."""
    chosen = np.frombuffer(bytes.fromhex("".join(codes)), np.uint8).reshape(-1, len(codebooks))
    return np.concatenate([book[chosen[:, p]] for p, book in enumerate(codebooks)], axis=1) / SCALE


def code_report(table: DataFrame) -> DataFrame:
    """Per usable vector: its code and error, the summed error of its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(table)
    codes = written(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
