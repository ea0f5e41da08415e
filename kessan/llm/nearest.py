"""Nearest neighbours of chosen vectors among all others, through randomly rotated one-bit codes.

Every vector is taken relative to the mean of its block, turned by a random rotation, and kept as
the signs of its components with two numbers: its length, and how far the signs point its way. A
query's inner product with a vector follows from the signs and these numbers, with a known spread.
A vector whose distance could still be among the smallest within that spread is measured exactly.

Blocks of queries meet blocks of vectors in a join that copies each side as little as possible, so
memory follows the block and any number of machines can take part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kessan.llm.shared import written
from kessan.llm.vectors import matrix, usable_vectors

BLOCK_BYTES = 2 << 20
QUERY_BYTES = 4 << 20
# Blocks of vectors that share one copy of a block of queries.
BLOCKS_PER_COPY = 4
# A neighbour is lost where its estimate misses by more than this many standard deviations: at most one in 40.
SPREAD = 2.0
QUERY_BITS = 4
QUERIES_AT_ONCE = 32
PAIRS_AT_ONCE = 1 << 15

BLOCK = "ids binary, vectors binary, center binary, signs binary, lengths binary, aims binary"


@lru_cache(maxsize=2)
def rotation(dims: int) -> np.ndarray:
    """The same random rotation in every task."""
    turned, _ = np.linalg.qr(np.random.default_rng(13).standard_normal((dims, dims)))
    return turned.astype(np.float32)


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Vectors with zeros added up to a multiple of 64 components, rotated."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % 64))).astype(np.float32)
    return padded @ rotation(padded.shape[1])


def pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Center, packed signs, lengths from the center, and cosines between vectors and their signs."""
    center = vectors.mean(axis=0, dtype=np.float64)
    turned = rotated(vectors - center)
    lengths = np.linalg.norm(turned, axis=1)
    aims = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]) / np.where(lengths > 0, lengths, 1)
    return center, pack(turned > 0), lengths, np.where(lengths > 0, aims, 1).astype(np.float32)


def estimates(queries: np.ndarray, center: np.ndarray, signs: np.ndarray, lengths: np.ndarray,
              aims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated squared distance of every query to every vector of a block, and how far off it may be."""
    turned = rotated(queries - center)
    dims, own = turned.shape[1], np.linalg.norm(turned, axis=1)[:, None]
    low, step = turned.min(axis=1)[:, None], np.ptp(turned, axis=1)[:, None] / ((1 << QUERY_BITS) - 1)
    step = np.where(step > 0, step, 1)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    total = np.zeros((len(queries), len(signs)), np.uint16 if dims < 1 << 12 else np.uint32)
    for bit in range(QUERY_BITS):
        plane = pack(levels >> bit & 1)
        for word in range(signs.shape[1]):
            total += np.bitwise_count(plane[:, word, None] & signs[:, word]).astype(total.dtype) << bit
    ones = np.bitwise_count(signs).sum(axis=1, dtype=np.int64)
    ahead = 2 * (low * ones + step * total) - (low * dims + step * levels.sum(axis=1, dtype=np.int64)[:, None])
    inner = (ahead / np.sqrt(dims) / aims * lengths).astype(np.float32)
    off = np.sqrt(np.maximum(1 - aims ** 2, 0) / (dims - 1)) * own + step / np.sqrt(12)
    return lengths ** 2 + own ** 2 - 2 * inner, 2 * SPREAD * off * lengths / aims


def _blocks(batches: Iterator[pa.RecordBatch], kind: str, copies: int) -> Iterator[pa.RecordBatch]:
    """Rows (vec_id, embedding) -> encoded blocks.

    Of equal vectors in a block only the `copies` smallest ids can ever be neighbours, so only they are kept.
    """
    def close() -> pa.RecordBatch:
        ids, vectors = np.concatenate(held_ids), np.concatenate(held)
        order = np.argsort(ids, kind="stable")
        _, same = np.unique(vectors[order].view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)
        by_vector = np.argsort(same, kind="stable")
        grouped = same[by_vector]
        nth = np.arange(len(ids)) - np.searchsorted(grouped, grouped)
        kept = order[np.sort(by_vector[nth < copies])]
        vectors = np.ascontiguousarray(vectors[kept])
        fields = (ids[kept], vectors, *encode(vectors))
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in fields],
                                          ["ids", "vectors", "center", "signs", "lengths", "aims"])

    held, held_ids, size = [], [], 0
    for batch in batches:
        rows = max(1, BLOCK_BYTES // max(1, batch.column(1).nbytes // max(1, batch.num_rows)))
        for begin in range(0, batch.num_rows, rows):
            part = batch.slice(begin, rows)
            held_ids.append(part.column(0).to_numpy(zero_copy_only=False))
            held.append(matrix(part.column(1)).astype(kind))
            size += held[-1].nbytes
            if size >= BLOCK_BYTES:
                yield close()
                held, held_ids, size = [], [], 0
    if held_ids and size:
        yield close()


def _query_blocks(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    rows = [(b.column(0).to_numpy(zero_copy_only=False), matrix(b.column(1)).astype(kind)) for b in batches if b.num_rows]
    if rows:
        ids, vectors = map(np.concatenate, zip(*rows, strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
             pa.array([vectors.tobytes()], pa.binary())], ["query_block", "query_ids", "queries"])


class Nearest:
    """The k nearest vectors found so far of every query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries.astype(np.float64), k
        self.owner, self.found, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.limit = np.full(len(ids), np.inf)  # squared distance of the k-th nearest so far

    def add(self, ids: np.ndarray, vectors: np.ndarray, center: np.ndarray, signs: np.ndarray,
            lengths: np.ndarray, aims: np.ndarray) -> None:
        """Measure the vectors of a block that may be nearer than those found."""
        owner, found, score = [self.owner], [self.found], [self.score]
        for begin in range(0, len(self.ids), QUERIES_AT_ONCE):
            group = slice(begin, begin + QUERIES_AT_ONCE)
            about, off = estimates(self.queries[group], center, signs, lengths, aims)
            limit = self.limit[group]
            if len(ids) > self.k and np.isinf(limit).any():
                # The k-th nearest is no farther than that of the k + 1 best estimates, which may hold the query itself.
                vector = np.argpartition(about, self.k, axis=1)[:, :self.k + 1]
                query = np.repeat(np.arange(len(vector)), self.k + 1)
                known = self._measure(query + begin, vector.ravel(), vectors).reshape(vector.shape)
                known[ids[vector] == self.ids[group][:, None]] = np.inf
                limit = np.minimum(limit, np.sort(known, axis=1)[:, self.k - 1] ** 2)
            query, vector = np.nonzero(about - off <= limit[:, None] * (1 + 1e-5) + 1e-9)
            other = ids[vector] != self.ids[group][query]
            query, vector = query[other] + begin, vector[other]
            far = self._measure(query, vector, vectors)
            near = far <= np.sqrt(limit)[query - begin] * (1 + 1e-9)
            owner.append(query[near])
            found.append(ids[vector[near]])
            score.append(far[near])
        self._keep(*map(np.concatenate, (owner, found, score)))

    def _measure(self, query: np.ndarray, vector: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Euclidean distances of pairs of a query and a vector."""
        far = np.empty(len(query))
        for at in range(0, len(query), PAIRS_AT_ONCE):
            apart = self.queries[query[at:at + PAIRS_AT_ONCE]] - vectors[vector[at:at + PAIRS_AT_ONCE]]
            far[at:at + PAIRS_AT_ONCE] = np.sqrt(np.einsum("ij,ij->i", apart, apart))
        return far

    def _keep(self, owner: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        order = np.lexsort((found, score, owner))
        owner, found, score = owner[order], found[order], score[order]
        nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
        self.limit[owner[nth == self.k - 1]] = score[nth == self.k - 1] ** 2
        first = nth < self.k
        self.owner, self.found, self.score = owner[first], found[first], score[first]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.ids[self.owner]), pa.array(self.found), pa.array(self.score)],
                                          ["query_id", "vec_id", "score"])


def _search(batches: Iterator[pa.RecordBatch], kind: str, k: int) -> Iterator[pa.RecordBatch]:
    """Pairs of blocks -> the k nearest of each query among the blocks that came in a row."""
    at, nearest = None, None
    for batch in batches:
        for row in range(batch.num_rows):
            x = {name: batch.column(i)[row] for i, name in enumerate(batch.schema.names)}
            ids = np.frombuffer(x["ids"].as_buffer(), np.int64)
            if x["query_block"].as_py() != at:
                if nearest:
                    yield nearest.rows()
                at, queries = x["query_block"].as_py(), np.frombuffer(x["query_ids"].as_buffer(), np.int64)
                nearest = Nearest(queries, np.frombuffer(x["queries"].as_buffer(), kind).reshape(len(queries), -1), k)
            nearest.add(ids, np.frombuffer(x["vectors"].as_buffer(), kind).reshape(len(ids), -1),
                        np.frombuffer(x["center"].as_buffer(), np.float64),
                        np.frombuffer(x["signs"].as_buffer(), np.uint64).reshape(len(ids), -1),
                        np.frombuffer(x["lengths"].as_buffer(), np.float32),
                        np.frombuffer(x["aims"].as_buffer(), np.float32))
    if nearest:
        yield nearest.rows()


def nearest_vectors(table: DataFrame, is_query: F.Column, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the k nearest rows of every row that `is_query` picks.

    `table` has the columns vec_id and embedding. Rows without an id, zero vectors and those that
    `usable_vectors` leaves out take no part. A row is never a neighbour of its own id; of query rows
    with equal ids, one is answered. Ties go to the smaller vec_id. With fewer than k other rows,
    all of them are returned.
    """
    kind = "<f4" if dict(table.dtypes)["embedding"] == "array<float>" else "<f8"
    vectors = usable_vectors(table.where(F.col("vec_id").isNotNull())).where(F.exists("embedding", lambda x: x != 0))
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    size = queries.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    parts = 1 + size[0] * (size[1] or 0) * int(kind[2]) // QUERY_BYTES
    asked = written(queries.repartition(parts).mapInArrow(
        lambda b: _query_blocks(b, kind), "query_block int, query_ids binary, queries binary"), "query-blocks")
    blocks = written(vectors.select("vec_id", "embedding").mapInArrow(lambda b: _blocks(b, kind, k + 1), BLOCK), "vector-blocks")
    copies = 1 + blocks.count() // BLOCKS_PER_COPY
    left = blocks.withColumn("copy", F.pmod(F.xxhash64("ids"), F.lit(copies)).cast("int")).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = asked.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    found = left.join(right, ["query_block", "copy"]).drop("copy").mapInArrow(
        lambda b: _search(b, kind, k), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
