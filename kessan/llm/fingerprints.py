"""MinHash fingerprints of documents, and near-duplicate groups by banded fingerprints.

A fingerprint holds, for each of PERMUTATIONS universal hash functions, the
smallest hash of the document's five-word shingles. The share of equal places
in two fingerprints estimates the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kessan.llm.arrays import SPACED_WORDS, find_words, shingles, text_slices
from kessan.llm.components import connected_components
from kessan.llm.ngram_join import group_links
from kessan.llm.shared import scratch_tables, written

PERMUTATIONS = 128
SHINGLE_WORDS = 5
BAND_ROWS = 5

_rng = np.random.default_rng(20)
FACTORS = _rng.integers(0, 1 << 31, PERMUTATIONS, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
SHIFTS = _rng.integers(0, 1 << 32, PERMUTATIONS, np.uint32)[:, None]


def minima(data: np.ndarray, at: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """For each text, the low 16 bits of its smallest hash under every permutation.

    A text without words has the largest value everywhere.
    """
    found, offsets = shingles(find_words(data, at, SPACED_WORDS), size)
    low = (found >> np.uint64(32)).astype(np.uint32)
    out = np.full((len(at) - 1, PERMUTATIONS), 0xFFFFFFFF, np.uint32)
    for text in range(len(at) - 1):
        for begin in range(offsets[text], offsets[text + 1], 2048):
            part = low[begin:min(begin + 2048, offsets[text + 1])]
            np.minimum(out[text], (FACTORS * part + SHIFTS).min(1), out=out[text])
    return out.astype(np.uint16)


def fingerprints_of(texts: list[str]) -> np.ndarray:
    raw = [t.encode() for t in texts]
    return minima(np.frombuffer(b"".join(raw), np.uint8), np.concatenate(([0], np.cumsum([len(x) for x in raw]))).astype(np.int64))


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, at in text_slices(batches):
        prints = minima(data, at)
        keep = [c for c in rows.schema.names if c not in ("text", "fingerprint")]
        yield pa.RecordBatch.from_arrays([rows.column(c) for c in keep] + [pa.array([x.tobytes().hex() for x in prints])],
                                         [*keep, "fingerprint"])


def fingerprint(docs: DataFrame) -> DataFrame:
    """Replace the text of every document by its fingerprint, in hex; a null text counts as empty."""
    kept = docs.drop("fingerprint")
    return kept.mapInArrow(_fingerprint, kept.drop("text").withColumn("fingerprint", F.lit("")).schema)


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id and group_id, the smallest doc_id of its near-duplicate group, for every document.

    Fingerprints are cut into bands of BAND_ROWS places. Documents that agree in a band are compared by
    their real shingle sets, with the first of them and, if they differ from it, with the others too;
    those that share `percent` of their union are linked. A pair at 80 % agrees in some band with a probability over 0.999. A document without
    words is alone; a null doc_id has no group.
    """
    prints = fingerprint(docs.select("doc_id", "text").where("doc_id is not null"))
    width = 4 * BAND_ROWS
    band = F.explode(F.sequence(F.lit(0), F.lit(PERMUTATIONS // BAND_ROWS - 1))).alias("band")
    bands = (prints.where(F.col("fingerprint") != "ff" * 2 * PERMUTATIONS).select("doc_id", "fingerprint", band)
             .select("doc_id", F.xxhash64("band", F.expr(f"substr(fingerprint, band * {width} + 1, {width})")).alias("signature")))
    group = Window.partitionBy("signature")
    met = (bands.withColumns({"first": F.min("doc_id").over(group), "last": F.max("doc_id").over(group)})
           .where("first < last").select("signature", "doc_id", "first"))
    with scratch_tables(docs.sparkSession) as keep:
        links = group_links(docs.select("doc_id", "text"), keep(met, "met"), SHINGLE_WORDS, percent)
    groups = connected_components(links)
    named = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group_id"))
    return docs.select("doc_id").join(named, "doc_id", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come part by part, each part in descending order with the first row of the next part at its end.

    A row with a group_id has no text; it names the group of the documents that follow with the same doc_id.
    """
    pending: list[tuple] = []  # document, its length, its edited text, its, that text's and the next document's fingerprint's place, its group
    named: tuple = (None, None)
    texts: list[str] = []
    last: tuple | None = None
    held = 0

    def close() -> pa.RecordBatch:
        prints = fingerprints_of(texts)
        own, edited, following = (prints[[row[k] for row in pending]] for k in (3, 4, 5))
        same = lambda x: pa.array((own == x).mean(1))
        raw = lambda x: pa.array([row.tobytes() for row in x], pa.binary())
        return pa.RecordBatch.from_arrays([
            pa.array([row[0] for row in pending], pa.int64()), pa.array([row[1] for row in pending], pa.int64()),
            pa.array([row[2] for row in pending]), raw(own), raw(edited), same(edited), same(following),
            pa.array([row[6] for row in pending], pa.int64())],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "group_id"])

    for batch in batches:
        for part, tail, doc, text, group in zip(*(batch.column(k) for k in range(5)), strict=True):
            part, tail, doc, text, group = part.as_py(), tail.as_py(), doc.as_py(), text.as_py() or "", group.as_py()
            if group is not None:
                named = (doc, group)
                continue
            group = named[1] if doc == named[0] else doc
            if last is not None and last[0] == part and not last[1]:
                _, _, before, whole, place, its_group = last
                half = len(whole) // 2
                edited = whole[:len(whole) - half] + text[:half]
                pending.append((before, len(whole), hashlib.sha256(edited.encode()).hexdigest(), place, len(texts), len(texts) + 1, its_group))
                texts += [edited, text]
                place = len(texts) - 1
            else:
                place = len(texts)
                texts.append(text)
            held += 2 * len(text)
            last = (part, tail, doc, text, place, group)
            if held > 1 << 20 and pending:
                yield close()
                pending, texts, held = [], [text], 0
                last = (part, tail, doc, text, 0, group)
    if pending:
        yield close()


def _in_hex(compared: DataFrame) -> DataFrame:
    return compared.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def compare_with_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every document, and an edited copy whose second half is the next document's beginning.

    The next document is the one with the next smaller doc_id (after the smallest, the largest).
    Documents with equal ids follow each other by text; a null id counts as the smallest. Returns
    doc_id, n_chars, edited_sha256, both fingerprints, and the likeness of the document's fingerprint
    to the edited copy's and to the next document's. Texts move once, into `parts` ranges of ids
    (twice the shuffle partitions by default); of each range, only the first document is copied.
    """
    return _compare_with_edits(docs, parts).drop("group_id")


def _compare_with_edits(docs: DataFrame, parts: int | None = None, groups: DataFrame | None = None) -> DataFrame:
    """As compare_with_edits(), with the group_id of each document: from `groups` (doc_id, group_id), else its doc_id.

    Groups travel with the texts, so that fingerprints need not move to meet them.
    """
    spark = docs.sparkSession
    parts = parts or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    cuts = docs.select(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    part = F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))]), lambda c: c <= key)) if cuts else F.lit(0)
    tops = sorted(tuple(r) for r in docs.groupBy(part.alias("part")).agg(F.max(key)).collect())
    # The largest id of each range also ends the range above; the largest of all ends the lowest range.
    ends = {tops[k][1]: tops[(k + 1) % len(tops)][0] for k in range(len(tops))}
    above = F.create_map(*[F.lit(x).cast(kind) for pair in ends.items() for x, kind in zip(pair, ("long", "int"))]) if (
        ends) else F.create_map().cast("map<bigint,int>")
    places = F.array_compact(F.array(F.struct(part.alias("part"), F.lit(False).alias("tail")), F.when(
        above[key].isNotNull(), F.struct(above[key].alias("part"), F.lit(True).alias("tail")))))
    rows = docs.select(F.explode(places).alias("x"), "doc_id", "text").select(
        "x.part", "x.tail", "doc_id", "text", F.lit(None).cast("long").alias("group_id"))
    if groups is not None:
        rows = rows.union(groups.select(part, F.lit(False), "doc_id", F.lit(None), "group_id"))
    ordered = rows.repartition("part").sortWithinPartitions(
        "part", "tail", F.col("doc_id").desc_nulls_last(), F.col("group_id").desc_nulls_last(), "text")
    return _in_hex(ordered.mapInArrow(_edited, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint binary, "
                                      "edited_fingerprint binary, near_edited double, near_next double, group_id bigint"))


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Every document's comparison with an edited copy, and the group_id of its near-duplicates."""
    groups = written(near_duplicate_groups(docs).where("doc_id <> group_id").distinct(), "groups")
    return _compare_with_edits(docs, groups=groups)
