"""Link documents whose word n-gram sets have a high Jaccard similarity, exactly.

Two sets that are similar enough differ in at most k elements, where k follows from
their sizes. The elements' domain is split into more than k parts, each with a
signature of its elements, so such sets share at least one. Documents that share a
signature are compared by their real sets, and links join into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kessan.llm.arrays import SPACED_WORDS, find_words, mix, shingles, text_slices
from kessan.llm.components import connected_components
from kessan.llm.shared import scratch_tables, written

EXTRA = 14     # parts beyond those that the proof needs, besides a quarter of these; see signatures_by_band()
BAND = 1.3     # ratio of the largest to the smallest set size in a band

BUCKETS = 512  # counts per set that rule most unlike pairs out before their sets move
LISTED = 300   # members of a home from which on the elements besides are listed
OUTLINE = 16   # bits per element of a set's outline
MOST_PLACES = 1 << 28  # bits of the map of wanted documents: 32 MB; see _places()
MARKS = 16     # 64-bit numbers that hold the parities of a set's counts; see _may_differ_little()
SETS = "doc_id bigint, size bigint, marks array<bigint>, counts binary, outline binary, elements binary"

Keep = Callable[[DataFrame, str], DataFrame]


def _bands(size: int, percent: int) -> list[int]:
    """The size bands in which a set looks for partners: its own and, if it may match larger sets there, the next."""
    band = floor(log(size) / log(BAND) + 1e-9)
    return [band, band + 1] if size * 100 >= percent * BAND ** (band + 1) * 0.999999 else [band]


def signatures_by_band(elements: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Signatures of one set of 64-bit hashes, and how many of them any set shares with |A & B| / |A | B| >= percent / 100.

    In band b the larger set has at most BAND ** (b + 1) elements, which bounds the difference k of two
    matching sets. At most k parts differ, so all parts beyond k agree. A signature without elements says
    nothing and would meet those of all other documents, so it is left out where enough others remain for
    one to be shared.
    """
    for band in _bands(len(elements), percent):
        most = floor(BAND ** (band + 1) + 1e-6)
        differ = 2 * most * (100 - percent) // (100 + percent)
        agree = 1 + EXTRA + differ // 4 if differ else 1
        own = mix(elements + np.uint64(band))
        part = (own >> np.uint64(40)).astype(np.int64) % (differ + agree)
        sums, sizes = np.zeros(differ + agree, np.uint64), np.bincount(part, minlength=differ + agree)
        np.add.at(sums, part, own)
        found = mix(mix(sums + sizes.astype(np.uint64)) ^ mix(np.arange(differ + agree, dtype=np.uint64) + np.uint64(band << 40)))
        empty = int((sizes == 0).sum())
        yield (found[sizes > 0].astype(np.int64), agree - empty) if empty < agree else (found.astype(np.int64), 1)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """All signatures of one set; sets with |A & B| / |A | B| >= percent / 100 share one."""
    return np.concatenate([found for found, _ in signatures_by_band(elements, percent)])


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The doc_ids of some rows and the sorted distinct shingle hashes of their texts."""
    for rows, data, at in text_slices(batches):
        found, offsets = shingles(find_words(data, at, SPACED_WORDS), words)
        yield rows.column("doc_id").cast(pa.int64()), [np.unique(found[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def outline(elements: np.ndarray) -> bytes:
    """A bitmap that marks every element of a set, and by chance one in OUTLINE of all others."""
    marks = np.zeros(OUTLINE * len(elements), np.uint8)
    marks[elements % np.uint64(max(1, len(marks)))] = 1
    return np.packbits(marks).tobytes()


def outside(elements: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """The elements that an outline does not mark."""
    marks = np.unpackbits(drawn)
    return elements[marks[elements % np.uint64(len(marks))] == 0] if len(marks) else elements


def parities(elements: np.ndarray) -> np.ndarray:
    """Whether the number of elements in each of 64 * MARKS buckets is odd, as MARKS numbers of 64 bits."""
    counts = np.bincount((elements % np.uint64(64 * MARKS)).astype(np.int64), minlength=64 * MARKS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _places(ids: DataFrame) -> tuple[np.ndarray, Callable[[str], F.Column]]:
    """A bitmap of hashed doc_ids, and a column's places in it. Some other ids share a place with these.

    It has 64 to 128 bits for each id up to MOST_PLACES, so a task can hold it however many ids there are.
    """
    size = min(MOST_PLACES, max(1 << 15, 1 << (64 * ids.count()).bit_length()))
    place = lambda column: F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(size))
    number = place("doc_id") + 1  # Spark counts the bits of a bitmap from 1
    parts = ids.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    marked = np.zeros((size >> 15, 1 << 12), np.uint8)
    for part, bits in parts.collect():
        marked[part - 1] = np.frombuffer(bits, np.uint8)
    return marked.reshape(-1), place


def _wanted(batches: Iterator[pa.RecordBatch], marked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows whose `place` is marked."""
    for batch in batches:
        place = batch.column("place").to_numpy()
        yield batch.filter(pa.array((marked[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)))


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _shingle_sets(batches, words):
        counts = [np.minimum(np.bincount((x % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS), 255) for x in sets]
        yield pa.RecordBatch.from_arrays([
            ids, pa.array([len(x) for x in sets], pa.int64()), pa.array([parities(x) for x in sets], pa.list_(pa.int64())),
            pa.array([x.astype(np.uint8).tobytes() for x in counts], pa.binary()),
            pa.array([outline(x) for x in sets], pa.binary()), pa.array([x.tobytes() for x in sets], pa.binary())],
            ["doc_id", "size", "marks", "counts", "outline", "elements"])


def _counts(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _shingle_sets(batches, words):
        yield pa.RecordBatch.from_arrays([ids, pa.array([len(x) for x in sets], pa.int64())], ["doc_id", "n_shingles"])


def _signed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Signature rows; a copy of an earlier document of the task has one row with that document instead."""
    seen: dict[bytes, int] = {}
    for ids, sets in _shingle_sets(batches, words):
        owners, keys, copies = [], [np.zeros(0, np.int64)], []  # owners: document, signatures, how many of them similar ones share
        for doc, elements in zip(ids.to_pylist(), sets, strict=True):
            if doc is None or not len(elements):
                continue
            digest = b"".join(mix(elements ^ np.uint64(salt)).sum(dtype=np.uint64).tobytes() for salt in (0, 1))
            first = seen.setdefault(digest, doc)
            if first == doc:
                for found, least in signatures_by_band(elements, percent):
                    keys.append(found)
                    owners.append((doc, len(found), least))
            else:
                copies.append((doc, first))
        keys = np.concatenate(keys)
        docs, least = (np.repeat(np.array([x[k] for x in owners], np.int64), np.array([x[1] for x in owners], np.int64)) for k in (0, 2))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate((docs, np.array([d for d, _ in copies], np.int64)))),
            pa.concat_arrays([pa.array(keys), pa.nulls(len(copies), pa.int64())]),
            pa.concat_arrays([pa.nulls(len(keys), pa.int64()), pa.array([f for _, f in copies], pa.int64())]),
            pa.concat_arrays([pa.array(least), pa.nulls(len(copies), pa.int64())])],
            ["doc_id", "signature", "copy_of", "least"])


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Whether two sets can be similar: they differ in at least as many elements as their bucket counts do."""
    for batch in batches:
        if not batch.num_rows:
            continue
        one, two = (np.stack([np.frombuffer(x.as_buffer(), np.uint8) for x in batch.column(name)]).astype(np.int64)
                    for name in ("one", "two"))
        both = batch.column("sizes").to_numpy()
        possible = np.abs(one - two).sum(1) * (100 + percent) <= both * (100 - percent)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(possible)], ["a", "b", "possible"])


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for one, two in zip(batch.column("one"), batch.column("two"), strict=True):
            one, two = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
            shared = len(one) + len(two) - len(np.union1d(one, two))
            linked.append(100 * shared >= percent * (len(one) + len(two) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])


def _extras(batches: Iterator[pa.RecordBatch], listed: bool) -> Iterator[pa.RecordBatch]:
    """How many elements of a set its group's outline marks and, if `listed`, the elements that it has besides."""
    for batch in batches:
        sizes, shared, extra = [], [], []
        for one, two in zip(batch.column("one"), batch.column("two"), strict=True):
            one = np.frombuffer(one.as_buffer(), np.uint64)
            beyond = outside(one, np.frombuffer(two.as_buffer(), np.uint8))
            sizes.append(len(one))
            shared.append(len(one) - len(beyond))
            extra.append(beyond.astype(np.int64) if listed else None)
        yield pa.RecordBatch.from_arrays([
            batch.column("a"), batch.column("b"), pa.array(sizes, pa.int64()), pa.array(shared, pa.int64()),
            pa.array(extra, pa.list_(pa.int64()))], ["doc_id", "first", "size", "shared", "extra"])


def _side(sets: DataFrame, key: str, *columns: tuple[str, str]) -> DataFrame:
    return sets.select(F.col("doc_id").alias(key), *[F.col(c).alias(n) for c, n in columns])


def _with_elements(pairs: DataFrame, sets: DataFrame, second: str = "elements") -> DataFrame:
    """a and b with the elements of a, `one`, and the elements or the outline of b, `two`."""
    return (pairs.join(_side(sets, "b", (second, "two")), "b").join(_side(sets, "a", ("elements", "one")), "a")
            .select("a", "b", "one", "two"))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int, keep: Keep, name: str) -> DataFrame:
    """a, b and whether their sets are similar enough, for distinct pairs of documents."""
    counted = (pairs.join(_side(sets, "b", ("counts", "two"), ("size", "size_two")), "b")
               .join(_side(sets, "a", ("counts", "one"), ("size", "size_one")), "a")
               .select("a", "b", "one", "two", (F.col("size_one") + F.col("size_two")).alias("sizes")))
    sifted = keep(counted.mapInArrow(lambda x: _possible(x, percent), "a bigint, b bigint, possible boolean"), f"{name}-sifted")
    compared = keep(_with_elements(sifted.where("possible"), sets).mapInArrow(
        lambda x: _similar(x, percent), "a bigint, b bigint, linked boolean"), f"{name}-compared")
    return compared.union(sifted.where("not possible").select("a", "b", F.lit(False)))


def group_links(texts: DataFrame, groups: DataFrame, words: int, percent: int, known: DataFrame | None = None) -> DataFrame:
    """Links that connect the similar documents within groups (signature, doc_id, first), besides the `known` ones.

    All are compared with their group's first document; any that differ from it are compared with the
    rest of the group as well, where that could join two components. Texts stay where they are: a bitmap
    says which are in groups, and the few others that it lets through only take room.
    """
    with scratch_tables(texts.sparkSession) as keep:
        marked, place = _places(groups.select("doc_id").distinct())
        sets = keep(texts.select("doc_id", "text", place("doc_id").alias("place"))
                    .mapInArrow(lambda b: _sets(_wanted(b, marked), words), SETS), "sets")
        firsts = groups.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
        compared = _compared(firsts, sets, percent, keep, "first")
        links = compared.where("linked").select("a", "b")
        if known is not None:
            links = known.union(links)
        untested = _untested_pairs(groups, connected_components(links), sets, percent, keep)
        rest = _compared(untested, sets, percent, keep, "rest")
        return written(links.union(rest.where("linked").select("a", "b")), "similar")


def similarity_links(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Links (a, b) that connect all similar documents.

    Two documents are similar when their sets of `words`-word shingles share `percent` of their
    union. Every component of similar documents is connected by the returned links; copies are not
    expanded into all pairs. In a group with one signature, all are compared with its first document;
    any that differ from it are compared with the rest of the group as well, where that could join two
    components. Documents that share fewer signatures with all others than similar ones must are left out
    before that. Documents without words or without a doc_id link with none; rows with one doc_id
    count as one document.
    """
    texts = docs.select("doc_id", "text")
    signed = texts.mapInArrow(lambda b: _signed(b, words, percent), "doc_id bigint, signature bigint, copy_of bigint, least bigint")
    group = Window.partitionBy(F.coalesce("signature", F.xxhash64("doc_id")), "copy_of")
    meet = lambda rows: rows.withColumns({"first": F.min("doc_id").over(group), "last": F.max("doc_id").over(group)})
    with scratch_tables(docs.sparkSession) as keep:
        met = keep(meet(signed).where("copy_of is not null or first < last").drop("first", "last"), "met")
        copies = met.where("copy_of is not null").select(F.col("doc_id").alias("a"), F.col("copy_of").alias("b"))
        enough = met.groupBy("doc_id", "least").agg(F.count(F.lit(1)).alias("n")).where("n >= least").select("doc_id", "least")
        groups = keep(meet(met.where("copy_of is null").join(enough, ["doc_id", "least"], "left_semi")).where("first < last")
                      .select("signature", "doc_id", "first"), "groups")
        return group_links(texts, groups, words, percent, copies)


def _against_first(members: DataFrame, sets: DataFrame, listed: bool) -> DataFrame:
    """Every member (doc_id, first) with its set's size and how much of it the first one's outline marks; see _extras()."""
    pairs = members.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return _with_elements(pairs, sets, "outline").mapInArrow(
        lambda x: _extras(x, listed), "doc_id bigint, first bigint, size bigint, shared bigint, extra array<bigint>")


def _beyond_first(members: DataFrame, sets: DataFrame, keep: Keep) -> DataFrame:
    """For every member (doc_id, first): the set's size, how much of it the first one's outline marks, and how much else others have.

    `others` counts elements that the outline lacks but another set compared with the same one holds.
    """
    found = keep(_against_first(members, sets, True), "extras")
    text = ["doc_id", "first", "version"]  # rows with one doc_id may differ in their text
    found = found.withColumn("version", F.xxhash64("extra"))
    alone = (found.select(*text, F.explode("extra").alias("element")).groupBy("first", "element")
             .agg(*[F.min(c).alias(c) for c in ("doc_id", "version")], F.count(F.lit(1)).alias("n")).where("n = 1")
             .groupBy(*text).agg(F.count(F.lit(1)).alias("alone")))
    return (found.drop("extra").join(alone, text, "left")
            .select("doc_id", "first", "size", "shared", F.expr("size - shared - coalesce(alone, 0)").alias("others")))


def _sides(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of homes twice, with _x and _y behind the names of all columns but `home`."""
    return tuple(placed.select("home", *[F.col(c).alias(f"{c}_{k}") for c in placed.columns if c != "home"]) for k in "xy")


def _may_match(percent: int) -> F.Column:
    """Whether what two members share with their first one, and have besides, lets them be similar."""
    most = F.least("shared_x", "shared_y") + F.least("others_x", "others_y")
    return most * (100 + percent) >= percent * (F.col("size_x") + F.col("size_y"))


def _may_differ_little(percent: int) -> F.Column:
    """Whether sizes and parities of two members let them be similar: every element that only one has changes one parity."""
    differ = sum((F.bit_count(F.col("marks_x")[k].bitwiseXOR(F.col("marks_y")[k])) for k in range(1, MARKS)),
                 F.bit_count(F.col("marks_x")[0].bitwiseXOR(F.col("marks_y")[0])))
    most = (F.col("size_x") + F.col("size_y")) * (100 - percent)
    return (F.abs(F.col("size_x") - F.col("size_y")) * (100 + percent) <= most) & (differ * (100 + percent) <= most)


def _with_partners(placed: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The members of homes that may be similar, by their parities, to a member of another component."""
    x, y = _sides(placed.join(marks, "doc_id"))
    y = y.withColumnRenamed("home", "home_y")
    found = x.join(y, (F.col("home") == F.col("home_y")) & (F.col("component_x") != F.col("component_y")) & _may_differ_little(percent), "left_semi")
    return found.select("home", *[F.col(f"{c}_x").alias(c) for c in placed.columns if c != "home"]).distinct()


def _untested_pairs(groups: DataFrame, components: DataFrame, sets: DataFrame, percent: int, keep: Keep) -> DataFrame:
    """Pairs within groups that may link two components, once all are compared with their group's first document.

    Members whose parities rule out all others of their home go first, before any set moves.
    Two sets can't share more of a third one than either does, nor more besides than either shares with
    any other set. This holds for any third set, so the outline of the group's first one serves as well, which
    is smaller. In homes of up to LISTED members, the numbers of elements besides do; in larger ones, those
    that no other member has are found and left out of them. Pairs that this rules out are left out, which are nearly all where many documents are
    separate edits of one text or have just a passage in common. Groups whose first documents are in one
    component (`home`) count as one, with the smallest of these as the third set, so that a pair with
    several signatures is met once.
    """
    component = lambda key, name: components.select(F.col("node").alias(key), F.col("component").alias(name))
    homes = (groups.select("first").distinct().join(component("first", "home"), "first", "left")
             .select("first", F.coalesce("home", "first").alias("home")))
    placed = keep(groups.where("doc_id <> first").select("first", "doc_id").distinct().join(homes, "first")
                  .select("home", "doc_id").distinct().join(component("doc_id", "component"), "doc_id", "left")
                  .select("home", "doc_id", F.coalesce("component", "doc_id").alias("component")), "placed")
    mixed = placed.groupBy("home").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d").select("home")
    placed = placed.join(mixed.join(homes, "home").groupBy("home").agg(F.min("first").alias("first")), "home")
    marks = sets.select("doc_id", "size", "marks")
    placed = keep(_with_partners(placed, marks, percent), "partners")
    rated = keep(placed.join(_against_first(placed, sets, False), ["doc_id", "first"])
                 .select(*placed.columns, "size", "shared", F.expr("size - shared").alias("others")), "rated")
    large = rated.groupBy("home").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LISTED).select("home")
    members = keep(rated.join(large, "home", "left_semi").select(*placed.columns).distinct(), "members")
    bounded = members.join(_beyond_first(members, sets, keep), ["doc_id", "first"])
    bounded = rated.join(large, "home", "left_anti").unionByName(bounded)
    x, y = _sides(keep(bounded.join(marks.select("doc_id", "marks"), "doc_id"), "bounded"))
    return (x.where("component_x <> home").join(y, "home")
            .where("component_x <> component_y and (component_y = home or doc_id_x > doc_id_y)").where(_may_match(percent)).where(_may_differ_little(percent))
            .select(F.greatest("doc_id_x", "doc_id_y").alias("a"), F.least("doc_id_x", "doc_id_y").alias("b")).distinct())


def similarity_components(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links lead to) of every document.

    A document without words, or unlike all others, is its own component; a null doc_id has none.
    """
    components = connected_components(similarity_links(docs, words, percent)).select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    counts = docs.select("doc_id", "text").mapInArrow(lambda b: _counts(b, words), "doc_id bigint, n_shingles bigint")
    return (counts.join(components, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are similar to, or linked by similar ones with, one of smaller doc_id."""
    later = connected_components(similarity_links(docs, words, percent)).where("node <> component").select(F.col("node").alias("doc_id"))
    return docs.join(later, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])
