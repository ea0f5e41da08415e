"""Grade documents with an ordinal regression on hashed text features.

One weight per hashed feature gives every document a score; ordered thresholds
turn the score into the probability of each grade (cumulative logits). The
expected grade ranks documents and the probability of the top grade selects them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.llm.arrays import LETTER_WORDS, find_words, mix, text_slices

FEATURE_BITS = 18
STEM_BYTES = 4
MAX_GRADED = 16000
MIN_DOCUMENTS = 20
LEAST_ERRORS = 10.0
GRADES = ("junk", "toxic", "clean")

MARKS = np.array([b if 0x21 <= b <= 0x7E and not chr(b).isalnum() else 0 for b in range(256)], np.uint8)
CAPITALS = np.array([0x41 <= b <= 0x5A for b in range(256)])


def _level(share: np.ndarray) -> np.ndarray:
    """Shares from 0 to 1 as seven steps that double in width."""
    return np.searchsorted([0.005, 0.02, 0.05, 0.1, 0.25, 0.5], share).astype(np.uint64)


def features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text and where each text's begin.

    Features are words, their first four bytes, runs of punctuation, and the levels of three shares:
    capitals among bytes, words that repeat the one before, punctuation runs per word.
    """
    texts = len(at) - 1
    words, marks = find_words(data, at, LETTER_WORDS), find_words(data, at, MARKS)
    stems = find_words(data, at, LETTER_WORDS, STEM_BYTES)
    capitals = np.concatenate(([0], np.cumsum(CAPITALS[data])))
    capital_share = (capitals[at[1:]] - capitals[at[:-1]]) / np.maximum(1, np.diff(at))
    again = np.zeros(len(words.hashes) + 1, np.int64)
    again[2:] = np.cumsum(words.hashes[1:] == words.hashes[:-1]) if len(words.hashes) > 1 else 0
    n = np.maximum(1, words.counts())
    levels = [capital_share, (again[words.offsets[1:]] - again[words.offsets[:-1]]) / n, marks.counts() / (2 * n)]
    shape = [mix(_level(x) + np.uint64(1000 * (k + 1))) for k, x in enumerate(levels)]
    hashes = np.concatenate((words.hashes, mix(stems.hashes + np.uint64(2)), mix(marks.hashes + np.uint64(1)), *shape)) >> np.uint64(64 - FEATURE_BITS)
    owner = np.concatenate((words.owners(), stems.owners(), marks.owners(), np.tile(np.arange(texts), len(shape)))).astype(np.uint64)
    both = np.sort((owner << np.uint64(FEATURE_BITS)) | hashes)
    both = both[np.concatenate(([True], both[1:] != both[:-1]))]
    index = (both & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32)
    return index, np.searchsorted(both >> np.uint64(FEATURE_BITS), np.arange(texts + 1))


@dataclass
class OrdinalModel:
    """Shared feature weights and one threshold between each two neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, index: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, the probability of reaching grade 1, 2, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - _scores(self.weights, index, offsets)[:, None], -40, 40)))


def _scores(weights: np.ndarray, index: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(weights[index], dtype=np.float64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _telling(index: np.ndarray, offsets: np.ndarray, grades: np.ndarray, n_grades: int) -> np.ndarray:
    """Features that some grade has much more or less often than chance, in standard errors."""
    size, owner = 1 << FEATURE_BITS, np.repeat(grades, np.diff(offsets))
    seen = np.bincount(index, minlength=size)
    telling = np.zeros(size, bool)
    for grade in range(n_grades):
        share = np.mean(grades == grade) if len(grades) else 0
        error = np.sqrt(seen * share * (1 - share))
        telling |= np.abs(np.bincount(index[owner == grade], minlength=size) - seen * share) > LEAST_ERRORS * error
    return np.flatnonzero(telling & (seen >= MIN_DOCUMENTS))


def fit(index: np.ndarray, offsets: np.ndarray, grades: np.ndarray, n_grades: int = len(GRADES),
        steps: int = 200, decay: float = 1e-5, rate: float = 0.15) -> OrdinalModel:
    """Maximum-likelihood weights and thresholds, by Adam over all given rows.

    Only telling features get a weight: those in MIN_DOCUMENTS rows or more that some
    grade has LEAST_ERRORS standard errors more or less often than chance. Without rows the top grade is
    taken to be the likely one.
    """
    usual = _telling(index, offsets, grades, n_grades)
    place = np.minimum(np.searchsorted(usual, index), max(0, len(usual) - 1))
    known = usual[place] == index if len(usual) else np.zeros(len(index), bool)
    offsets = np.concatenate(([0], np.cumsum(known)))[offsets]
    index, size = place[known], len(usual)
    counts = np.bincount(grades, minlength=n_grades) + np.array([0.5] * (n_grades - 1) + [n_grades])
    below = np.cumsum(counts)[:-1] / counts.sum()
    thresholds = np.log(below / (1 - below))
    x = np.concatenate(([thresholds[0]], np.log(np.maximum(1e-3, np.diff(thresholds))), np.zeros(size)))
    k, rows = n_grades - 1, np.repeat(np.arange(len(grades)), np.diff(offsets))
    first, second = np.zeros(len(x)), np.zeros(len(x))
    for step in range(1, steps + 1 if len(grades) else 0):
        thresholds = np.concatenate(([x[0]], x[0] + np.cumsum(np.exp(x[1:k]))))
        edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
        score = _scores(x[k:], index, offsets)
        up = 1 / (1 + np.exp(np.clip(score - edges[grades + 1], -40, 40)))
        low = 1 / (1 + np.exp(np.clip(score - edges[grades], -40, 40)))
        likely = np.maximum(up - low, 1e-9)
        d_up, d_low = up * (1 - up) / likely, low * (1 - low) / likely
        slope = (d_up - d_low) / len(grades)
        d_edge = (np.bincount(grades, d_low, n_grades)[1:] - np.bincount(grades, d_up, n_grades)[:-1]) / len(grades)
        tail = np.cumsum(d_edge[::-1])[::-1]
        gradient = np.concatenate(([tail[0]], tail[1:] * np.exp(x[1:k]),
                                   np.bincount(index, slope[rows], size) + decay * x[k:]))
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        x -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[usual] = x[k:]
    return OrdinalModel(weights, np.concatenate(([x[0]], x[0] + np.cumsum(np.exp(x[1:k])))))


def _graded_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, at in text_slices(batches):
        index, offsets = features(data, at)
        yield pa.RecordBatch.from_arrays(
            [rows.column("grade"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(index))],
            ["grade", "features"])


def fit_grader(docs: DataFrame, grades: DataFrame, n_grades: int = len(GRADES),
               max_graded: int = MAX_GRADED) -> OrdinalModel:
    """Fit on `grades` (doc_id, grade) and the texts they name.

    At most `max_graded` graded rows are used, picked by a hash of doc_id, so the fit takes
    the same memory for a corpus of any size. Rows without an id or a grade are skipped.
    """
    sample = (grades.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int"))
              .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_graded))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .mapInArrow(_graded_features, "grade int, features array<int>").toArrow())
    index = rows.column("features").combine_chunks()
    index = index.chunk(0) if isinstance(index, pa.ChunkedArray) and index.num_chunks else index
    if not rows.num_rows:
        return fit(np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int64), n_grades)
    order = np.lexsort((np.diff(np.asarray(index.offsets)), rows.column("grade").to_numpy()))  # the same sums in any row order
    index = index.take(pa.array(order))
    return fit(np.asarray(index.flatten()), np.concatenate(([0], np.cumsum(np.diff(np.asarray(index.offsets))))),
               rows.column("grade").to_numpy()[order].astype(np.int64), n_grades)


def _grade(batches: Iterator[pa.RecordBatch], model: OrdinalModel) -> Iterator[pa.RecordBatch]:
    for rows, data, at in text_slices(batches):
        reach = model.probabilities(*features(data, at))
        new = {"expected_grade": pa.array(reach.sum(1)), "top_probability": pa.array(reach[:, -1])}
        keep = [c for c in rows.schema.names if c not in new]
        yield pa.RecordBatch.from_arrays([rows.column(c) for c in keep] + list(new.values()), keep + list(new))


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add expected_grade (0 to the top grade) and top_probability to every document.

    A null text is graded as an empty one. Columns of these names are replaced.
    """
    frame = docs.drop("expected_grade", "top_probability")
    schema = frame.withColumns({"expected_grade": F.lit(0.0), "top_probability": F.lit(0.0)}).schema
    return frame.mapInArrow(lambda b: _grade(b, model), schema)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from quality and toxicity labels: junk 0, toxic prose 1, clean prose 2."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def select_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that are clean with a probability of `least` or more, with their grades."""
    model = fit_grader(docs, label_grades(labels))
    return grade_documents(docs, model).where(F.col("top_probability") >= least)
