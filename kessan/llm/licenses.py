"""Find licence notices with a positional index of their rarest words.

Each known notice is indexed under its word that the fewest documents hold, at
that word's position in the notice. A document looks up its own index words; each
hit proposes a start for a notice, whose other words are then compared at their
relative positions, and the key phrase must match word for word. All of it runs
as Spark SQL functions on arrays of words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its words, and how many of the first ones must match exactly."""

    label: str
    words: tuple[str, ...]
    key_words: int


def notice(label: str, key_phrase: str, rest: str = "") -> Notice:
    return Notice(label, tuple(f"{key_phrase} {rest}".split()), len(key_phrase.split()))


# The phrases that name the licence in one line.
NAMED = (
    notice("mit", "under the mit license"),
    notice("apache-2", "apache license version 2"),
    notice("cc-by-nc", "cc by nc"),
)
# Openings of the licences' own texts and other common notices.
KNOWN = (
    notice("mit", "permission is hereby granted free of charge", "to any person obtaining a copy of this software"),
    notice("gpl", "gnu general public license", "version"),
    notice("lgpl", "gnu lesser general public license", "version"),
    notice("bsd", "redistribution and use in source and binary forms", "with or without modification are permitted"),
    notice("mpl-2", "mozilla public license v 2"),
    notice("cc-by", "creative commons attribution", "license"),
    notice("all-rights-reserved", "all rights reserved"),
)


def lower_words(text: str) -> Column:
    """Words of letters and digits with A-Z lowered; a null text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def word_weights(worded: DataFrame, notices: tuple[Notice, ...]) -> dict[str, float]:
    """Inverse document frequency of every notice word, counted over all documents."""
    vocabulary = sorted({w for n in notices for w in n.words})
    held = F.array_intersect("_words", F.array(*map(F.lit, vocabulary)))
    counts = {r[0]: r[1] for r in worded.select(F.explode(held).alias("w")).groupBy("w").count().collect()}
    return {w: 1 / (1 + counts.get(w, 0)) for w in vocabulary}


def _starts(item: Notice, key: str) -> Column:
    """Where the notice would begin for every hit of its index word."""
    at = item.words.index(key)
    return F.transform(F.filter("_hits", lambda h: F.get("_words", h) == key), lambda h: h - at)


def _same(start: Column, item: Notice, i: int) -> Column:
    return F.coalesce(F.get("_words", start + i) == item.words[i], F.lit(False))


def _verified(starts: Column, item: Notice) -> Column:
    def holds(start: Column) -> Column:
        same = start >= 0
        for i in range(item.key_words):
            same = same & _same(start, item, i)
        return same
    return F.filter(starts, holds)


def _match(starts: Column, item: Notice, weights: dict[str, float]) -> Column:
    """The largest share of the notice, by word weight, that stands at the right places."""
    whole = sum(weights[w] for w in item.words)
    return F.array_max(F.transform(starts, lambda s: sum(
        (F.when(_same(s, item, i), weights[w] / whole).otherwise(0.0) for i, w in enumerate(item.words)), F.lit(0.0))))


def scan_licenses(docs: DataFrame, named: tuple[Notice, ...] = NAMED, known: tuple[Notice, ...] = KNOWN) -> DataFrame:
    """Add the licence notices of every document.

    n_words; n_base, first_word and last_word (count, smallest and largest start of the `named`
    phrases, in words from 0; null without any); base_labels and labels (sorted, comma-joined;
    labels has those of `known` notices too); score (0 to 1: how much of the best-matching notice
    is there). Columns of these names are replaced. A null text has no words.
    """
    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    worded = docs.drop(*added).withColumn("_words", lower_words("text"))
    notices = named + known
    weights = word_weights(docs.select(lower_words("text").alias("_words")), notices)
    keys = {n: max(n.words[:n.key_words], key=lambda w: (weights[w], w)) for n in notices}
    index = sorted(set(keys.values()))
    hits = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(index), i)), lambda i: i.isNotNull())
    found = worded.withColumn("_hits", hits)
    found = found.withColumns({f"_at{k}": _starts(n, keys[n]) for k, n in enumerate(notices)})
    found = found.withColumns({f"_ok{k}": _verified(F.col(f"_at{k}"), n) for k, n in enumerate(notices)})
    places = F.flatten(F.array(*[f"_ok{k}" for k in range(len(named))]))
    labels = [F.when(F.size(f"_ok{k}") > 0, n.label) for k, n in enumerate(notices)]
    joined = lambda x: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*x)))), ",")
    best = F.greatest(*[_match(F.col(f"_at{k}"), n, weights) for k, n in enumerate(notices)], F.lit(0.0))
    found = found.withColumn("_places", places).withColumns({
        "n_words": F.size("_words").cast("long"), "n_base": F.size("_places").cast("long"),
        "first_word": F.array_min("_places").cast("long"), "last_word": F.array_max("_places").cast("long"),
        "base_labels": joined(labels[:len(named)]), "labels": joined(labels),
        "score": F.least(F.when(F.size("_hits") > 0, best).otherwise(0.0), F.lit(1.0))})
    return found.select(*[f"`{c}`" for c in docs.columns if c not in added], *added)


def license_report(docs: DataFrame) -> DataFrame:
    """Licence notices per document, without the texts."""
    return scan_licenses(docs.select("doc_id", "text")).drop("text")
