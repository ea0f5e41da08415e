"""Audit firm names: find them per member, clean them, classify them.

A firm is known once any report names it as its auditor: in the cover page's fact for
the audit firm, or behind a label. Known names are then looked up in all other texts.
Of all facts that hold one, the cover page's is trusted most, then blocks on audits and
governance, then any other fact; within one of these, the first mention counts. Whole
texts are searched, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.config import BIG4_KEYWORDS, UNKNOWN_AUDITOR
from kessan.functions.columns import contains_any, html_unescape, utrim

CORPORATION = "監査法人"
# Up to the next markup or punctuation: a name that holds the word, with anything up to a space behind it.
NAME = f"([^<>。、，,;；:：\\n]*?{CORPORATION}[^\\s　<>。、，,;；:：（(]*)"
LABELLED = f"(?:{CORPORATION}|会計監査人)の名称[\\s　]*[:：][\\s　]*{NAME}"
LONGEST = 60
# A known name right behind one of these letters is the end of a longer, unknown one.
NAME_LETTER = "[ァ-ヶー一-龥々Ａ-Ｚａ-ｚA-Za-z＆&]"

_WS = r"(?U)[\s　]+"


def _cover_page() -> F.Column:
    return F.contains("tag", F.lit("AuditFirm")) & F.contains("tag", F.lit("DEI"))


def firm_names(facts: DataFrame) -> DataFrame:
    """Every audit firm that some report names as such: (written, name), where `name` is its fullest spelling.

    Names come from cover-page facts and from behind the label for the auditor's name in any text.
    They are written with single spaces or with none.
    """
    named = facts.where(F.contains("text", F.lit(CORPORATION))).select(F.explode(F.concat(
        F.regexp_extract_all("text", F.lit(LABELLED), 1),
        F.when(_cover_page(), F.array(F.regexp_extract(clean_auditor_name(F.col("text")), NAME, 1))).otherwise(F.array()))).alias("name"))
    spaced = named.select(utrim(F.regexp_replace("name", _WS, " ")).alias("name")).where(
        F.length("name").between(len(CORPORATION) + 1, LONGEST)).distinct()
    tight = F.regexp_replace("name", " ", "")
    fullest = spaced.groupBy(tight.alias("tight")).agg(F.max_by("name", F.struct(F.length("name"), "name")).alias("name"),
                                                       F.collect_set("name").alias("forms"))
    return fullest.select(F.explode(F.array_union("forms", F.array("tight"))).alias("written"), "name")


def member_auditors(facts: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """The audit firm named in each member: (doc_id, file_ord, tier, raw); tier 1 is the most trusted place.

    `names` (see `firm_names`; by default those of these facts) are looked up around every mention of an
    audit corporation, so a phrase such as "our audit corporation" is no firm. Of the names at a mention
    the longest counts; of a member's mentions, the first in its most trusted fact.
    """
    names = firm_names(facts) if names is None else names
    audit_block = F.contains("tag", F.lit("Audit")) | F.contains("tag", F.lit("Governance"))
    tier = F.when(_cover_page(), 1).when(audit_block, 2).otherwise(3)
    # How many characters names have before and behind the word: a few pairs of numbers below LONGEST.
    before, behind = (F.length(F.regexp_extract("written", f"^(.*?){CORPORATION}(.*)$", k)) for k in (1, 2))
    shapes = [F.struct(F.lit(x).alias("before"), F.lit(y).alias("behind"))
              for x, y in sorted(map(tuple, names.select(before, behind).distinct().collect()))]
    if not shapes:
        return facts.limit(0).select("doc_id", "file_ord", F.lit(0).alias("tier"), F.lit("").alias("raw"))
    around = F.split(F.regexp_replace("text", _WS, " "), CORPORATION)
    mentions = (facts.where(F.contains("text", F.lit(CORPORATION)))
                .select("doc_id", "file_ord", "fact_ord", tier.alias("tier"), around.alias("around"))
                .select("doc_id", "file_ord", "fact_ord", "tier", F.posexplode(F.arrays_zip(
                    F.slice("around", 1, F.size("around") - 1).alias("left"), F.slice("around", 2, F.size("around")).alias("right"))).alias("at", "m")))
    tried = mentions.select("doc_id", "file_ord", "fact_ord", "tier", "at", "m", F.explode(F.array(*shapes)).alias("s")).select(
        "doc_id", "file_ord", "fact_ord", "tier", "at",
        F.concat(F.right("m.left", F.col("s.before")), F.lit(CORPORATION), F.left("m.right", F.col("s.behind"))).alias("written"),
        F.right(F.col("m.left"), F.col("s.before") + 1).alias("lead"), F.col("s.before").alias("before"))
    whole = (F.length("lead") <= F.col("before")) | ~F.left("lead", F.lit(1)).rlike(NAME_LETTER) | (F.col("before") == 0)
    found = tried.where(whole).join(names, "written")
    order = F.struct("tier", "fact_ord", "at", -F.length("written"))
    return (found.groupBy("doc_id", "file_ord").agg(F.min_by(F.struct("tier", F.col("name").alias("raw")), order).alias("b"))
            .select("doc_id", "file_ord", "b.tier", "b.raw"))


def clean_auditor_name(raw: F.Column) -> F.Column:
    """Markup and entities removed, spaces collapsed, label phrases and edge
    punctuation stripped; NULL or empty input is '不明'."""
    t = F.regexp_replace(raw, r"<[A-Za-z/!?][^>]*>", "")
    t = html_unescape(F.regexp_replace(t, "&apos;", "&#39;"))  # the one XML entity that HTML 4 lacks
    t = utrim(F.regexp_replace(t, _WS, " "))
    t = F.regexp_replace(t, r"(?:監査法人|会計監査人)の名称[:：]?", "")
    t = F.regexp_replace(t, r"当社の監査公認会計士等は[、,]", "")
    t = F.regexp_replace(t, r"業務を執行した公認会計士", "")
    t = F.regexp_replace(t, r"(?U)^[\s:：>＞・等]+|[\s:：>＞・]+$", "")
    t = utrim(t)
    return F.when(raw.isNull() | (raw == ""), F.lit(UNKNOWN_AUDITOR)).otherwise(t)


def extract_auditor(docs: DataFrame, metadata: DataFrame) -> DataFrame:
    """The auditor match chosen for each document (members in the metadata's
    stopping order), with its tier, member and cleaned name."""
    m = docs.select("doc_id").join(metadata, "doc_id", "left")
    return m.select("doc_id", F.col("auditor_tier").alias("tier"), F.col("auditor_file_ord").alias("file_ord"),
                    F.col("auditor_raw").alias("raw"), clean_auditor_name(F.col("auditor_raw")).alias("auditor"))


def clean_auditor_names(found: DataFrame) -> DataFrame:
    return found.select("doc_id", "raw", clean_auditor_name(F.col("raw")).alias("auditor"))


def classify_auditor(cleaned: DataFrame) -> DataFrame:
    big4 = contains_any("auditor", BIG4_KEYWORDS)
    return cleaned.select("doc_id", "auditor",
                          F.when(big4, F.lit("BIG4")).otherwise(F.lit("OTHER")).alias("category"))
