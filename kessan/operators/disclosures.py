"""How much the text sections of annual reports change from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kessan.functions.columns import html_unescape
from kessan.operators.history import one_per_year

PIECE = 5
# Looks PIECE characters ahead, then moves on by one.
RUNS = f"(?s)(?=(.{{{PIECE}}}))."


def clean_text(text: str | F.Column) -> F.Column:
    """Text without markup and white space, character references decoded once."""
    shown = F.regexp_replace(text, "<[^>]*>", "")
    decoded = html_unescape(F.regexp_replace(shown, "&apos;", "&#39;"))  # the one XML entity that HTML 4 lacks
    return F.regexp_replace(decoded, r"(?U)\s+", "")


def disclosure_text_changes(reports: DataFrame, facts: DataFrame) -> DataFrame:
    """Per report and text section: the share of its pieces that last year's report has too.

    reports: annual reports (doc_id, code, period_end, submit_ts); facts: their XBRL facts. A section is
    all facts of a tag that ends in 'TextBlock', its pieces the distinct runs of five characters in them;
    similarity divides those of both reports by those of either, and is NULL without any.

    Every piece goes to the comparison of its own report with the one before, and to that of the next
    report with this one. One count by piece then finds the common ones, so no two texts ever meet in
    a row, and a section of any length spreads over all tasks.
    """
    order = Window.partitionBy("code").orderBy("period_end")
    chain = one_per_year(reports).select("doc_id", "code", F.lag("doc_id").over(order).alias("prev_doc_id"),
                                         F.lead("doc_id").over(order).alias("next_doc_id"))
    sides = F.filter(F.array(F.struct(F.when(F.col("prev_doc_id").isNotNull(), F.col("doc_id")).alias("report"), F.lit(1).alias("side")),
                             F.struct(F.col("next_doc_id").alias("report"), F.lit(2).alias("side"))), lambda s: s["report"].isNotNull())
    sections = facts.where(F.endswith("tag", F.lit("TextBlock"))).join(chain.select("doc_id", sides.alias("sides")), "doc_id")
    pieces = sections.select("tag", "sides", F.explode_outer(
        F.array_distinct(F.regexp_extract_all(clean_text("text"), F.lit(RUNS), 1))).alias("piece"))
    found = pieces.select("tag", "piece", F.inline("sides")).groupBy("report", "tag", "piece").agg(F.bit_or("side").alias("sides"))
    shares = found.groupBy("report", "tag").agg(
        F.count("piece").alias("n"), F.count_if(F.col("piece").isNotNull() & (F.col("sides") == 3)).alias("common"))
    return shares.join(chain, shares["report"] == chain["doc_id"]).select(
        "doc_id", "tag", "code", "prev_doc_id", F.when(F.col("n") > 0, F.col("common") / F.col("n")).alias("similarity"))
