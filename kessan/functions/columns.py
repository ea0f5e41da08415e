"""Column helpers shared by the operators. All stay inside the JVM."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An ASCII decimal number: optional sign, digits with an optional fraction,
# optional exponent. Full-width digits, separators and words are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SUBMIT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Trim leading and trailing Unicode white space (U+3000 and newlines too)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def contains_any(c: str | Column, words: Iterable[str]) -> Column:
    """True when the string contains any of the words (exact substrings)."""
    c = col(c)
    out = None
    for w in words:
        term = F.contains(c, F.lit(w))
        out = term if out is None else (out | term)
    return F.coalesce(out, F.lit(False)) if out is not None else F.lit(False)


def is_number(c: str | Column) -> Column:
    """Whether the (already trimmed) text is an ASCII decimal number."""
    return F.coalesce(col(c).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(c: str | Column) -> Column:
    """The number written in trimmed text, NULL when it is not one."""
    c = col(c)
    return F.when(is_number(c), c.try_cast("double"))


def iso_date(c: str | Column) -> Column:
    """An ISO yyyy-MM-dd string as a date; NULL for any other form or an invalid day."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def submit_timestamp(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm' local wall-clock time as timestamp_ntz; NULL otherwise."""
    c = col(c)
    d = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    hh = F.substring(c, 12, 2).try_cast("int")
    mm = F.substring(c, 15, 2).try_cast("int")
    ok = c.rlike(SUBMIT_PATTERN) & d.isNotNull() & (hh < 24) & (mm < 60)
    return F.when(
        ok,
        F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hh, mm, F.lit(0)),
    )


def wall_clock(t: dt.datetime) -> Column:
    """A wall-clock time literal (timestamp_ntz), free of the process's and the session's time zones."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def start_of_next_day(d: dt.date) -> Column:
    """Midnight after the day d, as wall-clock time: fetches of day d are those before it."""
    return wall_clock(dt.datetime.combine(d + dt.timedelta(days=1), dt.time()))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def zero_fill(c: str | Column) -> Column:
    """NULL or NaN -> 0.0."""
    c = col(c)
    return F.coalesce(F.nanvl(c.cast("double"), F.lit(None).cast("double")), F.lit(0.0))


def one_year_earlier(d: str | Column) -> Column:
    """The same calendar day a year earlier; 29 February goes back 365 days."""
    d = col(d)
    leap_day = (F.month(d) == 2) & (F.dayofmonth(d) == 29)
    return F.when(leap_day, F.date_sub(d, 365)).otherwise(
        F.make_date(F.year(d) - 1, F.month(d), F.dayofmonth(d)))


def one_month_earlier(d: str | Column) -> Column:
    """The same day number one calendar month earlier, or that month's last day where it is shorter
    (30 June -> 30 May, 31 March -> 28 or 29 February)."""
    return F.add_months(col(d), -1)


def display_round(c: str | Column, decimals: int) -> Column:
    """Round half-even on the exact double and print without separators."""
    return F.regexp_replace(F.format_number(col(c), decimals), ",", "")


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str | T.StructType) -> DataFrame:
    """A parameter table of a few literal rows (dates, portfolio sizes), built
    inside the JVM so that no Python task runs for it."""
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    rows = list(rows)
    if not rows:
        # No partitions, so no task runs; and no literal columns for the optimizer to fold.
        return spark.createDataFrame(spark.sparkContext.emptyRDD(), st)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, st.fields)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def html_unescape(c: str | Column) -> Column:
    """Decode HTML character references (named and numeric) inside the JVM."""
    return F.reflect(F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), col(c))
