"""Properties: partitioning never changes results, z-scores stay clipped, dates are independent,
and a filing listed after the as-of date changes nothing."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kessan.operators import factors as fa
from kessan.operators import filings as fl

D = dt.date
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
values = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=40)


def _plain_z(xs):
    x = np.array([0.0 if v is None else v for v in xs])
    med = np.median(x)
    mad = np.median(np.abs(x - med))
    return np.zeros_like(x) if mad == 0 else np.clip(0.6745 * (x - med) / mad, -3.5, 3.5)


@SETTINGS
@given(a=values, b=values, parts=st.integers(1, 7))
def test_zscores_match_definition_per_date_whatever_the_partitioning(spark, a, b, parts):
    rows = [(D(2023, 6, 30), f"A{i}", v) for i, v in enumerate(a)] + [(D(2024, 6, 30), f"B{i}", v)
                                                                       for i, v in enumerate(b)]
    df = spark.createDataFrame(rows, "as_of date, code string, x double").repartition(parts)
    got = {r.code: r.z for r in fa.robust_zscores(df, [("z", "x", False, False, False)]).collect()}
    for prefix, xs in (("A", a), ("B", b)):
        z = [got[f"{prefix}{i}"] for i in range(len(xs))]
        assert np.allclose(z, _plain_z(xs), atol=1e-9)
        assert all(-3.5 <= v <= 3.5 for v in z)


filings = st.lists(st.tuples(st.sampled_from(["1000", "2000", "3000"]), st.integers(-200, 60),
                             st.integers(1, 5)), min_size=1, max_size=25)


@SETTINGS
@given(rows=filings)
def test_a_filing_listed_after_the_date_changes_nothing(spark, rows):
    as_of = D(2023, 6, 30)
    listed = [(f"D{i}", code, "120", "annual", as_of + dt.timedelta(days=off), ordinal)
              for i, (code, off, ordinal) in enumerate(rows)]
    schema = "doc_id string, code string, doc_type string, description string, list_date date, list_ord int"
    universe = spark.createDataFrame([("1000",), ("2000",), ("3000",)], "code string")
    dates = fl.as_of_dates(spark, [as_of])
    everything = fl.filing_as_of(spark.createDataFrame(listed, schema), universe, dates, 120)
    before = [r for r in listed if r[4] <= as_of]
    only_past = fl.filing_as_of(spark.createDataFrame(before, schema) if before else
                                spark.createDataFrame([], schema), universe, dates, 120)
    assert sorted(map(tuple, everything.collect())) == sorted(map(tuple, only_past.collect()))


@SETTINGS
@given(rows=filings)
def test_many_dates_equal_single_date_runs(spark, rows):
    base = D(2023, 6, 30)
    listed = [(f"D{i}", code, "120", "annual", base + dt.timedelta(days=off), ordinal)
              for i, (code, off, ordinal) in enumerate(rows)]
    schema = "doc_id string, code string, doc_type string, description string, list_date date, list_ord int"
    df = spark.createDataFrame(listed, schema)
    universe = spark.createDataFrame([("1000",), ("2000",), ("3000",)], "code string")
    days = [base, base + dt.timedelta(days=30)]
    both = sorted(map(tuple, fl.filing_as_of(df, universe, fl.as_of_dates(spark, days), 120).collect()))
    one_by_one = sorted(tuple(r) for d in days
                        for r in fl.filing_as_of(df, universe, fl.as_of_dates(spark, [d]), 120).collect())
    assert both == one_by_one
