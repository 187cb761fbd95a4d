"""Properties: parsing against a Python reference on generated text, and the
accuracy of the approximate counts against the exact ones."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from podium import apps
from podium.functions import clean

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_long(text):
    """Reference: trimmed decimal text rounded half away from zero, within 64 bits."""
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    try:
        d = Decimal(t)
        if d.adjusted() >= 38:
            return None
        v = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    except (InvalidOperation, OverflowError):
        return None
    return v if -(2**63) <= v < 2**63 else None


# Made-up texts built from the pieces numbers are written with, plus noise.
pieces = st.sampled_from(["0", "1", "2", "5", "9", ".", "-", "+", "e", "E", " ", "\t", "d", "f", ",", "x", "00", "22.5", "1e2"])
texts = st.lists(pieces, min_size=0, max_size=8).map("".join)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=60))
def test_parse_long_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clean.parse_long("v")).collect()]
    assert got == [python_long(v) for v in values]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=60))
def test_parse_double_accepts_only_numbers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clean.parse_double("v")).collect()]
    for v, g in zip(values, got):
        t = v.strip(" ")
        if NUMBER.fullmatch(t):
            assert g == float(t)
        else:
            assert g is None


def test_approximate_counts_within_five_percent(spark):
    source = data_dir("sf0.01")
    exact = apps.total_athletes(spark, source).first()[0]
    approx = apps.approx_total_athletes(spark, source).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    star = apps.built_star(spark, source)
    exact_per_sport = {
        r["sport"]: r["n"]
        for r in star.fact_event_performance.join(star.dim_sport, "sport_sk")
        .groupBy("sport")
        .agg(F.count_distinct("athlete_sk").alias("n"))
        .collect()
    }
    approx_per_sport = {r["sport"]: r["approx_athletes"] for r in apps.approx_sport_athletes(spark, source).collect()}
    assert set(approx_per_sport) == set(exact_per_sport)
    for sport, n in exact_per_sport.items():
        assert abs(approx_per_sport[sport] - n) <= 0.05 * n


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), st.one_of(st.none(), st.integers(-3, 3))),
        min_size=0,
        max_size=200,
    ),
    parts=st.integers(1, 9),
)
def test_numbering_equals_a_global_window(spark, rows, parts):
    from pyspark.sql import Window

    from podium.functions.ordering import asc
    from podium.operators.numbering import number_rows

    # Made-up keys with many ties and NULLs; the single-partition window is the brute-force reference.
    df = spark.createDataFrame(rows, "k string, v int").repartition(parts)
    order = [asc("k"), asc("v")]
    got = [tuple(r) for r in number_rows(df, order, "n").orderBy("n").collect()]
    want = [tuple(r) for r in df.select(F.row_number().over(Window.orderBy(*order)).alias("n"), "k", "v").orderBy("n").collect()]
    assert got == want
