"""Laws of the diff on random snapshots, repeated tickers included."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapfolio.functions.numbers import parse_number
from snapfolio.operators import diff
from snapfolio.schema import HOLDINGS

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 8)

position = st.tuples(
    st.sampled_from(["A", "B", "C", "D", "E", "a"]),
    st.integers(min_value=-5, max_value=50),
    st.integers(min_value=-100, max_value=1000),
)
snapshots = st.tuples(st.lists(position, max_size=6), st.lists(position, max_size=6))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, start, end):
    rows = [("F", D1, t, t.lower(), float(s), float(v), 1.0) for t, s, v in start]
    rows += [("F", D2, t, t.lower(), float(s), float(v), 1.0) for t, s, v in end]
    return spark.createDataFrame(rows, HOLDINGS)


def pair(spark, start, end):
    return spark.createDataFrame([("F", start, end)], "fund string, start_date date, end_date date")


@SETTINGS
@given(snapshots)
def test_status_counts_match_sides(spark, snaps):
    start, end = snaps
    d = diff.diff_pairs(frame(spark, start, end), pair(spark, D1, D2))
    counts = {r.status: r["count"] for r in d.groupBy("status").count().collect()}
    start_rows = d.where(F.col("start_shares").isNotNull()).count()
    end_rows = d.where(F.col("end_shares").isNotNull()).count()
    assert counts.get("added", 0) + counts.get("changed", 0) == end_rows
    assert counts.get("removed", 0) + counts.get("changed", 0) == start_rows


@SETTINGS
@given(snapshots)
def test_value_deltas_sum_to_side_totals(spark, snaps):
    start, end = snaps
    d = diff.diff_pairs(frame(spark, start, end), pair(spark, D1, D2))
    r = d.agg(
        F.coalesce(F.sum("market_value_delta"), F.lit(0.0)).alias("delta"),
        F.coalesce(F.sum("end_market_value"), F.lit(0.0)).alias("end"),
        F.coalesce(F.sum("start_market_value"), F.lit(0.0)).alias("start"),
    ).first()
    assert r.delta == r.end - r.start


@SETTINGS
@given(st.lists(position, max_size=6, unique_by=lambda p: p[0]))
def test_a_snapshot_against_itself_has_zero_deltas(spark, start):
    d = diff.diff_pairs(frame(spark, start, []), pair(spark, D1, D1))
    assert d.where((F.col("shares_delta") != 0) | (F.col("market_value_delta") != 0)).count() == 0
    assert d.where(F.col("status") != "changed").count() == 0
    assert d.count() == len(start)


NUMBER_TEXT = st.lists(
    st.sampled_from(list("0123456789") + ["(", ")", ",", "$", "%", ".", "-", "+", "e", " ", " ", "x"]),
    max_size=10,
).map("".join)


def python_number(text):
    """The accounting-number rule in plain Python."""
    if text is None:
        return None
    t = text.strip()
    if t == "":
        return None
    for ch in ",$%)":
        t = t.replace(ch, "")
    t = t.replace("(", "-")
    return float(t) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t) else None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=200))
def test_number_parser_matches_plain_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_number("v")).collect()]
    assert got == [python_number(t) for t in texts]
