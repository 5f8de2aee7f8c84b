"""A worked two-snapshot comparison: statuses, deltas, movers, exclusions and headlines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapfolio.operators import diff, positions
from snapfolio.schema import FUND_REGISTRY, HOLDINGS

D1, D2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)

# Two snapshots of a fund, made up for the test.
ROWS = [
    ("F", D1, "AAA", "Alpha Fund", 100.0, 1000.0, 20.0),
    ("F", D1, "BBB", "Beta Fund", 200.0, 2000.0, 40.0),
    ("F", D1, "CCC", "Gamma Fund", 50.0, 500.0, 10.0),
    ("F", D1, "USD", "Cash & Other", 500.0, 500.0, 10.0),
    ("F", D1, "QZSWP", "Money Market", 1000.0, 1000.0, 20.0),
    ("F", D2, "AAA", "Alpha Income Fund", 150.0, 1650.0, 27.5),
    ("F", D2, "BBB", "Beta Fund", 200.0, 2100.0, 35.0),
    ("F", D2, "DDD", "Delta Fund", 30.0, 900.0, 15.0),
    ("F", D2, "USD", "Cash & Other", 300.0, 300.0, 5.0),
    ("F", D2, "EEE", "Cashmere Mills", 10.0, 1050.0, 17.5),
]


@pytest.fixture(scope="module")
def holdings(spark):
    return spark.createDataFrame(ROWS, HOLDINGS)


@pytest.fixture(scope="module")
def registry(spark):
    row = (1, "F", "Fund", "Issuer", "https://x.example/f/", "F", "QZSWP", D1, None)
    return spark.createDataFrame([row], FUND_REGISTRY)


def test_statuses_and_deltas(holdings):
    d = {r.ticker: r for r in diff.snapshot_diff(holdings).collect()}
    expected = {
        "AAA": ("changed", 50, 650, "Alpha Income Fund"),
        "QZSWP": ("removed", -1000, -1000, "Money Market"),
        "BBB": ("changed", 0, 100, "Beta Fund"),
        "CCC": ("removed", -50, -500, "Gamma Fund"),
        "DDD": ("added", 30, 900, "Delta Fund"),
        "EEE": ("added", 10, 1050, "Cashmere Mills"),
        "USD": ("changed", -200, -200, "Cash & Other"),
    }
    assert set(d) == set(expected)
    for t, (status, sd, vd, name) in expected.items():
        assert (d[t].status, d[t].shares_delta, d[t].market_value_delta, d[t].name) == (status, sd, vd, name)


def test_lists(holdings):
    d = diff.snapshot_diff(holdings)
    added = [r.ticker for r in positions.added_positions(d).orderBy("position_rank").collect()]
    removed = [r.ticker for r in positions.removed_positions(d).orderBy("position_rank").collect()]
    changed = [r.ticker for r in positions.changed_positions(d).orderBy("position_rank").collect()]
    assert added == ["EEE", "DDD"]
    assert removed == ["QZSWP", "CCC"]
    assert changed == ["AAA", "USD"]


def test_exclusions_hide_cash_by_ticker_or_merged_name(holdings, registry):
    kept = positions.exclude_positions(diff.snapshot_diff(holdings), registry)
    assert sorted(r.ticker for r in kept.collect()) == ["AAA", "BBB", "CCC", "DDD"]


def test_swapping_dates_negates_deltas(holdings):
    fwd = diff.diff_pairs(holdings, holdings.sparkSession.createDataFrame([("F", D1, D2)], "fund string, start_date date, end_date date"))
    back = diff.diff_pairs(holdings, holdings.sparkSession.createDataFrame([("F", D2, D1)], "fund string, start_date date, end_date date"))
    f = {r.ticker: (r.status, r.shares_delta, r.market_value_delta) for r in fwd.collect()}
    b = {r.ticker: (r.status, r.shares_delta, r.market_value_delta) for r in back.collect()}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert set(f) == set(b)
    for t in f:
        assert b[t] == (swap[f[t][0]], -f[t][1], -f[t][2])


def test_history_diff_shows_leave_and_return(spark):
    d3 = dt.date(2024, 1, 4)
    rows = [
        ("H", D1, "A", "a", 1.0, 1.0, 1.0),
        ("H", D1, "B", "b", 1.0, 1.0, 1.0),
        ("H", D2, "B", "b", 1.0, 1.0, 1.0),
        ("H", d3, "A", "a", 2.0, 2.0, 1.0),
        ("H", d3, "B", "b", 1.0, 1.0, 1.0),
    ]
    h = diff.history_diff(spark.createDataFrame(rows, HOLDINGS))
    got = sorted((r.end_date, r.ticker, r.status) for r in h.collect())
    assert got == [
        (D2, "A", "removed"),
        (D2, "B", "changed"),
        (d3, "A", "added"),
        (d3, "B", "changed"),
    ]


def test_repartitioning_changes_no_result(holdings):
    a = diff.snapshot_diff(holdings)
    b = diff.snapshot_diff(holdings.repartition(7, "ticker"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_many_pairs_give_what_each_pair_gives(spark):
    rows = [("ZABC", day, ticker, "N", n, n, n) for n, (day, ticker) in enumerate([(1, "A"), (1, "A"), (1, None), (2, "A"), (2, None), (2, "B")], 1)]
    holdings = spark.createDataFrame(rows, "fund string, day int, ticker string, name string, shares int, market_value int, weight int")
    numbers = {c: F.col(c).cast("double") for c in ("shares", "market_value", "weight")}
    holdings = holdings.withColumns(numbers | {"date": F.make_date(F.lit(2024), F.lit(1), F.col("day"))})
    pairs = spark.sql("SELECT 'ZABC' fund, make_date(2024, 1, a) start_date, make_date(2024, 1, b) end_date FROM VALUES (1, 2), (2, 1), (1, 1), (2, 3), (3, 4) AS t(a, b)")
    want = diff.diff_pairs(holdings, pairs)
    got = diff.diff_many_pairs(holdings, pairs.withColumn("no", F.lit(7))).where("no = 7").drop("no")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and got.count() == 19
