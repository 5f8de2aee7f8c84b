"""The shared feed's worked case, and snapshot replacement in the store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapfolio.operators import feed as feeds
from snapfolio.schema import FEED_POSITIONS, FUND_REGISTRY

P0 = dt.datetime(2024, 1, 8, 18, 0)


def registry(spark, codes):
    rows = [(i, c, c, "I", f"https://f.example/{c.lower()}/", c, None, dt.date(2020, 1, 1), None) for i, c in enumerate(codes, 1)]
    return spark.createDataFrame(rows, FUND_REGISTRY)


def feed(spark, lines):
    return spark.createDataFrame(lines, FEED_POSITIONS)


# Feed lines in these tests are made up for the test.


def test_feed_assigns_case_insensitive_accounts_and_one_date(spark):
    f = "feeds/2024/01/08/holdings_segment_000.csv"
    lines = [
        (f, P0, 1, "01/08/2024", "fnda", "AAA", "Alpha Fund", "10", "600", "60.00%"),
        (f, P0, 2, "01/08/2024", "FNDB", "AAA", "Alpha Fund", "99", "5940", "100.00%"),
        (f, P0, 3, "01/09/2024", "FNDA", "BBB", "Beta Fund", "40", "400", "40.00%"),
        (f, P0, 4, "", " fnda", "CCC", "Gamma", "1", "1", "1%"),
    ]
    snap = feeds.feed_snapshots(feed(spark, lines), registry(spark, ["FNDA"]))
    got = sorted((r.fund, r.date, r.ticker, r.weight) for r in snap.collect())
    assert got == [("FNDA", dt.date(2024, 1, 8), "AAA", 60.0), ("FNDA", dt.date(2024, 1, 8), "BBB", 40.0)]


def test_feed_weights_imputed_and_last_line_wins(spark):
    f = "feeds/2024/01/08/holdings_segment_000.csv"
    lines = [
        (f, P0, 1, None, "F", "aaa ", "Alpha", "10", "$600.00", ""),
        (f, P0, 2, None, "F", "BBB", "Beta", "(5)", "($200.00)", None),
        (f, P0, 3, None, "F", "CCC", "Gamma", "--", "$600.00", ""),
        (f, P0, 4, None, "F", "AAA", "Alpha II", "12", "$800.00", "40%"),
        (f, P0, 5, None, "F", "Total", None, None, "$1,800.00", "100%"),
    ]
    lines_df = feeds.conform_lines(feed(spark, lines), registry(spark, ["F"]))
    got = {r.line_no: r.weight for r in lines_df.where(~F.col("junk")).collect()}
    # The denominator counts every position line with a value: 600 - 200 + 600 + 800.
    assert got == {1: pytest.approx(600 / 1800 * 100), 2: pytest.approx(-200 / 1800 * 100), 3: pytest.approx(600 / 1800 * 100), 4: 40.0}
    kept = feeds.last_per_ticker(lines_df).collect()
    assert sorted((r.ticker, r.line_no) for r in kept) == [("AAA", 4), ("BBB", 2)]
    snap = feeds.feed_snapshots(feed(spark, lines), registry(spark, ["F"]))
    assert {r.date for r in snap.collect()} == {P0.date()}


def test_correction_supersedes_and_invalid_group_fails(spark):
    v0 = "feeds/2024/01/08/holdings_segment_000.csv"
    v1 = "feeds/2024/01/08/holdings_segment_000_r1.csv"
    bad = "feeds/2024/01/09/holdings_segment_000.csv"
    lines = [
        (v0, P0, 1, "01/08/2024", "F", "AAA", "Alpha", "10", "100", "50%"),
        (v0, P0, 2, "01/08/2024", "F", "BBB", "Beta", "10", "100", "50%"),
        (v1, P0 + dt.timedelta(days=3), 1, "01/08/2024", "F", "AAA", "Alpha", "12", "130", "100%"),
        (bad, P0 + dt.timedelta(days=1), 1, "01/09/2024", "F", "AAA", "  ", "1", "1", "1%"),
    ]
    fd, reg = feed(spark, lines), registry(spark, ["F"])
    report = {(r.feed_day, r.version): (r.status, r.rows_loaded) for r in feeds.feed_ingest_report(fd, reg).collect()}
    assert report == {
        (dt.date(2024, 1, 8), 0): ("superseded", 0),
        (dt.date(2024, 1, 8), 1): ("loaded", 1),
        (dt.date(2024, 1, 9), 0): ("failed", 0),
    }
    corrections = {r.ticker: (r.status, r.shares_delta, r.market_value_delta) for r in feeds.feed_corrections(fd, reg).collect()}
    assert corrections == {"AAA": ("changed", 2.0, 30.0), "BBB": ("removed", -10.0, -100.0)}


D1, D2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
