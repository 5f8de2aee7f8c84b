"""Checks of the stored history: against SQL, plain Python and planted cases."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from snapfolio.operators import continuity, expectations, publications, reconciliation
from snapfolio.plans import history_checks as q
from snapfolio.plans import feed_jobs, landing_jobs
from snapfolio.schema import FEED_POSITIONS, FUND_REGISTRY, HOLDINGS, LANDED_FILES
from snapfolio.session import storage_dir
from snapfolio.sources.tables import read_table
from snapfolio.streaming import silence_watch
from snapfolio.streaming.landing_stream import landed_stream
from tests.oracle import assert_matches_sql

JAN = dt.date(2024, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["share_splits", "missing_snapshots", "suspect_loads"])
def test_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(getattr(q, name)(spark, root), root, getattr(q, f"{name.upper()}_SQL"))


def holdings(spark, rows):
    """Made-up positions: fund, day after the first of January, ticker, name, shares, value."""
    return spark.createDataFrame([(f, JAN + dt.timedelta(days=d), t, n, float(s), float(v), 1.0) for f, d, t, n, s, v in rows], HOLDINGS)


def renamed(rows):
    """Old and new tickers of each fund and pair of dates, taking candidates one by one."""
    sums = defaultdict(lambda: [0.0, 0.0, None])
    for fund, date, ticker, name, shares, value, _ in set(rows):
        total = sums[fund, date, ticker]
        total[:] = total[0] + shares, total[1] + value, min(name, total[2] or name)
    dates = defaultdict(set)
    for fund, date, _ in sums:
        dates[fund].add(date)
    gone, moves = {}, defaultdict(set)
    for fund, days in dates.items():
        days = sorted(days)
        for a, b in zip(days, days[1:]):
            at = [{t: s for (f, d, t), s in sums.items() if (f, d) == (fund, day)} for day in (a, b)]
            sides = [{t: s for t, s in x.items() if t not in y} for x, y in (at, at[::-1])]
            gone[fund, a, b] = sides
            for old, x in sides[0].items():
                for new, y in sides[1].items():
                    if x[0] == y[0] != 0:
                        moves[old, new].add(fund)
    found = []
    for pair, (olds, news) in gone.items():
        candidates = []
        for old, x in olds.items():
            for new, y in news.items():
                names = [re.sub(r"[\W_]+", "", n[2].lower()) for n in (x, y)]
                alike = names[0] == names[1] not in ("", "nan")
                if alike or len(moves[old, new]) > 1:
                    candidates.append((not alike, abs(y[0] - x[0]), old, new))
        used = set()
        for *_, old, new in sorted(candidates):
            if ("old", old) not in used and ("new", new) not in used:
                used |= {("old", old), ("new", new)}
                found.append((*pair, old, new, olds[old][0], news[new][0]))
    return sorted(found)


def test_ticker_changes_equal_choosing_one_by_one(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = duckdb.sql(f"SELECT fund, date, ticker, name, shares, market_value, weight FROM '{root}/holdings.parquet' WHERE fund <> 'ZWIDE'").fetchall()
    got = continuity.ticker_changes(spark.createDataFrame(rows, HOLDINGS)).select("fund", "start_date", "end_date", "old_ticker", "new_ticker", "start_shares", "end_shares")
    assert sorted(map(tuple, got.collect())) == renamed(rows)


def test_planted_ticker_changes(spark):
    rows = [
        ("F", 0, "OLD", "Acme, Inc.", 100, 10), ("F", 1, "NEW", "ACME INC", 90, 10),  # by name
        ("F", 0, "OLD2", "Acme Inc", 50, 10), ("F", 1, "NEW2", "acme inc", 200, 10),  # what the nearer pair leaves
        ("F", 0, "P", "Pear", 7, 10), ("F", 1, "Q", "Quince", 7, 10),  # by the shares of two funds
        ("G", 3, "P", "Pear", 9, 10), ("G", 5, "Q", "Quince", 9, 10), ("G", 5, "R", "Rye", 9, 10),
        ("F", 0, "X", "nan", 1, 10), ("F", 1, "Y", "nan", 2, 10), ("F", 0, "K", "Kept", 1, 1), ("F", 1, "K", "Kept", 1, 1),
    ]
    got = continuity.ticker_changes(holdings(spark, rows)).collect()
    assert sorted((r.fund, r.old_ticker, r.new_ticker) for r in got) == [("F", "OLD", "NEW"), ("F", "OLD2", "NEW2"), ("F", "P", "Q"), ("G", "P", "Q")]


def test_splits_need_two_funds_and_a_price_that_follows(spark):
    def held(fund, ticker, before, after, value=100, days=(0, 10)):
        fund += ticker  # each fund holds one ticker, so its dates are those of that ticker
        return [(fund, days[0], ticker, ticker, before, 100), (fund, days[1], ticker, ticker, after, value)]

    rows = held("F", "A", 10, 100) + held("G", "A", 7, 70, days=(5, 20)) + held("H", "A", 5, 50, days=(30, 40))
    rows += held("F", "B", 10, 20, 200) + held("G", "B", 10, 20, 200) + held("F", "C", 10, 20)
    rows += held("F", "D", 30, 20) + held("G", "D", 3, 2)
    got = sorted(map(tuple, continuity.share_splits(holdings(spark, rows)).collect()))
    day = lambda n: JAN + dt.timedelta(days=n)
    assert got == [("A", 10, 1, day(6), day(10), 2), ("D", 2, 3, day(1), day(10), 2)]


def test_a_wrong_unit_is_suspect_and_a_market_fall_is_not(spark):
    rows = [(f, d, "A", "A", 1, (100 if d < 6 else 40) * (1000 if (f, d) == ("F", 3) else 1) + d) for f in "FGHI" for d in range(12)]
    rows += [("J", 0, "A", "A", 1, -5)]
    got = expectations.suspect_loads(holdings(spark, rows)).where("suspect").collect()
    assert sorted((r.fund, (r.date - JAN).days, r.expected_value is None) for r in got) == [("F", 3, False), ("J", 0, True)]


def test_versions_equal_a_replay_of_all_publications(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    known = q.holdings_as_known(spark, root).cache()
    periods = known.select("fund", "date", "known_from", "known_to").distinct().collect()
    by_pair = defaultdict(list)
    for r in periods:
        by_pair[r.fund, r.date].append((r.known_from, r.known_to))
    assert by_pair
    for spans in by_pair.values():
        spans.sort(key=lambda s: s[0])
        assert [to for _, to in spans] == [*[begin for begin, _ in spans[1:]], None]


def test_a_feed_group_beats_a_file_of_the_same_moment(spark):
    at = dt.datetime(2024, 1, 5, 9)
    line = lambda version, when, shares: (f"feeds/2024/01/05/a{version}.csv", when, 1, "01/05/2024", "ZA", "AA", "One", shares, "5", "1")
    feed = spark.createDataFrame([line("", at, "1"), line("_r1", at + dt.timedelta(days=2), "2")], FEED_POSITIONS)
    text = "Ticker,Name,Shares,Market Value,Weight\nAA,One,{},5,1\n"
    file = lambda i, when: (i, "landing/za/x_2024-01-05.csv", None, when, text.format(i).encode())
    files = spark.createDataFrame([file(7, at), file(8, at + dt.timedelta(days=1)), file(9, at + dt.timedelta(days=1))], LANDED_FILES)
    registry = spark.createDataFrame([(1, "ZA", "", "", "", "", None, JAN, None)], FUND_REGISTRY)
    got = publications.holdings_as_known(feed, files, registry).orderBy("known_from").collect()
    assert [(r.shares, (r.known_from - at).days, r.known_to and (r.known_to - at).days) for r in got] == [(1.0, 0, 1), (9.0, 1, 2), (2.0, 2, None)]


def test_sources_of_a_snapshot_are_compared_ticker_by_ticker(spark):
    at = dt.datetime(2024, 1, 5, 9)
    line = lambda n, ticker, shares: ("feeds/2024/01/05/a.csv", at, n, "01/05/2024", "ZA", ticker, "One", shares, "10000", "1")
    feed = spark.createDataFrame([line(1, "AA", "10000"), line(2, "BB", "7"), line(3, "CC", "1")], FEED_POSITIONS)
    text = "Ticker,Name,Shares,Market Value,Weight\nAA,One,{},10000,1\nBB,One,8,10000,1\n"
    file = lambda i, days, shares: (i, "landing/za/x_2024-01-05.csv", None, at + dt.timedelta(days=days), text.format(shares).encode())
    files = spark.createDataFrame([file(1, 2, 10001), file(2, 1, 5), file(3, 2, 3)[:4] + (b"Name\nx\n",)], LANDED_FILES)
    registry = spark.createDataFrame([(1, "ZA", "", "", "", "", None, JAN, None)], FUND_REGISTRY)
    stored = [("ZA", 4, "AA", "One", 4000, 5000), ("ZA", 4, "AA", "Two", 6002, 5000), ("ZA", 4, "DD", "D", 1, 1), ("ZA", 5, "AA", "One", 1, 1)]
    got = reconciliation.source_reconciliation(holdings(spark, stored + stored[:1]), feed, files, registry).collect()
    assert sorted(tuple(r)[2:] for r in got) == [
        ("feed", "file", 1, 1, 1, 0, 30000.0, 20000.0),
        ("feed", "stored", 0, 1, 2, 1, 30000.0, 10001.0),  # off by 2 in 10,002
        ("file", "stored", 1, 0, 1, 1, 20000.0, 10001.0),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reconciliation_equals_comparing_the_loads_themselves(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    files = landing_jobs.conform_landed_files(spark, root).join(read_table(spark, root, "landed_files").select("file_id", "landed_at", "path"), "file_id")
    by_pair = defaultdict(list)
    for r in files.collect():
        by_pair[r.fund, r.date].append(((r.landed_at, r.path, r.file_id), r))
    sources = {"file": [r for rows in by_pair.values() for key, r in rows if key == max(k for k, _ in rows)]}
    sources["feed"] = feed_jobs.feed_snapshots(spark, root).collect()
    sources["stored"] = read_table(spark, root, "holdings").distinct().collect()
    sums = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for source, rows in sources.items():
        for r in rows:
            total = sums[r.fund, r.date, source][r.ticker]
            total[:] = total[0] + r.shares, total[1] + r.market_value
    want = []
    for (fund, date, a), left in sums.items():
        for b in ("file", "stored"):
            right = sums.get((fund, date, b))
            if a < b and right:
                both = left.keys() & right.keys()
                same = sum(all(abs(x - y) <= 0.0001 * max(abs(x), abs(y)) for x, y in zip(left[t], right[t])) for t in both)
                want.append((fund, date, a, b, same, len(both) - same, len(left) - len(both), len(right) - len(both)))
    got = q.source_reconciliation(spark, root).collect()
    assert want and sorted(tuple(r)[:8] for r in got) == sorted(want)


def test_silences_match_sql_in_any_order_and_after_a_restart(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert assert_matches_sql(silence_watch.late_funds(spark, root), root, q.LATE_FUNDS_SQL) > 0

    base = storage_dir(spark, "test")
    files = read_table(spark, root, "landed_files")
    for i, part in enumerate(files.orderBy(F.xxhash64("file_id")).randomSplit([1.0] * 3, seed=3)):
        part.coalesce(1).write.parquet(f"{base}/in/part={i}")
    watch = silence_watch.SilenceWatch(spark, f"{base}/state")
    stream = lambda: landed_stream(spark, f"{base}/in/part=*", pattern="*.parquet", max_files=1).select(*LANDED_FILES.fieldNames())
    watch.run(stream())
    again = silence_watch.SilenceWatch(spark, f"{base}/state")
    again.run(stream())
    assert_matches_sql(again.alerts(), root, q.LATE_FUNDS_SQL)
