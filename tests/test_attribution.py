"""Attribution of asset changes and overlap of funds: worked rows and SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapfolio.operators import attribution, ownership
from snapfolio.plans import attribution_reports as q
from snapfolio.schema import FUND_REGISTRY, HOLDINGS
from tests.oracle import assert_matches_sql

CASES = [
    ("position_entries", q.POSITION_ENTRIES_SQL),
    ("weight_drift", q.WEIGHT_DRIFT_SQL),
    ("fund_overlap", q.FUND_OVERLAP_SQL),
    ("ownership_history", q.OWNERSHIP_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert assert_matches_sql(getattr(q, name)(spark, root), root, sql) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_breakdown_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    parts = ["aum_change", "price_effect", "trade_effect", "new_value", "sold_value"]
    found = q.aum_change_breakdown(spark, root)
    # Sums differ in their last bits by the order of rows, so both sides are rounded alike.
    rounded = ", ".join(f"ROUND({c}, 3) AS {c}" for c in parts)
    sql = f"SELECT fund, start_date, end_date, {rounded} FROM ({q.AUM_CHANGE_BREAKDOWN_SQL})"
    assert assert_matches_sql(found.withColumns({c: F.round(c, 3) for c in parts}), root, sql) > 0
    gap = F.abs(F.col("aum_change") - sum(F.col(c) for c in parts[1:]))
    assert found.where(gap > 0.01).isEmpty()


def _holdings(spark, rows):
    # Made-up positions: fund, day of January, ticker, shares, value, weight.
    full = [
        {"fund": f, "date": dt.date(2024, 1, d), "ticker": t, "name": f"{t} Inc", "shares": s, "market_value": v, "weight": w}
        for f, d, t, s, v, w in rows
    ]
    return spark.createDataFrame(full, HOLDINGS)


def test_change_in_assets_is_split_into_its_causes(spark):
    rows = [
        ("F", 2, "UP", 10.0, 100.0, 1.0),
        ("F", 3, "UP", 15.0, 180.0, 1.0),  # price 10 to 12 on 10 shares, then 5 shares bought at 12
        ("F", 2, "SOLD", 1.0, 7.0, 1.0),
        ("F", 3, "NEW", 1.0, 9.0, 1.0),
        ("F", 2, "NIL", 0.0, 4.0, 1.0),
        ("F", 3, "NIL", 2.0, 5.0, 1.0),  # no start price: all of it is a trade
        ("ONCE", 2, "UP", 1.0, 1.0, 1.0),
    ]
    (row,) = attribution.aum_change_breakdown(_holdings(spark, rows)).collect()
    assert tuple(row)[3:] == (83.0, 20.0, 61.0, 9.0, -7.0)


def test_positions_that_return_enter_again(spark):
    rows = [("F", d, "STAY", 1.0, 1.0, 1.0) for d in (2, 3, 4)] + [("F", d, "BACK", 2.0, 5.0, 1.0) for d in (2, 4)]
    events = attribution.position_entries(_holdings(spark, rows)).orderBy("end_date").collect()
    assert [(r.ticker, r.end_date.day, r.event, r.market_value_delta) for r in events] == [
        ("BACK", 3, "left", -5.0),
        ("BACK", 4, "entered", 5.0),
    ]


def test_drift_must_exceed_the_threshold_without_a_trade(spark):
    rows = [
        ("F", 2, "EDGE", 1.0, 1.0, 5.2), ("F", 3, "EDGE", 1.0, 1.0, 5.3),
        ("F", 2, "MOVED", 1.0, 1.0, 5.2), ("F", 3, "MOVED", 1.0, 1.0, 5.0),
        ("F", 2, "TRADED", 1.0, 1.0, 5.2), ("F", 3, "TRADED", 2.0, 1.0, 9.0),
    ]
    assert [(r.ticker, r.weight_delta) for r in attribution.weight_drift(_holdings(spark, rows)).collect()] == [("MOVED", -0.2)]


def test_owners_carry_over_until_delisted(spark):
    # Made-up positions: fund, month and day, ticker, shares; each share is worth 2.
    rows = [
        ("F", (1, 10), "A", 9.0), ("F", (1, 20), "A", 5.0), ("F", (1, 20), "CASH", 1.0), ("F", (4, 2), "A", 7.0), ("F", (4, 2), "B", 1.0),
        ("G", (1, 31), "A", 3.0), ("G", (1, 31), "NIL", 0.0), ("G", (2, 5), "B", 4.0),  # nobody has a snapshot in March
        ("OLD", (1, 5), "C", 1.0), ("OLD", (1, 5), "A", 1.0),
    ]
    full = [(f, dt.date(2024, *day), t, t, s, 2 * s, 1.0) for f, day, t, s in rows]
    full.append(full[1])  # a repeated row
    registry = spark.createDataFrame([(1, "OLD", "", "", "", "", None, dt.date(2020, 1, 1), dt.date(2024, 2, 29))], FUND_REGISTRY)
    got = ownership.ownership_history(spark.createDataFrame(full, HOLDINGS), registry).collect()
    assert sorted((r.month_end.month, *r[1:]) for r in got) == [
        (1, "A", 3, 9.0, 18.0, 0, 0), (1, "C", 1, 1.0, 2.0, 0, 0),
        (2, "A", 1, 5.0, 10.0, 0, 1), (2, "B", 1, 4.0, 8.0, 1, 0), (2, "C", 0, 0.0, 0.0, 0, 0),
        (4, "A", 1, 7.0, 14.0, 1, 0), (4, "B", 2, 5.0, 10.0, 1, 0),
    ]
    assert ownership.ownership_history(spark.createDataFrame([], HOLDINGS), registry).isEmpty()
