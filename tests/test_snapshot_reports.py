"""Holdings comparisons, reports and audits against their SQL statements."""

from __future__ import annotations

import pytest

from snapfolio.plans import snapshot_reports as q
from tests.oracle import assert_matches_sql

CASES = [
    ("latest_date_pair", q.LATEST_DATE_PAIR_SQL),
    ("available_dates", q.AVAILABLE_DATES_SQL),
    ("snapshot_diff", q.SNAPSHOT_DIFF_SQL),
    ("pair_diff", q.SCHEDULED_PAIR_DIFF_SQL),
    ("classify_status", q.CLASSIFY_STATUS_SQL),
    ("position_deltas", q.POSITION_DELTAS_SQL),
    ("added_positions", q.ADDED_POSITIONS_SQL),
    ("removed_positions", q.REMOVED_POSITIONS_SQL),
    ("changed_positions", q.CHANGED_POSITIONS_SQL),
    ("exclude_positions", q.EXCLUDE_POSITIONS_SQL),
    ("top_movers", q.TOP_MOVERS_SQL),
    ("latest_movers", q.LATEST_MOVERS_SQL),
    ("movers_across_funds", q.MOVERS_ACROSS_FUNDS_SQL),
    ("history_diff", q.HISTORY_DIFF_SQL),
    ("scan_snapshot", q.SCAN_SNAPSHOT_SQL),
    ("report_all", q.REPORT_ALL_SQL),
    ("report_new", q.REPORT_NEW_SQL),
    ("report_sold", q.REPORT_SOLD_SQL),
    ("report_changed", q.REPORT_CHANGED_SQL),
    ("delta_direction", q.DELTA_DIRECTION_SQL),
    ("snapshot_totals", q.SNAPSHOT_TOTALS_SQL),
    ("totals_excluding", q.TOTALS_EXCLUDING_SQL),
    ("turnover_counts", q.TURNOVER_COUNTS_SQL),
    ("cash_positions", q.CASH_POSITIONS_SQL),
    ("match_ticker", q.MATCH_TICKER_SQL),
    ("cash_history", q.CASH_HISTORY_SQL),
    ("weight_totals", q.WEIGHT_TOTALS_SQL),
    ("store_rule_violations", q.STORE_RULE_VIOLATIONS_SQL),
    ("duplicate_keys_audit", q.DUPLICATE_KEYS_AUDIT_SQL),
    ("aum_history", q.AUM_HISTORY_SQL),
    ("turnover_history", q.TURNOVER_HISTORY_SQL),
    ("position_spells", q.POSITION_SPELLS_SQL),
    ("format_currency", q.FORMAT_CURRENCY_SQL),
    ("format_delta", q.FORMAT_DELTA_SQL),
    ("format_report", q.FORMAT_REPORT_SQL),
    ("name_changes", q.NAME_CHANGES_SQL),
    ("concentration_history", q.CONCENTRATION_HISTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    df = getattr(q, name)(spark, sf001)
    assert_matches_sql(df, sf001, sql)


@pytest.mark.parametrize("name,sql", CASES[:14], ids=[c[0] for c in CASES[:14]])
def test_matches_sql_on_odd_rows(spark, data_dir, name, sql):
    root = f"{data_dir}/odd"
    df = getattr(q, name)(spark, root)
    assert_matches_sql(df, root, sql)
