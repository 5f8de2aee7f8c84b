"""Reports that explain changes in a fund's assets and compare funds with each other.

The ``*_SQL`` constants state the same results in DuckDB SQL; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfolio.operators import attribution, ownership
from snapfolio.plans.snapshot_reports import HISTORY_DIFF_SQL
from snapfolio.sources.tables import read_table


def aum_change_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Each change in a fund's assets, split into prices, trades, new and sold positions."""
    return attribution.aum_change_breakdown(read_table(spark, root, "holdings"))


def position_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every date on which a position entered or left a fund."""
    return attribution.position_entries(read_table(spark, root, "holdings"))


def weight_drift(spark: SparkSession, root: str) -> DataFrame:
    """Untraded positions whose stated weight moved noticeably between snapshots."""
    return attribution.weight_drift(read_table(spark, root, "holdings"))


def fund_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Common positions and overlapping weight of any two funds' latest snapshots."""
    return attribution.fund_overlap(read_table(spark, root, "holdings"), read_table(spark, root, "fund_registry"))


def ownership_history(spark: SparkSession, root: str) -> DataFrame:
    """Who owns each security at each month end, and how many funds bought or sold it."""
    return ownership.ownership_history(read_table(spark, root, "holdings"), read_table(spark, root, "fund_registry"))


# --- the same results in DuckDB SQL ---------------------------------------------------

AUM_CHANGE_BREAKDOWN_SQL = """
WITH t AS (SELECT fund, date, ticker, SUM(shares) AS s, SUM(market_value) AS v FROM holdings GROUP BY ALL),
d AS (SELECT fund, date, LEAD(date) OVER (PARTITION BY fund ORDER BY date) AS next_date
      FROM (SELECT DISTINCT fund, date FROM holdings)),
sides AS (
  SELECT d.fund, d.date AS start_date, d.next_date AS end_date, t.ticker, t.s AS s0, t.v AS v0, NULL AS s1, NULL AS v1
  FROM d JOIN t ON t.fund = d.fund AND t.date = d.date WHERE d.next_date IS NOT NULL
  UNION ALL
  SELECT d.fund, d.date, d.next_date, t.ticker, NULL, NULL, t.s, t.v
  FROM d JOIN t ON t.fund = d.fund AND t.date = d.next_date),
p AS (SELECT fund, start_date, end_date, ticker, MAX(s0) AS s0, MAX(v0) AS v0, MAX(s1) AS s1, MAX(v1) AS v1
      FROM sides GROUP BY ALL)
SELECT fund, start_date, end_date,
  COALESCE(SUM(v1), 0) - COALESCE(SUM(v0), 0) AS aum_change,
  COALESCE(SUM(s0 * (v1 / s1 - v0 / s0)) FILTER (WHERE s0 <> 0 AND s1 <> 0), 0) AS price_effect,
  COALESCE(SUM(CASE WHEN s0 <> 0 AND s1 <> 0 THEN (s1 - s0) * v1 / s1 ELSE v1 - v0 END)
           FILTER (WHERE s0 IS NOT NULL AND s1 IS NOT NULL), 0) AS trade_effect,
  COALESCE(SUM(v1) FILTER (WHERE s0 IS NULL), 0) AS new_value,
  COALESCE(-SUM(v0) FILTER (WHERE s1 IS NULL), 0) AS sold_value
FROM p GROUP BY ALL"""

POSITION_ENTRIES_SQL = f"""
SELECT fund, ticker, start_date, end_date, CASE status WHEN 'added' THEN 'entered' ELSE 'left' END AS event,
       SUM(shares_delta) AS shares_delta, SUM(market_value_delta) AS market_value_delta
FROM ({HISTORY_DIFF_SQL}) WHERE status <> 'changed' GROUP BY ALL"""

WEIGHT_DRIFT_SQL = f"""
SELECT fund, start_date, end_date, ticker, name, start_weight, end_weight,
       ROUND(end_weight - start_weight, 6) AS weight_delta
FROM ({HISTORY_DIFF_SQL})
WHERE status = 'changed' AND shares_delta = 0 AND abs(ROUND(end_weight - start_weight, 6)) > 0.1"""

FUND_OVERLAP_SQL = """
WITH rows AS (
  SELECT DISTINCT h.* FROM holdings h LEFT JOIN fund_registry r ON r.fund_code = h.fund
  WHERE h.date = (SELECT MAX(date) FROM holdings x WHERE x.fund = h.fund)
    AND NOT contains(lower(h.ticker), 'cash') AND NOT contains(lower(h.name), 'cash')
    AND upper(h.ticker) IS DISTINCT FROM upper(r.sweep_ticker)),
w AS (SELECT fund, date, ticker, SUM(weight) AS weight FROM rows GROUP BY ALL HAVING SUM(weight) > 0)
SELECT a.fund AS fund_a, b.fund AS fund_b, a.date AS date_a, b.date AS date_b, COUNT(*) AS common_count,
       SUM(LEAST(a.weight, b.weight)) AS overlap_weight
FROM w a JOIN w b ON a.ticker = b.ticker AND a.fund < b.fund GROUP BY ALL"""

OWNERSHIP_HISTORY_SQL = """
WITH months AS (
  SELECT month_end, LAG(month_end) OVER (ORDER BY month_end) AS before FROM (SELECT DISTINCT last_day(date) AS month_end FROM holdings)),
counting AS (
  SELECT h.fund, month_end, before, MAX(h.date) AS date
  FROM months JOIN (SELECT DISTINCT fund, date FROM holdings) h ON h.date <= month_end
  LEFT JOIN fund_registry r ON r.fund_code = h.fund
  WHERE r.delisted_on IS NULL OR r.delisted_on > month_end GROUP BY ALL),
held AS (
  SELECT fund, date, ticker, SUM(shares) AS s, SUM(market_value) AS v
  FROM (SELECT DISTINCT h.* FROM holdings h LEFT JOIN fund_registry r ON r.fund_code = h.fund
        WHERE NOT contains(lower(h.ticker), 'cash') AND NOT contains(lower(h.name), 'cash')
          AND upper(h.ticker) IS DISTINCT FROM upper(r.sweep_ticker))
  GROUP BY ALL HAVING SUM(shares) <> 0),
owned AS (SELECT month_end, fund, ticker, s, v FROM counting JOIN held USING (fund, date)),
listed AS (
  SELECT month_end, fund, ticker FROM owned
  UNION SELECT months.month_end, fund, ticker FROM owned JOIN months ON months.before = owned.month_end)
SELECT l.month_end, l.ticker, COUNT(x.s) AS fund_count, COALESCE(SUM(x.s), 0) AS shares, COALESCE(SUM(x.v), 0) AS market_value,
       COUNT(*) FILTER (WHERE was.fund IS NOT NULL AND COALESCE(x.s, 0) > COALESCE(y.s, 0)) AS buyers,
       COUNT(*) FILTER (WHERE was.fund IS NOT NULL AND COALESCE(x.s, 0) < COALESCE(y.s, 0)) AS sellers
FROM listed l
LEFT JOIN counting c ON c.fund = l.fund AND c.month_end = l.month_end
LEFT JOIN counting was ON was.fund = l.fund AND was.month_end = c.before
LEFT JOIN owned x ON x.fund = l.fund AND x.ticker = l.ticker AND x.month_end = l.month_end
LEFT JOIN owned y ON y.fund = l.fund AND y.ticker = l.ticker AND y.month_end = was.month_end
GROUP BY ALL"""
