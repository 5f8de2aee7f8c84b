"""Jobs that question the stored history: renamed tickers, splits, gaps, odd totals, what was
known when, and where sources disagree.

The ``*_SQL`` constants state the same results in DuckDB SQL; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfolio.operators import continuity, expectations, publications, reconciliation
from snapfolio.sources.tables import read_table


def ticker_changes(spark: SparkSession, root: str) -> DataFrame:
    """Positions that went on under a new ticker."""
    return continuity.ticker_changes(read_table(spark, root, "holdings"))


def share_splits(spark: SparkSession, root: str) -> DataFrame:
    """Splits and reverse splits that several funds' holdings agree on."""
    return continuity.share_splits(read_table(spark, root, "holdings"))


def missing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots that each fund's rhythm makes due but that are not stored."""
    tables = [read_table(spark, root, t) for t in ("holdings", "feed_positions", "fund_registry")]
    return expectations.missing_snapshots(*tables)


def suspect_loads(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot's total, flagged where it doesn't fit the fund's history."""
    return expectations.suspect_loads(read_table(spark, root, "holdings"))


def holdings_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Every published version of every snapshot, with the period in which it stood."""
    tables = [read_table(spark, root, t) for t in ("feed_positions", "landed_files", "fund_registry")]
    return publications.holdings_as_known(*tables)


def source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where the stored holdings, the feed and the uploaded files disagree about a snapshot."""
    tables = [read_table(spark, root, t) for t in ("holdings", "feed_positions", "landed_files", "fund_registry")]
    return reconciliation.source_reconciliation(*tables)


# --- the same results in DuckDB SQL ---------------------------------------------------

SHARE_SPLITS_SQL = """
WITH t AS (SELECT fund, date, ticker, SUM(shares) AS s, SUM(market_value) AS v FROM (SELECT DISTINCT * FROM holdings) GROUP BY ALL),
pairs AS (SELECT fund, date AS a, LEAD(date) OVER (PARTITION BY fund ORDER BY date) AS b FROM (SELECT DISTINCT fund, date FROM holdings)),
splits AS (
  SELECT n AS up, 1 AS down FROM range(2, 101) r(n) UNION ALL SELECT 1, n FROM range(2, 101) r(n)
  UNION ALL VALUES (3, 2), (2, 3)),
shown AS (
  SELECT x.fund, x.ticker, up, down, a, b
  FROM pairs JOIN t x ON x.fund = pairs.fund AND x.date = a
  JOIN t y ON y.fund = pairs.fund AND y.date = b AND y.ticker = x.ticker
  JOIN splits ON abs(y.s / x.s / (up / down) - 1) <= 0.001
  WHERE x.s > 0 AND y.s > 0 AND x.v > 0 AND y.v > 0
    AND y.v / y.s * (up / down) / (x.v / x.s) BETWEEN 0.8 AND 1.25),
days AS (SELECT ticker, up, down, fund, CAST(unnest(generate_series(a + 1, b, INTERVAL 1 DAY)) AS DATE) AS day FROM shown),
agreed AS (SELECT ticker, up, down, day FROM days GROUP BY ALL HAVING COUNT(DISTINCT fund) > 1),
runs AS (SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY ticker, up, down ORDER BY day) AS INT) AS run FROM agreed)
SELECT ticker, up AS new_shares, down AS old_shares, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(DISTINCT fund) AS fund_count
FROM runs JOIN days USING (ticker, up, down, day) GROUP BY ticker, up, down, run"""

MISSING_SNAPSHOTS_SQL = """
WITH d AS (SELECT DISTINCT fund, date FROM holdings),
gaps AS (SELECT fund, date, date - LAG(date) OVER (PARTITION BY fund ORDER BY date) AS gap FROM d),
funds AS (
  SELECT fund, MIN(date) AS first, CASE WHEN MEDIAN(gap) <= 4 THEN 'day' WHEN MEDIAN(gap) <= 10 THEN 'week' ELSE 'month' END AS unit
  FROM gaps GROUP BY fund HAVING COUNT(*) > 1),
trading AS (
  SELECT date FROM d UNION
  SELECT CAST(strptime(regexp_extract(feed_file, '(\\d{4}/\\d{2}/\\d{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) FROM feed_positions),
due AS (
  SELECT fund, unit, date_trunc(unit, date) AS period, MAX(date) AS expected_date
  FROM funds CROSS JOIN trading
  WHERE date_trunc(unit, date) > date_trunc(unit, first) AND date_trunc(unit, date) < date_trunc(unit, (SELECT MAX(date) FROM trading))
  GROUP BY ALL)
SELECT due.fund, CASE unit WHEN 'day' THEN 'daily' WHEN 'week' THEN 'weekly' ELSE 'monthly' END AS rhythm, expected_date
FROM due LEFT JOIN fund_registry r ON r.fund_code = due.fund
WHERE (r.delisted_on IS NULL OR expected_date <= r.delisted_on)
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.fund = due.fund AND date_trunc(due.unit, d.date) = due.period)"""

SUSPECT_LOADS_SQL = """
WITH t AS (SELECT fund, date, SUM(market_value) AS v FROM holdings GROUP BY ALL),
good AS (
  SELECT *, MEDIAN(v) OVER (PARTITION BY fund ORDER BY date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS expected
  FROM t WHERE v > 0 AND isfinite(v)),
market AS (SELECT date, MEDIAN(ln(v / expected)) AS m FROM good GROUP BY date HAVING COUNT(*) >= 3),
off AS (SELECT good.*, ln(v / expected) - COALESCE(m, 0) AS deviation FROM good LEFT JOIN market USING (date)),
spread AS (SELECT fund, MEDIAN(abs(deviation)) AS spread FROM off GROUP BY fund)
SELECT t.fund, t.date, t.v AS total_value, expected AS expected_value, ROUND(deviation, 6) AS deviation,
       COALESCE(abs(deviation) > 0.4 AND abs(deviation) > 8 * spread, TRUE) AS suspect
FROM t LEFT JOIN off USING (fund, date) LEFT JOIN spread ON spread.fund = t.fund"""

LATE_FUNDS_SQL = """
WITH f AS (
  SELECT upper(trim(regexp_extract(path, '^landing/([^/]+)/', 1))) AS fund, landed_at FROM landed_files
  WHERE regexp_matches(path, '(?i)\\.(csv|xlsx|xlsm|xls)$')),
n AS (SELECT *, COALESCE(LEAD(landed_at) OVER (PARTITION BY fund ORDER BY landed_at), (SELECT MAX(landed_at) FROM landed_files)) AS next
      FROM f WHERE fund <> '')
SELECT fund, landed_at AS last_landed_at, landed_at + INTERVAL 7 DAY AS alert_at FROM n WHERE next > landed_at + INTERVAL 7 DAY"""
