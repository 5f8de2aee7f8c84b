"""Comparisons, reports and audits over the stored holdings table.

Each job takes a Spark session and the folder holding the tables and returns one
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfolio.functions import formatting as fmt
from snapfolio.operators import audits, diff as diffs, movers, positions, totals
from snapfolio.sources.tables import read_table


def _holdings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "holdings")


# --- the latest-pair diff and its lists --------------------------------------------


def latest_date_pair(spark: SparkSession, root: str) -> DataFrame:
    """Default comparison pair per fund: its last two dates, or its only date twice."""
    return diffs.latest_date_pair(_holdings(spark, root))


def available_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each fund's snapshot dates in order, with their count."""
    return diffs.available_dates(_holdings(spark, root))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Position-by-position diff of each fund's two latest snapshots."""
    return diffs.snapshot_diff(_holdings(spark, root))


def classify_status(spark: SparkSession, root: str) -> DataFrame:
    """Status of every latest-pair diff row: added, removed or changed."""
    return snapshot_diff(spark, root).select("fund", "ticker", "status")


def position_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Share and value change of every latest-pair diff row."""
    return snapshot_diff(spark, root).select("fund", "ticker", "shares_delta", "market_value_delta")


def added_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions new in each fund's latest snapshot, largest value first."""
    return positions.added_positions(snapshot_diff(spark, root))


def removed_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions dropped from each fund's latest snapshot, largest sale first."""
    return positions.removed_positions(snapshot_diff(spark, root))


def changed_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions whose share count moved between the two latest snapshots."""
    return positions.changed_positions(snapshot_diff(spark, root))


def exclude_positions(spark: SparkSession, root: str) -> DataFrame:
    """Latest-pair diff with cash and sweep positions hidden."""
    registry = read_table(spark, root, "fund_registry")
    return positions.exclude_positions(snapshot_diff(spark, root), registry)


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    """Per fund and metric, the twelve largest absolute changes of the latest pair."""
    return movers.top_movers(snapshot_diff(spark, root))


def latest_movers(spark: SparkSession, root: str) -> DataFrame:
    """Between each fund's last two snapshots, the positions that moved most in value."""
    return (
        top_movers(spark, root)
        .where(F.col("metric") == "Market Value")
        .select("fund", "ticker", "name", "delta", "mover_rank", "display_order")
    )


def movers_across_funds(spark: SparkSession, root: str) -> DataFrame:
    """The twelve largest value moves across all funds' latest pairs."""
    return movers.movers_across_funds(snapshot_diff(spark, root))


def history_diff(spark: SparkSession, root: str) -> DataFrame:
    """Diff of every consecutive pair of each fund's snapshots."""
    return diffs.history_diff(_holdings(spark, root))


def pair_diff(spark: SparkSession, root: str) -> DataFrame:
    """Diff of every scheduled pair of dates, under its pair's id."""
    scheduled = read_table(spark, root, "scheduled_pairs")
    dated = scheduled.where("start_date is not null and end_date is not null")
    return diffs.diff_many_pairs(_holdings(spark, root), dated.select("pair_id", *diffs.PAIR_KEYS))


def scan_snapshot(
    spark: SparkSession, root: str, fund: str = "ZWIDE", date: dt.date = dt.date(2024, 6, 28)
) -> DataFrame:
    """The stored rows of one fund and date; the filters reach the Parquet scan."""
    return _holdings(spark, root).where((F.col("fund") == fund) & (F.col("date") == F.lit(date)))


# --- reports ------------------------------------------------------------------------


def report_all(spark: SparkSession, root: str) -> DataFrame:
    """Every latest-pair diff row renamed for display, largest value change first."""
    ranked = positions.ranked(snapshot_diff(spark, root), False, ["fund"], "report_rank")
    return ranked.select(
        "fund",
        "ticker",
        "name",
        F.col("start_shares").alias("shares_start"),
        F.col("end_shares").alias("shares_end"),
        "shares_delta",
        F.col("start_market_value").alias("market_value_start"),
        F.col("end_market_value").alias("market_value_end"),
        "market_value_delta",
        F.col("start_weight").alias("weight_start"),
        F.col("end_weight").alias("weight_end"),
        "status",
        "report_rank",
    )


def report_new(spark: SparkSession, root: str) -> DataFrame:
    """Added positions with their end-side shares, value and weight."""
    return added_positions(spark, root).select(
        "fund",
        "ticker",
        "name",
        F.col("end_shares").alias("shares"),
        F.col("end_market_value").alias("market_value"),
        F.col("end_weight").alias("weight"),
        F.col("position_rank").alias("report_rank"),
    )


def report_sold(spark: SparkSession, root: str) -> DataFrame:
    """Removed positions with their start-side shares, value and weight."""
    return removed_positions(spark, root).select(
        "fund",
        "ticker",
        "name",
        F.col("start_shares").alias("shares"),
        F.col("start_market_value").alias("market_value"),
        F.col("start_weight").alias("weight"),
        F.col("position_rank").alias("report_rank"),
    )


def report_changed(spark: SparkSession, root: str) -> DataFrame:
    """Changed positions with start, end and delta of shares and value."""
    return changed_positions(spark, root).select(
        "fund",
        "ticker",
        "name",
        F.col("start_shares").alias("shares_start"),
        F.col("end_shares").alias("shares_end"),
        "shares_delta",
        F.col("start_market_value").alias("market_value_start"),
        F.col("end_market_value").alias("market_value_end"),
        "market_value_delta",
        F.col("position_rank").alias("report_rank"),
    )


def format_report(spark: SparkSession, root: str) -> DataFrame:
    """Export-ready text columns of the all-positions report."""
    return report_all(spark, root).select(
        "fund",
        "report_rank",
        fmt.plain("shares_start", 0).alias("shares_start_text"),
        fmt.plain("shares_end", 0).alias("shares_end_text"),
        fmt.signed("shares_delta", 0).alias("shares_delta_text"),
        fmt.dollars("market_value_start").alias("market_value_start_text"),
        fmt.dollars("market_value_end").alias("market_value_end_text"),
        fmt.dollars_signed("market_value_delta").alias("market_value_delta_text"),
        fmt.percent("weight_start").alias("weight_start_text"),
        fmt.percent("weight_end").alias("weight_end_text"),
    )


def delta_direction(spark: SparkSession, root: str) -> DataFrame:
    """Positive, negative or neutral label of each reported share and value change."""
    return report_all(spark, root).select(
        "fund",
        "report_rank",
        fmt.delta_direction("shares_delta").alias("shares_direction"),
        fmt.delta_direction("market_value_delta").alias("value_direction"),
    )


def format_delta(spark: SparkSession, root: str) -> DataFrame:
    """Each top mover's change as signed text: whole shares, value with two decimals."""
    m = top_movers(spark, root)
    text = F.when(F.col("metric") == "Shares", fmt.signed("delta", 0)).otherwise(fmt.signed("delta", 2))
    return m.select("fund", "metric", "mover_rank", text.alias("delta_text"))


# --- totals -------------------------------------------------------------------------


def snapshot_totals(spark: SparkSession, root: str) -> DataFrame:
    """AUM and position count of every stored and every requested snapshot."""
    return totals.snapshot_totals(_holdings(spark, root), read_table(spark, root, "compare_requests"))


def format_currency(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot's AUM as whole dollars with the sign first."""
    return snapshot_totals(spark, root).select("fund", "date", fmt.currency_whole("total_aum").alias("aum_text"))


def totals_excluding(spark: SparkSession, root: str) -> DataFrame:
    """Start and end totals of the latest pair with cash and sweep positions excluded."""
    holdings = _holdings(spark, root)
    registry = read_table(spark, root, "fund_registry")
    pairs = diffs.latest_date_pair(holdings)
    return totals.totals_excluding(diffs.diff_pairs(holdings, pairs), pairs, registry)


def turnover_counts(spark: SparkSession, root: str) -> DataFrame:
    """New and sold position counts of the latest pair, cash and sweep excluded."""
    holdings = _holdings(spark, root)
    registry = read_table(spark, root, "fund_registry")
    pairs = diffs.latest_date_pair(holdings)
    return totals.turnover_counts(diffs.diff_pairs(holdings, pairs), pairs, registry)


# --- audits and histories -------------------------------------------------------------


def cash_positions(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows that are cash by ticker or name."""
    return audits.cash_positions(_holdings(spark, root))


def match_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of each fund's money-market sweep ticker."""
    return audits.sweep_positions(_holdings(spark, root), read_table(spark, root, "fund_registry"))


def cash_history(spark: SparkSession, root: str) -> DataFrame:
    """Cash rows, value and weight of every snapshot."""
    return audits.cash_history(_holdings(spark, root))


def weight_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sum of stated weights of every snapshot and its gap to 100 percent."""
    return audits.weight_totals(_holdings(spark, root))


def store_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows that break a record rule, one row per rule broken."""
    return audits.store_rule_violations(_holdings(spark, root))


def duplicate_keys_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored keys held more than once, with their number of distinct versions."""
    return audits.duplicate_keys_audit(_holdings(spark, root))


def aum_history(spark: SparkSession, root: str) -> DataFrame:
    """AUM and count of every snapshot with the change from the previous one."""
    return audits.aum_history(_holdings(spark, root))


def turnover_history(spark: SparkSession, root: str) -> DataFrame:
    """Added, removed, changed and untouched counts of every consecutive pair."""
    return audits.turnover_history(_holdings(spark, root))


def position_spells(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of fund dates over which each ticker was held."""
    return audits.position_spells(_holdings(spark, root))


def name_changes(spark: SparkSession, root: str) -> DataFrame:
    """Positions held across a consecutive pair under a different name."""
    return audits.name_changes(_holdings(spark, root))


def concentration_history(spark: SparkSession, root: str) -> DataFrame:
    """Share of each snapshot's assets in its ten largest positions."""
    return audits.concentration_history(_holdings(spark, root))


# --- the same results in DuckDB SQL ---------------------------------------------------

# Unicode white space for trimming in DuckDB's regular expressions.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def trim_sql(expr: str) -> str:
    """DuckDB expression trimming Unicode white space from both ends of ``expr``."""
    return "regexp_replace(" + expr + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


PAIR_DIFF_SQL = """
s AS (SELECT h.fund, p.start_date, p.end_date, h.ticker, h.name, h.shares, h.market_value, h.weight
      FROM holdings h JOIN pairs p ON h.fund = p.fund AND h.date = p.start_date),
e AS (SELECT h.fund, p.start_date, p.end_date, h.ticker, h.name, h.shares, h.market_value, h.weight
      FROM holdings h JOIN pairs p ON h.fund = p.fund AND h.date = p.end_date),
diff AS (
  SELECT COALESCE(e.fund, s.fund) AS fund,
         COALESCE(e.start_date, s.start_date) AS start_date,
         COALESCE(e.end_date, s.end_date) AS end_date,
         COALESCE(e.ticker, s.ticker) AS ticker,
         COALESCE(e.name, s.name) AS name,
         s.shares AS start_shares, e.shares AS end_shares,
         s.market_value AS start_market_value, e.market_value AS end_market_value,
         s.weight AS start_weight, e.weight AS end_weight,
         CASE WHEN s.shares IS NULL THEN 'added' WHEN e.shares IS NULL THEN 'removed'
              ELSE 'changed' END AS status,
         COALESCE(e.shares, 0) - COALESCE(s.shares, 0) AS shares_delta,
         COALESCE(e.market_value, 0) - COALESCE(s.market_value, 0) AS market_value_delta
  FROM s FULL OUTER JOIN e
    ON s.fund = e.fund AND s.start_date IS NOT DISTINCT FROM e.start_date
   AND s.end_date IS NOT DISTINCT FROM e.end_date AND s.ticker = e.ticker)
"""

LATEST_PAIR_SQL = """
dates AS (SELECT DISTINCT fund, date FROM holdings),
latest AS (SELECT fund, MAX(date) AS end_date, COUNT(*) AS date_count FROM dates GROUP BY fund),
pairs AS (
  SELECT l.fund,
         COALESCE((SELECT MAX(d.date) FROM dates d WHERE d.fund = l.fund AND d.date < l.end_date),
                  l.end_date) AS start_date,
         l.end_date, l.date_count
  FROM latest l)
"""

LATEST_DIFF_CTE = "WITH " + LATEST_PAIR_SQL + "," + PAIR_DIFF_SQL

LATEST_DATE_PAIR_SQL = "WITH " + LATEST_PAIR_SQL + " SELECT fund, start_date, end_date, date_count FROM pairs"

AVAILABLE_DATES_SQL = """
SELECT fund, date,
       ROW_NUMBER() OVER (PARTITION BY fund ORDER BY date) AS date_rank,
       COUNT(*) OVER (PARTITION BY fund) AS date_count
FROM (SELECT DISTINCT fund, date FROM holdings)
"""

SCHEDULED_PAIR_DIFF_SQL = """
WITH s AS (SELECT p.pair_id, h.* FROM scheduled_pairs p JOIN holdings h ON h.fund = p.fund AND h.date = p.start_date),
e AS (SELECT p.pair_id, h.* FROM scheduled_pairs p JOIN holdings h ON h.fund = p.fund AND h.date = p.end_date),
j AS (SELECT COALESCE(s.pair_id, e.pair_id) AS pair_id, COALESCE(s.ticker, e.ticker) AS ticker, COALESCE(e.name, s.name) AS name,
  s.shares AS start_shares, e.shares AS end_shares, s.market_value AS start_market_value, e.market_value AS end_market_value,
  s.weight AS start_weight, e.weight AS end_weight,
  CASE WHEN s.pair_id IS NULL THEN 'added' WHEN e.pair_id IS NULL THEN 'removed' ELSE 'changed' END AS status
  FROM s FULL JOIN e ON s.pair_id = e.pair_id AND s.ticker = e.ticker)
SELECT pair_id, p.fund, p.start_date, p.end_date, j.* EXCLUDE (pair_id),
  COALESCE(end_shares, 0) - COALESCE(start_shares, 0) AS shares_delta,
  COALESCE(end_market_value, 0) - COALESCE(start_market_value, 0) AS market_value_delta
FROM j JOIN scheduled_pairs p USING (pair_id)"""

SNAPSHOT_DIFF_SQL = LATEST_DIFF_CTE + " SELECT * FROM diff"
CLASSIFY_STATUS_SQL = LATEST_DIFF_CTE + " SELECT fund, ticker, status FROM diff"
POSITION_DELTAS_SQL = LATEST_DIFF_CTE + " SELECT fund, ticker, shares_delta, market_value_delta FROM diff"

ADDED_POSITIONS_SQL = LATEST_DIFF_CTE + """
SELECT *, ROW_NUMBER() OVER (PARTITION BY fund ORDER BY market_value_delta DESC, ticker, name)
          AS position_rank
FROM diff WHERE status = 'added'"""

REMOVED_POSITIONS_SQL = LATEST_DIFF_CTE + """
SELECT *, ROW_NUMBER() OVER (PARTITION BY fund ORDER BY market_value_delta ASC, ticker, name)
          AS position_rank
FROM diff WHERE status = 'removed'"""

CHANGED_POSITIONS_SQL = LATEST_DIFF_CTE + """
SELECT *, ROW_NUMBER() OVER (PARTITION BY fund ORDER BY market_value_delta DESC, ticker, name)
          AS position_rank
FROM diff WHERE status = 'changed' AND shares_delta <> 0"""

_HIDDEN_SQL = """(
  lower(COALESCE(d.ticker, '')) LIKE '%cash%' OR lower(COALESCE(d.name, '')) LIKE '%cash%'
  OR (r.sweep_ticker IS NOT NULL AND upper(COALESCE(d.ticker, '')) = upper(r.sweep_ticker)))"""

EXCLUDE_POSITIONS_SQL = LATEST_DIFF_CTE + """
SELECT d.* FROM diff d LEFT JOIN fund_registry r ON d.fund = r.fund_code
WHERE NOT """ + _HIDDEN_SQL

TOP_MOVERS_SQL = LATEST_DIFF_CTE + """,
m AS (
  SELECT fund, 'Shares' AS metric, ticker, name, shares_delta AS delta FROM diff
   WHERE start_date <> end_date
  UNION ALL
  SELECT fund, 'Market Value', ticker, name, market_value_delta FROM diff
   WHERE start_date <> end_date),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY fund, metric
                               ORDER BY abs(delta) DESC, ticker, delta, name) AS mover_rank
  FROM m WHERE delta <> 0)
SELECT fund, metric, ticker, name, delta, mover_rank,
       ROW_NUMBER() OVER (PARTITION BY fund, metric ORDER BY delta, ticker, mover_rank)
         AS display_order
FROM r WHERE mover_rank <= 12"""

LATEST_MOVERS_SQL = (
    "SELECT fund, ticker, name, delta, mover_rank, display_order FROM ("
    + TOP_MOVERS_SQL
    + ") WHERE metric = 'Market Value'"
)

MOVERS_ACROSS_FUNDS_SQL = LATEST_DIFF_CTE + """
SELECT ROW_NUMBER() OVER (ORDER BY abs(market_value_delta) DESC, fund, ticker,
                                   market_value_delta, name) AS mover_rank,
       fund, ticker, name, market_value_delta
FROM diff WHERE market_value_delta <> 0
ORDER BY mover_rank LIMIT 12"""

CONSECUTIVE_PAIRS_SQL = """
pairs AS (
  SELECT fund, start_date, end_date FROM (
    SELECT fund, LAG(date) OVER (PARTITION BY fund ORDER BY date) AS start_date, date AS end_date
    FROM (SELECT DISTINCT fund, date FROM holdings))
  WHERE start_date IS NOT NULL)
"""

HISTORY_DIFF_SQL = "WITH " + CONSECUTIVE_PAIRS_SQL + "," + PAIR_DIFF_SQL + " SELECT * FROM diff"

SCAN_SNAPSHOT_SQL = "SELECT * FROM holdings WHERE fund = 'ZWIDE' AND date = DATE '2024-06-28'"

REPORT_ALL_SQL = LATEST_DIFF_CTE + """
SELECT fund, ticker, name, start_shares AS shares_start, end_shares AS shares_end, shares_delta,
       start_market_value AS market_value_start, end_market_value AS market_value_end,
       market_value_delta, start_weight AS weight_start, end_weight AS weight_end, status,
       ROW_NUMBER() OVER (PARTITION BY fund ORDER BY market_value_delta DESC, ticker, name)
         AS report_rank
FROM diff"""

REPORT_NEW_SQL = (
    "SELECT fund, ticker, name, end_shares AS shares, end_market_value AS market_value, "
    "end_weight AS weight, position_rank AS report_rank FROM (" + ADDED_POSITIONS_SQL + ")"
)
REPORT_SOLD_SQL = (
    "SELECT fund, ticker, name, start_shares AS shares, start_market_value AS market_value, "
    "start_weight AS weight, position_rank AS report_rank FROM (" + REMOVED_POSITIONS_SQL + ")"
)
REPORT_CHANGED_SQL = (
    "SELECT fund, ticker, name, start_shares AS shares_start, end_shares AS shares_end, "
    "shares_delta, start_market_value AS market_value_start, end_market_value AS "
    "market_value_end, market_value_delta, position_rank AS report_rank FROM ("
    + CHANGED_POSITIONS_SQL
    + ")"
)

DELTA_DIRECTION_SQL = """
SELECT fund, report_rank,
  CASE WHEN shares_delta > 0 THEN 'positive' WHEN shares_delta < 0 THEN 'negative'
       WHEN shares_delta = 0 THEN 'neutral' END AS shares_direction,
  CASE WHEN market_value_delta > 0 THEN 'positive' WHEN market_value_delta < 0 THEN 'negative'
       WHEN market_value_delta = 0 THEN 'neutral' END AS value_direction
FROM (""" + REPORT_ALL_SQL + ")"

SNAPSHOT_TOTALS_SQL = """
WITH keys AS (
  SELECT DISTINCT fund, date FROM holdings
  UNION
  SELECT upper(""" + trim_sql("fund") + """), start_date FROM compare_requests
   WHERE start_date IS NOT NULL
  UNION
  SELECT upper(""" + trim_sql("fund") + """), end_date FROM compare_requests
   WHERE end_date IS NOT NULL),
agg AS (SELECT fund, date, SUM(market_value) AS total_aum, COUNT(*) AS holdings_count
        FROM holdings GROUP BY fund, date)
SELECT k.fund, k.date, COALESCE(a.total_aum, 0) AS total_aum,
       COALESCE(a.holdings_count, 0) AS holdings_count
FROM keys k LEFT JOIN agg a ON k.fund = a.fund AND k.date = a.date"""

TOTALS_EXCLUDING_SQL = LATEST_DIFF_CTE + """,
kept AS (SELECT d.* FROM diff d LEFT JOIN fund_registry r ON d.fund = r.fund_code
         WHERE NOT """ + _HIDDEN_SQL + """)
SELECT p.fund, p.start_date, p.end_date,
       COALESCE(SUM(k.start_market_value), 0) AS start_total_aum,
       COUNT(k.start_shares) AS start_count,
       COALESCE(SUM(k.end_market_value), 0) AS end_total_aum,
       COUNT(k.end_shares) AS end_count
FROM pairs p LEFT JOIN kept k ON p.fund = k.fund
GROUP BY p.fund, p.start_date, p.end_date"""

TURNOVER_COUNTS_SQL = LATEST_DIFF_CTE + """,
kept AS (SELECT d.* FROM diff d LEFT JOIN fund_registry r ON d.fund = r.fund_code
         WHERE NOT """ + _HIDDEN_SQL + """)
SELECT p.fund, COUNT(*) FILTER (WHERE k.status = 'added') AS new_count,
       COUNT(*) FILTER (WHERE k.status = 'removed') AS sold_count
FROM pairs p LEFT JOIN kept k ON p.fund = k.fund GROUP BY p.fund"""

CASH_POSITIONS_SQL = """
SELECT fund, date, ticker, name, market_value FROM holdings
WHERE lower(COALESCE(ticker, '')) LIKE '%cash%' OR lower(COALESCE(name, '')) LIKE '%cash%'"""

MATCH_TICKER_SQL = """
SELECT h.fund, h.date, h.ticker, h.shares, h.market_value
FROM holdings h JOIN fund_registry r ON h.fund = r.fund_code
WHERE r.sweep_ticker IS NOT NULL AND upper(COALESCE(h.ticker, '')) = upper(r.sweep_ticker)"""

CASH_HISTORY_SQL = """
SELECT fund, date,
  COUNT(*) FILTER (WHERE lower(COALESCE(ticker, '')) LIKE '%cash%'
                      OR lower(COALESCE(name, '')) LIKE '%cash%') AS cash_rows,
  COALESCE(SUM(market_value) FILTER (WHERE lower(COALESCE(ticker, '')) LIKE '%cash%'
                      OR lower(COALESCE(name, '')) LIKE '%cash%'), 0) AS cash_market_value,
  COALESCE(SUM(weight) FILTER (WHERE lower(COALESCE(ticker, '')) LIKE '%cash%'
                      OR lower(COALESCE(name, '')) LIKE '%cash%'), 0) AS cash_weight
FROM holdings GROUP BY fund, date"""

WEIGHT_TOTALS_SQL = """
SELECT fund, date, SUM(weight) AS weight_sum, SUM(weight) - 100 AS gap, COUNT(*) AS rows
FROM holdings GROUP BY fund, date"""

STORE_RULE_VIOLATIONS_SQL = """
SELECT fund, date, ticker, name, 'ticker_form' AS rule FROM holdings
 WHERE ticker IS NULL OR ticker = '' OR ticker <> upper(""" + trim_sql("ticker") + """)
UNION ALL
SELECT fund, date, ticker, name, 'empty_name' FROM holdings
 WHERE name IS NULL OR """ + trim_sql("name") + """ = ''
UNION ALL
SELECT fund, date, ticker, name, 'missing_number' FROM holdings
 WHERE shares IS NULL OR market_value IS NULL OR weight IS NULL"""

DUPLICATE_KEYS_AUDIT_SQL = """
SELECT fund, date, ticker, COUNT(*) AS row_count,
       COUNT(DISTINCT (name, shares, market_value, weight)) AS version_count
FROM holdings GROUP BY fund, date, ticker HAVING COUNT(*) >= 2"""

AUM_HISTORY_SQL = """
WITH t AS (SELECT fund, date, SUM(market_value) AS total_aum, COUNT(*) AS holdings_count
           FROM holdings GROUP BY fund, date)
SELECT fund, date, total_aum, holdings_count,
       LAG(date) OVER w AS prev_date,
       total_aum - LAG(total_aum) OVER w AS aum_change,
       holdings_count - LAG(holdings_count) OVER w AS count_change
FROM t WINDOW w AS (PARTITION BY fund ORDER BY date)"""

TURNOVER_HISTORY_SQL = "WITH " + CONSECUTIVE_PAIRS_SQL + "," + PAIR_DIFF_SQL + """
SELECT fund, start_date, end_date,
  COUNT(*) FILTER (WHERE status = 'added') AS added_count,
  COUNT(*) FILTER (WHERE status = 'removed') AS removed_count,
  COUNT(*) FILTER (WHERE status = 'changed' AND shares_delta <> 0) AS changed_count,
  COUNT(*) FILTER (WHERE status = 'changed' AND shares_delta = 0) AS unchanged_count,
  SUM(market_value_delta) AS market_value_delta
FROM diff GROUP BY fund, start_date, end_date"""

POSITION_SPELLS_SQL = """
WITH d AS (SELECT fund, date, ROW_NUMBER() OVER (PARTITION BY fund ORDER BY date) AS rk
           FROM (SELECT DISTINCT fund, date FROM holdings)),
held AS (SELECT DISTINCT h.fund, h.ticker, h.date, d.rk
         FROM holdings h JOIN d ON h.fund = d.fund AND h.date = d.date),
runs AS (SELECT *, rk - ROW_NUMBER() OVER (PARTITION BY fund, ticker ORDER BY rk) AS run
         FROM held)
SELECT fund, ticker, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS snapshot_count
FROM runs GROUP BY fund, ticker, run"""



def _signed_sql(x: str, decimals: int) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN '-' ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '+' END)"
        f" || format('{{:,.{decimals}f}}', abs({x})) END"
    )


def _plain_sql(x: str, decimals: int) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN '-' ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END)"
        f" || format('{{:,.{decimals}f}}', abs({x})) END"
    )


FORMAT_CURRENCY_SQL = (
    "SELECT fund, date, (CASE WHEN total_aum < 0 THEN '-' ELSE '' END) || '$' || "
    "format('{:,.0f}', abs(total_aum)) AS aum_text FROM (" + SNAPSHOT_TOTALS_SQL + ")"
)

FORMAT_DELTA_SQL = (
    "SELECT fund, metric, mover_rank, CASE WHEN metric = 'Shares' THEN "
    + _signed_sql("delta", 0)
    + " ELSE "
    + _signed_sql("delta", 2)
    + " END AS delta_text FROM ("
    + TOP_MOVERS_SQL
    + ")"
)

FORMAT_REPORT_SQL = (
    "SELECT fund, report_rank, "
    + _plain_sql("shares_start", 0) + " AS shares_start_text, "
    + _plain_sql("shares_end", 0) + " AS shares_end_text, "
    + _signed_sql("shares_delta", 0) + " AS shares_delta_text, "
    + "CASE WHEN market_value_start IS NULL THEN '-' ELSE '$' || " + _plain_sql("market_value_start", 2)
    + " END AS market_value_start_text, "
    + "CASE WHEN market_value_end IS NULL THEN '-' ELSE '$' || " + _plain_sql("market_value_end", 2)
    + " END AS market_value_end_text, "
    + "CASE WHEN market_value_delta IS NULL THEN '-' ELSE '$' || " + _signed_sql("market_value_delta", 2)
    + " END AS market_value_delta_text, "
    + "CASE WHEN weight_start IS NULL THEN '-' ELSE " + _plain_sql("weight_start", 2)
    + " || '%' END AS weight_start_text, "
    + "CASE WHEN weight_end IS NULL THEN '-' ELSE " + _plain_sql("weight_end", 2)
    + " || '%' END AS weight_end_text FROM (" + REPORT_ALL_SQL + ")"
)


NAME_CHANGES_SQL = "WITH " + CONSECUTIVE_PAIRS_SQL + """,
s AS (SELECT h.fund, p.start_date, p.end_date, h.ticker, h.name
      FROM holdings h JOIN pairs p ON h.fund = p.fund AND h.date = p.start_date),
e AS (SELECT h.fund, p.start_date, p.end_date, h.ticker, h.name
      FROM holdings h JOIN pairs p ON h.fund = p.fund AND h.date = p.end_date)
SELECT DISTINCT s.fund, s.start_date, s.end_date, s.ticker, s.name AS start_name, e.name AS end_name
FROM s JOIN e ON s.fund = e.fund AND s.start_date = e.start_date AND s.end_date = e.end_date
             AND s.ticker = e.ticker
WHERE s.name <> e.name"""

CONCENTRATION_HISTORY_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY fund, date ORDER BY market_value DESC, ticker)
                     AS rk FROM holdings),
t AS (SELECT fund, date, SUM(market_value) AS total_aum FROM holdings GROUP BY fund, date),
top AS (SELECT fund, date, SUM(market_value) AS top_value,
               first(ticker ORDER BY rk) AS largest_ticker,
               first(market_value ORDER BY rk) AS largest_value
        FROM r WHERE rk <= 10 GROUP BY fund, date)
SELECT t.fund, t.date, t.total_aum,
       CASE WHEN t.total_aum <> 0 THEN top.top_value / t.total_aum * 100 END AS top_share,
       top.largest_ticker,
       CASE WHEN t.total_aum <> 0 THEN top.largest_value / t.total_aum * 100 END AS largest_share
FROM t JOIN top ON t.fund = top.fund AND t.date = top.date"""
