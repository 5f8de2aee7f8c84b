"""Jobs over the shared multi-fund feed: conforming steps, snapshots, reports and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfolio.operators import feed as feeds
from snapfolio.plans.snapshot_reports import trim_sql
from snapfolio.session import storage_dir
from snapfolio.sources.store import SnapshotStore
from snapfolio.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "feed_positions"), read_table(spark, root, "fund_registry")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return feeds.conform_lines(*_inputs(spark, root))


def parse_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line's accounting number text as doubles."""
    return feeds.parsed_numbers(read_table(spark, root, "feed_positions"))


def filter_fund(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines that belong to a registered fund."""
    return feeds.assign_funds(*_inputs(spark, root)).select("feed_file", "line_no", "fund")


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned tickers and names of every fund line."""
    return _lines(spark, root).select("feed_file", "line_no", "fund", "ticker", "name")


def drop_junk_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fund lines that are positions (not empty, missing or TOTAL tickers)."""
    return _lines(spark, root).where(~F.col("junk")).select("feed_file", "line_no", "fund", "ticker", "name")


def impute_weights(spark: SparkSession, root: str) -> DataFrame:
    """Given or imputed weight of every position line."""
    return _lines(spark, root).where(~F.col("junk")).select("feed_file", "line_no", "fund", "weight")


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Position lines with shares, value and weight."""
    return _lines(spark, root).where("kept").select(
        "feed_file", "line_no", "fund", "ticker", "shares", "market_value", "weight"
    )


def date_from_column(spark: SparkSession, root: str) -> DataFrame:
    """Each group's as-of date from its first non-empty date text."""
    return (
        _lines(spark, root)
        .groupBy(*feeds.GROUP)
        .agg(F.first("as_of_date", ignorenulls=True).alias("as_of_date"))
        .select("feed_day", "version", "fund", "as_of_date")
    )


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Kept and bad record counts of every group with a kept line; one bad fails it."""
    return (
        feeds.validated_groups(_lines(spark, root))
        .where(F.col("kept_rows") > 0)
        .select("feed_day", "version", "fund", "kept_rows", "bad_rows", "valid")
    )


def dedup_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """The last kept line per group and ticker."""
    return feeds.last_per_ticker(_lines(spark, root)).select(
        "feed_day", "version", "fund", "ticker", "feed_file", "line_no", "shares", "market_value", "weight"
    )


def feed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One validated snapshot per fund and date from the feed, latest version winning."""
    return feeds.feed_snapshots(*_inputs(spark, root))


def feed_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every feed group: loaded, failed or superseded."""
    return feeds.feed_ingest_report(*_inputs(spark, root))


def feed_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What each correction changed: version 0 against version 1 per fund and day."""
    return feeds.feed_corrections(*_inputs(spark, root))


def replace_snapshots(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Merge the feed's snapshots into a store seeded with the stored holdings."""
    store = SnapshotStore(spark, store_path or storage_dir(spark, "holdings"))
    store.seed(read_table(spark, root, "holdings"))
    store.replace(feed_snapshots(spark, root))
    return store.read()


def feed_ingest(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Load the shared feed into holdings: every fund's groups conformed, validated and
    merged as whole snapshots."""
    return replace_snapshots(spark, root, store_path)


# --- the same results in DuckDB SQL ---------------------------------------------------

_MISSING_TOKENS_SQL = "'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'"


def missing_sql(x: str) -> str:
    return f"({x} IS NULL OR {x} = '' OR {x} IN ({_MISSING_TOKENS_SQL}))"


def number_sql(x: str) -> str:
    """DuckDB expression parsing accounting number text as :func:`parse_number` does."""
    t = trim_sql(x)
    t = f"replace(replace(replace(replace(replace({t}, ',', ''), '$', ''), '%', ''), ')', ''), '(', '-')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN CAST({t} AS DOUBLE) END"
    )


def date_text_sql(x: str) -> str:
    t = trim_sql(x)
    return f"CAST(COALESCE(try_strptime({t}, '%m/%d/%Y'), try_strptime({t}, '%Y-%m-%d')) AS DATE)"


FEED_LINES_SQL = (
    """
codes AS (SELECT DISTINCT fund_code AS fund FROM fund_registry),
a AS (
  SELECT c.fund,
         CAST(strptime(regexp_extract(f.feed_file, '(\\d{4}/\\d{2}/\\d{2})/[^/]*$', 1), '%Y/%m/%d')
              AS DATE) AS feed_day,
         CASE WHEN suffix(f.feed_file, '_r1.csv') THEN 1 ELSE 0 END AS version,
         f.*
  FROM feed_positions f JOIN codes c ON upper(f.account) = c.fund),
lj AS (
  SELECT fund, feed_day, version, feed_file, line_no, published_at, date_text,
         upper("""
    + trim_sql("CASE WHEN " + missing_sql("stock_ticker") + " THEN 'nan' ELSE stock_ticker END")
    + """) AS ticker,
         """
    + trim_sql("CASE WHEN " + missing_sql("security_name") + " THEN 'nan' ELSE security_name END")
    + """ AS name,
         """
    + number_sql("shares")
    + """ AS shares,
         """
    + number_sql("market_value")
    + """ AS market_value,
         """
    + number_sql("weightings")
    + """ AS given_weight
  FROM a),
lj2 AS (SELECT *, ticker IN ('', 'NAN', 'TOTAL') AS junk FROM lj),
g AS (
  SELECT fund, feed_day, version,
         SUM(market_value) FILTER (WHERE NOT junk) AS denom,
         MAX(published_at) AS group_published_at,
         first(date_text ORDER BY feed_file, line_no)
           FILTER (WHERE date_text IS NOT NULL AND date_text <> '') AS first_text
  FROM lj2 GROUP BY fund, feed_day, version),
w AS (
  SELECT l.*,
         COALESCE(l.given_weight,
                  CASE WHEN g.denom <> 0 THEN l.market_value / g.denom * 100 END) AS weight,
         """
    + date_text_sql("g.first_text")
    + """ AS as_of_date,
         g.group_published_at
  FROM lj2 l JOIN g USING (fund, feed_day, version)),
k AS (
  SELECT *, (NOT junk AND shares IS NOT NULL AND market_value IS NOT NULL
             AND weight IS NOT NULL) AS kept
  FROM w),
kb AS (
  SELECT *, kept AND ("""
    + trim_sql("ticker")
    + """ = '' OR """
    + trim_sql("name")
    + """ = ''
                      OR COALESCE(as_of_date, CAST(published_at AS DATE)) IS NULL) AS bad
  FROM k),
vg AS (
  SELECT fund, feed_day, version,
         COUNT(*) FILTER (WHERE kept) AS kept_rows,
         COUNT(*) FILTER (WHERE bad) AS bad_rows,
         COUNT(*) FILTER (WHERE bad) = 0 AS valid,
         COALESCE(first(as_of_date), CAST(MAX(group_published_at) AS DATE)) AS date,
         MAX(group_published_at) AS published_at
  FROM kb GROUP BY fund, feed_day, version),
dd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fund, feed_day, version, ticker
                                 ORDER BY feed_file DESC, line_no DESC) AS rn
    FROM kb WHERE kept)
  WHERE rn = 1),
ch AS (
  SELECT *,
         CASE WHEN NOT (valid AND kept_rows > 0) THEN 'failed'
              WHEN ROW_NUMBER() OVER (PARTITION BY fund, date, (valid AND kept_rows > 0)
                                      ORDER BY published_at DESC, version DESC,
                                               feed_day DESC) = 1 THEN 'loaded'
              ELSE 'superseded' END AS status
  FROM vg),
snap AS (
  SELECT d.fund, c.date, d.ticker, d.name, d.shares, d.market_value, d.weight
  FROM dd d JOIN ch c USING (fund, feed_day, version) WHERE c.status = 'loaded')
"""
)

_WITH = "WITH " + FEED_LINES_SQL

PARSE_NUMBERS_SQL = (
    "SELECT feed_file, line_no, "
    + number_sql("shares")
    + " AS shares_value, "
    + number_sql("market_value")
    + " AS market_value_value, "
    + number_sql("weightings")
    + " AS weight_value FROM feed_positions"
)
FILTER_FUND_SQL = _WITH + " SELECT feed_file, line_no, fund FROM a"
CLEAN_TEXT_SQL = _WITH + " SELECT feed_file, line_no, fund, ticker, name FROM lj"
DROP_JUNK_ROWS_SQL = _WITH + " SELECT feed_file, line_no, fund, ticker, name FROM lj2 WHERE NOT junk"
IMPUTE_WEIGHTS_SQL = _WITH + " SELECT feed_file, line_no, fund, weight FROM w WHERE NOT junk"
DROP_INCOMPLETE_SQL = (
    _WITH + " SELECT feed_file, line_no, fund, ticker, shares, market_value, weight FROM k WHERE kept"
)
DATE_FROM_COLUMN_SQL = (
    _WITH + " SELECT feed_day, version, fund, " + date_text_sql("first_text") + " AS as_of_date FROM g"
)
VALIDATE_RECORDS_SQL = (
    _WITH + " SELECT feed_day, version, fund, kept_rows, bad_rows, valid FROM vg WHERE kept_rows > 0"
)
DEDUP_KEEP_LAST_SQL = (
    _WITH
    + " SELECT feed_day, version, fund, ticker, feed_file, line_no, shares, market_value, weight FROM dd"
)
FEED_SNAPSHOTS_SQL = _WITH + " SELECT * FROM snap"
FEED_INGEST_REPORT_SQL = (
    _WITH
    + """ SELECT c.fund, c.feed_day, c.version, c.date AS as_of_date, c.status,
       CASE WHEN c.status = 'loaded' THEN (SELECT COUNT(*) FROM dd WHERE dd.fund = c.fund
            AND dd.feed_day = c.feed_day AND dd.version = c.version) ELSE 0 END AS rows_loaded
FROM ch c"""
)
FEED_CORRECTIONS_SQL = (
    _WITH
    + """,
both_v AS (SELECT fund, feed_day FROM vg WHERE valid AND kept_rows > 0
           GROUP BY fund, feed_day HAVING COUNT(DISTINCT version) = 2),
s AS (SELECT d.* FROM dd d JOIN both_v USING (fund, feed_day) WHERE version = 0),
e AS (SELECT d.* FROM dd d JOIN both_v USING (fund, feed_day) WHERE version = 1)
SELECT COALESCE(e.fund, s.fund) AS fund, COALESCE(e.feed_day, s.feed_day) AS feed_day,
       COALESCE(e.ticker, s.ticker) AS ticker, COALESCE(e.name, s.name) AS name,
       CASE WHEN s.shares IS NULL THEN 'added' WHEN e.shares IS NULL THEN 'removed'
            ELSE 'changed' END AS status,
       COALESCE(e.shares, 0) - COALESCE(s.shares, 0) AS shares_delta,
       COALESCE(e.market_value, 0) - COALESCE(s.market_value, 0) AS market_value_delta
FROM s FULL OUTER JOIN e ON s.fund = e.fund AND s.feed_day = e.feed_day AND s.ticker = e.ticker"""
)
MERGED_HOLDINGS_SQL = (
    _WITH
    + """
SELECT h.* FROM holdings h
WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.fund = h.fund AND s.date = h.date)
UNION ALL
SELECT * FROM snap"""
)
