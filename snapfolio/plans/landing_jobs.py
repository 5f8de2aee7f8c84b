"""Jobs over the landing zone: listing, scans, column choice, conforming and loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfolio.functions.dates import file_extension
from snapfolio.functions.text import normalize_header
from snapfolio.operators import backfill as loads
from snapfolio.operators.conform import FIELDS, choose_columns, conformed_positions, rejected_rows
from snapfolio.operators.ordered_loads import ordered_results
from snapfolio.session import storage_dir
from snapfolio.sources import landing
from snapfolio.sources.csv_text import scan_csv
from snapfolio.sources.store import SnapshotStore
from snapfolio.sources.tables import read_table
from snapfolio.sources.workbooks import scan_workbooks as read_sheets

OVERRIDE_DATE = dt.date(2024, 12, 31)


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def _csv_files(spark: SparkSession, root: str) -> DataFrame:
    files = landing.holdings_files(_landed(spark, root))
    return files.where((file_extension(F.col("path")) == "csv") & (F.length("content") > 0))


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed holdings spreadsheets and CSVs in path order."""
    return landing.discover_files(_landed(spark, root))


def date_from_filename(spark: SparkSession, root: str) -> DataFrame:
    """The date in each landed file's name."""
    return landing.date_from_filename(_landed(spark, root))


def duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose bytes repeat an earlier landed file."""
    return landing.duplicate_files(_landed(spark, root))


def scan_csv_feed(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV files whose first line is the header, as header and cell arrays."""
    return scan_csv(_csv_files(spark, root), detect_preamble=False).select(
        "file_id", "row_no", "header", "cells"
    )


def scan_csv_preamble(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV files read from the header line found below any title lines."""
    return scan_csv(_csv_files(spark, root), detect_preamble=True)


def scan_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet with data of each landed workbook, as header and cell arrays."""
    files = landing.holdings_files(_landed(spark, root)).where(
        file_extension(F.col("path")).isin(landing.WORKBOOK_EXTENSIONS)
    )
    return read_sheets(files).where(F.col("error").isNull()).drop("error")


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every header field of every read landed file, with its normalised key."""
    return landing.file_headers(_landed(spark, root)).select(
        "file_id", F.posexplode("header").alias("col_no", "header")
    ).select("file_id", F.col("col_no").cast("int").alias("col_no"), "header", F.coalesce(normalize_header("header"), F.lit("")).alias("normalized"))


def resolve_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, the column that supplies each holdings field."""
    found = choose_columns(landing.file_headers(_landed(spark, root)))
    return found.select("file_id", *[F.col(f"columns.{f}").cast("int").alias(f"{f}_col") for f in FIELDS])


def require_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, the required fields its headers lack."""
    return choose_columns(landing.file_headers(_landed(spark, root))).select("file_id", "columns.missing")


def resolve_as_of_date(spark: SparkSession, root: str) -> DataFrame:
    """The as-of date of every read landed file, and where it came from."""
    _, outcomes, _ = loads.conform_landed(_landed(spark, root))
    return outcomes.select(
        F.col("source_id").alias("file_id"),
        F.col("date").alias("as_of_date"),
        F.when(F.col("date_source").isin("file_name", "column"), F.col("date_source")).alias("date_source"),
    )


def conform_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed, validated holdings rows of every good landed file."""
    rows, outcomes, _ = loads.conform_landed(_landed(spark, root))
    return conformed_positions(rows, outcomes).select(
        F.col("source_id").alias("file_id"), "fund", "date", "ticker", "name", "shares", "market_value", "weight"
    )


def reject_rows(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows of landed files that conforming drops, written to a quarantine table."""
    rows, _, _ = loads.conform_landed(_landed(spark, root))
    rejected = rejected_rows(rows).select(F.col("source_id").alias("file_id"), "row_no", "reason")
    path = quarantine_path or storage_dir(spark, "rejected_rows")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed holdings file: fund, date, loaded/failed/superseded, rows and error."""
    report, _ = loads.file_results(_landed(spark, root))
    return report


def _load(
    spark: SparkSession, root: str, results: tuple[DataFrame, DataFrame], store_path: str | None, report_path: str | None
) -> DataFrame:
    report, positions = results
    # Every file's outcome (loaded, failed with its error, or superseded) is kept.
    report.write.mode("overwrite").parquet(report_path or storage_dir(spark, "ingest_report"))
    store = SnapshotStore(spark, store_path or storage_dir(spark, "holdings"))
    store.seed(read_table(spark, root, "holdings"))
    store.replace(positions)
    return store.read()


def backfill(
    spark: SparkSession, root: str, store_path: str | None = None, report_path: str | None = None
) -> DataFrame:
    """Load every landed holdings file; per fund and date the last good file in path order
    wins, and failed files write nothing. Each file's outcome is written to a report."""
    return _load(spark, root, loads.file_results(_landed(spark, root)), store_path, report_path)


def backfill_date_override(
    spark: SparkSession,
    root: str,
    store_path: str | None = None,
    report_path: str | None = None,
    date: dt.date = OVERRIDE_DATE,
) -> DataFrame:
    """Backfill with ``date`` forced on every file."""
    return _load(spark, root, loads.file_results(_landed(spark, root), date), store_path, report_path)


def backfill_runs(
    spark: SparkSession, root: str, store_path: str | None = None, report_path: str | None = None
) -> DataFrame:
    """Carry out every ordered load of a file or folder by its own rules; the last order that
    supplies a fund and date wins. The report tells what each order did with each file."""
    results = ordered_results(read_table(spark, root, "load_commands"), _landed(spark, root))
    return _load(spark, root, results, store_path, report_path)


# --- the same results in DuckDB SQL ---------------------------------------------------

_NAME_SQL = "regexp_extract(path, '[^/]*$')"
_STEM_SQL = f"CASE WHEN contains({_NAME_SQL}, '.') THEN regexp_extract({_NAME_SQL}, '^(.*)\\.[^.]*$', 1) ELSE {_NAME_SQL} END"
_EXT_SQL = f"lower(CASE WHEN contains({_NAME_SQL}, '.') THEN regexp_extract({_NAME_SQL}, '\\.([^.]*)$', 1) ELSE '' END)"

DISCOVER_FILES_SQL = f"""
SELECT file_id, path, ROW_NUMBER() OVER (ORDER BY string_split(path, '/'), file_id) AS path_order
FROM landed_files WHERE {_EXT_SQL} IN ('csv', 'xlsx', 'xlsm', 'xls')"""

_YMD = "'(\\d{4})[-_](\\d{2})[-_](\\d{2})'"
_MDY = "'(\\d{2})[-_](\\d{2})[-_](\\d{4})'"

DATE_FROM_FILENAME_SQL = f"""
WITH s AS (SELECT file_id, {_STEM_SQL} AS stem FROM landed_files)
SELECT file_id,
  CAST(COALESCE(
    try_strptime(regexp_extract(stem, {_YMD}, 1) || '-' || regexp_extract(stem, {_YMD}, 2) || '-'
                 || regexp_extract(stem, {_YMD}, 3), '%Y-%m-%d'),
    try_strptime(regexp_extract(stem, {_MDY}, 3) || '-' || regexp_extract(stem, {_MDY}, 1) || '-'
                 || regexp_extract(stem, {_MDY}, 2), '%Y-%m-%d')) AS DATE) AS name_date
FROM s"""

DUPLICATE_FILES_SQL = """
SELECT file_id, original_file_id FROM (
  SELECT file_id, first_value(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id)
           AS original_file_id
  FROM landed_files WHERE octet_length(content) > 0)
WHERE file_id <> original_file_id"""
