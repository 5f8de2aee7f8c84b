"""The landing zone: uploaded holdings files held as bytes in a table.

Listing, file-name dates, byte-identical copies, and reading every file into raw rows
(``source_id, row_no, columns, cells``): CSV files through the in-row CSV scanner,
workbooks through the workbook reader with the holdings sheet picked per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfolio.functions.dates import date_from_stem, file_extension, file_stem
from snapfolio.functions.text import has_ticker_header, utrim
from snapfolio.operators.conform import choose_columns, resolve_headers
from snapfolio.operators.ranking import global_row_number
from snapfolio.schema import HOLDINGS_EXTENSIONS
from snapfolio.session import materialize
from snapfolio.sources.csv_text import parse_csv, record_rows
from snapfolio.sources.workbooks import scan_workbooks

WORKBOOK_EXTENSIONS = ["xlsx", "xlsm"]


def holdings_files(landed: DataFrame) -> DataFrame:
    """Landed files whose extension (any case, any folder depth) holds holdings tables."""
    return landed.where(file_extension(F.col("path")).isin(HOLDINGS_EXTENSIONS))


def discover_files(landed: DataFrame) -> DataFrame:
    """Holdings files in path order: ``file_id, path, path_order``.

    Paths compare segment by segment by code point, which for '/'-separated text is the
    plain code-point order with '/' ranked below every other character.
    """
    files = holdings_files(landed).select("file_id", "path")
    order = [path_sort_key(F.col("path")).asc(), F.col("file_id").asc()]
    return global_row_number(files, order, "path_order").select("file_id", "path", "path_order")


def path_sort_key(path: Column) -> Column:
    """Sort key that orders paths segment by segment: '/' sorts before any character."""
    return F.replace(path, F.lit("/"), F.lit("\u0000"))


def date_from_filename(landed: DataFrame) -> DataFrame:
    """``file_id, name_date``: the date read out of each landed file's name."""
    return landed.select("file_id", date_from_stem(file_stem(F.col("path"))).alias("name_date"))


def duplicate_files(landed: DataFrame) -> DataFrame:
    """Non-empty files whose bytes repeat a file that landed earlier.

    Equal bytes are told by their length, SHA-256 and a second, unrelated hash, so a few bytes a
    file cross the shuffle instead of its content. The earliest file per content is an aggregate,
    so many copies of one file are reduced across tasks rather than gathered into one.
    """
    keys = ["_len", "_sha", "_second"]
    keyed = landed.where(F.length("content") > 0).select(
        "file_id",
        "landed_at",
        F.length("content").alias("_len"),
        F.sha2(F.col("content"), 256).alias("_sha"),
        F.xxhash64("content").alias("_second"),
    )
    earliest = keyed.groupBy(*keys).agg(
        F.min(F.struct("landed_at", "file_id"))["file_id"].alias("original_file_id"), F.count("*").alias("_copies")
    )
    repeated = earliest.where("_copies > 1").drop("_copies")
    return keyed.join(repeated, keys).where("file_id != original_file_id").select("file_id", "original_file_id")


def landing_sources(landed: DataFrame, override_date=None) -> DataFrame:
    """Per landed file: ``source_id, default_fund, fixed_date, fallback_date``.

    The fund falls back to the uploader's hint, then to the folder after 'landing/'; the
    date is the override when given, else the file name's date.
    """
    hint = F.nullif(F.upper(utrim(F.col("fund_hint"))), F.lit(""))
    folder = F.nullif(F.upper(F.regexp_extract(F.col("path"), r"^landing/([^/]+)/", 1)), F.lit(""))
    fixed = F.lit(override_date).cast("date") if override_date is not None else date_from_stem(file_stem(F.col("path")))
    return landed.select(
        F.col("file_id").alias("source_id"),
        F.coalesce(hint, folder).alias("default_fund"),
        fixed.alias("fixed_date"),
        F.lit(None).cast("date").alias("fallback_date"),
    )


def with_picked_sheet(sheets: DataFrame) -> DataFrame:
    """Sheet rows with ``picked``: the row's sheet is the first with a ticker header in its
    workbook, else the workbook's first sheet with data."""
    w = Window.partitionBy("file_id")
    choice = F.min(
        F.when(
            F.col("error").isNull(),
            F.struct((~has_ticker_header(F.col("header"))).alias("no_ticker"), F.col("sheet_no")),
        )
    ).over(w)
    return sheets.withColumn("picked", F.col("sheet_no") == choice["sheet_no"])


def landed_raw(landed: DataFrame, readings: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw rows of every readable file, and the files that could not be read.

    Returns ``(raw, unreadable)``: ``raw`` has ``source_id, row_no, columns, cells``;
    ``unreadable`` has ``source_id, error`` for empty and undecodable files. Holdings files are read
    once each, as their own ``source_id``. With ``readings`` the files are those that it lists by
    ``file_id``, each under its ``source_id`` and with its ``header_words``, ``missing_words`` and
    ``extra_aliases``, any of which may be null.
    """
    plain = readings is None
    files = (holdings_files(landed) if plain else landed).select("file_id", "path", "content")
    extra = None if plain else "extra_aliases"

    def as_sources(of_files: DataFrame) -> DataFrame:
        return of_files.withColumn("source_id", F.col("file_id")) if plain else of_files.join(readings, "file_id")

    def rows(found: DataFrame) -> DataFrame:
        cells = F.col("cells")
        if not plain:
            known = F.transform(cells, lambda c: F.when(~F.array_contains("missing_words", F.coalesce(c, F.lit(""))), c))
            cells = F.when(F.col("missing_words").isNull(), cells).otherwise(known)
        return found.select("source_id", "row_no", "columns", cells.alias("cells"))

    ext = file_extension(F.col("path"))
    nonempty = files.where(F.length("content") > 0)
    texts = as_sources(nonempty.where(ext == "csv").select("file_id", "content"))
    parsed = parse_csv(texts, detect_preamble=True, header_words=None if plain else "header_words")
    csv_rows = rows(record_rows(choose_columns(parsed, extra)))
    # Both uses of the decoded sheets read one materialized copy, so each workbook is
    # decoded once.
    sheets = materialize(with_picked_sheet(scan_workbooks(nonempty.where(ext.isin(WORKBOOK_EXTENSIONS)))))
    picked = sheets.where(F.col("error").isNull() & F.col("picked")).select("file_id", "row_no", "header", "cells")
    sheet_rows = rows(resolve_headers(as_sources(picked), extra))
    reason = F.when(F.length("content") == 0, "empty file").when(~ext.isin("csv", *WORKBOOK_EXTENSIONS), "not a CSV file or workbook")
    unread = files.select("file_id", reason.alias("error")).where("error is not null")
    broken = sheets.where(F.col("error").isNotNull()).select("file_id", "error")
    return csv_rows.unionByName(sheet_rows), as_sources(unread.unionByName(broken)).select("source_id", "error")


def file_headers(landed: DataFrame) -> DataFrame:
    """``file_id`` and ``header`` of every holdings file with data rows, whose cells stay unread."""
    files = holdings_files(landed).where(F.length("content") > 0)
    ext = file_extension(F.col("path"))
    texts = parse_csv(files.where(ext == "csv").select("file_id", "content"), detect_preamble=True)
    sheets = with_picked_sheet(scan_workbooks(files.where(ext.isin(WORKBOOK_EXTENSIONS))).where("row_no = 1"))
    return texts.where("record_count > 0").select("file_id", "header").union(sheets.where("picked").select("file_id", "header"))
