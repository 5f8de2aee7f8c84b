"""Landing-zone loads on files the tests build: messy CSVs, workbooks and bad files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from snapfolio.operators import backfill
from snapfolio.operators.conform import rejected_rows
from snapfolio.schema import LANDED_FILES
from snapfolio.sources import landing
from snapfolio.sources.csv_text import scan_csv

T0 = dt.datetime(2024, 1, 10, 12, 0)

# A made-up position export with a BOM, title lines, accounting numbers and footers.
MESSY = (
    "﻿Example Income Fund\n"
    "Positions at close\n"
    "\n"
    "Ticker,Security Name,Shares,Market Value,Weight (%)\n"
    ' aaa ,Alpha Fund,"1,000","$2,000.00",\n'
    'BBB,Beta Fund,(50),"($500.00)",-5%\n'
    'CCC,Gamma Fund,--,"$1,500.00",15%\n'
    'AAA,Alpha Fund II,"3,000","$7,000.00",\n'
    ",Footnote,,,\n"
    'Total,,,"$10,000.00",100%\n'
)


def workbook(sheets: list[tuple[str, list[list]]]) -> bytes:
    """A minimal .xlsx with inline-string and number cells."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        entries = "".join(
            f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>' for i, (name, _) in enumerate(sheets, 1)
        )
        z.writestr(
            "xl/workbook.xml",
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f"<sheets>{entries}</sheets></workbook>",
        )
        rels = "".join(
            f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1)
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        for i, (_, rows) in enumerate(sheets, 1):
            xml_rows = []
            for r, row in enumerate(rows, 1):
                cells = []
                for c, v in enumerate(row):
                    ref = f"{chr(65 + c)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, (int, float)):
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                    else:
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(
                f"xl/worksheets/sheet{i}.xml",
                '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                f"<sheetData>{''.join(xml_rows)}</sheetData></worksheet>",
            )
    return buf.getvalue()


def landed(spark, files):
    rows = [(i, path, hint, T0 + dt.timedelta(hours=i), data) for i, (path, hint, data) in enumerate(files, 1)]
    return spark.createDataFrame(rows, LANDED_FILES)


GOOD = "Ticker,Name,Shares,Market Value,Weight\nAAA,Alpha,10,100,50\nBBB,Beta,20,100,50\n"


def test_messy_csv_conforms(spark):
    files = landed(spark, [("landing/fx/positions_01-05-2024.csv", None, MESSY.encode("utf-8"))])
    report, positions = backfill.file_results(files)
    got = sorted((r.fund, r.date, r.ticker, r.name, r.shares, r.market_value, r.weight) for r in positions.collect())
    d = dt.date(2024, 1, 5)
    assert got == [
        ("FX", d, "AAA", "Alpha Fund II", 3000.0, 7000.0, 70.0),
        ("FX", d, "BBB", "Beta Fund", -50.0, -500.0, -5.0),
    ]
    r = report.first()
    assert (r.status, r.rows_loaded, r.error) == ("loaded", 2, None)


def test_messy_csv_header_line_and_rejects(spark):
    files = landed(spark, [("landing/fx/positions_01-05-2024.csv", None, MESSY.encode("utf-8"))])
    scanned = scan_csv(files, detect_preamble=True).collect()
    assert {r.header_line for r in scanned} == {3}
    assert len(scanned) == 6
    rows, _, _ = backfill.conform_landed(files)
    reasons = sorted((r.row_no, r.reason) for r in rejected_rows(rows).collect())
    assert reasons == [(1, "duplicate"), (3, "incomplete"), (5, "junk"), (6, "junk")]


def test_csv_scan_matches_python_reader(spark):
    # Quoted commas, quoted line breaks, doubled quotes, CRLF ends and a blank line.
    text = 'A,B,C\r\n"x, y","line1\r\nline2","say ""hi"""\r\n\r\n1,,3\r\n'
    files = landed(spark, [("landing/f/a_2024-01-01.csv", None, text.encode())])
    got = [(list(r.header), list(r.cells)) for r in scan_csv(files, detect_preamble=False).orderBy("row_no").collect()]
    want = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    assert [got[0][0]] + [c for _, c in got] == want


def test_bad_files_fail_alone_and_last_good_file_wins(spark):
    no_shares = "Ticker,Name,Market Value\nAAA,Alpha,100\n"
    blank_name = "Ticker,Name,Shares,Market Value\nAAA,   ,1,100\n"
    zero_values = "Ticker,Name,Shares,Market Value\nAAA,Alpha,1,0\nBBB,Beta,1,0\n"
    later = "Ticker,Name,Shares,Market Value,Weight\nAAA,Alpha,11,110,100\n"
    files = landed(
        spark,
        [
            ("landing/f/a_2024-01-08.csv", None, GOOD.encode()),
            ("landing/f/b_2024-01-08.csv", None, later.encode()),
            ("landing/f/c_2024-01-08.csv", None, no_shares.encode()),
            ("landing/f/d_2024-01-09.csv", None, blank_name.encode()),
            ("landing/f/e_2024-01-10.csv", None, zero_values.encode()),
            ("landing/f/f.csv", None, GOOD.encode()),
            ("landing/f/g_2024-01-11.csv", None, b""),
            ("landing/f/h_2024-01-11.xls", None, b"\xd0\xcf\x11\xe0 not a zip"),
            ("landing/f/notes.txt", None, b"hello"),
        ],
    )
    report, positions = backfill.file_results(files)
    status = {r.path.split("/")[-1]: (r.status, r.error) for r in report.collect()}
    assert "notes.txt" not in status
    assert status["a_2024-01-08.csv"] == ("superseded", None)
    assert status["b_2024-01-08.csv"] == ("loaded", None)
    assert status["c_2024-01-08.csv"][0] == "failed" and "shares" in status["c_2024-01-08.csv"][1]
    assert status["d_2024-01-09.csv"][0] == "failed" and "invalid" in status["d_2024-01-09.csv"][1]
    assert status["e_2024-01-10.csv"] == ("failed", "no rows")
    assert status["f.csv"] == ("failed", "no date")
    assert status["g_2024-01-11.csv"] == ("failed", "empty file")
    assert status["h_2024-01-11.xls"][0] == "failed"
    assert [(r.ticker, r.shares) for r in positions.collect()] == [("AAA", 11.0)]


def test_date_override_keeps_only_the_last_good_file(spark):
    files = landed(
        spark,
        [
            ("landing/f/a_2024-01-08.csv", None, GOOD.encode()),
            ("landing/f/b_2024-01-09.csv", None, GOOD.replace("AAA", "CCC").encode()),
            ("landing/f/f.csv", None, GOOD.replace("AAA", "DDD").encode()),
        ],
    )
    report, positions = backfill.file_results(files, override_date=dt.date(2024, 12, 31))
    status = {r.path.split("/")[-1]: r.status for r in report.collect()}
    assert status == {"a_2024-01-08.csv": "superseded", "b_2024-01-09.csv": "superseded", "f.csv": "loaded"}
    assert {r.date for r in positions.collect()} == {dt.date(2024, 12, 31)}
    assert sorted(r.ticker for r in positions.collect()) == ["BBB", "DDD"]


def test_fund_from_account_column_hint_then_folder(spark):
    with_account = "Account,Ticker,Name,Shares,Market Value\nfa ,AAA,Alpha,1,10\nFB,BBB,Beta,1,10\n"
    files = landed(
        spark,
        [
            ("landing/zz/a_2024-01-08.csv", "hint", with_account.encode()),
            ("landing/zz/b_2024-01-08.csv", " hh ", GOOD.encode()),
            ("landing/zz/c_2024-01-09.csv", None, GOOD.encode()),
        ],
    )
    _, positions = backfill.file_results(files)
    got = sorted({(r.fund, r.date) for r in positions.collect()})
    assert got == [("FA", dt.date(2024, 1, 8)), ("FB", dt.date(2024, 1, 8)), ("HH", dt.date(2024, 1, 8)), ("ZZ", dt.date(2024, 1, 9))]


def test_workbook_sheet_pick_and_cells(spark):
    book = workbook(
        [
            ("Empty", []),
            ("Notes", [["About"], ["Made-up notes for the test"]]),
            ("Holdings", [["Symbol", "Name", "Shares", "Market Value"], ["AAA", "Alpha", 316.0, 1000], [None, None, None, None], ["BBB", "Beta", 2, 3.25]]),
        ]
    )
    files = landed(spark, [("landing/f/p_2024-02-01.xlsx", None, book)])
    sheets = landing.scan_workbooks(files.select("file_id", "content")).where(F.col("error").isNull())
    assert sorted({(r.sheet_no, r.sheet_name) for r in sheets.collect()}) == [(2, "Notes"), (3, "Holdings")]
    _, positions = backfill.file_results(files)
    got = sorted((r.ticker, r.shares, r.market_value, r.weight) for r in positions.collect())
    assert got == [("AAA", 316.0, 1000.0, pytest.approx(100 * 1000 / 1003.25)), ("BBB", 2.0, 3.25, pytest.approx(100 * 3.25 / 1003.25))]


def test_discover_files_orders_paths_by_segment(spark):
    files = landed(
        spark,
        [
            ("landing/a-b/x.csv", None, b""),
            ("landing/a/x.CSV", None, b""),
            ("landing/a/sub/y.xlsm", None, b""),
            ("landing/a/z.txt", None, b""),
        ],
    )
    got = [(r.path, r.path_order) for r in landing.discover_files(files).orderBy("path_order").collect()]
    assert got == [("landing/a/sub/y.xlsm", 1), ("landing/a/x.CSV", 2), ("landing/a-b/x.csv", 3)]


def test_duplicate_files_compares_bytes(spark):
    files = landed(
        spark,
        [
            ("landing/f/a.csv", None, b"same"),
            ("landing/f/copies/a.csv", None, b"same"),
            ("landing/f/b.csv", None, b"other"),
            ("landing/f/c.csv", None, b""),
            ("landing/f/d.csv", None, b""),
        ],
    )
    assert [(r.file_id, r.original_file_id) for r in landing.duplicate_files(files).collect()] == [(2, 1)]


def test_backfill_job_writes_store_and_report(spark, sf0001):
    from snapfolio.plans import landing_jobs
    from snapfolio.session import storage_dir

    store_path, report_path = storage_dir(spark, "test-bf-store"), storage_dir(spark, "test-bf-report")
    merged = landing_jobs.backfill(spark, sf0001, store_path=store_path, report_path=report_path)
    report = spark.read.parquet(report_path)
    statuses = {r.status for r in report.collect()}
    assert statuses <= {"loaded", "failed", "superseded"} and "loaded" in statuses
    loaded = report.where(F.col("status") == "loaded").agg(F.sum("rows_loaded")).first()[0]
    assert loaded > 0
    # Running the same load again gives the same table.
    first = sorted(tuple(r) for r in merged.collect())
    again = landing_jobs.backfill(spark, sf0001, store_path=store_path, report_path=report_path)
    assert sorted(tuple(r) for r in again.collect()) == first


def test_headers_of_files_without_a_record_are_left_out(spark):
    files = [(1, "landing/ZABC/a.csv", b"\n\r\n"), (2, "landing/ZABC/b.csv", b"Ticker,Name\nA,B\n")]
    landed = spark.createDataFrame(files, "file_id long, path string, content binary")
    fields = landing.file_headers(landed).select("file_id", F.posexplode("header").alias("col_no", "header"))
    assert sorted(fields.collect()) == [(2, 0, "Ticker"), (2, 1, "Name")]
