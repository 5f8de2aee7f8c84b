"""Worked cases of the loading rules: made-up files with the rows they must give."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from snapfolio.operators import backfill, feed as feeds
from snapfolio.operators.conform import rejected_rows
from snapfolio.schema import HOLDINGS
from snapfolio.session import storage_dir
from snapfolio.sources.csv_text import scan_csv
from snapfolio.streaming import feed_stream, landing_stream
from tests.test_feed_and_store import registry
from tests.test_landing import landed, workbook

HEAD = "Ticker,Name,Shares,Market Value,Weight\n"


def positions(spark, text: str):
    """Ticker, name and shares that one landed CSV file gives, and its rejected rows."""
    files = landed(spark, [("landing/f/p_2024-01-05.csv", None, text.encode())])
    _, kept = backfill.file_results(files)
    rows, _, _ = backfill.conform_landed(files)
    return (
        sorted((r.ticker, r.name, r.shares) for r in kept.collect()),
        sorted((r.row_no, r.reason) for r in rejected_rows(rows).collect()),
    )


def test_incomplete_later_row_leaves_the_complete_one(spark):
    kept, rejected = positions(spark, HEAD + "AAA,Alpha,10,100,50\nAAA,Alpha,--,100,50\nBBB,Beta,1,100,50\nBBB,Beta II,2,100,50\n")
    assert kept == [("AAA", "Alpha", 10.0), ("BBB", "Beta II", 2.0)]
    assert rejected == [(2, "incomplete"), (3, "duplicate")]


@pytest.mark.parametrize(
    "line, name",
    [('AAA,5" Pipe Trust,10,100,30', '5" Pipe Trust'), ('AAA,"Open End,10,100,30', '"Open End'), ('AAA,"Say ""Hi"", Ltd",10,100,30', 'Say "Hi", Ltd')],
)
def test_quotes_open_a_field_only_where_it_begins(spark, line, name):
    kept, _ = positions(spark, f'{HEAD}{line}\nBBB,6" Pipe Trust,20,100,30\nCCC,Gamma,30,100,40\n')
    assert kept == [("AAA", name, 10.0), ("BBB", '6" Pipe Trust', 20.0), ("CCC", "Gamma", 30.0)]


def test_csv_cells_as_written(spark):
    text = 'A,B,C\r\n"x, y","line1\nline2",\r\n\r\n , "q",\'s\'\r\n1\n'
    files = landed(spark, [("landing/f/a_2024-01-01.csv", None, text.encode())])
    got = [list(r.cells) for r in scan_csv(files, detect_preamble=False).orderBy("row_no").collect()]
    assert got == [["x, y", "line1\nline2", ""], [" ", ' "q"', "'s'"], ["1"]]


def test_headers_choose_columns_by_alias_then_rightmost(spark):
    names = "Weight Avg,Symbol,Holding,Shs,Shares,MARKET VALUE (USD),Port Weight,Ticker,Shares"
    from snapfolio.operators.conform import FIELDS, column_positions

    header = spark.createDataFrame([(names.split(","),)], "header array<string>")
    pos = column_positions(F.col("header"))
    assert list(header.select(*[pos[f] for f in FIELDS]).first()) == [7, 2, 8, 5, 6]


def styled(book: bytes, code: str) -> bytes:
    """The workbook with the number format ``code`` on every number cell."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            new.writestr(name, old.read(name).replace(b'"><v>', b'" s="1"><v>'))
        new.writestr(
            "xl/styles.xml",
            '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><numFmts>'
            f'<numFmt numFmtId="170" formatCode="{code}"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>',
        )
    return out.getvalue()


def test_coloured_numbers_stay_numbers_and_notes_sheets_are_passed_over(spark):
    book = workbook(
        [
            ("Notes", [["About", None, "this"], ["made", "up", "notes"]]),
            ("Holdings", [["Ticker", "Name", "Shares", "Market Value"], ["AAA", "Alpha", 10, 45000000]]),
        ]
    )
    book = styled(book, "#,##0.00;[Red]\\d-#,##0.00")
    _, kept = backfill.file_results(landed(spark, [("landing/f/p_2024-02-01.xlsx", None, book)]))
    assert [(r.ticker, r.shares, r.market_value) for r in kept.collect()] == [("AAA", 10.0, 45000000.0)]


def test_date_formats_still_give_dates(spark):
    book = styled(workbook([("Holdings", [["Ticker", "Date"], ["AAA", 45296]])]), "[$-409]yyyy\\-mm\\-dd")
    from snapfolio.sources.workbooks import read_workbook

    assert read_workbook(book)[0][1][1][1].startswith("2024-01-05")


@pytest.mark.parametrize("load", [landing_stream.incremental_ingest, feed_stream.streaming_feed_ingest])
def test_a_restarted_stream_changes_nothing(spark, sf0001, load):
    state = storage_dir(spark, "test-restart")
    first = spark.createDataFrame(load(spark, sf0001, state).collect(), HOLDINGS)
    again = load(spark, sf0001, state)
    assert first.exceptAll(again).count() == 0 and again.count() == first.count()


P0, P1 = dt.datetime(2024, 1, 8, 20), dt.datetime(2024, 1, 12, 20)
BASE, FIX = "feeds/2024/01/08/holdings_segment_000.csv", "feeds/2024/01/08/holdings_segment_{}_r1.csv"
FIRST = (BASE, P0, 1, "01/08/2024", "FA", "AAA", "Alpha", "10", "100", "100%")
CORRECTED = (FIX.format("000"), P1, 1, "", "FA", "AAA", "Alpha", "20", "200", "100%")
NAMELESS = (FIX.format("001"), P1, 1, "", "FA", "BBB", " ", "1", "1", "1%")
OTHER_DAY = (FIX.format("000"), P1, 2, "01/09/2024", "FA", "BBB", "Beta", "5", "50", "1%")
